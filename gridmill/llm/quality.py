"""A text quality classifier made of two compression dictionaries.

One zstandard dictionary is built from good labelled text and one from bad.  A text is cut into short blocks and
each is compressed with both: text like the good samples shrinks more with the good dictionary.  The difference
in size per byte of text, put through a logistic curve fitted on other labelled documents, is the score.  Short
blocks matter: in a long one the text's own repetitions would outweigh the dictionaries.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import bound_batches, packed, unpacked

BLOCK_BYTES = 1_000
LEVEL = 3
# Steadies the size difference per byte of very short texts.
SHORT_TEXT_BYTES = 20


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the logistic curve: score = 1 / (1 + exp(-(slope * difference + intercept)))."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    @property
    def tells_apart(self) -> bool:
        """Whether both labels were there to learn from; else all texts score alike."""
        return self.slope != 0

    def measure(self) -> _Measure:
        return _Measure(self)


class _Measure:
    """Compressors with their dictionaries loaded once; made inside each task."""

    def __init__(self, model: CompressionModel) -> None:
        self.good, self.bad = _compressor(model.good), _compressor(model.bad)

    def difference(self, text: bytes) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text."""
        saved = 0
        for start in range(0, len(text), BLOCK_BYTES):
            block = text[start:start + BLOCK_BYTES]
            saved += len(self.bad.compress(block)) - len(self.good.compress(block))
        return saved / (len(text) + SHORT_TEXT_BYTES)


def fit(labelled: DataFrame, text: str = "text", label: str = "quality", sample_blocks: int = 4_000,
        sample_documents: int = 20_000, dictionary_bytes: int = 400_000) -> CompressionModel:
    """Learn from rows whose ``label`` is 1 (good) or 0 (bad); other labels and empty texts teach nothing.

    The model is fitted on a bounded sample: ``sample_blocks`` blocks of each label fill the dictionaries and
    ``sample_documents`` other documents fit the curve, both chosen by hash over all rows.  With one label
    only, or none, every text gets the share of good labels as its score (0.5 without labels).
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.filter(F.col(f"`{label}`").isin(0, 1) & (F.octet_length(f"`{text}`") > 0)) \
        .select(F.col(f"`{label}`").cast("int").alias("label"), F.encode(F.col(f"`{text}`"), "UTF-8").alias("text"))
    rows = rows.withColumn("order", F.crc32("text"))
    for_words, for_curve = rows.filter("order % 2 = 0"), rows.filter("order % 2 = 1")

    blocks = for_words.mapInArrow(_sample_blocks(sample_blocks), "label int, order long, block binary")
    samples = {q: [bytes(r.block) for r in blocks.filter(F.col("label") == q).orderBy("order", "block").limit(sample_blocks).collect()]
               for q in (0, 1)}
    model = CompressionModel(_dictionary(samples[1], dictionary_bytes), _dictionary(samples[0], dictionary_bytes))
    known = for_curve.orderBy(F.hash("order"), "order").limit(sample_documents)
    points = known.mapInArrow(_differences(model), "label int, difference double").toPandas()
    slope, intercept = _logistic(points["difference"].to_numpy(), points["label"].to_numpy())
    return CompressionModel(model.good, model.bad, slope, intercept)


def score(docs: DataFrame, model: CompressionModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every row with ``score`` from 0 to 1, higher for text like the good samples.

    Whole texts are scored.  A null text counts as empty, and an empty text gets the curve's value at no
    difference.  ``carry`` names the input columns to return, all by default.
    """
    bound_batches(docs.sparkSession)
    whole = packed(docs, carry, text=F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measure()
        for batch in batches:
            found = np.array([measure.difference(t.as_py()) for t in batch.column(1)], dtype=float)
            scores = 1 / (1 + np.exp(-np.clip(model.slope * found + model.intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["row", "score"])

    schema = T.StructType([whole.schema["row"], T.StructField("score", T.DoubleType())])
    return unpacked(whole.mapInArrow(run, schema), score=F.col("score"))


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not words:
        return zstandard.ZstdCompressor(**options)
    loaded = zstandard.ZstdCompressionDict(words)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=loaded, **options)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the samples themselves when they are too few to train on."""
    total = sum(map(len, samples))
    if total < 10 * BLOCK_BYTES or len(samples) < 10:
        return b"".join(samples)[-size:]
    return zstandard.train_dictionary(min(size, total // 2), samples).as_bytes()


def _sample_blocks(most: int):
    """The ``most`` first blocks of each label by hash order, from one task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks(label: int) -> list:
            return heapq.nsmallest(most, best[label] + new[label])

        best: dict[int, list] = {0: [], 1: []}
        for batch in batches:
            new: dict[int, list] = {0: [], 1: []}
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = text.as_py()
                for start in range(0, len(data), BLOCK_BYTES):
                    block = data[start:start + BLOCK_BYTES]
                    new[label].append((zlib.crc32(block), block))
            best = {label: blocks(label) for label in best}
        for label, chosen in best.items():
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(chosen), pa.int32()),
                                              pa.array([c[0] for c in chosen], pa.int64()),
                                              pa.array([c[1] for c in chosen], pa.binary())], names=["label", "order", "block"])

    return run


def _differences(model: CompressionModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measure()
        for batch in batches:
            found = [measure.difference(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["label", "difference"])

    return run


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept by Newton's method; the ridge keeps them finite when the labels separate fully."""
    if len(y) == 0:
        return 0.0, 0.0
    if y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 2)
        return 0.0, math.log(share / (1 - share))
    spread = x.std() or 1.0
    design = np.column_stack([x / spread, np.ones(len(x))])
    weight = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        slope = design.T @ (y - p) - ridge * weight
        curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weight += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(weight[0] / spread), float(weight[1])
