"""Removing passages that repeat across documents or inside one.

Texts are cut into sentences and clauses.  From each of them starts a run of several that also holds a minimum
number of words.  Passages may also begin inside a sentence or have no punctuation, so further runs of that many
words start at places chosen by hash, which are the same wherever the passage stands.  Every run is hashed and the
hashes are joined over the whole corpus.  Where a run occurs again, the text under every occurrence but the first is
removed.  Runs overlap or touch, so a long passage goes whole, up to a few words at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import packed, stored, unpacked
from gridmill.llm.word_hash import hash_runs, hash_words, small_batches

# These characters end a sentence or clause.
CLAUSE_ENDS = b".!?;:,\n"
_ENDS = np.isin(np.arange(256), np.frombuffer(CLAUSE_ENDS, np.uint8))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_clauses: int = 2,
                             min_words: int = 16) -> DataFrame:
    """Every row with its text cleaned and ``removed_spans``, how many stretches of text went.

    A run of at least ``min_clauses`` clauses and ``min_words`` words that occurs more than once stays where it
    comes first, by key and then position (a null key comes last), and is cut everywhere else.  So is any passage of
    twice ``min_words``, but for fewer than ``min_words`` words at either end.  Words are
    compared without case and punctuation.  Rows that repeat both key and text count as one document and are
    treated alike.  Null and empty texts come back unchanged.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    named = F.col(f"`{key}`")
    whole_number = isinstance(docs.schema[key].dataType, T.IntegralType)
    # Any other key is ordered as it is, after a mark that puts nulls last.
    doc = F.coalesce(named.cast("long"), F.lit(2 ** 63 - 1)) if whole_number else F.struct(named.isNull().alias("unknown"), named.alias("key"))
    keyed = docs.select(doc.alias("doc"), F.xxhash64(doc, body).alias("copy"), body.alias("text"))
    spans = keyed.mapInArrow(_spans(min_clauses, min_words), f"span long, doc {keyed.schema['doc'].dataType.simpleString()}, copy long, begin int, end int")

    repeated = stored(spans.groupBy("span").agg(F.count("*").alias("n")).filter("n > 1").select("span"), "repeated-spans")
    found = stored(spans.join(repeated, "span"), "span-occurrences")
    firsts = stored(found.groupBy("span").agg(F.min(F.struct("doc", "copy", "begin")).alias("first")), "first-spans")
    again = found.join(firsts, "span").filter(F.struct("doc", "copy", "begin") != F.col("first"))
    cuts = stored(again.groupBy("doc", "copy").agg(F.collect_set(F.struct("begin", "end")).alias("cuts")), "text-cuts")

    rows = packed(docs, doc=doc, copy=F.xxhash64(doc, body)).join(cuts, ["doc", "copy"], "left").select("row", "cuts")
    changed, same = rows.filter("cuts is not null"), rows.filter("cuts is null")
    place = docs.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, texts, counts = batch.column(0), [], []
            for value, spans in zip(row.field(place), batch.column(1)):
                cleaned, count = _without(value.as_py().encode(), [(s["begin"], s["end"]) for s in spans.as_py()])
                texts.append(cleaned.decode())
                counts.append(count)
            fields = [pa.array(texts, pa.string()) if n == place else row.field(n) for n in range(row.type.num_fields)]
            whole = pa.StructArray.from_arrays(fields, fields=[row.type.field(n) for n in range(row.type.num_fields)])
            yield pa.RecordBatch.from_arrays([whole, pa.array(counts, pa.int32())], names=["row", "removed_spans"])

    schema = T.StructType([rows.schema["row"], T.StructField("removed_spans", T.IntegerType())])
    cleaned = changed.mapInArrow(cut, schema).unionByName(same.select("row", F.lit(0).alias("removed_spans")))
    return unpacked(cleaned, removed_spans=F.col("removed_spans"))


def _spans(min_clauses: int, min_words: int):
    """The run that starts at each clause, as few clauses as hold ``min_clauses`` and ``min_words``, and those chosen by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2):
            words = hash_words(batch.column(2))
            ends_before = np.concatenate([[0], np.cumsum(_ENDS[words.data])])[words.begins]
            out = []
            for n in range(batch.num_rows):
                low, high = words.bounds[n], words.bounds[n + 1]
                if high - low < min_words:
                    continue
                starts = np.flatnonzero(np.diff(ends_before[low:high], prepend=-1))
                clauses = np.append(starts, high - low)
                stop = np.maximum(np.arange(len(starts)) + min_clauses, np.searchsorted(clauses, starts + min_words))
                keep = stop < len(clauses)
                begin, end = starts[keep], clauses[stop[keep]]
                chosen = np.setdiff1d(_chosen_places(words.hashes[low:high], min_words), begin[end - begin == min_words])
                begin, end = np.append(begin, chosen), np.append(end, chosen + min_words)
                byte = np.append(words.begins[low:high], words.text_bounds[n + 1]) - words.text_bounds[n]
                out.append((np.full(len(begin), n), hash_runs(words.hashes[low:high], begin, end), byte[begin], byte[end]))
            if out:
                rows, spans, begins, ends = map(np.concatenate, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spans.view(np.int64)), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     pa.array(begins, pa.int32()), pa.array(ends, pa.int32())], names=["span", "doc", "copy", "begin", "end"])

    return run


def _chosen_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where runs of ``width`` words start that have the smallest hash among ``width`` neighbouring runs.

    Texts that share ``2 * width - 1`` words or more share such a run, and no gap is left between one and the next.
    """
    begins = np.arange(len(hashes) - width + 1)
    runs = hash_runs(hashes, begins, begins + width)
    near = np.lib.stride_tricks.sliding_window_view(runs, min(width, len(runs)))
    return np.unique(near.argmin(axis=1) + np.arange(len(near)))


def _without(text: bytes, cuts: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the cut byte ranges, and how many separate stretches they formed."""
    kept, at, count = [], 0, 0
    for begin, end in sorted(cuts):
        if begin > at or not count:
            kept.append(text[at:begin])
            count += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), count
