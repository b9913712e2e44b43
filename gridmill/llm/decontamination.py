"""Finding benchmark items, verbatim or reworded, in a corpus by latent semantic retrieval.

Texts are read as passages, TF-IDF vectors over the benchmark's words with frequencies from the whole corpus.  A
distributed randomised SVD of these passages gives a latent space; every overlapping window of every document is
compared there by cosine with the items, long ones cut into passages of a window's length.  Candidates are then
checked word by word: the longest common subsequence says how much of the whole item stands there in order, and a
reworded item must also hold its answer.
The benchmark is taken in blocks of bounded size, each of which is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import bound_batches, packed, unpacked
from gridmill.llm.word_hash import Words, hash_words, small_batches

ITEMS_PER_BLOCK = 1_000
ITEM_BYTES = 20_000
BLOCK_BYTES = 1 << 19
RANK, EXTRA_RANK = 128, 16
WINDOW, STEP = 32, 16
WINDOWS_AT_ONCE = 256
PASSAGES_AT_ONCE = 1_000
# Words in more documents than this carry little topic and are left out of the vectors, unless a passage relies on them.
STOP_SHARE = 0.1
# Keeps the frequencies of small corpora from looking common.
EXTRA_DOCUMENTS = 1_000
MIN_COSINE, SHARED_WEIGHT = 0.3, 0.15
VERBATIM_SHARE, REWORDED_SHARE = 0.8, 0.6
ANSWER_WORDS = 5
HIT = "item string, cosine double, common_share double, answer_found boolean"


@dataclass
class ItemBlock:
    """Items of the benchmark as word hashes, and the latent space of their vocabulary.

    ``passages`` are the items in pieces of at most a window's length, ``owners`` the item of each; energies and
    vectors are theirs.
    """

    names: list[str]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    passages: list[np.ndarray]
    owners: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray | None = None
    energies: np.ndarray | None = None
    least_energy: float = 0.0
    member: np.ndarray | None = None
    space: np.ndarray | None = None
    vectors: np.ndarray | None = None


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and benchmark item that it holds: the key, the item, and the evidence.

    An item counts as held when ``common_share`` of its words, 0.8 or more, stand in order within a stretch of
    about its own length, or 0.6 or more with the answer's words in a row.  The answer is the column ``answer``
    where the benchmark has one, else the item's last words.  Items without words match nothing.  An item of more than
    ``ITEM_BYTES`` is taken in pieces and listed for each piece that a document holds.  A null text counts as empty, and
    repeated rows are listed each.
    """
    found = None
    for block in _blocks(docs, benchmark, text, item):
        hits = _search(docs, block, text, [key]).select("row", F.explode("hits").alias("hit"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = packed(docs, [key]).select("row", F.lit(None).cast(f"struct<{HIT.replace(' ', ':').replace(',:', ',')}>").alias("hit")).limit(0)
    item_type = benchmark.schema[item].dataType
    return found.select(F.col("row")[key].alias(key), F.col("hit.item").cast(item_type).alias(item), "hit.cosine",
                        "hit.common_share", "hit.answer_found")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    for block in _blocks(docs, benchmark, text, item):
        docs = unpacked(_search(docs, block, text).filter(F.size("hits") == 0))
    return docs


def _blocks(docs: DataFrame, benchmark: DataFrame, text: str, item: str) -> Iterator[ItemBlock]:
    """The benchmark in blocks of at most ``ITEMS_PER_BLOCK`` items and about ``BLOCK_BYTES``, each with its latent space.

    Longer items than ``ITEM_BYTES`` are searched for in pieces, which bounds a block's size.
    """
    bound_batches(docs.sparkSession)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col(f"`{item}`").cast("string").alias("item"), F.col("text"), answer.alias("answer")).filter("text is not null").distinct()
    # A character has four bytes at most.  The answer goes with the last piece.
    piece, length = ITEM_BYTES // 4, F.char_length("text")
    pieces = F.transform(F.sequence(F.lit(1), length, F.lit(piece)), lambda at: F.struct(
        F.substring("text", at, F.lit(piece)).alias("text"), F.when(at + piece > length, F.col("answer")).alias("answer")))
    whole = F.octet_length("text") <= ITEM_BYTES
    rows = rows.filter(whole).unionByName(rows.filter(~whole).select("item", F.explode(pieces).alias("p")).select("item", "p.text", "p.answer"))
    size = rows.agg(F.count("*").alias("items"), F.sum(F.octet_length("text")).alias("bytes")).first()
    blocks = max(-(-size["items"] // (ITEMS_PER_BLOCK // 2)), (size["bytes"] or 0) // (BLOCK_BYTES // 2))
    place = F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1)))
    texts = docs.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    for n in range(blocks):
        block = _read_items(rows.filter(place == n).collect())
        if len(block.vocabulary):
            yield _with_space(texts, _with_weights(texts, block))


def _read_items(rows: list) -> ItemBlock:
    def split(values: list[str | None]) -> list[np.ndarray]:
        words = hash_words(pa.array([v or "" for v in values], pa.string()))
        return [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]

    items, given = split([r["text"] for r in rows]), split([r["answer"] for r in rows])
    answers = [a if len(a) else i[-ANSWER_WORDS:] for a, i in zip(given, items)]
    pieces = [np.array_split(i, max(1, -(-len(i) // WINDOW))) for i in items]
    owners = np.repeat(np.arange(len(items)), [len(p) for p in pieces])
    return ItemBlock([r["item"] for r in rows], items, answers, [p for piece in pieces for p in piece], owners,
                     np.unique(np.concatenate([*items, np.empty(0, np.uint64)])))


def _places(block: ItemBlock, hashes: np.ndarray) -> np.ndarray:
    """Each word's row in the vocabulary, or -1."""
    found = np.full(len(hashes), -1)
    # Most words are ruled out by their low bits.
    likely = np.zeros(1 << 16, bool)
    likely[(block.vocabulary & np.uint64(0xFFFF)).astype(np.int64)] = True
    maybe = np.flatnonzero(likely[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
    at = np.minimum(np.searchsorted(block.vocabulary, hashes[maybe]), len(block.vocabulary) - 1)
    real = block.vocabulary[at] == hashes[maybe]
    found[maybe[real]] = at[real]
    return found


def _with_weights(texts: DataFrame, block: ItemBlock) -> ItemBlock:
    """Inverse document frequencies of the vocabulary, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(len(block.vocabulary), np.int64), 0
        for batch in small_batches(batches, 0):
            words = hash_words(batch.column(0))
            places = _places(block, words.hashes)
            documents += batch.num_rows
            known = np.flatnonzero(places >= 0)
            doc = np.searchsorted(words.bounds, known, "right")
            once = np.unique(doc * len(total) + places[known]) % len(total)
            total += np.bincount(once, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(total)), pa.int32()), pa.array(np.append(documents, total))], names=["place", "n"])

    sums = texts.mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas().set_index("place")["n"]
    documents = sums.get(-1, 0) + EXTRA_DOCUMENTS
    share = (sums.reindex(range(len(block.vocabulary)), fill_value=0).to_numpy() + 1) / (documents + 1)
    full, used = -np.log(np.minimum(share, STOP_SHARE)), share <= STOP_SHARE
    # A passage keeps its common words where they hold most of its weight: a widespread leak makes all its words common.
    for places in [_places(block, p) for p in block.passages]:
        energy = full[places] ** 2
        if energy[share[places] <= STOP_SHARE].sum() < energy.sum() / 2:
            used[places] = True
    block.weights = np.where(used, full, 0).astype(np.float32)
    block.energies = np.array([(block.weights[_places(block, p)] ** 2).sum() for p in block.passages])
    block.least_energy = float(min(block.energies[block.energies > 0], default=1.0)) / 2
    block.member = np.zeros((len(block.items), len(block.vocabulary)), bool)
    for n, words in enumerate(block.items):
        block.member[n, _places(block, words)] = True
    return block


def _with_space(texts: DataFrame, block: ItemBlock) -> ItemBlock:
    """The main directions of all passages, by a randomised SVD in one pass.

    With the passages as rows of A and random vectors R, the tasks add up A'(A R), a table of fixed size; the
    leading right singular vectors of A follow from it.  The items join the passages with a total weight that
    equals the corpus's, so that the space has room for them.
    """
    size, rank = len(block.vocabulary), min(RANK + EXTRA_RANK, len(block.vocabulary))
    random = np.random.Generator(np.random.PCG64(7)).standard_normal((size, rank)).astype(np.float32)

    def sketch(places: np.ndarray, passage: np.ndarray, out: np.ndarray) -> None:
        """Add A'(A R) of the passages; ``passage`` numbers them in rising order."""
        if not len(places):
            return
        weight = block.weights[places][:, None]
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        seen = np.add.reduceat(random[places] * weight, starts)
        order = np.argsort(places, kind="stable")
        firsts = np.flatnonzero(np.diff(places[order], prepend=-1))
        back = (np.repeat(seen, np.diff(starts, append=len(places)), axis=0) * weight)[order]
        out[places[order][firsts]] += np.add.reduceat(back, firsts)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, rank), np.float32)
        for batch in small_batches(batches, 0):
            words = hash_words(batch.column(0))
            places = _places(block, words.hashes)
            known = np.flatnonzero((places >= 0) & (block.weights[places] > 0))
            doc = np.searchsorted(words.bounds, known, "right") - 1
            passage = (words.bounds[doc] // WINDOW + doc) + (known - words.bounds[doc]) // WINDOW
            # A part at a time, as every word takes a row of random numbers.
            for first in range(0, int(passage[-1]) + 1 if len(passage) else 0, PASSAGES_AT_ONCE):
                low, high = np.searchsorted(passage, [first, first + PASSAGES_AT_ONCE])
                sketch(places[known[low:high]], passage[low:high], total)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array([total[r].tobytes() for r in rows], pa.binary())], names=["place", "values"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[place] = sums.get(place, 0) + np.frombuffer(values.as_py(), np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["place", "values"])

    schema = "place int, values binary"
    sums = texts.mapInArrow(partial, schema).repartition("place").mapInArrow(add, schema)
    corpus, own = np.zeros((size, rank), np.float32), np.zeros((size, rank), np.float32)
    for row in sums.toLocalIterator():
        corpus[row["place"]] = np.frombuffer(row["values"], np.float32)
    lengths = np.array([len(p) for p in block.passages])
    places = _places(block, np.concatenate(block.passages))
    used = block.weights[places] > 0
    sketch(places[used], np.repeat(np.arange(len(lengths)), lengths)[used], own)
    scale = np.linalg.norm(own) / (np.linalg.norm(corpus) or 1)
    block.space = _leading_directions(corpus * scale + own, random)
    block.vectors = np.stack([_latent(block, _places(block, p)) for p in block.passages])
    return block


def _leading_directions(seen: np.ndarray, random: np.ndarray) -> np.ndarray:
    """Leading eigenvectors of the symmetric M from M R and R (Nystrom's method)."""
    shift = 1e-4 * max(float(np.linalg.norm(seen)), 1e-12)
    shifted = seen.astype(np.float64) + shift * random
    core = random.T.astype(np.float64) @ shifted
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max() * 1e-10
    factor = shifted @ (vectors[:, good] / np.sqrt(values[good]))
    return np.linalg.svd(factor, full_matrices=False)[0][:, :RANK].astype(np.float32)


def _latent(block: ItemBlock, places: np.ndarray) -> np.ndarray:
    places = places[places >= 0]
    vector = (block.space[places] * block.weights[places][:, None]).sum(axis=0)
    return vector / (np.linalg.norm(vector) or 1)


def _search(docs: DataFrame, block: ItemBlock, text: str, carry: list[str] | None = None) -> DataFrame:
    """Every row with the list of items found in its text."""
    rows = packed(docs, carry, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        for batch in small_batches(batches, 1):
            words = hash_words(batch.column(1))
            hits = _held_items(block, words)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hits, _arrow_hits())], names=["row", "hits"])

    hit_type = T.ArrayType(T.StructType.fromDDL(HIT))
    return rows.mapInArrow(run, T.StructType([rows.schema["row"], T.StructField("hits", hit_type)]))


def _arrow_hits() -> pa.DataType:
    return pa.list_(pa.struct([("item", pa.string()), ("cosine", pa.float64()), ("common_share", pa.float64()), ("answer_found", pa.bool_())]))


def _held_items(block: ItemBlock, words: Words) -> list[list[dict]]:
    """For each text the items found in it."""
    places = _places(block, words.hashes)
    known = np.flatnonzero(places >= 0)
    weights = block.weights[places[known]]
    known, weights = known[weights > 0], weights[weights > 0]
    # Overlapping windows of every text; the last of each ends with the text.
    count = np.maximum(1, -(-(np.diff(words.bounds) - WINDOW) // STEP) + 1)
    text = np.repeat(np.arange(len(count)), count)
    starts = words.bounds[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    low = np.searchsorted(known, starts)
    high = np.searchsorted(known, np.minimum(starts + WINDOW, words.bounds[text + 1]))
    energy = np.append(0, np.cumsum(weights.astype(np.float64) ** 2))
    # Windows with less weight than half of the lightest passage cannot hold one.
    heavy = np.flatnonzero((energy[high] - energy[low] >= block.least_energy) & (high > low))

    found: list[dict[int, dict]] = [{} for _ in count]
    for part in range(0, len(heavy), WINDOWS_AT_ONCE):
        chosen = heavy[part:part + WINDOWS_AT_ONCE]
        size = high[chosen] - low[chosen]
        firsts = np.cumsum(size) - size
        used = np.repeat(low[chosen] - firsts, size) + np.arange(size.sum())
        latent = np.add.reduceat(block.space[places[known[used]]] * weights[used][:, None], firsts)
        cosine = (latent @ block.vectors.T) / np.maximum(np.linalg.norm(latent, axis=1), 1e-9)[:, None]
        rows, passages = np.nonzero(cosine >= MIN_COSINE)
        items = block.owners[passages]
        # A window inside an item holds a good part of a passage's weight; chance matches hold a word or two.
        length = size[rows]
        begins = np.cumsum(length) - length
        word = used[np.repeat(firsts[rows] - begins, length) + np.arange(length.sum())]
        shared = np.where(block.member[np.repeat(items, length), places[known[word]]], weights[word] ** 2, 0)
        enough = np.add.reduceat(shared, begins) >= SHARED_WEIGHT * block.energies[passages] if len(rows) else rows > 0
        rows, items, closeness = rows[enough], items[enough], cosine[rows[enough], passages[enough]]
        # Several passages of an item may match a window; the closest stands for them.
        order = np.lexsort((-closeness, items, rows))
        first = order[(np.diff(rows[order], prepend=-1) != 0) | (np.diff(items[order], prepend=-1) != 0)]
        for row, item, close in zip(rows[first], items[first], closeness[first]):
            window, best = chosen[row], found[text[chosen[row]]]
            if item in best and best[item]["common_share"] == 1:
                continue
            reach = len(block.items[item])
            begin, end = max(words.bounds[text[window]], starts[window] - reach), min(words.bounds[text[window] + 1], starts[window] + WINDOW + reach)
            hit = _check(block.items[item], block.answers[item], words.hashes[begin:end])
            if hit and (item not in best or hit["common_share"] > best[item]["common_share"]):
                best[item] = {"item": block.names[item], "cosine": float(close), **hit}
    return [list(hits.values()) for hits in found]


def _check(item: np.ndarray, answer: np.ndarray, region: np.ndarray) -> dict | None:
    """How much of the item stands in order in the region, in a stretch of about the item's length."""
    shared = np.flatnonzero(np.isin(region, item))
    if len(shared) < REWORDED_SHARE * len(item):
        return None
    # The stretch of the item's length, with a quarter more for insertions, that shares most words.
    width = len(item) + len(item) // 4 + 1
    inside = np.searchsorted(shared, shared + width) - np.arange(len(shared))
    begin = shared[inside.argmax()]
    common = _common_subsequence(item.tolist(), region[begin:begin + width].tolist()) / len(item)
    answered = _contains(region[begin:begin + width + len(answer)], answer)
    if common >= VERBATIM_SHARE or common >= REWORDED_SHARE and answered:
        return {"common_share": common, "answer_found": answered}
    return None


def _common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    at: dict[int, int] = {}
    for n, word in enumerate(a):
        at[word] = at.get(word, 0) | 1 << n
    everything = (1 << len(a)) - 1
    free = everything
    for word in b:
        step = free & at.get(word, 0)
        free = ((free + step) | (free - step)) & everything
    return len(a) - free.bit_count()


def _contains(words: np.ndarray, run: np.ndarray) -> bool:
    if not len(run) or len(words) < len(run):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(run)) == run).all(axis=1).any())
