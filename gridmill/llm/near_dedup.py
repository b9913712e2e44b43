"""Near-duplicate classes by consistent weighted sampling.

A text is a weighted set of five-word shingles, each weighing its count times its inverse document frequency.
Improved consistent weighted sampling draws, for each of many seeds, one shingle such that two texts draw the
same one as often as their weighted Jaccard similarity says.  Groups of draws (bands) are bucket keys.  In each
bucket every text is compared with a central text and with its neighbour in an order, which joins most copies with
work that grows with the number of texts.  Where a bucket still holds several classes, this is repeated between them
with another central text and order.  What then remains apart is compared pair by pair, so that texts of one bucket
are in different classes only if no link joins them.  Comparisons compute the exact weighted Jaccard similarity.

The weight of a shingle falls with the share of documents that hold it, from 1 to ``LEAST_WEIGHT``.  The floor is high
on purpose: a large group of copies makes its own shared text common, and with a lower one its members would look less
alike the more of them there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.components import component_roots
from gridmill.llm.exact_dedup import filter_slots, marked_slots, with_hits
from gridmill.llm.frames import bound_batches, packed, partitions_for, scratch_folder, stored, unpacked
from gridmill.llm.word_hash import BASE, hash_words, mix, shingles, small_batches

WIDTH, SIMILARITY = 5, 0.8
BANDS, DRAWS_PER_BAND = 14, 4
# Shingles share random numbers and frequency counts by the low bits of their hash.
SLOTS = 1 << 16
SLOTS_AT_ONCE = 1 << 11
LEAST_WEIGHT = 0.92
# Keeps the frequencies of small corpora from looking common.
EXTRA_DOCUMENTS = 1_000
MEMBERS_PER_TASK_GROUP = 200
# Rounds of comparisons with central texts; more of them leave fewer texts to be compared pair by pair.
ROUNDS = 2
# When texts are compared pair by pair, a task group holds one part of them and reads the other part piece by piece.
HELD_BYTES, READ_BYTES, PIECE_BYTES = 4 << 20, 64 << 20, 1 << 20
TEXTS_AT_ONCE, SHINGLES_AT_ONCE = 1_000, 1_000
# Size of the filter that spares texts without a partner the shuffle; a full filter only spares fewer.
FILTER_BITS = 2 ** 26


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Every row's key with ``class_id`` (the smallest key of its class), ``class_size`` and ``kept``.

    Equal texts always share a class, empty and null ones too.  Other texts share one when links of at least
    ``similarity`` join them.  Words are compared without case and punctuation; a text of fewer than five words
    is one shingle.  ``kept`` marks one row of each class, that with the smallest key (of rows that repeat a
    whole document all are marked).  Null keys come last.
    """
    signatures, roots = _classes(docs, text, similarity, F.col(f"`{key}`"))
    member = signatures.join(roots.withColumnRenamed("node", "digest"), "digest", "left") \
        .select("key", "digest", F.coalesce("root", "digest").alias("root"))
    member = stored(member, "class-members")
    classes = stored(member.groupBy("root").agg(F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "digest")).alias("first"),
                                                F.count("*").alias("class_size")), "classes")
    kept = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("digest") == F.col("first.digest"))
    return member.join(classes, "root").select(F.col("key").alias(key), F.col("first.key").alias("class_id"), "class_size", kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without those whose text is close to that of a kept row; equal texts stay equal.

    One text of each class stays, that of the smallest key.  Remove equal texts before or after this step.
    """
    signatures, roots = _classes(docs, text, similarity, F.col(f"`{key}`"))
    texts = signatures.groupBy("digest").agg(F.min(F.struct(F.col("key").isNull().alias("unknown"), "key")).alias("key"))
    linked = stored(texts.join(roots.withColumnRenamed("node", "digest"), "digest"), "linked-texts")
    first = linked.groupBy("root").agg(F.min(F.struct("key", "digest")).alias("first")).select(F.col("first.digest").alias("digest"))
    dropped = stored(linked.join(first, "digest", "left_anti").select("digest"), "near-copies")
    # Only rows that the filter cannot clear are shuffled to be looked up.
    tested = _tested(packed(docs, digest=_digest(text)), dropped)
    kept = tested.filter("maybe").join(dropped, "digest", "left_anti")
    return unpacked(tested.filter("not maybe").select("row").union(kept.select("row")))


def _digest(text: str):
    """A text's identity: half of its SHA-256."""
    return F.substring(F.unhex(F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")), 256)), 1, 16)


def _classes(docs: DataFrame, text: str, similarity: float, key) -> tuple[DataFrame, DataFrame]:
    """The signature of every row, and the root of every text that is linked to another."""
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(key.alias("key"), _digest(text).alias("digest"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(_slot_weights(rows))
    key_type = rows.schema["key"].dataType.simpleString()
    signatures = stored(rows.mapInArrow(_sign(weights), f"key {key_type}, digest binary, bands array<long>"), "signatures")
    with scratch_folder(spark, "near-pairs") as folder:
        return signatures, component_roots(_links(rows, signatures, weights, similarity, folder))


def _links(rows: DataFrame, signatures: DataFrame, weights, similarity: float, folder: str) -> DataFrame:
    """Pairs ``a``, ``b`` of similar texts that join all texts of a class; working tables go to ``folder``."""
    one = signatures.groupBy("digest").agg(F.min("bands").alias("bands")).filter(F.size("bands") > 0)
    members = one.select("digest", F.posexplode("bands").alias("band", "value"), F.col("bands")[0].alias("order"))
    sizes = members.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1")
    crowded = stored(members.join(stored(sizes, "bucket-sizes", folder), ["band", "value"]), "buckets", folder)
    central = crowded.groupBy("digest").agg(F.sum("size").alias("weight"))
    buckets = stored(crowded.join(central, "digest").select("digest", "band", "value", "order", "weight"), "bucket-members", folder)

    # The shingles of every text that shares a bucket, for the comparisons of all rounds.
    # The stored list lets adaptive execution split a partition that one text's copies have filled.
    wanted = stored(buckets.select("digest").distinct(), "compared-texts", folder)
    # Copies are dropped where the join has brought them together, so a text is shuffled once and its longer shingles never.
    texts = _tested(rows.select("digest", "text"), wanted).filter("maybe").select("digest", "text").join(wanted, "digest").dropDuplicates(["digest"])
    sets = stored(texts.mapInArrow(_shingle_sets, "digest binary, shingles binary"), "shingle-sets", folder)
    # At first every text is a class of its own.
    divided, links = buckets.withColumns({"root": F.col("digest"), "largest": F.col("digest")}), None
    for n in range(ROUNDS):
        compared = _compare(_pairs(divided, n), sets, weights, folder)
        found = stored(compared.filter(F.col("similarity") >= similarity).select("a", "b"), "near-links", folder)
        links = found if links is None else links.union(found)
        divided = _divided(buckets, component_roots(links, folder), folder)
    return links.union(stored(_links_between(divided, sets, weights, similarity, folder), "near-links", folder))


def _divided(buckets: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """The members of all buckets that hold several classes, with their class ``root`` and the bucket's largest class.

    Buckets of two texts are left out, as these have been compared.
    """
    members = stored(buckets.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
                     .withColumn("root", F.coalesce("root", "digest")), "bucket-members", folder)
    classes = members.groupBy("band", "value", "root").agg(F.count("*").alias("size"))
    several = classes.groupBy("band", "value").agg(F.max(F.struct("size", "root")).alias("most"), F.count("*").alias("classes"), F.sum("size").alias("size")) \
        .filter("classes > 1 and size > 2").select("band", "value", F.col("most.root").alias("largest"))
    return stored(members.join(several, ["band", "value"]), "divided-buckets", folder)


def _tested(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows with ``maybe``: their digest may be among the wanted, by a Bloom filter of fixed size."""
    slots = filter_slots(F.xxhash64("digest"), FILTER_BITS // 2)
    marked = stored(marked_slots(wanted.select(F.explode(F.array(*slots)).alias("slot")), least=1), "text-filter")
    return with_hits(rows, marked, slots)


def _pairs(members: DataFrame, n: int) -> DataFrame:
    """Each bucket member with a text of the bucket's largest class and with the one before it, unless they share a class.

    Round 0 takes the most central text and signature order, later rounds another text and order each.
    """
    shuffled = F.xxhash64("digest", F.lit(n))
    central, order = (F.col("weight"), F.col("order")) if n == 0 else (shuffled, shuffled)
    heads = members.filter("root = largest").groupBy("band", "value").agg(F.max(F.struct(central.alias("place"), "digest", "root")).alias("head"))
    star = members.join(heads, ["band", "value"]).filter("root != head.root").select(F.col("head.digest").alias("a"), F.col("digest").alias("b"))
    inside = Window.partitionBy("band", "value").orderBy(order, "digest")
    chain = members.select(F.lag(F.struct("digest", "root")).over(inside).alias("before"), "digest", "root") \
        .filter("before.root != root").select(F.col("before.digest").alias("a"), F.col("digest").alias("b"))
    # The more central text comes first in a pair, so that its shingles are read once for many members.
    return star.union(chain).distinct()


def _links_between(divided: DataFrame, sets: DataFrame, weights, similarity: float, folder: str) -> DataFrame:
    """Links that join all classes of a bucket which any pair of their texts links.

    All buckets with the same largest class are taken together, as they hold much the same texts.  Each text outside
    that class is compared with all others.  A task group holds some of these texts in memory and reads the others past
    them, so that few copies of a text are shuffled.
    """
    seats = divided.select(F.col("largest").alias("hall"), "digest", "root").distinct() \
        .join(sets.select("digest", F.octet_length("shingles").alias("bytes")), "digest")
    seats = stored(seats.withColumn("guest", F.col("root") != F.col("hall")), "class-neighbours", folder)

    def parts(size, most):
        return F.ceil(F.sum(size) / most).cast("int")

    halls = seats.groupBy("hall").agg(parts(F.col("bytes"), READ_BYTES).alias("parts"),
                                      parts(F.when(F.col("guest"), F.col("bytes")), HELD_BYTES).alias("guest_parts"))
    seats, place = seats.join(halls, "hall"), F.xxhash64("digest")

    def dealt(rows: DataFrame, guest: bool) -> DataFrame:
        """Every text in its own part of one side, beside each part of the other side."""
        own, other = ("guest_part", "part") if guest else ("part", "guest_part")
        return rows.select("hall", "digest", "root", F.lit(guest).alias("guest"), F.pmod(place, F.col(f"{own}s")).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    group = ["hall", "part", "guest_part"]
    texts = dealt(seats, False).unionByName(dealt(seats.filter("guest"), True)).join(sets, "digest")
    # A set number of partitions, as small groups can hold much work.
    return (texts.repartition(partitions_for(texts), *group).sortWithinPartitions(*group, F.desc("guest"))
            .select(*group, "guest", "digest", "root", "shingles").mapInArrow(_link_classes(weights, similarity), "a binary, b binary"))


def _link_classes(weights, similarity: float):
    """One link for each two classes that a pair of texts links; a group's guests come before the other texts."""

    def links(guests: list, others: list, parent: dict) -> Iterator[tuple[bytes, bytes]]:
        def top(root: bytes) -> bytes:
            while parent.setdefault(root, root) != root:
                parent[root] = root = parent[parent[root]]
            return root

        for start in range(0, len(guests) if others else 0, TEXTS_AT_ONCE):
            left = guests[start:start + TEXTS_AT_ONCE]
            for i, j in zip(*np.nonzero(_similarities([g[2] for g in left], [o[2] for o in others]) >= similarity)):
                a, b = top(left[i][1]), top(others[j][1])
                if a != b:
                    parent[a] = b
                    yield left[i][0], others[j][0]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, bytes]]:
        group, guests, others, parent, size = None, [], [], {}, 0
        for batch in batches:
            for *key, guest, digest, root, shingles_ in zip(*(column.to_pylist() for column in batch.columns)):
                if key != group or len(others) == TEXTS_AT_ONCE or size >= PIECE_BYTES:
                    yield from links(guests, others, parent)
                    others, size = [], 0
                if key != group:
                    group, guests, parent = key, [], {}
                text = digest, root, _elements(_unpacked(shingles_), weights.value)
                if guest:
                    guests.append(text)
                else:
                    others.append(text)
                    size += len(shingles_)
        yield from links(guests, others, parent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in found(batches):
            yield pa.RecordBatch.from_pydict({"a": pa.array([a], pa.binary()), "b": pa.array([b], pa.binary())})

    return run


def _unpacked(shingles_: bytes) -> np.ndarray:
    return np.frombuffer(shingles_, np.uint32).astype(np.uint64)


def _elements(found: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a text with their weights; each repetition of a shingle is an element of its own."""
    found = np.sort(found)
    repetition = np.arange(len(found)) - np.searchsorted(found, found)
    return found + repetition.astype(np.uint64) * np.uint64(BASE), weights[(found & np.uint64(SLOTS - 1)).astype(np.int64)]


def _similarities(left: list, right: list) -> np.ndarray:
    """The weighted Jaccard similarity of every text on the left with every one on the right."""
    def joined(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(texts)), [len(e) for e, _ in texts]), np.concatenate([e for e, _ in texts]), np.concatenate([w for _, w in texts])

    (row, element, weight), (column, other, other_weight) = joined(left), joined(right)
    common, both = np.intersect1d(element, other), np.zeros((len(left), len(right)))
    for start in range(0, len(common), SHINGLES_AT_ONCE):
        some = common[start:start + SHINGLES_AT_ONCE]
        a, b = np.zeros((len(left), len(some))), np.zeros((len(right), len(some)))
        for table, rows, values, amounts in ((a, row, element, weight), (b, column, other, None)):
            at = np.minimum(np.searchsorted(some, values), len(some) - 1)
            held = some[at] == values
            table[rows[held], at[held]] = 1 if amounts is None else amounts[held]
        both += a @ b.T
    total = np.bincount(row, weight, len(left))[:, None] + np.bincount(column, other_weight, len(right))
    return both / (total - both)


def _compare(pairs: DataFrame, sets: DataFrame, weights, folder: str) -> DataFrame:
    """The weighted Jaccard similarity of every pair, grouped by its first text in groups of bounded size."""
    sized = pairs.groupBy("a").agg(F.count("*").alias("n")).withColumn("groups", F.ceil(F.col("n") / MEMBERS_PER_TASK_GROUP).cast("int"))
    spread = stored(pairs.join(sized, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("groups")).cast("int")), "pairs", folder)
    heads = spread.select("a", "part").distinct().join(sets.withColumnRenamed("digest", "a"), "a").toDF("head", "head_part", "head_shingles")
    tails = spread.select("a", "part", "b").join(sets.withColumnRenamed("digest", "b"), "b")

    def compare(head: pa.Table, tail: pa.Table) -> pa.Table:
        left = _weighted(_unpacked(head.column("head_shingles")[0].as_py()), weights.value)
        found = [_jaccard(left, _weighted(_unpacked(t.as_py()), weights.value)) for t in tail.column("shingles")]
        return pa.table({"a": tail.column("a"), "b": tail.column("b"), "similarity": pa.array(found, pa.float64())})

    return heads.groupBy("head", "head_part").cogroup(tails.groupBy("a", "part")) \
        .applyInArrow(compare, "a binary, b binary, similarity double")


def _weighted(found: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, counts = np.unique(found, return_counts=True)
    return values, counts * weights[(values & np.uint64(SLOTS - 1)).astype(np.int64)]


def _jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    shared, a, b = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    both = np.minimum(left[1][a], right[1][b]).sum()
    return float(both / (left[1].sum() + right[1].sum() - both)) if len(shared) else 0.0


def _slot_weights(rows: DataFrame) -> np.ndarray:
    """Inverse document frequency by shingle slot, counted over all documents; a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, documents = np.zeros(SLOTS, np.int64), 0
        for batch in small_batches(batches, 0):
            words = hash_words(batch.column(0))
            documents += batch.num_rows
            for n in range(batch.num_rows):
                seen = np.zeros(SLOTS, bool)
                seen[(shingles(words, n, WIDTH) & np.uint64(SLOTS - 1)).astype(np.int64)] = True
                total += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(total[used], documents), pa.int64())],
                                         names=["slot", "n"])

    counts = rows.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    documents = counts.loc[counts["slot"] == -1, "n"].sum() + EXTRA_DOCUMENTS
    counts = counts[counts["slot"] >= 0]
    weights = np.ones(SLOTS)
    rarity = np.log(documents / counts["n"].to_numpy()) / math.log(documents)
    weights[counts["slot"].to_numpy()] = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity
    return weights


def _random_numbers(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampler's r, ln c (both of gamma variables) and beta (uniform) for each slot and seed, from hashes of both."""
    seeds = np.arange(1, BANDS * DRAWS_PER_BAND + 1, dtype=np.uint64)

    def uniform(stream: int) -> np.ndarray:
        bits = mix(slots.astype(np.uint64)[:, None] * np.uint64(BASE) + mix(seeds + np.uint64(stream << 32)))
        return ((bits >> np.uint64(41)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 23)

    return -np.log(uniform(0) * uniform(1)), np.log(-np.log(uniform(2) * uniform(3))), uniform(4)


def _slot_draws(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sampler's value and weight level of every slot and seed for a shingle that stands once in its text.

    Only these tables are held, 15 MB each; the numbers behind them are made again for repeated shingles.
    """
    ranks = np.empty((SLOTS, BANDS * DRAWS_PER_BAND), np.float32)
    levels = np.empty(ranks.shape, np.int32)
    for start in range(0, SLOTS, SLOTS_AT_ONCE):
        some = slice(start, start + SLOTS_AT_ONCE)
        ranks[some], levels[some] = _at_weight(np.arange(start, start + SLOTS_AT_ONCE), weights[some])
    return ranks, levels


def _at_weight(slots: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    r, log_c, beta = _random_numbers(slots)
    level = np.floor(np.log(weight).astype(np.float32)[:, None] / r + beta)
    return log_c - r * (level - beta) - r, level


def _draw(found: np.ndarray, weights: np.ndarray, ranks: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """One draw per seed, as a hash of the shingle and its weight level."""
    values, counts = np.unique(found, return_counts=True)
    slots = (values & np.uint64(SLOTS - 1)).astype(np.int64)
    rank = ranks[slots]
    repeated = np.flatnonzero(counts > 1)
    if len(repeated):
        rank[repeated], own_levels = _at_weight(slots[repeated], counts[repeated] * weights[slots[repeated]])
    best, seeds = rank.argmin(axis=0), np.arange(BANDS * DRAWS_PER_BAND)
    level = levels[slots[best], seeds].astype(np.int64)
    if len(repeated):
        place = np.minimum(np.searchsorted(repeated, best), len(repeated) - 1)
        hit = repeated[place] == best
        level[hit] = own_levels[place[hit], seeds[hit]].astype(np.int64)
    return values[best] + level.view(np.uint64) * np.uint64(BASE)


def _sign(weights):
    """Band keys of every text; a text without words has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, levels = _slot_draws(weights.value)
        factors = mix(np.arange(1, DRAWS_PER_BAND + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in small_batches(batches, 2):
            words = hash_words(batch.column(2))
            bands = []
            for n in range(batch.num_rows):
                found = shingles(words, n, WIDTH)
                keys = mix((_draw(found, weights.value, ranks, levels).reshape(BANDS, DRAWS_PER_BAND) * factors).sum(axis=1)) if len(found) else found
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bands, pa.list_(pa.int64()))], names=["key", "digest", "bands"])

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every text as the low halves of their hashes, which halves what comparisons shuffle.

    Of n shingles about n * n / 2**32 then match by chance, which moves a similarity by less than one in a million for
    texts of up to 4,000 words.
    """
    for batch in small_batches(batches, 1):
        words = hash_words(batch.column(1))
        found = [shingles(words, n, WIDTH).astype(np.uint32).tobytes() for n in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["digest", "shingles"])
