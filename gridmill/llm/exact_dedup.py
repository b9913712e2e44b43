"""Exact de-duplication behind a Bloom filter.

Pass one hashes every text to one slot in each half of the filter and marks the slots that more
than one row fell into.  Pass two tests every row against the marked slots.  A row whose slots are not both
marked is the only one of its text and goes straight to the result; the others, real repeats and a few
chance hits, are the only rows that shuffle, and their full SHA-256 digests decide.

The filter grows with the number of rows up to a size that is safe to broadcast.  That size is never a limit: when a
corpus outgrows it, more rows take the shuffle and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.frames import packed, stored, unpacked

# One bitmap of Spark's bitmap functions covers this many slots (4 KB).
BITMAP_SLOTS = 32_768
# With so many bits for each row, about one distinct row in seventy shuffles by chance.
BITS_PER_ROW = 16
# The largest filter takes 128 MB and serves 67 million rows at that rate.
LEAST_BITS, MOST_BITS = 2 ** 26, 2 ** 30


def mark_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_largest: bool = True,
                          filter_bits: int | None = None, carry: list[str] | None = None) -> DataFrame:
    """Every row with the row of its text that stays.

    Adds ``keep_id`` (key of the row that stays), ``group_size``, ``kept`` and ``text_sha256``.  Texts are
    equal when identical byte for byte; a null text counts as empty.  Of equal texts the row with the largest
    key stays (the smallest with ``keep_largest=False``; a null key loses to any other), and of rows that also
    share that key exactly one.  ``carry`` names the input columns to return, all by default;
    ``filter_bits`` sets the filter's size, which follows the number of rows by default.
    An empty table gives an empty result.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = packed(docs, carry, key=F.col(f"`{key}`"), digest=F.unhex(F.sha2(value, 256)), hash=F.xxhash64(value))

    half = (filter_bits or fitting_bits(docs.count())) // 2
    slots = docs.select(F.explode(F.array(*filter_slots(F.xxhash64(value), half))).alias("slot"))
    marked = stored(marked_slots(slots), "bloom-filter")
    tested = with_hits(rows, marked, filter_slots(F.col("hash"), half))

    maybe = stored(tested.filter("maybe").select("row", "key", "digest", F.monotonically_increasing_id().alias("tag")),
                   "repeated-rows")
    order = F.struct(F.col("key").isNotNull().alias("known"), "key", "tag") if keep_largest \
        else F.struct(F.col("key").isNull().alias("unknown"), "key", "tag")
    best = F.max(order) if keep_largest else F.min(order)
    groups = stored(maybe.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")), "text-groups")

    once = unpacked(tested.filter("not maybe"), keep_id=F.col("key"), group_size=F.lit(1).cast("long"),
                    kept=F.lit(True), text_sha256=F.lower(F.hex("digest")))
    again = unpacked(maybe.join(groups, "digest"), keep_id=F.col("best.key"), group_size=F.col("group_size"),
                     kept=F.col("tag") == F.col("best.tag"), text_sha256=F.lower(F.hex("digest")))
    return once.unionByName(again)


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per text, with their own columns only."""
    whole = packed(docs, key=F.col(f"`{key}`"), text=F.col(f"`{text}`"))
    marked = mark_exact_duplicates(whole, "key", "text", carry=["row"])
    return unpacked(marked.filter("kept").select("row"))


def fitting_bits(rows: int) -> int:
    """The filter size for so many rows: a power of two within the bounds."""
    return min(max(1 << (rows * BITS_PER_ROW).bit_length(), LEAST_BITS), MOST_BITS)


def filter_slots(value: Column, half: int) -> list[Column]:
    """One slot in each half of the filter, from two hashes of the same value."""
    return [F.pmod(value, F.lit(half)), F.pmod(F.xxhash64(value, F.lit(1)), F.lit(half)) + half]


def marked_slots(slots: DataFrame, least: int = 2) -> DataFrame:
    """Bitmaps of the slots that ``least`` rows or more share; counts are merged before the shuffle."""
    shared = slots.groupBy("slot").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    return shared.groupBy(F.floor(F.col("slot") / BITMAP_SLOTS).alias("page")) \
        .agg(F.bitmap_construct_agg(F.pmod("slot", F.lit(BITMAP_SLOTS))).alias("bits"))


def with_hits(rows: DataFrame, marked: DataFrame, slots: list[Column]) -> DataFrame:
    """Add ``maybe``: all slots of the row are marked.  The filter is broadcast; filter_bits / 8 bounds its bytes."""
    out = rows.withColumn("maybe", F.lit(True))
    for n, slot in enumerate(slots):
        pages = F.broadcast(marked.select(F.col("page").alias(f"page{n}"), F.col("bits").alias(f"bits{n}")))
        place = F.pmod(slot, F.lit(BITMAP_SLOTS))
        byte = F.conv(F.hex(F.substring(f"bits{n}", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        hit = F.expr("shiftright(byte, bit) & 1 = 1")
        out = (out.withColumn(f"page{n}", F.floor(slot / BITMAP_SLOTS)).join(pages, f"page{n}", "left")
               .withColumns({"byte": byte, "bit": F.pmod(place, F.lit(8)).cast("int")})
               .withColumn("maybe", F.col("maybe") & F.coalesce(hit, F.lit(False)))
               .drop(f"page{n}", f"bits{n}", "byte", "bit"))
    return out
