"""Sharding by a permutation-filled lookup table.

Each shard has its own preference order over the slots of a prime-sized table (an offset and a step, both
hashed from its name).  The shards take turns, each claiming its most preferred free slot, until the table is
full, so shares differ by one slot at most.  A row's key hashes to a slot and the broadcast table names its
shard in constant time.  When a shard joins or leaves, few other slots change hands.
"""

from __future__ import annotations

import zlib
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.frames import packed, unpacked

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of every slot.  ``size`` must be prime, so that any step visits every slot."""
    names = sorted(set(shards))
    if not names or len(names) > size:
        raise ValueError("a table needs at least one shard and no more shards than slots")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError(f"table size {size} is not prime")
    place = {n: zlib.crc32(f"offset:{n}".encode()) % size for n in names}
    step = {n: zlib.crc32(f"step:{n}".encode()) % (size - 1) + 1 for n in names}
    table: list[str | None] = [None] * size
    turns = cycle(names)
    for _ in range(size):
        name = next(turns)
        while table[place[name]] is not None:
            place[name] = (place[name] + step[name]) % size
        table[place[name]] = name
    return table


def table_frame(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    return spark.createDataFrame(list(enumerate(lookup_table(shards, size))), "slot long, shard string")


def assign_shards(df: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """Every row with its ``slot`` and ``shard``.

    Rows with equal keys share a shard.  Null keys have no natural home and are spread by a hash of the whole
    row, so a column full of nulls does not fill one shard; fully equal rows then stay together.
    """
    rows = packed(df, key=F.col(f"`{key}`"))
    home = F.when(F.col("key").isNotNull(), F.xxhash64("key")).otherwise(F.xxhash64(F.to_json("row")))
    placed = rows.withColumn("slot", F.pmod(home, F.lit(size)))
    table = F.broadcast(table_frame(df.sparkSession, shards, size))
    return unpacked(placed.join(table, "slot"), slot=F.col("slot"), shard=F.col("shard"))
