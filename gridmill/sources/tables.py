"""Reading the study tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet`` (a file or a
folder of part files).  Column pruning and filter push-down happen in the scan
because every operator selects and filters declaratively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one task groups or sorts at a time: some hundred MB of memory.
ROWS_PER_PART = 500_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a study folder."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def with_row_ordinal(df: DataFrame, name: str = "row_ordinal") -> DataFrame:
    """Add the row's position in its source files as a sortable struct.

    Small configuration tables are matched "first row in file order"; a Spark
    scan does not keep that order across splits, so the order is taken from
    the file path and the row's place inside the file: the row index where the
    format records one (Parquet), else the split's start offset and an id
    that increases within the split.
    """
    fields = df.select("_metadata").schema["_metadata"].dataType.fieldNames()
    if "row_index" in fields:
        inside = [F.col("_metadata.row_index").alias("row")]
    else:
        inside = [F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row")]
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), *inside))


def first_by_ordinal(df: DataFrame, key: str | list[str], ordinal: str = "row_ordinal") -> DataFrame:
    """Keep the first row per key in file order (an aggregate, not a window)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != ordinal]
    packed = F.min(F.struct(F.col(ordinal).alias("_o"), *[F.col(c) for c in others])).alias("_first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    """The column if the table has it, else a typed null (schema drift)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def read_csv_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A header CSV export typed by ``schema`` when given.

    Quoted fields may hold commas and doubled quotes; ``NA`` and empty fields
    are both missing values, and spaces around values are kept (some names
    end in a space).
    """
    reader = (spark.read.option("header", True).option("nullValue", "NA").option("quote", '"')
              .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if schema:
        reader = reader.schema(schema)
    df = reader.csv(path)
    text = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    if not text:
        return df
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in text})


def fan_out_ready(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition a small frame by ``keys`` before each of its rows fans out to many.

    The number of partitions is the session's shuffle setting, given
    explicitly so that adaptive execution does not merge the partitions by
    their small size before a join or generator multiplies every row (units
    sharing a profile, hours of a year, ranks of a supply stack).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def spread(df: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Hash-partition ``n_rows`` rows by ``keys`` into as many partitions as keep each at about ``ROWS_PER_PART`` rows.

    A grouping by these keys, or more, then needs no further shuffle.  Without it each scan task first groups all rows
    of its file split, which hardly repeat, and a split of well-packed Parquet holds many millions.
    """
    return df.repartition(n_rows // ROWS_PER_PART + 1, *keys)
