"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.session import new_run_dir

# Most bytes of rows that Spark sends to a Python worker at once.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder, or to a ``folder`` of ``scratch_folder``, and read it back.

    The table outlives a lost executor, cuts the plan, and gives adaptive execution exact sizes for the
    joins that follow, so it can split a partition that one key has filled.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    if folder:
        path = f"{folder}/{path.rsplit('/', 1)[1]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A new shared folder for tables that nothing reads after the block, which deletes it."""
    path = new_run_dir(spark, label)
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def bound_batches(spark: SparkSession) -> None:
    """Have the session cut the batches for Python workers by bytes: by rows alone, long texts fill an executor."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def packed(df: DataFrame, carry: list[str] | None = None, **keys: Column) -> DataFrame:
    """The ``carry`` columns (all by default) as the struct ``row`` beside the named keys, which no input name can clash with."""
    whole = F.struct(*[F.col(f"`{name}`") for name in carry or df.columns]).alias("row")
    return df.select(whole, *[value.alias(name) for name, value in keys.items()])


def unpacked(df: DataFrame, **results: Column) -> DataFrame:
    """Columns of ``row`` followed by the results, which replace input columns of the same name."""
    taken = {name.lower() for name in results}
    kept = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col("row")[name].alias(name) for name in kept],
                     *[value.alias(name) for name, value in results.items()])


def partitions_for(df: DataFrame) -> int:
    """The session's shuffle setting, for steps that must not be merged by their small input size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
