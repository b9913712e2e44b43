"""A keyed table that accepts rows in any number of batches; the latest arrival of each key wins.

The table is a Parquet dataset partitioned by expressions of the key.  An upsert merges the new rows with the
partitions that they touch, writes the result as a draft beside the table, and then replaces only those partitions.
A log says which drafts are ready and which are applied.  When a run stops while partitions are being replaced, the
next upsert or read applies the draft again, which holds all rows of those partitions, old and new.  Merging is
idempotent, so a repeated delivery changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.sources.tables import spread


class KeyedUpsertTable:
    """``partitions`` names each partition folder and gives its value as an expression of key columns."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], order_col: str, partitions: dict[str, Column]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order_col = order_col
        self.partitions = {f"part_{name}": value.cast("string") for name, value in partitions.items()}

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table."""
        self._finish_stopped()
        names, columns = list(self.partitions), rows.columns
        new, n_rows = rows.withColumns(self.partitions), rows.count()
        table = self._stored(f"{self.root}/table")
        if table is not None:
            touched = new.select(*names).distinct()
            new = new.unionByName(table.join(touched, names, "left_semi"))
            n_rows += table.count()
        name = uuid.uuid4().hex
        draft = f"{self.root}/drafts/{name}"
        self._latest(new, names, n_rows).select(*columns, *names).write.parquet(draft)
        self._log(name, "ready")
        self._apply(name)
        # Made in this run and no longer needed.
        made = self.spark._jvm.org.apache.hadoop.fs.Path(draft)
        made.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(made, True)

    def read(self) -> DataFrame:
        """The latest row of each key."""
        self._finish_stopped()
        return self.spark.read.parquet(f"{self.root}/table").drop(*self.partitions)

    def _apply(self, name: str) -> None:
        self._replace(self.spark.read.parquet(f"{self.root}/drafts/{name}"))
        self._log(name, "applied")

    def _replace(self, merged: DataFrame) -> None:
        names = list(self.partitions)
        (merged.repartition(*names, F.pmod(F.hash(*self.key), F.lit(8))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*names).parquet(f"{self.root}/table"))

    def _log(self, draft: str, state: str) -> None:
        self.spark.range(1).select(F.lit(draft).alias("draft"), F.lit(state).alias("state")).write.mode("append").parquet(f"{self.root}/log")

    def _finish_stopped(self) -> None:
        """Apply drafts whose run stopped before their partitions were all replaced."""
        log = _read_if_there(self.spark, f"{self.root}/log")
        if log is not None:
            for row in log.groupBy("draft").agg(F.max(F.col("state") == "applied").alias("applied")).filter("not applied").collect():
                self._apply(row["draft"])

    def _stored(self, path: str) -> DataFrame | None:
        table = _read_if_there(self.spark, path)
        return table if table is None else table.withColumns({name: F.col(name).cast("string") for name in self.partitions})

    def _latest(self, rows: DataFrame, names: list[str], n_rows: int) -> DataFrame:
        others = [c for c in rows.columns if c not in (*self.key, self.order_col, *names)]
        best = F.max(F.struct(F.col(self.order_col), *[F.col(c) for c in others])).alias("_b")
        return spread(rows, self.key, n_rows).groupBy(*self.key, *names).agg(best).select(
            *self.key, *names, F.col(f"_b.{self.order_col}").alias(self.order_col), *[F.col(f"_b.{c}").alias(c) for c in others])


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
