"""An idempotent micro-batch sink.

``foreachBatch`` hands each micro-batch with its epoch id; a batch that is
replayed after a failure carries the same id and the same rows.  Writing each
epoch to its own folder with overwrite therefore makes replays harmless: the
folder is replaced by identical content, and readers combine the epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class EpochSink:
    def __init__(self, spark: SparkSession, root: str, transform=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transform = transform

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch_id}")

    def read(self, schema: str | None = None) -> DataFrame:
        """All landed epochs (empty with ``schema`` when nothing landed yet)."""
        try:
            return self.spark.read.parquet(self.root).drop("epoch")
        except AnalysisException:
            if schema is None:
                raise
            return self.spark.createDataFrame([], schema)
