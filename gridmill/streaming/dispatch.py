"""Daily realised generation kept current as production-cost result rows land.

Each micro-batch is landed partitioned by case, month and epoch, with
dynamic partition overwrite, so a replayed batch replaces exactly its own
files.  Only the (case, month) pairs the batch touched are then recomputed,
reading just those partition folders (latest arrival per key wins), and their
days rewritten with dynamic partition overwrite: a late or corrected row
updates the day it belongs to without listing or rescanning the rest of the
history.  Months rather than days keep the number of small files per
micro-batch low while bounding the rows reread per touched partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from gridmill.operators.dispatch import ARRIVAL_KEY, POWER
from gridmill.sources.tables import spread

REPORT_SCHEMA = "case_id bigint, date date, mwh double, n_units bigint"


def _realised_power(rows: DataFrame, interval_hours: int) -> DataFrame:
    inside = (F.col("ts") >= F.col("initial_time")) & \
        (F.col("ts") < F.timestamp_add("HOUR", F.lit(interval_hours), F.col("initial_time")))
    return (rows.filter((F.col("quantity") == POWER) & inside)
            .select(*ARRIVAL_KEY, "value", "written_at", F.to_date("ts").alias("date"),
                    F.date_format("ts", "yyyy-MM").alias("month")))


def _daily_energy(landed: DataFrame, n_rows: int) -> DataFrame:
    """Energy and units of each case and day; of a key that landed more than once, the latest arrival counts."""
    latest = (spread(landed, ["case_id", "name", "date"], n_rows).groupBy(*ARRIVAL_KEY, "date", "month")
              .agg(F.max_by("value", F.struct("written_at", "epoch")).alias("value")))
    return latest.groupBy("case_id", "month", "date").agg(F.sum("value").alias("mwh"),
                                                          F.count_distinct("name").alias("n_units"))


class DailyEnergyBatch:
    """The foreachBatch body: land the batch, then refresh the days it touched."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.landed = f"{root.rstrip('/')}/landed"
        self.report = f"{root.rstrip('/')}/daily"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("case_id", "month", "epoch").parquet(self.landed))
        # the touched (case, month) pairs are bounded by cases x 12 for one batch
        touched = batch.select("case_id", "month").distinct().collect()
        if not touched:
            return
        paths = [f"{self.landed}/case_id={r['case_id']}/month={r['month']}" for r in touched]
        rows = self.spark.read.option("basePath", self.landed).parquet(*paths)
        (_daily_energy(rows, rows.count()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("case_id", "month").parquet(self.report))


def start_daily_dispatch_energy(spark: SparkSession, rows: DataFrame, checkpoint: str, root: str,
                                interval_hours: int = 24, available_now: bool = True) -> StreamingQuery:
    """Start the stream; progress lives in ``checkpoint``, landed rows and days under ``root``.

    A batch touches at most its own months, so the folders it rereads are
    bounded by twelve times the cases of one batch.
    """
    writer = (_realised_power(rows, interval_hours).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(DailyEnergyBatch(spark, root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_dispatch_energy_report(spark: SparkSession, root: str) -> DataFrame:
    """The current daily report: one row per case and day."""
    try:
        days = spark.read.parquet(f"{root.rstrip('/')}/daily")
    except AnalysisException:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return days.select(F.col("case_id").cast("bigint"), F.to_date(F.col("date")).alias("date"), "mwh",
                       F.col("n_units").cast("bigint"))
