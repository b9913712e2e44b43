"""Streaming adequacy metrics as sampler shortfall rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmill.operators.reliability import valid_runs
from gridmill.streaming.sinks import EpochSink

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# A key is late when its first delivery comes more than this long after its run finished.
LATE_AFTER_MINUTES = 60


def start_shortfall_eue(spark: SparkSession, rows: DataFrame, runs: DataFrame, checkpoint: str,
                        sink_root: str, available_now: bool = True,
                        redelivery_within: str | None = None) -> StreamingQuery:
    """Maintain per-year shortfall energy and distinct rows seen as rows stream in.

    Rows of invalid runs are dropped by a stream-static join to the valid runs;
    repeated deliveries are removed with ``dropDuplicates`` on the row key,
    whose state lives in the (RocksDB) state store under the checkpoint, so a
    copy is dropped however late it arrives; that state grows with the keys.
    When the sampler guarantees that copies land within a bounded delay,
    ``redelivery_within`` (such as ``"6 hours"``) switches to
    ``dropDuplicatesWithinWatermark`` on ``written_at``, whose state is
    purged once the watermark passes.  The per-year aggregate is rewritten to
    the sink each micro-batch (complete mode, keyed by epoch).
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    good = valid_runs(runs)
    counted = (F.col("mw").isNotNull() & (F.col("hour") >= 1) & (F.col("hour") <= F.col("n_hours")))
    keyed = rows.select("run_id", "area", "hour", "mw", "written_at").join(good, "run_id")
    if redelivery_within:
        # watermarks need a zoned timestamp; the session zone only shifts all times alike
        unique = (keyed.withColumn("_event_time", F.col("written_at").cast("timestamp"))
                  .withWatermark("_event_time", redelivery_within)
                  .dropDuplicatesWithinWatermark(["run_id", "area", "hour"]))
    else:
        unique = keyed.dropDuplicates(["run_id", "area", "hour"])
    per_year = (unique
                .groupBy("weather_year")
                .agg(F.sum(F.when(counted, F.col("mw"))).alias("mwh"), F.count("*").alias("n_rows_seen")))
    writer = (per_year.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(EpochSink(spark, sink_root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def shortfall_eue_report(spark: SparkSession, sink_root: str, runs: DataFrame) -> DataFrame:
    """EUE per weather year from the newest landed aggregate; years without rows give 0.

    Every epoch holds the complete per-year aggregate, so the newest one is
    the current state.  Older epochs stay until you remove them.
    """
    landed = spark.read.schema("weather_year int, mwh double, n_rows_seen bigint, epoch bigint").parquet(sink_root)
    newest = landed.agg(F.max("epoch").alias("epoch"))
    current = landed.join(newest, "epoch").drop("epoch")
    n = valid_runs(runs).groupBy("weather_year").agg(F.count("*").alias("n_samples"))
    return (n.join(current, "weather_year", "left")
            .select(F.col("weather_year").cast("int"), "n_samples",
                    (F.coalesce("mwh", F.lit(0.0)) / F.col("n_samples")).alias("eue"),
                    F.coalesce("n_rows_seen", F.lit(0)).cast("bigint").alias("n_rows_seen")))


def start_late_shortfall(spark: SparkSession, rows: DataFrame, runs: DataFrame, checkpoint: str,
                         sink_root: str, available_now: bool = True) -> StreamingQuery:
    """Land, per micro-batch, each key's earliest delivery time for known runs."""
    known = runs.select("run_id")

    def first_seen(batch: DataFrame) -> DataFrame:
        return batch.groupBy("run_id", "area", "hour").agg(F.min("written_at").alias("first_written"))

    stream = rows.select("run_id", "area", "hour", "written_at").join(known, "run_id", "left_semi")
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(EpochSink(spark, sink_root, first_seen)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def late_shortfall_report(spark: SparkSession, sink_root: str, runs: DataFrame,
                          late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Runs with rows first delivered more than ``late_after_minutes`` after the run finished."""
    landed = EpochSink(spark, sink_root).read(
        "run_id bigint, area string, hour int, first_written timestamp_ntz")
    first = landed.groupBy("run_id", "area", "hour").agg(F.min("first_written").alias("first_written"))
    delay = F.timestamp_diff("MINUTE", F.col("finished_at"), F.col("first_written"))
    late = F.col("first_written") > F.timestamp_add("MINUTE", F.lit(late_after_minutes), F.col("finished_at"))
    return (first.join(runs.select("run_id", "status", "finished_at"), "run_id")
            .filter(late)
            .groupBy("run_id", "status")
            .agg(F.count("*").alias("n_late"), F.max(delay).cast("bigint").alias("max_delay_minutes"))
            .select("run_id", "status", "n_late", "max_delay_minutes"))
