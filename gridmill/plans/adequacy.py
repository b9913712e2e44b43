"""Adequacy study jobs: metrics and reports from the sampler's run log and shortfall."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.calendar import run_label
from gridmill.operators import reliability as rel
from gridmill.session import new_run_dir
from gridmill.sources.sinks import write_csv_report, write_parquet, write_reports, write_wide_csv
from gridmill.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "adequacy_runs"), read_table(spark, folder, "shortfall_samples")


def eue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Expected unserved energy and its standard error per weather year."""
    return rel.eue_by_year(*_inputs(spark, folder))


def hourly_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Area-summed shortfall per valid run and short hour."""
    return rel.hourly_shortfall(*_inputs(spark, folder))


def _daily(spark: SparkSession, folder: str, measure: str, alias: str, report: str,
           out_dir: str | None) -> DataFrame:
    runs, shortfall = _inputs(spark, folder)
    long_df = rel.daily_report(runs, shortfall, measure).withColumnRenamed(measure, alias)
    out_dir = out_dir or new_run_dir(spark, report)
    write_parquet(long_df, f"{out_dir}/long")
    stored = spark.read.parquet(f"{out_dir}/long")
    _write_runs(stored, f"{out_dir}/{report}", "date", alias)
    return stored


def _write_runs(long_df: DataFrame, path: str, index: str, value: str) -> None:
    """One CSV with a column for each run, in order of weather year and sample."""
    write_wide_csv(long_df.withColumn("label", run_label()), path, {index: index}, "label", value, label_order=["weather_year", "sample"])


def daily_unserved_energy(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Daily MWh per valid run; also written as a wide CSV report (date first)."""
    return _daily(spark, folder, "mwh", "mwh", "daily_shortfall_energy", out_dir)


def daily_shortfall_hours(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Short hours per valid run and day; also written as a wide CSV report."""
    return _daily(spark, folder, "short_hours", "short_hours", "daily_shortfall_hours", out_dir)


def daily_event_flag(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """1 when a day of a valid run has a short hour; also written as a wide CSV report."""
    return _daily(spark, folder, "flag", "flag", "daily_shortfall_indicator", out_dir)


def reliability_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """LOLP, LOLH, LOLD, EUE and peak shortfall per weather year with limit flags."""
    return rel.reliability_metrics(*_inputs(spark, folder))


def shortfall_samples_wide(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All runs' hourly shortfall, written as one CSV report with a column per run; returns the same cells as rows."""
    runs, shortfall = _inputs(spark, folder)
    out_dir = out_dir or new_run_dir(spark, "all_shortfall_samples")
    hourly = rel.hourly_totals(rel.valid_shortfall_rows(runs, shortfall))
    write_parquet(rel.hourly_samples(rel.valid_runs(runs), hourly), f"{out_dir}/long")
    stored = spark.read.parquet(f"{out_dir}/long")
    _write_runs(stored, f"{out_dir}/all_shortfall_samples", "hour", "mw")
    return stored


def validate_shortfall_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined shortfall keys with the reason; also written as their own table."""
    runs, shortfall = _inputs(spark, folder)
    buses = read_table(spark, folder, "grid_buses")
    bad = rel.quarantined(rel.checked_keys(runs, shortfall, buses))
    out_dir = out_dir or new_run_dir(spark, "shortfall_quarantine")
    write_parquet(bad, f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").select(
        "run_id", "area", "hour", "reason", "n_copies")


def shortfall_events(spark: SparkSession, folder: str) -> DataFrame:
    """Loss-of-load events (consecutive short hours) of each valid run."""
    return rel.shortfall_events(*_inputs(spark, folder))


def shortfall_energy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p90, p99 of run energy per weather year."""
    return rel.energy_quantiles(*_inputs(spark, folder))


def shortfall_area_share(spark: SparkSession, folder: str) -> DataFrame:
    """Unserved energy by area per weather year and its share."""
    return rel.area_share(*_inputs(spark, folder))


def worst_weather_years(spark: SparkSession, folder: str) -> DataFrame:
    """The five weather years with the largest expected unserved energy."""
    return rel.worst_weather_years(*_inputs(spark, folder))


def adequacy_reports_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole adequacy summary in one job.

    1. quarantine invalid shortfall rows (with reasons) to their own table;
    2. materialise the valid rows once and derive every report from them;
    3. write the yearly summary, all samples (one column per run) and the
       daily energy, hours and indicator reports as CSV;
    4. return the yearly summary with a daily-versus-annual consistency check
       and the number of quarantined input rows per year.
    """
    runs, shortfall = _inputs(spark, folder)
    buses = read_table(spark, folder, "grid_buses")
    out_dir = out_dir or new_run_dir(spark, "adequacy_reports")

    # one shuffle of the fact table checks every key; quarantine and metrics both read it
    write_parquet(rel.checked_keys(runs, shortfall, buses), f"{out_dir}/checked_keys")
    keys = spark.read.parquet(f"{out_dir}/checked_keys")
    write_parquet(rel.quarantined(keys), f"{out_dir}/quarantine")
    rows = keys.filter("usable").select(*rel.RUN_KEY, "area", "hour", "mw")

    good = rel.valid_runs(runs)
    hourly = rel.hourly_totals(rows)
    daily = rel.daily_measures(good, hourly)
    write_parquet(daily, f"{out_dir}/daily")
    daily = spark.read.parquet(f"{out_dir}/daily")

    yearly = rel.eue_from_run_totals(rel.run_totals(good, rows))
    daily_total = (daily.groupBy("weather_year").agg(F.sum("mwh").alias("daily_mwh")))
    # every input row of a year's runs that does not enter the metrics: all copies of an unusable key,
    # all but one copy of a usable key
    not_used = F.col("n_copies") - F.when(F.col("usable"), F.lit(1)).otherwise(F.lit(0))
    quarantined = (keys.filter(F.col("weather_year").isNotNull())
                   .groupBy("weather_year").agg(F.sum(not_used).alias("n_quarantined")))
    summary = (yearly.join(daily_total, "weather_year", "left")
               .join(quarantined, "weather_year", "left")
               .select(F.col("weather_year").cast("int"), "n_samples", "eue", "std_error",
                       (F.coalesce("daily_mwh", F.lit(0.0)) / F.col("n_samples")).alias("daily_total_mwh"),
                       F.coalesce("n_quarantined", F.lit(0)).cast("bigint").alias("n_quarantined")))
    summary = summary.withColumn(
        "consistent",
        F.abs(F.col("daily_total_mwh") - F.col("eue")) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.col("eue")))
    summary = summary.select("weather_year", "n_samples", "eue", "std_error", "daily_total_mwh",
                             "consistent", "n_quarantined")
    write_parquet(summary, f"{out_dir}/summary")
    summary = spark.read.parquet(f"{out_dir}/summary")
    reports = [partial(write_csv_report, summary, f"{out_dir}/shortfall_summary", ["weather_year"]),
               partial(_write_runs, rel.hourly_samples(good, hourly), f"{out_dir}/all_shortfall_samples", "hour", "mw")]
    for measure, report in [("mwh", "daily_shortfall_energy"), ("short_hours", "daily_shortfall_hours"),
                            ("flag", "daily_shortfall_indicator")]:
        reports.append(partial(_write_runs, daily, f"{out_dir}/{report}", "date", measure))
    write_reports(reports)
    return summary


def shortfall_by_area_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """LOLH, LOLD and EUE per weather year and area."""
    return rel.area_metrics(*_inputs(spark, folder))


def sampling_convergence(spark: SparkSession, folder: str) -> DataFrame:
    """How expected unserved energy and its error settle as samples are added."""
    return rel.sampling_convergence(*_inputs(spark, folder))


def capacity_to_meet_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Extra firm capacity that each weather year needs to meet the planning limit for loss-of-load days."""
    return rel.capacity_to_meet_standard(*_inputs(spark, folder))
