"""Resource-adequacy metrics from sampled shortfall.

Inputs are the sampler's run log (``adequacy_runs``: run_id, weather_year,
sample, n_hours, status, finished_at) and its sparse shortfall output
(``shortfall_samples``: run_id, area, hour, mw, written_at), where a missing
row means no shortfall.  Every expectation takes its denominator from the run
log, never from the sparse rows, so runs without shortfall count as zero.

Plan shape: the run log is a dimension (bounded by years x samples x retries)
and is joined to the fact rows by broadcast after a size check.  Shortfall
rows are shuffled once, hash-partitioned on (run_id, hour); the key
de-duplication and the sum over areas both reuse that partitioning, and all
later aggregates are partial (map-side) aggregations of much smaller tables.
No group is larger than one run's hours, whatever the skew across areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.functions.calendar import date_of_day, day_of_hour
from gridmill.sources.tables import fan_out_ready

RUN_KEY = ["run_id", "weather_year", "sample", "n_hours"]
ROW_KEY = ["run_id", "area", "hour"]

# Planning limits: loss-of-load probability of 0.1% of hours and 0.1 days per year.
LOLP_LIMIT = 0.001
LOLD_LIMIT = 0.1

# Rank tolerance of the approximate quantiles, as 1 / accuracy of the sketch.
QUANTILE_ACCURACY = 10_000



def valid_runs(runs: DataFrame) -> DataFrame:
    """One run per (weather_year, sample): the latest finished ok run, then the largest id."""
    best = F.max(F.struct("finished_at", "run_id", "n_hours")).alias("best")
    return (runs.filter(F.col("status") == "ok")
            .groupBy("weather_year", "sample").agg(best)
            .select(F.col("best.run_id").alias("run_id"), "weather_year", "sample",
                    F.col("best.n_hours").alias("n_hours")))


def valid_shortfall_rows(runs: DataFrame, shortfall: DataFrame, known_areas: DataFrame | None = None,
                         non_negative: bool = False, repeated: bool = True) -> DataFrame:
    """Shortfall rows that may enter metrics, one per (run_id, area, hour).

    Rows of invalid runs, null mw and hours outside 1..n_hours are dropped;
    repeated deliveries of a key count once.  Optionally also requires a known
    area (``known_areas`` has one column ``area``) and mw >= 0.  Rows that are
    computed, not delivered, hold each key once: with ``repeated`` false they
    are not shuffled to look for copies.

    Otherwise the result is hash-partitioned on (run_id, hour), which the hourly sums
    downstream reuse without another shuffle.
    """
    good = valid_runs(runs)
    rows = shortfall.filter(F.col("mw").isNotNull() & (F.col("hour") >= 1))
    if non_negative:
        rows = rows.filter(F.col("mw") >= 0)
    if known_areas is not None:
        areas = known_areas.filter(F.col("area").isNotNull()).select("area").distinct()
        rows = rows.join(areas, "area", "left_semi")
    rows = (rows.select("run_id", "area", "hour", "mw")
            .join(good, "run_id")
            .filter(F.col("hour") <= F.col("n_hours")))
    if not repeated:
        return rows.select(*RUN_KEY, "area", "hour", "mw")
    return (rows.repartition("run_id", "hour")
            .groupBy(*RUN_KEY, "area", "hour")
            .agg(F.max("mw").alias("mw")))


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Area-summed shortfall per run and hour, for every hour that has rows."""
    return (rows.groupBy(*RUN_KEY, "hour")
            .agg(F.sum("mw").alias("mw"),
                 F.count_if(F.col("mw") > 0).alias("n_areas")))


def hourly_shortfall(runs: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Hours of valid runs whose area-summed shortfall is above zero."""
    hourly = hourly_totals(valid_shortfall_rows(runs, shortfall))
    return hourly.filter(F.col("mw") > 0).select(
        "weather_year", "sample", "hour", "mw", "n_areas")


def day_spine(good_runs: DataFrame) -> DataFrame:
    """Every (valid run, study day) pair: days 1..ceil(n_hours / 24)."""
    return fan_out_ready(good_runs, ["run_id"]).select(
        *RUN_KEY, F.explode(F.sequence(F.lit(1), day_of_hour(F.col("n_hours")))).alias("day"))


def daily_measures(good_runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Daily energy, short hours and event flag per valid run, zero days included.

    The three daily reports share this one aggregation.
    """
    per_day = (hourly.withColumn("day", day_of_hour("hour"))
               .groupBy("run_id", "day")
               .agg(F.sum("mw").alias("mwh"),
                    F.count_if(F.col("mw") > 0).cast("int").alias("short_hours"),
                    F.max("mw").alias("peak_mw")))
    return (day_spine(good_runs).join(per_day, ["run_id", "day"], "left")
            .select(*RUN_KEY, "day", date_of_day("day").alias("date"),
                    F.coalesce("mwh", F.lit(0.0)).alias("mwh"),
                    F.coalesce("short_hours", F.lit(0)).alias("short_hours"),
                    (F.coalesce("short_hours", F.lit(0)) > 0).cast("int").alias("flag"),
                    "peak_mw"))


def run_totals(good_runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Energy per valid run (sum of mw over its rows); runs without rows have 0."""
    energy = rows.groupBy("run_id").agg(F.sum("mw").alias("energy"))
    return (good_runs.join(energy, "run_id", "left")
            .select(*RUN_KEY, F.coalesce("energy", F.lit(0.0)).alias("energy")))


def eue_from_run_totals(totals: DataFrame) -> DataFrame:
    return (totals.groupBy("weather_year")
            .agg(F.count("*").alias("n_samples"),
                 F.avg("energy").alias("eue"),
                 (F.stddev_samp("energy") / F.sqrt(F.count("*"))).alias("std_error")))


def eue_by_year(runs: DataFrame, shortfall: DataFrame, repeated: bool = True) -> DataFrame:
    """Expected unserved energy per weather year with its standard error; ``repeated`` as in :func:`valid_shortfall_rows`."""
    rows = valid_shortfall_rows(runs, shortfall, repeated=repeated)
    return eue_from_run_totals(run_totals(valid_runs(runs), rows)).select(
        F.col("weather_year").cast("int"), "n_samples", "eue", "std_error")


def daily_report(runs: DataFrame, shortfall: DataFrame, measure: str) -> DataFrame:
    """Long form of one daily report: ``mwh``, ``short_hours`` or ``flag``."""
    good = valid_runs(runs)
    daily = daily_measures(good, hourly_totals(valid_shortfall_rows(runs, shortfall)))
    return daily.select("weather_year", "sample", "date", measure)


def reliability_metrics(runs: DataFrame, shortfall: DataFrame, lolp_limit: float = LOLP_LIMIT,
                        lold_limit: float = LOLD_LIMIT) -> DataFrame:
    """LOLP, LOLH, LOLD, EUE and peak shortfall per weather year, with limit flags."""
    good = valid_runs(runs)
    daily = daily_measures(good, hourly_totals(valid_shortfall_rows(runs, shortfall)))
    per_run = (daily.groupBy(*RUN_KEY)
               .agg(F.sum("short_hours").alias("short_hours"),
                    F.sum("flag").alias("short_days"),
                    F.sum("mwh").alias("energy"),
                    F.max("peak_mw").alias("peak_mw")))
    return (per_run.groupBy("weather_year")
            .agg(F.count("*").alias("n_samples"),
                 (F.sum("short_hours") / F.sum("n_hours")).alias("lolp"),
                 F.avg("short_hours").cast("double").alias("lolh"),
                 F.avg("short_days").cast("double").alias("lold"),
                 F.avg("energy").alias("eue"),
                 F.coalesce(F.max("peak_mw"), F.lit(0.0)).alias("peak_mw"))
            .withColumn("lolp_breach", F.col("lolp") > F.lit(lolp_limit))
            .withColumn("lold_breach", F.col("lold") > F.lit(lold_limit))
            .select(F.col("weather_year").cast("int"), "n_samples", "lolp", "lolh", "lold", "eue",
                    "peak_mw", "lolp_breach", "lold_breach"))


def shortfall_events(runs: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Maximal runs of consecutive short hours of each valid run.

    Gaps-and-islands: hour minus its rank among short hours is constant within
    an event.  The window is partitioned by run, so a partition holds at most
    one run's hours.
    """
    short = hourly_totals(valid_shortfall_rows(runs, shortfall)).filter(F.col("mw") > 0)
    island = F.col("hour") - F.row_number().over(Window.partitionBy("run_id").orderBy("hour"))
    return (short.withColumn("island", island)
            .groupBy("run_id", "weather_year", "sample", "island")
            .agg(F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
                 F.count("*").cast("int").alias("hours"), F.sum("mw").alias("mwh"),
                 F.max("mw").alias("peak_mw"))
            .select("weather_year", "sample", "start_hour", "end_hour", "hours", "mwh", "peak_mw"))


def energy_quantiles(runs: DataFrame, shortfall: DataFrame,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of run energy per weather year (a mergeable sketch)."""
    totals = run_totals(valid_runs(runs), valid_shortfall_rows(runs, shortfall))
    q = F.percentile_approx("energy", [0.5, 0.9, 0.99], accuracy)
    return (totals.groupBy("weather_year")
            .agg(F.count("*").alias("n_samples"), q.alias("q"))
            .select(F.col("weather_year").cast("int"), "n_samples",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def area_share(runs: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Unserved energy by area per weather year and its share of the year's total."""
    good = valid_runs(runs)
    rows = valid_shortfall_rows(runs, shortfall)
    n_runs = good.groupBy("weather_year").agg(F.count("*").alias("n_runs"))
    by_area = rows.groupBy("weather_year", "area").agg(F.sum("mw").alias("mwh"))
    year_total = F.sum("mwh").over(Window.partitionBy("weather_year"))
    return (by_area.join(n_runs, "weather_year")
            .select(F.col("weather_year").cast("int"), "area",
                    (F.col("mwh") / F.col("n_runs")).alias("mwh_per_sample"),
                    F.try_divide(F.col("mwh"), year_total).alias("share")))


def worst_weather_years(runs: DataFrame, shortfall: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` weather years by expected unserved energy (ties: earlier year first)."""
    eue = eue_by_year(runs, shortfall)
    ranked = eue.orderBy(F.desc("eue"), F.asc("weather_year")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("eue"), F.asc("weather_year"))).cast("int").alias("rank"),
        "weather_year", "eue")


QUARANTINE_REASONS = ["unknown_run", "failed_run", "superseded_run", "hour_out_of_range",
                      "unknown_area", "null_mw", "negative_mw", "duplicate"]


def quarantined(checked: DataFrame) -> DataFrame:
    """Shortfall keys that must not enter metrics or came more than once, with the first reason that applies.

    ``checked`` comes from :func:`checked_keys`; the weather_year is that of the run, null for unknown runs.
    """
    return checked.filter(F.col("reason").isNotNull()).select("run_id", "area", "hour", "reason", "n_copies", "weather_year")


def checked_keys(runs: DataFrame, shortfall: DataFrame, buses: DataFrame) -> DataFrame:
    """Every delivered (run_id, area, hour) with its checks, from one shuffle of the fact table.

    Besides the key: n_copies; mw, the largest copy that is non-null and
    non-negative; the run's weather_year, sample and n_hours; ``reason``, the
    first check that fails ('duplicate' for a
    key delivered more than once, null for a clean key); and ``usable``, true
    when the key enters metrics (valid run, hour in range, known area and a
    usable copy).  The rows are hash-partitioned on (run_id, hour), which the
    hourly sums reuse; a hot area or unit never concentrates in one task.
    """
    keys = (shortfall.repartition("run_id", "hour")
            .groupBy(*ROW_KEY)
            .agg(F.count("*").alias("n_copies"),
                 (F.count("mw") < F.count("*")).alias("has_null"),
                 (F.min("mw") < 0).alias("has_negative"),
                 F.max(F.when(F.col("mw") >= 0, F.col("mw"))).alias("mw")))
    run_info = runs.select("run_id", "weather_year", "sample", "status", "n_hours").join(
        valid_runs(runs).select("run_id", F.lit(True).alias("is_valid")), "run_id", "left")
    areas = buses.filter(F.col("area").isNotNull()).select("area").distinct() \
        .withColumn("area_known", F.lit(True))
    joined = (keys.join(run_info, "run_id", "left")
              .join(areas, "area", "left"))
    in_range = (F.col("hour") >= 1) & (F.col("hour") <= F.col("n_hours"))
    reason = (F.when(F.col("status").isNull(), F.lit("unknown_run"))
              .when(F.col("status") != "ok", F.lit("failed_run"))
              .when(F.col("is_valid").isNull(), F.lit("superseded_run"))
              .when(~in_range, F.lit("hour_out_of_range"))
              .when(F.col("area_known").isNull(), F.lit("unknown_area"))
              .when(F.col("has_null"), F.lit("null_mw"))
              .when(F.coalesce(F.col("has_negative"), F.lit(False)), F.lit("negative_mw"))
              .when(F.col("n_copies") > 1, F.lit("duplicate")))
    usable = F.coalesce(F.col("is_valid") & in_range & F.col("area_known") & F.col("mw").isNotNull(), F.lit(False))
    return joined.select(*ROW_KEY, "weather_year", "sample", "n_hours", "n_copies", "mw",
                         reason.alias("reason"), usable.alias("usable"))


def hourly_samples(good_runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """The area-summed shortfall of every hour of every valid run, 0 where there is none."""
    hours = fan_out_ready(good_runs, ["run_id"]).select(
        "run_id", "weather_year", "sample", F.explode(F.sequence(F.lit(1), F.col("n_hours"))).alias("hour"))
    return (hours.join(hourly.select("run_id", "hour", "mw"), ["run_id", "hour"], "left")
            .select("weather_year", "sample", "hour", F.coalesce("mw", F.lit(0.0)).alias("mw")))


def area_metrics(runs: DataFrame, shortfall: DataFrame) -> DataFrame:
    """LOLH, LOLD and EUE per weather year and area, the area kept instead of summed away.

    Per valid run and area: short hours (mw > 0), short days and energy;
    averaged over all valid runs of the year (runs without rows in an area
    count zero).  Areas that are never short in a year have no row.
    """
    rows = valid_shortfall_rows(runs, shortfall)
    per_run = (rows.groupBy("run_id", "weather_year", "area")
               .agg(F.count_if(F.col("mw") > 0).alias("hours"),
                    F.count_distinct(F.when(F.col("mw") > 0, day_of_hour(F.col("hour")))).alias("days"),
                    F.sum("mw").alias("energy")))
    n = valid_runs(runs).groupBy("weather_year").agg(F.count("*").alias("n_samples"))
    per_year = per_run.groupBy("weather_year", "area").agg(
        F.sum("hours").alias("hours"), F.sum("days").alias("days"), F.sum("energy").alias("energy"))
    return (per_year.join(n, "weather_year")
            .select(F.col("weather_year").cast("int"), "area", "n_samples",
                    (F.col("hours") / F.col("n_samples")).alias("lolh"),
                    (F.col("days") / F.col("n_samples")).alias("lold"),
                    (F.col("energy") / F.col("n_samples")).alias("eue")))


def sampling_convergence(runs: DataFrame, shortfall: DataFrame) -> DataFrame:
    """Mean energy and its error over the first 1, 2, ... valid runs of each weather year, in order of sample.

    ``rel_error`` is null where there is no error yet or no unserved energy.  A window holds one row per run.
    """
    totals = run_totals(valid_runs(runs), valid_shortfall_rows(runs, shortfall))
    so_far = Window.partitionBy("weather_year").orderBy("sample").rowsBetween(Window.unboundedPreceding, 0)
    found = totals.select(F.col("weather_year").cast("int"), F.count("*").over(so_far).alias("n_samples"),
                          F.avg("energy").over(so_far).alias("eue"), F.stddev_samp("energy").over(so_far).alias("spread"))
    error = F.when(F.col("n_samples") > 1, F.col("spread") / F.sqrt("n_samples"))
    return found.withColumn("std_error", error).select(
        "weather_year", "n_samples", "eue", "std_error",
        F.when(F.col("eue") != 0, F.col("std_error") / F.col("eue")).alias("rel_error"))


def capacity_to_meet_standard(runs: DataFrame, shortfall: DataFrame, lold_limit: float = LOLD_LIMIT) -> DataFrame:
    """Extra firm capacity that brings each weather year's loss-of-load days within the planning limit.

    A day stays short when its peak shortfall exceeds the extra capacity.  With the days of all valid runs ranked by
    that peak, the limit allows the first few; the peak of the next one is the capacity needed.  A window holds one
    row for each short day of a year's runs.
    """
    good = valid_runs(runs)
    peaks = (hourly_totals(valid_shortfall_rows(runs, shortfall)).filter(F.col("mw") > 0)
             .groupBy("weather_year", "run_id", day_of_hour("hour").alias("day")).agg(F.max("mw").alias("peak_mw")))
    n_samples = good.groupBy("weather_year").agg(F.count("*").alias("n_samples"))
    largest_first = Window.partitionBy("weather_year").orderBy(F.desc("peak_mw"))
    ranked = peaks.join(n_samples, "weather_year").withColumn("rank", F.row_number().over(largest_first))
    beyond = F.when(F.col("rank") / F.col("n_samples") > lold_limit, F.col("peak_mw"))
    needed = F.coalesce(F.max(beyond).over(Window.partitionBy("weather_year")), F.lit(0.0))
    days = (ranked.withColumn("needed_mw", needed).groupBy("weather_year")
            .agg(F.count("*").alias("days"), F.first("needed_mw").alias("needed_mw"),
                 F.count_if(F.col("peak_mw") > F.col("needed_mw")).alias("days_after")))
    return (n_samples.join(days, "weather_year", "left")
            .select(F.col("weather_year").cast("int"), "n_samples",
                    (F.coalesce("days", F.lit(0)) / F.col("n_samples")).alias("lold"),
                    F.coalesce("needed_mw", F.lit(0.0)).alias("needed_mw"),
                    (F.coalesce("days_after", F.lit(0)) / F.col("n_samples")).alias("lold_after")))
