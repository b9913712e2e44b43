"""Adequacy of areas alone, with imports, and pooled, without a table of every run and hour.

Each area is screened by itself, and imports cover a part of what it lacks.  Pooled areas are screened as one area.
Only the sums of each run are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.operators.network import build_interchanges
from gridmill.operators.reliability import valid_runs
from gridmill.operators.screening import area_hourly_load, area_units, short_hours

MODES = ["isolated", "imports", "pooled"]


def import_limits(lines: DataFrame, buses: DataFrame) -> DataFrame:
    """What each area can import over its lines to other areas, in MW."""
    links = build_interchanges(lines, buses).filter(~F.col("same_area"))
    ends = links.select(F.col("to_area").alias("area"), F.col("limit_to_from").alias("mw")).unionByName(
        links.select(F.col("from_area").alias("area"), F.col("limit_from_to").alias("mw")))
    return ends.groupBy("area").agg(F.sum("mw").alias("import_mw"))


def interconnected_adequacy(units: DataFrame, buses: DataFrame, lines: DataFrame, area_load: DataFrame, runs: DataFrame,
                            outages: DataFrame) -> DataFrame:
    """Expected unserved energy and short hours per weather year with load, for each way of sharing capacity.

    ``isolated`` areas use their own units, ``imports`` adds the limits of their lines, and ``pooled`` treats all areas
    as one.  Both metrics are means over the valid runs of the year, and null without any.
    """
    fleet, good = area_units(units, buses), valid_runs(runs)
    load = area_hourly_load(area_load, buses).checkpoint()
    run_year = good.select("run_id", "weather_year")
    alone = short_hours(load, fleet, run_year, outages).join(import_limits(lines, buses), "area", "left")
    still_short = F.greatest(F.col("shortfall_mw") - F.coalesce("import_mw", F.lit(0.0)), F.lit(0.0))
    whole = F.lit("all").alias("area")
    total = load.groupBy("weather_year", whole, "hour").agg(F.sum("load_mw").alias("load_mw"))
    together = short_hours(total, fleet.select("name", whole, "max_mw"), run_year, outages)
    found = _by_year(alone, {"isolated": F.col("shortfall_mw"), "imports": still_short}).join(
        _by_year(together, {"pooled": F.col("shortfall_mw")}), "weather_year", "full")

    n_runs = good.groupBy("weather_year").agg(F.count("*").alias("n_runs"))
    years = load.select("weather_year").distinct().join(n_runs, "weather_year", "left").join(found, "weather_year", "left")

    def mean(mode: str, unit: str) -> Column:
        return (F.coalesce(f"{mode}_{unit}", F.lit(0)) / F.col("n_runs")).cast("double")

    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("mode"), mean(m, "mwh").alias("eue"), mean(m, "hours").alias("lolh"))
                               for m in MODES]))
    return years.select(F.col("weather_year").cast("int"), F.coalesce("n_runs", F.lit(0)).alias("n_runs"), rows.alias("r")) \
        .select("weather_year", "r.mode", "n_runs", "r.eue", "r.lolh")


def _by_year(short: DataFrame, modes: dict[str, Column]) -> DataFrame:
    """Energy and short hours of all runs of a year, by mode.

    An hour counts once however many areas are short: a run's hours are the bits of long numbers, joined by "or".
    """
    hour = F.col("hour") - 1
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (hour % 64).cast("int"))
    marked = short.select("weather_year", "run_id", F.floor(hour / 64).cast("int").alias("word"), *[c for m, mw in modes.items() for c in (
        mw.alias(f"{m}_mwh"), F.when(mw > 0, bit).otherwise(0).alias(f"{m}_bits"))])
    words = marked.groupBy("weather_year", "run_id", "word").agg(*[c for m in modes for c in (
        F.sum(f"{m}_mwh").alias(f"{m}_mwh"), F.bit_or(f"{m}_bits").alias(f"{m}_bits"))])
    return words.groupBy("weather_year").agg(*[c for m in modes for c in (
        F.sum(f"{m}_mwh").alias(f"{m}_mwh"), F.sum(F.bit_count(f"{m}_bits")).alias(f"{m}_hours"))])
