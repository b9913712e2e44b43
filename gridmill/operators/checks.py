"""Checks of a study's tables before a run.

Each check gives the number of items looked at and the items that fail.  Series are checked against the calendar by
counting their distinct hours; only a series that lacks some is laid against every hour to name them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.functions.calendar import HOURS_PER_YEAR, hour_index, is_leap_day, study_start
from gridmill.functions.fleet import is_thermal
from gridmill.operators.dispatch import SERIES_KEY, realized
from gridmill.operators.series import ROOFTOP
from gridmill.sources.tables import spread

# (number of items, failing items with one text column ``item``)
Check = tuple[DataFrame, DataFrame]


def _check(items: DataFrame, fails: Column, item: Column) -> Check:
    return items.agg(F.count("*").alias("n_checked")), items.filter(fails).select(item.alias("item"))


def _text(*columns: str | Column) -> Column:
    """The named columns as one text; nulls stay visible."""
    return F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("null")) for c in columns])


def unknown_keys(rows: DataFrame, columns: list[str], known: DataFrame, key: str, item: Column) -> Check:
    """Rows of which one of ``columns`` is not in ``known``."""
    found = known.select(F.col(key)).distinct()
    for n, column in enumerate(columns):
        rows = rows.join(found.select(F.col(key).alias(column), F.lit(True).alias(f"_known{n}")), column, "left")
    missing = F.lit(False)
    for n in range(len(columns)):
        missing = missing | F.col(f"_known{n}").isNull()
    return _check(rows, missing, item)


def incomplete_series(rows: DataFrame, series: list[str], value: str, per_hour: Column) -> Check:
    """Periods of the study year for which a series has no value; ``per_hour`` is its number of periods in an hour."""
    per_day = 24 * F.col("per_hour")
    day = F.try_make_timestamp_ntz(F.lit(2030), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    place = F.floor((hour_index(day) - 1) / 24) * per_day + F.col("period")
    placed = rows.withColumn("per_hour", per_hour).select(*series, "per_hour", F.when(
        ~is_leap_day() & F.col("period").between(1, per_day) & F.col(value).isNotNull(), place).alias("place"))
    places = spread(placed, [*series, "place"], rows.count()).distinct()
    held = places.groupBy(*series, "per_hour").agg(F.count("place").alias("found")).withColumn("expected", F.col("per_hour") * HOURS_PER_YEAR)
    lacking = held.filter(F.col("found") < F.col("expected")).select(*series, "per_hour", F.explode(F.sequence(F.lit(1).cast("long"), "expected")).alias("place"))
    missing = lacking.join(places.filter(F.col("place").isNotNull()), [*series, "per_hour", "place"], "left_anti")
    minute = F.timestamp_add("MINUTE", ((F.col("place") - 1) * 60 / F.col("per_hour")).cast("int"), study_start())
    return held.agg(F.coalesce(F.sum("expected"), F.lit(0)).alias("n_checked")), missing.select(_text(*series, minute).alias("item"))


def incomplete_cases(results: DataFrame) -> Check:
    """Realised hours of a case and stage for which one of its series has no value."""
    real = realized(results)
    hours = real.select("case_id", "stage", "ts").distinct()
    n_hours = hours.groupBy("case_id", "stage").agg(F.count("*").alias("expected"))
    held = real.groupBy(*SERIES_KEY).agg(F.count("value").alias("found")).join(n_hours, ["case_id", "stage"])
    lacking = held.filter(F.col("found") < F.col("expected")).select(*SERIES_KEY).join(hours, ["case_id", "stage"])
    missing = lacking.join(real.filter(F.col("value").isNotNull()), [*SERIES_KEY, "ts"], "left_anti")
    return held.agg(F.coalesce(F.sum("expected"), F.lit(0)).alias("n_checked")), missing.select(_text(*SERIES_KEY, "ts").alias("item"))


def study_checks(units: DataFrame, buses: DataFrame, lines: DataFrame, stats: DataFrame, profiles: DataFrame, area_load: DataFrame,
                 runs: DataFrame, results: DataFrame) -> dict[str, Check]:
    """The validation suite of a study, by name of the check."""
    samples = runs.groupBy("weather_year", "sample").agg(F.coalesce(F.bool_or(F.col("status") == "ok"), F.lit(False)).alias("ok"))
    per_hour = F.when(F.startswith("source_file", F.lit(f"{ROOFTOP[0]}/")), 2).otherwise(1)
    return {
        "unit_bus": unknown_keys(units, ["bus_id"], buses, "bus_id", _text("name", "unit_type", "bus_id")),
        "line_bus": unknown_keys(lines, ["from_bus", "to_bus"], buses, "bus_id", _text("name", "from_bus", "to_bus")),
        "unit_outage": unknown_keys(units.select("name").distinct(), ["name"], stats, "item", _text("name")),
        "unit_fuel": _check(units.filter(is_thermal()), F.col("fuel_price").isNull(), _text("name", "unit_type")),
        "profile_hours": incomplete_series(profiles, ["source_file", "profile"], "value", per_hour),
        "load_hours": incomplete_series(area_load, ["load_name", "member"], "mw", F.lit(1)),
        "run_missing": _check(samples, ~F.col("ok"), _text("weather_year", "sample")),
        "case_hours": incomplete_cases(results),
    }
