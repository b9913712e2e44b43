"""Screening jobs joining the fleet, outages and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.operators import costs, interconnection, reliability, screening
from gridmill.session import work_dir
from gridmill.sources.tables import read_table, with_row_ordinal


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def available_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Installed, out and available MW per ok run, area and hour with outages."""
    return screening.available_capacity(_t(spark, folder, "gen_units"), _t(spark, folder, "grid_buses"),
                                        _t(spark, folder, "adequacy_runs"), _t(spark, folder, "outage_events"))


def adequacy_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Area load above capacity left after each run's outages (hourly loads are checkpointed to the shared folder)."""
    work_dir(spark)
    return screening.adequacy_screen(_t(spark, folder, "gen_units"), _t(spark, folder, "grid_buses"),
                                     _t(spark, folder, "area_load"), _t(spark, folder, "adequacy_runs"),
                                     _t(spark, folder, "outage_events"))


def outage_hours_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Forced-outage hours per unit against its expected rate."""
    return screening.outage_hours_by_unit(_t(spark, folder, "outage_events"), _t(spark, folder, "adequacy_runs"),
                                          with_row_ordinal(_t(spark, folder, "outage_stats")))


def evaluate_heat_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Segment slopes and midpoint heat of every unit's heat curve."""
    return costs.heat_curve_segments(_t(spark, folder, "gen_units"))


def offers_from_fuel_price(spark: SparkSession, folder: str) -> DataFrame:
    """Stepwise energy offers of thermal units from heat curve and fuel price."""
    return costs.offers_from_fuel_price(_t(spark, folder, "gen_units"))


def offer_points(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative cost points of each thermal unit's step offer."""
    return costs.offer_points(costs.step_offers(_t(spark, folder, "gen_units")), ["name", "unit_type"])


def screened_eue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Expected unserved energy a copper-plate-per-area screen implies, beside the sampler's.

    Fleet, area load and each run's outages go through the adequacy screen
    and straight on to the EUE aggregation in one plan; the sampler's own
    EUE from its shortfall rows stands next to it, over the same valid runs,
    to show how far a screen without storage or imports is from it.
    """
    runs = _t(spark, folder, "adequacy_runs")
    screened = adequacy_screen(spark, folder).select("run_id", "area", "hour", F.col("shortfall_mw").alias("mw"))
    screen = reliability.eue_by_year(runs, screened, repeated=False).select(
        "weather_year", "n_samples", F.col("eue").alias("screen_eue"), F.col("std_error").alias("screen_std_error"))
    sampler = reliability.eue_by_year(runs, _t(spark, folder, "shortfall_samples")).select(
        "weather_year", F.col("eue").alias("sampler_eue"))
    return screen.join(sampler, "weather_year").select(
        "weather_year", "n_samples", "screen_eue", "screen_std_error", "sampler_eue")


def interconnected_adequacy(spark: SparkSession, folder: str) -> DataFrame:
    """Expected unserved energy and short hours with areas alone, with imports up to line limits, and pooled."""
    work_dir(spark)
    names = ["gen_units", "grid_buses", "grid_lines", "area_load", "adequacy_runs", "outage_events"]
    return interconnection.interconnected_adequacy(*[_t(spark, folder, name) for name in names])


def outage_shortfall_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """The unserved energy that falls in each unit's outages, against how often the unit is out."""
    runs = _t(spark, folder, "adequacy_runs")
    hourly = reliability.hourly_totals(reliability.valid_shortfall_rows(runs, _t(spark, folder, "shortfall_samples")))
    return screening.shortfall_drivers(_t(spark, folder, "outage_events"), reliability.valid_runs(runs), hourly)
