"""Weather-year series jobs: profiles and loads on the study calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.operators import components, costs, reliability, renewables, series
from gridmill.session import new_run_dir
from gridmill.sources.sinks import write_by_key, write_parquet
from gridmill.sources.tables import read_table

SCENARIO_WEATHER_YEAR = 2010


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _write_by_year(spark: SparkSession, df: DataFrame, label: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, label)
    columns = df.columns
    write_by_key(df, f"{out_dir}/{label}", "weather_year")
    # the schema is given so that a year-less (empty) result reads back as empty
    return spark.read.schema(df.schema).parquet(f"{out_dir}/{label}").select(*columns)


def prepare_solar_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly p.u. series of utility solar units per weather year, written by year."""
    df = series.solar_series(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"))
    return _write_by_year(spark, df, "solar_series", out_dir)


def prepare_rooftop_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly p.u. series of rooftop units from half-hourly profiles, written by year."""
    df = series.rooftop_series(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"))
    return _write_by_year(spark, df, "rooftop_series", out_dir)


def prepare_wind_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Wind series for all weather years borrowed from the recorded years, written by year."""
    df = series.wind_series(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"),
                            series.donor_years(spark))
    return _write_by_year(spark, df, "wind_series", out_dir)


def prepare_load_series(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly load series in MW and per unit of peak, written by year."""
    df = series.load_series(_t(spark, folder, "area_load"))
    return _write_by_year(spark, df, "load_series", out_dir)


def resolve_unit_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The profile feeding each renewable unit and whether it is a default."""
    return series.resolve_unit_profiles(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"))


def profile_peak_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Each solar unit's profile peak, its year and rating factor."""
    return series.profile_peaks(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of every profile's weather-year series."""
    return series.series_coverage(_t(spark, folder, "weather_profiles"))


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end, length, step and gaps of every profile series."""
    return series.series_catalog(_t(spark, folder, "weather_profiles"))


def system_load_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load per area and system-wide for every weather year."""
    return series.system_load(_t(spark, folder, "area_load"), _t(spark, folder, "grid_buses"))


def normalize_by_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Profile series rescaled so each peaks at one."""
    return series.normalize_by_peak(_t(spark, folder, "weather_profiles"))


def compare_series_versions(spark: SparkSession, folder: str, tolerance: float = 1e-9) -> DataFrame:
    """Stored profile values against their peak-normalised version, flagging rescaled points."""
    key = ["source_file", "profile", "month", "day", "period"]
    profiles = _t(spark, folder, "weather_profiles")
    stored = series.largest_value(profiles, key)
    scaled = series.normalize_by_peak(profiles).select(*key, F.col("value_norm").alias("value"))
    return series.compare_series(stored, scaled, key, tolerance)


def forecast_windows(spark: SparkSession, folder: str) -> DataFrame:
    """48-hour load forecast windows every 24 hours, complete windows only."""
    values = series.load_values(_t(spark, folder, "area_load"))
    return series.forecast_windows(values.select("load_name", "weather_year", "ts", "mw"),
                                   ["load_name", "weather_year"]).select(
        "load_name", F.col("weather_year").cast("int"), "initial_time", "step", "ts", "mw")


def scenario_inputs_for_year(spark: SparkSession, folder: str,
                             weather_year: int = SCENARIO_WEATHER_YEAR) -> DataFrame:
    """Hourly MW of loads, utility solar and wind bound to one weather year."""
    return series.scenario_inputs(_t(spark, folder, "gen_units"), _t(spark, folder, "weather_profiles"),
                                  _t(spark, folder, "area_load"), weather_year)


def merit_order_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest-first dispatch of each weather year's hourly system load."""
    load = (series.load_values(_t(spark, folder, "area_load"))
            .groupBy("weather_year", "ts").agg(F.round(F.sum("mw"), costs.MW_DIGITS).alias("load_mw"))
            .filter(F.col("load_mw").isNotNull()))
    return costs.merit_order_dispatch(load, _t(spark, folder, "gen_units")).select(
        F.col("weather_year").cast("int"), "ts", "name", "unit_type", "mw", "marginal_price", "unserved_mw")


def allocate_load(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly system load of every weather year split into area loads by monthly shares.

    The shares are each area's part of the month's energy over the whole
    ensemble, so a forecast of system load can be spread back to areas the
    way the recorded ensemble is spread.  Loads on buses without an area
    count as one area, ``UNASSIGNED``.
    """
    areas = _t(spark, folder, "grid_buses").select("bus_id", "area")
    values = (series.load_values(_t(spark, folder, "area_load")).join(areas, "bus_id", "left")
              .withColumn("area", F.coalesce("area", F.lit("UNASSIGNED"))))
    shares = components.monthly_shares(values, "area")
    system = values.groupBy("weather_year", "ts").agg(F.sum("mw").alias("system_mw"))
    return components.allocate_load(system, shares, "area").select(
        F.col("weather_year").cast("int"), "ts", "area", "system_mw", "share", "mw")


def convert_btm_units(spark: SparkSession, folder: str, ratings: DataFrame | None = None) -> DataFrame:
    """Rooftop units as renamed non-dispatchable units with rating-factor and MW series.

    ``ratings`` (name, rating) gives the new ratings.  By default a unit is rated at the largest output that its
    profile reaches in any weather year.  Returns the two series of every converted unit and weather year, with the
    unit's old name and rating.
    """
    units = _t(spark, folder, "gen_units")
    rooftop = units.join(series.class_units(units, "rooftop").withColumnRenamed("unit", "name"), "name", "left_semi")
    hourly = series.rooftop_series(units, _t(spark, folder, "weather_profiles"))
    ratings = ratings or components.peak_ratings(rooftop, hourly)
    new_units, rows = components.convert_btm_units(rooftop, hourly, ratings)
    return rows.join(new_units.select("name", "old_name", "rating"), "name").select(
        "old_name", "name", "kind", "rating", "series", "weather_year", "ts", "value", "per_unit")


def renewable_weather_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Weather of the whole renewable fleet: hourly series by weather year, and capacity factors, which are returned.

    Also lists the units that no profile of their own or alias feeds.
    """
    out_dir = out_dir or new_run_dir(spark, "renewable_weather")
    profiles = _t(spark, folder, "weather_profiles")
    write_parquet(renewables.hourly_profiles(profiles), f"{out_dir}/profiles")
    hourly = spark.read.parquet(f"{out_dir}/profiles")
    write_parquet(renewables.choose_profiles(renewables.renewable_units(_t(spark, folder, "gen_units")), profiles,
                                             _t(spark, folder, "profile_aliases")), f"{out_dir}/chosen")
    chosen = spark.read.parquet(f"{out_dir}/chosen")
    write_by_key(renewables.attach_profiles(chosen, hourly), f"{out_dir}/series", "weather_year")
    write_parquet(chosen.filter(F.col("tier") == "default"), f"{out_dir}/defaults")
    return renewables.capacity_factors(chosen, hourly)


def adequacy_inputs_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The sampler's hourly inputs for all weather years, and a summary of them, which is returned.

    ``weather`` holds what each year's weather decides, by weather year; ``base`` the thermal and hydro units, once for
    all years.  :func:`adequacy_inputs` reads one year with its base.
    """
    out_dir = out_dir or new_run_dir(spark, "adequacy_inputs")
    load = _t(spark, folder, "area_load")
    components_ = renewables.available_components(_t(spark, folder, "gen_units"))
    weather = renewables.weather_inputs(components_, load, _t(spark, folder, "weather_profiles"), _t(spark, folder, "profile_aliases"))
    write_by_key(weather, f"{out_dir}/weather", "weather_year")
    write_parquet(renewables.base_inputs(components_), f"{out_dir}/base")
    stored = spark.read.schema(weather.schema).parquet(f"{out_dir}/weather")
    return renewables.input_summary(components_, stored, load)


def adequacy_inputs(spark: SparkSession, out_dir: str, weather_year: int) -> DataFrame:
    """Hourly MW of every component in one weather year, from the tables that :func:`adequacy_inputs_job` wrote."""
    weather = spark.read.parquet(f"{out_dir}/weather").filter(F.col("weather_year") == weather_year).drop("weather_year")
    return weather.unionByName(spark.read.parquet(f"{out_dir}/base"))


def site_shortfall_value(spark: SparkSession, folder: str) -> DataFrame:
    """Output of every solar, wind and rooftop site when the system is short, beside its capacity factor."""
    runs = _t(spark, folder, "adequacy_runs")
    hourly = reliability.hourly_totals(reliability.valid_shortfall_rows(runs, _t(spark, folder, "shortfall_samples")))
    return renewables.site_shortfall_value(_t(spark, folder, "weather_profiles"), reliability.valid_runs(runs), hourly)
