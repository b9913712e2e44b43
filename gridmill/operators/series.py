"""Weather-year time series: profiles and load ensembles on the study calendar.

``weather_profiles`` is the long form of per-year profile files
(``solar/Y1998.csv`` ...): one row per file, profile, month, day and period.
``area_load`` is the long form of per-load ensembles whose member i is
weather year 1997 + i.  Everything is laid on the non-leap study year, so
29 February is dropped before timestamps are built.

Plan shape: profile values are de-duplicated and aggregated per profile
*before* they meet the units, then the (small, size-checked) unit-to-profile
map is broadcast and the profile rows fan out to units.  A default profile
that feeds most units is therefore never a skewed join key: its rows stream
through the broadcast join.  Per-series statistics (peaks) are partial
aggregations joined back, not windows over a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmill.functions.calendar import (HOURS_PER_YEAR, days_in_year, file_weather_year, hour_index,
                                         is_leap_day, member_weather_year, period_ts, source_class, study_start)
from gridmill.sources.tables import fan_out_ready

# Profile classes: (file folder, default profile) per unit class.
SOLAR = ("solar", "Generic Solar Default")
ROOFTOP = ("rooftop", "Rooftop DPV Default")
WIND = ("wind", "Generic Wind Default")
ROOFTOP_MARKER = "Rooftop"

# Wind is recorded for eight years; other weather years borrow one of them.
WIND_FIRST_DONOR = 2007
WIND_DONOR_CYCLE = 8
FIRST_WEATHER_YEAR = 1998
LAST_WEATHER_YEAR = 2022



def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def profile_rows(profiles: DataFrame, folder: str | None = None) -> DataFrame:
    """Profiles with their class and file weather year; optionally one class only."""
    rows = profiles.withColumn("source_class", source_class()).withColumn("weather_year", file_weather_year())
    if folder is not None:
        rows = rows.filter(F.col("source_file").startswith(f"{folder}/"))
    return rows


def largest_value(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per key: exact repeats count once; conflicting values give the largest non-null."""
    return df.groupBy(*keys).agg(F.max(value).alias(value))


def class_units(units: DataFrame, unit_class: str) -> DataFrame:
    """Distinct unit names of a renewable class: solar, rooftop or wind."""
    pm = F.lower("unit_type")
    rooftop = F.col("name").contains(ROOFTOP_MARKER)
    cond = {"solar": (pm == "pve") & ~rooftop, "rooftop": (pm == "pve") & rooftop, "wind": pm == "wt"}[unit_class]
    return units.filter(cond).select(F.col("name").alias("unit")).distinct()


def resolve_profiles(unit_names: DataFrame, class_profiles: DataFrame, default: str) -> DataFrame:
    """Each unit's profile: its own name if such a profile exists, else the default."""
    own = class_profiles.select(F.col("profile").alias("unit")).distinct().withColumn("_own", F.lit(True))
    return (unit_names.join(own, "unit", "left")
            .select("unit", F.when(F.col("_own"), F.col("unit")).otherwise(F.lit(default)).alias("profile"),
                    F.when(F.col("_own"), F.lit("own")).otherwise(F.lit("default")).alias("tier")))


def attach_to_units(resolved: DataFrame, values: DataFrame) -> DataFrame:
    """Fan profile rows out to the units using them (unit map broadcast after a size check)."""
    return values.join(resolved.select("unit", "profile"), "profile")


def hourly_profile_values(rows: DataFrame) -> DataFrame:
    """Hourly profile values on the study calendar: (profile, weather_year, ts, value)."""
    kept = rows.filter(~is_leap_day())
    dedup = largest_value(kept, ["profile", "weather_year", "month", "day", "period"])
    return dedup.select("profile", "weather_year", period_ts().alias("ts"), "value")


def solar_series(units: DataFrame, profiles: DataFrame) -> DataFrame:
    """Hourly p.u. profile of every utility solar unit for each weather year."""
    folder, default = SOLAR
    rows = profile_rows(profiles, folder)
    resolved = resolve_profiles(class_units(units, "solar"), rows, default)
    return attach_to_units(resolved, hourly_profile_values(rows)).select(
        "unit", "profile", F.col("weather_year").cast("int"), "ts", "value")


def rooftop_series(units: DataFrame, profiles: DataFrame) -> DataFrame:
    """Half-hourly rooftop profiles averaged to hours, for every rooftop unit and weather year."""
    folder, default = ROOFTOP
    rows = profile_rows(profiles, folder).filter(~is_leap_day())
    dedup = largest_value(rows,
                          ["profile", "weather_year", "month", "day", "period"])
    hourly = (dedup.withColumn("h", F.ceil(F.col("period") / 2).cast("int"))
              .groupBy("profile", "weather_year", "month", "day", "h").agg(F.avg("value").alias("value"))
              .select("profile", "weather_year", period_ts("month", "day", "h").alias("ts"), "value"))
    resolved = resolve_profiles(class_units(units, "rooftop"), rows, default)
    return attach_to_units(resolved, hourly).select(
        "unit", "profile", F.col("weather_year").cast("int"), "ts", "value")


def donor_years(spark: SparkSession, first: int = FIRST_WEATHER_YEAR, last: int = LAST_WEATHER_YEAR,
                first_donor: int = WIND_FIRST_DONOR, cycle: int = WIND_DONOR_CYCLE) -> DataFrame:
    """Target weather year to recorded donor year: first_donor + pmod(year - first_donor, cycle)."""
    years = spark.range(first, last + 1).select(F.col("id").cast("int").alias("weather_year"))
    return years.withColumn(
        "donor_year", (F.lit(first_donor) + F.pmod(F.col("weather_year") - first_donor, F.lit(cycle))).cast("int"))


def wind_series(units: DataFrame, profiles: DataFrame, donors: DataFrame) -> DataFrame:
    """All target weather years of wind, each borrowed from its donor year, per wind unit."""
    folder, default = WIND
    rows = profile_rows(profiles, folder)
    values = hourly_profile_values(rows).withColumnRenamed("weather_year", "donor_year")
    by_target = values.join(F.broadcast(donors), "donor_year")
    resolved = resolve_profiles(class_units(units, "wind"), rows, default)
    return attach_to_units(resolved, by_target).select(
        "unit", "profile", F.col("weather_year").cast("int"), F.col("donor_year").cast("int"), "ts", "value")


def load_values(area_load: DataFrame) -> DataFrame:
    """Hourly MW per load and weather year on the study calendar (repeats once, largest value)."""
    rows = (area_load.filter(~is_leap_day())
            .withColumn("weather_year", member_weather_year()))
    dedup = rows.groupBy("load_name", "bus_id", "weather_year", "month", "day", "period") \
        .agg(F.max("mw").alias("mw"))
    return dedup.select("load_name", "bus_id", "weather_year", period_ts().alias("ts"), "mw")


def load_series(area_load: DataFrame) -> DataFrame:
    """Load MW and per unit of each load's all-year peak."""
    values = load_values(area_load)
    peaks = values.groupBy("load_name").agg(F.max("mw").alias("peak_mw"))
    return (values.join(peaks, "load_name")
            .select("load_name", F.col("weather_year").cast("int"), "ts", "mw", "peak_mw",
                    F.when(F.col("peak_mw") != 0, F.col("mw") / F.col("peak_mw")).alias("per_unit")))


def system_load(area_load: DataFrame, buses: DataFrame) -> DataFrame:
    """Hourly MW per area and for the whole system ('ALL'), per weather year.

    One aggregation with two grouping sets.
    """
    values = (load_values(area_load)
              .join(buses.select("bus_id", F.col("area").alias("_area")),
                    "bus_id", "left")
              .withColumn("area", F.coalesce("_area", F.lit("UNASSIGNED"))))
    agg = (values.groupingSets([["weather_year", "area", "ts"], ["weather_year", "ts"]], "weather_year", "area", "ts")
           .agg(F.coalesce(F.sum("mw"), F.lit(0.0)).alias("mw"), F.count("mw").alias("n_loads")))
    return agg.select(F.col("weather_year").cast("int"), F.coalesce("area", F.lit("ALL")).alias("area"),
                      "ts", "mw", "n_loads")


def resolve_unit_profiles(units: DataFrame, profiles: DataFrame) -> DataFrame:
    """Which profile feeds each renewable unit, whether it is a default, and its years."""
    out = None
    for unit_class, (folder, default) in [("solar", SOLAR), ("rooftop", ROOFTOP), ("wind", WIND)]:
        rows = profile_rows(profiles, folder)
        years = rows.groupBy("profile").agg(F.count_distinct("weather_year").alias("n_years"))
        default_present = rows.filter(F.col("profile") == default).limit(1).count() > 0
        resolved = (resolve_profiles(class_units(units, unit_class), rows, default)
                    .join(years, "profile", "left")
                    .select("unit", F.lit(unit_class).alias("unit_class"), "profile", "tier",
                            F.lit(default_present).alias("default_present"),
                            F.coalesce("n_years", F.lit(0)).cast("bigint").alias("n_years")))
        out = resolved if out is None else out.unionByName(resolved)
    return out


def profile_peaks(units: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each solar unit's highest p.u. value over all weather years, its year and rating factor.

    The peak is aggregated per profile (map-side partial aggregation) and then
    joined to the units; ties go to the earliest year.
    """
    folder, default = SOLAR
    rows = profile_rows(profiles, folder).filter(F.col("value").isNotNull())
    peaks = (rows.groupBy("profile")
             .agg(F.max(F.struct(F.col("value"), (-F.col("weather_year")).alias("neg_year"))).alias("_p"))
             .select("profile", F.col("_p.value").alias("peak"), (-F.col("_p.neg_year")).cast("int").alias("peak_year")))
    resolved = resolve_profiles(class_units(units, "solar"), profile_rows(profiles, folder), default)
    return (resolved.join(peaks, "profile")
            .select("unit", "profile", "peak", "peak_year", F.greatest(F.lit(1.0), F.col("peak")).alias("rating_factor")))


def series_coverage(profiles: DataFrame) -> DataFrame:
    """Per class and profile: years, points, expected points and completeness."""
    rows = profile_rows(profiles)
    per_day = F.when(F.col("source_class") == ROOFTOP[0], F.lit(48)).otherwise(F.lit(24))
    per_year = (rows.groupBy("source_class", "profile", "weather_year")
                .agg(F.count_distinct("month", "day", "period").alias("pts"), F.count("*").alias("n_rows"))
                .withColumn("expected", days_in_year(F.col("weather_year")) * per_day))
    per_profile = (per_year.groupBy("source_class", "profile")
                   .agg(F.count("*").alias("n_years"), F.sum("pts").alias("n_points"),
                        F.sum("expected").cast("bigint").alias("expected_points"), F.sum("n_rows").alias("n_rows")))
    class_max = per_profile.groupBy("source_class").agg(F.max("n_years").alias("_max_years"))
    return (per_profile.join(class_max, "source_class")
            .select("source_class", "profile", "n_years", "n_points", "expected_points",
                    (F.col("n_points") == F.col("expected_points")).alias("complete"),
                    (F.col("n_rows") - F.col("n_points")).alias("n_repeats"),
                    (F.col("n_years") == F.col("_max_years")).alias("same_years_as_class")))


def series_catalog(profiles: DataFrame) -> DataFrame:
    """Per file and profile: first and last instant, points, step and missing steps."""
    rows = profile_rows(profiles)
    step = F.when(F.col("source_class") == ROOFTOP[0], F.lit(30)).otherwise(F.lit(60))
    day = F.try_make_timestamp_ntz(F.col("weather_year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0))
    instants = (rows.select("source_file", "profile", step.alias("step_minutes"),
                            F.timestamp_add("MINUTE", (F.col("period") - 1) * step, day).alias("instant"))
                .distinct())
    agg = (instants.groupBy("source_file", "profile", "step_minutes")
           .agg(F.min("instant").alias("first_ts"), F.max("instant").alias("last_ts"),
                F.count("instant").alias("n_points")))
    span = F.timestamp_diff("MINUTE", F.col("first_ts"), F.col("last_ts")) / F.col("step_minutes")
    return agg.select("source_file", "profile", "first_ts", "last_ts", "n_points",
                      F.col("step_minutes").cast("int"),
                      (F.floor(span) + 1 - F.col("n_points")).cast("bigint").alias("n_missing"))


def normalize_by_peak(profiles: DataFrame) -> DataFrame:
    """Each (file, profile) series divided by its own largest value."""
    key = ["source_file", "profile", "month", "day", "period"]
    values = largest_value(profiles, key)
    peaks = values.groupBy("source_file", "profile").agg(F.max("value").alias("peak"))
    return (values.join(peaks, ["source_file", "profile"])
            .select(*key, "value", "peak",
                    F.when(F.col("peak") != 0, F.col("value") / F.col("peak")).alias("value_norm")))


def compare_series(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 1e-9) -> DataFrame:
    """Line up two versions of a series on ``keys`` and flag points that differ.

    Both inputs have ``keys`` and ``value``; points missing on one side are
    flagged with ``presence`` 'left_only' or 'right_only'.
    """
    a = left.select(*keys, F.col("value").alias("left_value"), F.lit(True).alias("_l"))
    b = right.select(*keys, F.col("value").alias("right_value"), F.lit(True).alias("_r"))
    j = a.join(b, keys, "full_outer")
    presence = (F.when(F.col("_l").isNull(), F.lit("right_only"))
                .when(F.col("_r").isNull(), F.lit("left_only")).otherwise(F.lit("both")))
    diff = F.col("left_value") - F.col("right_value")
    differs = (presence != "both") | (F.col("left_value").isNull() != F.col("right_value").isNull()) \
        | F.coalesce(F.abs(diff) > F.lit(tolerance), F.lit(False))
    return j.select(*keys, "left_value", "right_value", diff.alias("difference"), presence.alias("presence"),
                    differs.alias("differs"))


def forecast_windows(values: DataFrame, series_keys: list[str], value: str = "mw", horizon: int = 48,
                     interval: int = 24, n_hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Complete overlapping forecast windows of hourly series.

    Windows start every ``interval`` hours from the study start; only complete
    windows are kept: floor((n_hours - horizon) / interval) + 1 of them.  A
    (series, window, step) spine is left-joined to the values on the hour
    index, so absent hours give null values.
    """
    n_windows = (n_hours - horizon) // interval + 1
    series = fan_out_ready(values.select(*series_keys).distinct(), series_keys)
    spine = (series.select(*series_keys, F.explode(F.sequence(F.lit(0), F.lit(n_windows - 1))).alias("k"))
             .select(*series_keys, "k", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("step"))
             .withColumn("idx", F.col("k") * interval + F.col("step") + 1))
    vals = values.select(*series_keys, hour_index("ts").alias("idx"), F.col(value))
    return (spine.join(vals, [*series_keys, "idx"], "left")
            .select(*series_keys,
                    F.timestamp_add("HOUR", F.col("k") * interval, study_start()).alias("initial_time"),
                    F.col("step").cast("int"),
                    F.timestamp_add("HOUR", F.col("idx") - 1, study_start()).alias("ts"), value))


def scenario_inputs(units: DataFrame, profiles: DataFrame, area_load: DataFrame, weather_year: int,
                    first_year: int = FIRST_WEATHER_YEAR) -> DataFrame:
    """Hourly MW of loads, utility solar and wind for one weather year."""
    loads = (load_values(area_load.filter(F.col("member") == weather_year - first_year + 1))
             .select(F.lit("load").alias("kind"), F.col("load_name").alias("component"), "ts", "mw"))
    capacity = units.groupBy(F.col("name").alias("unit")).agg(F.max("max_mw").alias("max_mw"))
    donor = WIND_FIRST_DONOR + (weather_year - WIND_FIRST_DONOR) % WIND_DONOR_CYCLE
    parts = [loads]
    for unit_class, (folder, default), year in [("solar", SOLAR, weather_year), ("wind", WIND, donor)]:
        rows = profile_rows(profiles, folder)
        values = hourly_profile_values(rows.filter(F.col("weather_year") == year))
        resolved = resolve_profiles(class_units(units, unit_class), rows, default)
        parts.append(attach_to_units(resolved, values).join(capacity, "unit")
                     .select(F.lit(unit_class).alias("kind"), F.col("unit").alias("component"), "ts",
                             (F.col("value") * F.col("max_mw")).alias("mw")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_hours(df: DataFrame, keys: list[str], order: str, start: str = "2030-01-01 00:00:00",
                step_minutes: int = 60) -> DataFrame:
    """Number each series' rows from 1 in ``order`` and stamp them from ``start`` every step.

    A positional series (values in file order) gets explicit hours; the
    window is partitioned by ``keys``, so each task holds one series.
    """
    n = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return (df.withColumn("hour", n.cast("int"))
            .withColumn("ts", F.timestamp_add("MINUTE", (F.col("hour") - 1) * step_minutes,
                                              F.lit(start).cast("timestamp_ntz"))))
