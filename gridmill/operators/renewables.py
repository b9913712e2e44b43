"""Weather for the whole renewable fleet, and the sampler's hourly inputs for all weather years.

Solar, rooftop and wind profiles go through one plan: repeats are folded and half hours averaged once per profile,
then each profile's hours fan out to the units it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.functions.calendar import HOURS_PER_YEAR, hour_index, is_leap_day, period_ts, study_start
from gridmill.functions.fleet import parse_available
from gridmill.operators.series import (FIRST_WEATHER_YEAR, LAST_WEATHER_YEAR, ROOFTOP, ROOFTOP_MARKER, SOLAR, WIND, WIND_DONOR_CYCLE,
                                       WIND_FIRST_DONOR, largest_value, load_values, profile_rows)

DEFAULT_PROFILES = dict([SOLAR, ROOFTOP, WIND])


def component_kind(unit_type: str = "unit_type", name: str = "name") -> Column:
    """solar, rooftop, wind, hydro or thermal; null for batteries."""
    mover = F.lower(unit_type)
    return (F.when((mover == "pve") & F.col(name).contains(ROOFTOP_MARKER), "rooftop").when(mover == "pve", "solar")
            .when(mover == "wt", "wind").when(mover == "hy", "hydro").when(mover != "ba", "thermal"))


def renewable_units(units: DataFrame) -> DataFrame:
    """Distinct (unit, unit_class) of the solar, rooftop and wind units."""
    return (units.select(F.col("name").alias("unit"), component_kind().alias("unit_class")).distinct()
            .filter(F.col("unit_class").isin(list(DEFAULT_PROFILES))))


def choose_profiles(fleet: DataFrame, profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """The profile of each (unit, unit_class) and the ``tier`` that gave it: own name, alias, or the class's default.

    An own name or alias counts only if the class has such a profile.  All tiers are tried in one join.
    """
    known = profile_rows(profiles).select(F.col("source_class").alias("unit_class"), "profile").distinct().withColumn("known", F.lit(True))
    named = aliases.groupBy(F.col("unit_name").alias("unit")).agg(F.min("profile").alias("alias"))
    default = F.create_map(*[F.lit(x) for pair in DEFAULT_PROFILES.items() for x in pair])[F.col("unit_class")]
    tiers = F.explode(F.array(*[F.struct(F.lit(n).alias("order"), profile.alias("profile"), F.lit(tier).alias("tier"))
                                for n, (tier, profile) in enumerate([("own", F.col("unit")), ("alias", F.col("alias")), ("default", default)])]))
    tried = fleet.join(named, "unit", "left").select("unit", "unit_class", tiers.alias("t")).select("unit", "unit_class", "t.*")
    return (tried.join(known, ["unit_class", "profile"], "left").filter(F.col("known") | (F.col("tier") == "default"))
            .groupBy("unit", "unit_class").agg(F.min(F.struct("order", "profile", "tier")).alias("best"))
            .select("unit", "unit_class", "best.profile", "best.tier"))


def hourly_profiles(profiles: DataFrame) -> DataFrame:
    """Hourly values of every profile on the study calendar: unit_class, profile, weather_year, ts, value.

    Recorded wind years also serve the years that borrow them.
    """
    rows = profile_rows(profiles).filter(~is_leap_day())
    key = ["source_class", "profile", "weather_year", "month", "day"]
    period = F.when(F.col("source_class") == ROOFTOP[0], F.ceil(F.col("period") / 2)).otherwise(F.col("period")).cast("int")
    hourly = (largest_value(rows, [*key, "period"]).groupBy(*key, period.alias("hour")).agg(F.avg("value").alias("value")))
    borrowers = F.filter(F.sequence(F.lit(FIRST_WEATHER_YEAR), F.lit(LAST_WEATHER_YEAR)),
                         lambda y: F.pmod(y - WIND_FIRST_DONOR, F.lit(WIND_DONOR_CYCLE)) == F.col("weather_year") - WIND_FIRST_DONOR)
    years = F.when(F.col("source_class") == WIND[0], borrowers).otherwise(F.array("weather_year"))
    return hourly.select(F.col("source_class").alias("unit_class"), "profile", F.explode(years).alias("weather_year"),
                         period_ts("month", "day", "hour").alias("ts"), "value")


def attach_profiles(chosen: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hourly per-unit series of every unit, class and weather year."""
    return hourly.join(chosen, ["unit_class", "profile"]).select("unit", "unit_class", "profile", "tier", "weather_year", "ts", "value")


def capacity_factors(chosen: DataFrame, hourly: DataFrame) -> DataFrame:
    """Mean and peak of each unit's series per weather year, from one aggregation per profile."""
    per_profile = (hourly.groupBy("unit_class", "profile", "weather_year")
                   .agg(F.count("value").alias("n_hours"), F.avg("value").alias("capacity_factor"), F.max("value").alias("peak")))
    return chosen.join(per_profile, ["unit_class", "profile"]).select(
        "unit", "unit_class", "weather_year", "profile", "tier", "n_hours", "capacity_factor", "peak")


def available_components(units: DataFrame) -> DataFrame:
    """Available units by kind and name with their largest capacity; batteries are left out."""
    return (units.filter(parse_available("available")).select(component_kind().alias("kind"), F.col("name").alias("component"), "max_mw")
            .filter(F.col("kind").isNotNull()).groupBy("kind", "component").agg(F.max("max_mw").alias("max_mw")))


def weather_inputs(components: DataFrame, area_load: DataFrame, profiles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Hourly MW of everything that the weather decides, for every weather year of the load ensemble."""
    load = (load_values(area_load).groupBy("weather_year", F.lit("load").alias("kind"), F.col("load_name").alias("component"), "ts")
            .agg(F.max("mw").alias("mw")))
    fleet = components.filter(F.col("kind").isin(list(DEFAULT_PROFILES)))
    chosen = choose_profiles(fleet.select(F.col("component").alias("unit"), F.col("kind").alias("unit_class")), profiles, aliases)
    series = attach_profiles(chosen, hourly_profiles(profiles)).select(
        "weather_year", F.col("unit_class").alias("kind"), F.col("unit").alias("component"), "ts", "value")
    years = load_years(area_load)
    output = (series.join(years, "weather_year", "left_semi").join(fleet, ["kind", "component"])
              .select("weather_year", "kind", "component", "ts", (F.col("value") * F.col("max_mw")).alias("mw")))
    return load.select(output.columns).unionByName(output)


def load_years(area_load: DataFrame) -> DataFrame:
    return area_load.select((F.col("member") + FIRST_WEATHER_YEAR - 1).cast("int").alias("weather_year")).distinct()


def base_inputs(components: DataFrame) -> DataFrame:
    """Hourly MW of the thermal and hydro units, which every weather year shares."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_YEAR - 1)))
    return (components.filter(~F.col("kind").isin(list(DEFAULT_PROFILES))).select("kind", "component", "max_mw", hours.alias("hour"))
            .select("kind", "component", F.timestamp_add("HOUR", "hour", study_start()).alias("ts"), F.col("max_mw").alias("mw")))


def input_summary(components: DataFrame, weather: DataFrame, area_load: DataFrame) -> DataFrame:
    """Hours, energy and peak of every component in every weather year, also of those without data."""
    years = load_years(area_load).agg(F.collect_list("weather_year")).scalar()
    loads = area_load.select(F.lit("load").alias("kind"), F.col("load_name").alias("component"), F.lit(None).cast("double").alias("max_mw")).distinct()
    everyone = components.select("kind", "component", "max_mw").unionByName(loads).withColumn("weather_year", F.explode(years))
    key = ["weather_year", "kind", "component"]
    found = weather.groupBy(*key).agg(F.count("mw").alias("hours"), F.sum("mw").alias("mwh"), F.max("mw").alias("peak"))
    constant = F.col("kind").isin("thermal", "hydro")
    return everyone.join(found, key, "left").select(
        *key, F.when(constant, HOURS_PER_YEAR).otherwise(F.coalesce("hours", F.lit(0))).cast("long").alias("n_hours"),
        F.when(constant, F.col("max_mw") * HOURS_PER_YEAR).otherwise(F.coalesce("mwh", F.lit(0.0))).alias("energy_mwh"),
        F.when(constant, F.col("max_mw")).otherwise(F.col("peak")).alias("peak_mw"))


def site_shortfall_value(profiles: DataFrame, good_runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """What each site produces when the system is short, beside its ordinary capacity factor, per weather year.

    ``hourly`` has the shortfall of the valid runs.  An hour weighs as much as all runs of the weather year lack in it.
    """
    weights = hourly.groupBy("weather_year", "hour").agg(F.sum("mw").alias("weight")).filter(F.col("weight") > 0)
    years = good_runs.select("weather_year").distinct()
    values = (hourly_profiles(profiles).filter(F.col("value").isNotNull()).join(years, "weather_year", "left_semi")
              .withColumn("hour", hour_index("ts")).join(weights, ["weather_year", "hour"], "left"))
    return values.groupBy("unit_class", "profile", F.col("weather_year").cast("int").alias("weather_year")).agg(
        F.avg("value").alias("capacity_factor"), F.count("weight").alias("short_hours"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("short_factor"))
