"""Component edits that come with time series.

Series use one long layout: (kind, name, series, weather_year, ts, value,
per_unit), with ``weather_year = 0`` for a base-case series and ``per_unit``
telling whether ``value`` is a fraction of the owner's capacity.  Edits
return new DataFrames; a removed component takes its series with it, and an
added component brings its own.

Series are the large side of every join here; the component tables they meet
are fleet-sized and broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.functions.calendar import HOURS_PER_YEAR, study_start
from gridmill.functions.fleet import is_thermal, parse_available
from gridmill.sources.tables import fan_out_ready

SERIES_COLUMNS = ["kind", "name", "series", "weather_year", "ts", "value", "per_unit"]

# Rooftop units become non-dispatchable under a new name with this suffix.
NON_DISPATCH_SUFFIX = " ND"
RATING_FACTOR = "Rating Factor"
MAX_ACTIVE_POWER = "max_active_power"
FUEL_PRICE = "fuel_price"
REQUIREMENT = "requirement"


def as_series(df: DataFrame, kind, name, series, weather_year, ts, value, per_unit) -> DataFrame:
    """Project any frame onto the long series layout."""
    def c(x) -> Column:
        return x if isinstance(x, Column) else (F.col(x) if isinstance(x, str) and x in df.columns else F.lit(x))
    return df.select(c(kind).cast("string").alias("kind"), c(name).cast("string").alias("name"),
                     c(series).cast("string").alias("series"), c(weather_year).cast("int").alias("weather_year"),
                     c(ts).alias("ts"), c(value).cast("double").alias("value"),
                     c(per_unit).cast("boolean").alias("per_unit"))


def monthly_shares(values: DataFrame, part: str, value: str = "mw") -> DataFrame:
    """Each part's share of the month's total energy: (part, month, share)."""
    per_part = values.groupBy(part, F.month("ts").alias("month")).agg(F.sum(value).alias("_e"))
    per_month = per_part.groupBy("month").agg(F.sum("_e").alias("_total"))
    return (per_part.join(per_month, "month")
            .select(part, "month", F.try_divide(F.col("_e"), F.col("_total")).alias("share")))


def allocate_load(system: DataFrame, shares: DataFrame, part: str) -> DataFrame:
    """Split hourly system load into parts by the share of the timestamp's month.

    ``system`` has (weather_year, ts, system_mw); ``shares`` (part, month,
    share) is calendar-sized and broadcast after a size check, so the hourly
    system load streams through the join without a shuffle.
    """
    s = shares.select(part, "month", "share")
    return (system.withColumn("month", F.month("ts")).join(s, "month")
            .select("weather_year", "ts", part, "system_mw", "share",
                    (F.col("system_mw") * F.col("share")).alias("mw")))


def peak_ratings(units: DataFrame, hourly_pu: DataFrame) -> DataFrame:
    """Each unit's rating at its largest output: (name, rating) from its capacity and the peak of its profile."""
    peaks = hourly_pu.groupBy(F.col("unit").alias("name")).agg(F.max("value").alias("peak")).filter(F.col("peak") > 0)
    return units.groupBy("name").agg(F.max("max_mw").alias("max_mw")).join(peaks, "name") \
        .select("name", (F.col("max_mw") * F.col("peak")).alias("rating"))


def convert_btm_units(units: DataFrame, hourly_pu: DataFrame, ratings: DataFrame | None = None,
                      suffix: str = NON_DISPATCH_SUFFIX) -> tuple[DataFrame, DataFrame]:
    """Rooftop units become non-dispatchable units with two rescaled series each.

    ``units`` (name, bus_id, max_mw) are the rooftop units to convert;
    ``hourly_pu`` (unit, weather_year, ts, value) their p.u. profiles;
    ``ratings`` (name, rating) optionally re-rates units (else the export's
    capacity is kept).  Returns (new units, series): the old units are
    replaced by ``name + suffix`` with kind RenewableNonDispatch, and each
    gets a ``Rating Factor`` (the profile divided by its own peak in that
    weather year) and a ``max_active_power`` series (profile MW divided by
    the new rating), both per unit.
    """
    cap = units.groupBy("name").agg(F.max("max_mw").alias("max_mw"), F.min("bus_id").alias("bus_id"))
    if ratings is not None:
        cap = cap.join(ratings.select("name", "rating"), "name", "left")
    else:
        cap = cap.withColumn("rating", F.lit(None).cast("double"))
    new_units = cap.select(F.col("name").alias("old_name"), F.concat(F.col("name"), F.lit(suffix)).alias("name"),
                           F.lit("RenewableNonDispatch").alias("kind"), "bus_id", F.lit(True).alias("available"),
                           "max_mw", F.coalesce("rating", "max_mw").alias("rating"))
    owners = new_units.select(F.col("old_name").alias("unit"), "name", "max_mw", "rating")
    rows = hourly_pu.join(owners, "unit")
    peaks = rows.groupBy("name", "weather_year").agg(F.max("value").alias("_peak"))
    with_peak = rows.join(peaks, ["name", "weather_year"])
    rf = as_series(with_peak, "RenewableNonDispatch", "name", RATING_FACTOR, "weather_year", "ts",
                   F.try_divide(F.col("value"), F.col("_peak")), True)
    mw = as_series(with_peak, "RenewableNonDispatch", "name", MAX_ACTIVE_POWER, "weather_year", "ts",
                   F.try_divide(F.col("value") * F.col("max_mw"), F.col("rating")), True)
    return new_units, rf.unionByName(mw)


def constrain_market_imports(units: DataFrame, limits: DataFrame, purchases: Column,
                             energy_price: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Switch purchase units off and add same-named dispatchable units capped hourly.

    ``units`` are raw generator rows; ``purchases`` selects the thermal
    purchase units; ``limits`` (name, ts, limit_mw) are the hourly caps in
    MW.  Returns (units, series): every original row (purchases now
    unavailable) plus one RenewableDispatch row per purchase unit rated at
    its capacity with ``energy_price`` per MWh, and the caps as a natural-unit
    ``max_active_power`` series of the added units.
    """
    chosen = purchases & is_thermal("unit_type")
    kept = units.select("name", "unit_type", F.lit("ThermalStandard").alias("kind"), "bus_id",
                        (parse_available("available") & ~chosen).alias("available"), "max_mw",
                        F.lit(None).cast("double").alias("energy_price"))
    added = (units.filter(chosen).groupBy("name")
             .agg(F.min("bus_id").alias("bus_id"), F.max("max_mw").alias("max_mw"))
             .select("name", F.lit("PVe").alias("unit_type"), F.lit("RenewableDispatch").alias("kind"), "bus_id",
                     F.lit(True).alias("available"), "max_mw", F.lit(float(energy_price)).alias("energy_price")))
    owners = added.select("name")
    caps = as_series(limits.join(owners, "name"), "RenewableDispatch", "name", MAX_ACTIVE_POWER, 0, "ts",
                     "limit_mw", False)
    return kept.unionByName(added), caps


def replace_series(series: DataFrame, owners: DataFrame, drop_series: list[str], new_mw: DataFrame,
                   series_name: str = MAX_ACTIVE_POWER) -> DataFrame:
    """Drop listed series of the owners and install a fixed profile in p.u.

    ``owners`` (kind, name, max_mw) are the components edited; ``new_mw``
    (name, ts, mw) is the fixed profile in MW, divided by the owner's
    capacity.  Other components' series pass through untouched.
    """
    o = owners.select("kind", "name", "max_mw")
    dropped = series.join(o.select("kind", "name").withColumn("_own", F.lit(True)), ["kind", "name"], "left") \
        .filter(~(F.coalesce("_own", F.lit(False)) & F.col("series").isin(drop_series))).drop("_own")
    fixed = as_series(new_mw.join(o, "name"), "kind", "name", series_name, 0, "ts",
                      F.try_divide(F.col("mw"), F.col("max_mw")), True)
    return dropped.select(*SERIES_COLUMNS).unionByName(fixed)


def backfill_series(series: DataFrame, fallback: DataFrame, listed: DataFrame,
                    series_name: str = FUEL_PRICE) -> DataFrame:
    """Add ``fallback`` (name, ts, value) as ``series_name`` for listed units lacking it.

    ``listed`` (kind, name) are the candidates; a unit that already has the
    series keeps its own, and the fallback of unlisted units is ignored.
    """
    have = series.filter(F.col("series") == series_name).select("kind", "name").distinct()
    need = listed.select("kind", "name").distinct().join(have, ["kind", "name"], "left_anti")
    added = as_series(fallback.join(need, "name"),
                      "kind", "name", series_name, 0, "ts", "value", False)
    return series.select(*SERIES_COLUMNS).unionByName(added)


def bind_fuel_price(units: DataFrame, prices: DataFrame, n_hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Hourly fuel price of each unit: its price series where given, else its fixed price.

    ``units`` (name, fuel_price); ``prices`` (name, ts, value) in natural
    units.  Each unit row is expanded to the study hours by a generator (no
    cross join), and the series are joined on (name, ts).
    """
    fixed = fan_out_ready(units.groupBy("name").agg(F.max("fuel_price").alias("fixed_price")), ["name"])
    grid = fixed.select("name", "fixed_price", F.explode(F.sequence(F.lit(0), F.lit(n_hours - 1))).alias("_h")) \
        .select("name", "fixed_price", F.timestamp_add("HOUR", F.col("_h"), study_start()).alias("ts"))
    series = prices.groupBy("name", "ts").agg(F.max("value").alias("_series"))
    return (grid.join(series, ["name", "ts"], "left")
            .select("name", "ts", F.coalesce("_series", "fixed_price").alias("fuel_price"),
                    F.when(F.col("_series").isNotNull(), F.lit("series"))
                    .when(F.col("fixed_price").isNotNull(), F.lit("fixed")).otherwise(F.lit("none")).alias("source")))


def attach_reserve_requirements(reserves: DataFrame, requirements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upward reserves get an hourly requirement series; their scalar becomes 1.

    ``requirements`` is long (reserve, ts, value).  Returns (reserves with
    the new scalar and a flag, the requirement series of the up reserves).
    """
    up = F.upper(F.trim("direction")) == F.lit("UP")
    edited = reserves.select("name", "direction", "timeframe",
                             F.when(up, F.lit(1.0)).otherwise(F.col("requirement")).alias("requirement"),
                             up.alias("has_series"))
    owners = reserves.filter(up).select(F.col("name").alias("reserve"))
    series = as_series(requirements.join(owners, "reserve"), "VariableReserve", "reserve", REQUIREMENT, 0, "ts",
                       "value", False)
    return edited, series


def attach_series(series: DataFrame, owners: DataFrame) -> DataFrame:
    """Series rows with their owner's capacity, flagged when the fleet has no such owner.

    ``owners`` (name, max_mw) may repeat a name; its largest capacity is
    used.  ``value_mw`` is the value in MW: scaled by capacity for p.u. rows.
    """
    cap = owners.groupBy("name").agg(F.max("max_mw").alias("max_mw")).withColumn("owner_found", F.lit(True))
    joined = series.join(cap, "name", "left")
    return joined.select(*SERIES_COLUMNS, F.coalesce("owner_found", F.lit(False)).alias("owner_found"), "max_mw",
                         F.when(F.col("per_unit"), F.col("value") * F.col("max_mw"))
                         .otherwise(F.col("value")).alias("value_mw"))
