"""Keyed edits of the curated system: each returns a new table, rows kept.

The study's hand edits (renames, availability switches, cost overrides,
replacements) are expressed as column rules or as small edit tables joined to
the fleet, so one ``select`` applies a whole edit set at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.fleet import clean_fuel, is_thermal, parse_available
from gridmill.functions.text import split_members

# Descriptor mapping of raw generator columns to system field names, as
# (source column, target field) pairs applied simultaneously.  A source may
# feed several targets; a source absent from the table gives null.
GENERATOR_DESCRIPTOR = [
    ("name", "name"),
    ("max_mw", "active_power_limits_max"),
    ("max_mw", "rating"),
    ("min_mw", "active_power_limits_min"),
    ("unit_type", "prime_mover_type"),
    ("fuel", "fuel"),
    ("vom_price", "variable_cost"),
    ("startup_cost", "startup_cost"),
    ("fuel_price", "fuel_cost"),
    ("bus_id", "bus_id"),
    ("base_power", "base_power"),
]

# Demand-response blocks added to the fleet: (name, max MW).
DEMAND_RESPONSE_BLOCKS = [("DR Block 1", 283.0), ("DR Block 2", 4.0), ("DR Block 3", 278.0), ("DR Block 4", 4.0)]
DEMAND_RESPONSE_PRICE = 3000.0
TUNING_PRICE = 2000.0
INITIAL_STATE_OF_CHARGE = 0.33


def apply_descriptor(df: DataFrame, mapping: list[tuple[str, str]], missing_type: str = "double") -> DataFrame:
    """Rename columns by a descriptor in one simultaneous select (swaps and copies allowed)."""
    cols = []
    seen = set()
    for source, target in mapping:
        if target in seen:
            continue
        seen.add(target)
        cols.append((F.col(source) if source in df.columns else F.lit(None).cast(missing_type)).alias(target))
    return df.select(*cols)


def derive_areas(buses: DataFrame) -> DataFrame:
    """One area per bus, named after the bus; the smallest bus id becomes the reference bus."""
    smallest = buses.agg(F.min("bus_id")).scalar()
    per_area = buses.filter(F.col("area").isNotNull()).groupBy("area").agg(F.count("*").alias("n"))
    return (buses.join(per_area, "area", "left")
            .select("bus_id", "name", F.col("name").alias("area"), F.col("area").alias("old_area"),
                    F.when(F.col("bus_id") == smallest, F.lit("REF")).otherwise(F.col("bus_type")).alias("bus_type"),
                    F.col("n").alias("n_buses_in_old_area")))


def set_availability(units: DataFrame, matched: Column, flag: bool) -> DataFrame:
    """Switch matching units to ``flag``, keeping every row."""
    return units.select("name", "unit_type", matched.alias("matched"),
                        parse_available("available").alias("available_in")) \
        .withColumn("available_out", F.when(F.col("matched"), F.lit(flag)).otherwise(F.col("available_in")))


def fold_devices(storage: DataFrame) -> DataFrame:
    return (storage.groupBy("device_name")
            .agg(F.max("storage_capacity_mwh").alias("energy_mwh"),
                 F.max("output_limit_max").alias("discharge_max_mw")))


def override_storage(devices: DataFrame, overrides: DataFrame,
                     initial_soc: float = INITIAL_STATE_OF_CHARGE) -> DataFrame:
    """Apply keyed edits to batteries: a common initial charge and new discharge limits.

    ``overrides`` holds (device_name, discharge_max_mw); a given value wins,
    otherwise the old value stays.
    """
    new = overrides.select("device_name", F.col("discharge_max_mw").alias("_new"))
    return (devices.join(new, "device_name", "left")
            .select("device_name", "energy_mwh", F.lit(initial_soc).alias("initial_soc"),
                    (F.lit(initial_soc) * F.col("energy_mwh")).alias("initial_energy_mwh"),
                    F.coalesce("_new", "discharge_max_mw").alias("discharge_max_mw"),
                    F.col("_new").isNotNull().alias("overridden")))


def reclassify_fuel(units: DataFrame, listed: Column, fuel: str = "GEOTHERMAL") -> DataFrame:
    """Listed units take ``fuel`` at zero fuel cost unless they already burn it.

    Both new values are decided from the old fuel in one select.
    """
    old = F.upper(F.trim("fuel"))
    changed = listed & ~F.coalesce(old == F.lit(fuel), F.lit(False))
    return units.select(
        "name", "unit_type",
        F.when(changed, F.lit(fuel)).otherwise(old).alias("fuel_out"),
        F.when(changed, F.lit(0.0)).otherwise(F.col("fuel_price")).alias("fuel_price_out"),
        changed.alias("changed"))


def set_flat_cost(units: DataFrame, listed: Column, price: float = TUNING_PRICE) -> DataFrame:
    """Listed units get a flat energy price with every other cost cleared and no curve."""
    def cleared(c: str) -> Column:
        return F.when(listed, F.lit(0.0)).otherwise(F.col(c)).alias(c)

    return units.select(
        "name", "unit_type",
        F.when(listed, F.lit(price)).alias("flat_cost"),
        cleared("vom_price"), cleared("fixed_cost"), cleared("startup_cost"),
        F.when(listed, F.lit(False)).otherwise(F.col("curve_mw").isNotNull() & F.col("curve_heat").isNotNull())
        .alias("has_curve"))


def reserve_members(reserves: DataFrame) -> DataFrame:
    """(reserve, direction, position, member): one row per member of each packed list."""
    exploded = reserves.select(F.col("name").alias("reserve"), F.upper("direction").alias("direction"),
                               F.posexplode(split_members("contributing_devices")).alias("pos", "member"))
    return (exploded.groupBy("reserve", "direction", "member")
            .agg((F.min("pos") + 1).cast("int").alias("position"))
            .select("reserve", "direction", "position", "member"))


def parse_reserve_members(reserves: DataFrame, units: DataFrame) -> DataFrame:
    """Reserve members with a flag for members found in the fleet (exact name)."""
    fleet = units.select(F.col("name").alias("member")).distinct().withColumn("in_fleet", F.lit(True))
    return (reserve_members(reserves).join(fleet, "member", "left")
            .select("reserve", "direction", "position", "member",
                    F.coalesce("in_fleet", F.lit(False)).alias("in_fleet")))


def assign_reserves(units: DataFrame, reserves: DataFrame, excluded: Column) -> DataFrame:
    """Every thermal unit not ``excluded`` joins every up-reserve; other memberships stay.

    The up-reserve list is a scalar subquery (bounded by the reserve
    products), exploded per unit: no join is needed to form the pairs.
    """
    up = (reserves.filter(F.upper("direction") == "UP")
          .agg(F.array_sort(F.collect_set("name"))).scalar())
    assigned_units = units.filter(is_thermal("unit_type") & ~excluded).select("name").distinct()
    assigned = assigned_units.select(F.explode(up).alias("reserve"), F.col("name").alias("member"),
                                     F.lit("assigned").alias("source"))
    previous = reserve_members(reserves).select("reserve", "member")
    kept = (previous.join(assigned_units.withColumnRenamed("name", "member"), "member", "left_anti")
            .distinct().select("reserve", "member", F.lit("kept").alias("source")))
    return assigned.unionByName(kept)


def demand_response_units(spark: SparkSession, blocks: list[tuple[str, float]] = DEMAND_RESPONSE_BLOCKS,
                          price: float = DEMAND_RESPONSE_PRICE) -> DataFrame:
    """The demand-response blocks as unit rows (bus to be assigned)."""
    return spark.createDataFrame(blocks, "name string, max_mw double").select(
        "name", F.lit("OT").alias("unit_type"), F.lit(0.0).alias("min_mw"), F.lit("OTHER").alias("fuel"),
        F.lit(True).alias("available"), F.lit(price).alias("flat_cost"), "max_mw")


def demand_response_cleanup(units: DataFrame, added: DataFrame, bus_id: Column,
                            misfiled_type: str = "BA") -> DataFrame:
    """Remove misfiled rows (``misfiled_type`` rows whose name also has another type) and add units.

    ``added`` has name, unit_type, max_mw, flat_cost; ``bus_id`` (a scalar
    column) places them.
    """
    other_type = (units.filter(F.col("unit_type") != misfiled_type)
                  .select("name").distinct().withColumn("_other", F.lit(True)))
    kept = (units.join(other_type, "name", "left")
            .filter(~((F.col("unit_type") == misfiled_type) & F.coalesce("_other", F.lit(False))))
            .select("name", "unit_type", "bus_id", parse_available("available").alias("available"),
                    "max_mw", F.lit(None).cast("double").alias("flat_cost"), F.lit(False).alias("added"))
            .dropDuplicates(["name", "unit_type"]))
    new = added.select("name", "unit_type", bus_id.cast("int").alias("bus_id"), F.lit(True).alias("available"),
                       "max_mw", "flat_cost", F.lit(True).alias("added"))
    return kept.unionByName(new)


def typed_fuel(units: DataFrame) -> DataFrame:
    return units.withColumn("fuel", clean_fuel("fuel"))


def apply_defaults(df: DataFrame, constants: dict[str, object] | None = None,
                   fills: dict[str, object] | None = None) -> DataFrame:
    """Overwrite columns with constants and fill nulls of others, in one projection.

    A constant for a column the table lacks adds it.  Used for storage
    ``base_power`` = 1, zero branch impedances, and zero for missing fuel
    prices and start costs.
    """
    constants = constants or {}
    out = df.withColumns({c: F.lit(v) for c, v in constants.items()}) if constants else df
    present = {c: v for c, v in (fills or {}).items() if c in out.columns}
    return out.fillna(present) if present else out
