"""Fleet and grid curation jobs over the raw exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.functions.fleet import GENERATOR_KIND_RULES, clean_fuel
from gridmill.operators import checks, curation, edits, fleet, network
from gridmill.session import new_run_dir, work_dir
from gridmill.sources.sinks import write_csv_report, write_parquet
from gridmill.sources.tables import read_table, with_row_ordinal

# Name markers the study uses to pick units for edits.
PURCHASE_MARKER = "Purchases"
STEAM_MARKER = " ST "
IMPORT_UNIT = "Tamarask Valley Market Purchases"

SYSTEM_TABLES = ["gen_units", "grid_buses", "grid_lines", "storage_devices", "reserve_defs"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def build_fleet_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Type the generator export, attach bus areas and write the canonical unit table.

    Rows with an unknown bus are quarantined with the reason; the counts of
    rows read, kept and quarantined are written beside the table.
    """
    units = _t(spark, folder, "gen_units")
    out_dir = out_dir or new_run_dir(spark, "fleet")
    table, quarantine = fleet.build_fleet(units, _t(spark, folder, "grid_buses"))
    write_parquet(table, f"{out_dir}/units")
    write_parquet(quarantine, f"{out_dir}/quarantine")
    stored = spark.read.parquet(f"{out_dir}/units")
    quarantined = spark.read.parquet(f"{out_dir}/quarantine").agg(F.count("*")).scalar()
    counts = (units.agg(F.count("*").alias("rows_read"))
              .select("rows_read", (F.col("rows_read") - quarantined).alias("rows_kept"), quarantined.alias("quarantined"),
                      stored.agg(F.count("*")).scalar().alias("units_written")))
    write_parquet(counts, f"{out_dir}/counts")
    return stored


def nameplate_capacity_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Installed capacity of available generators and batteries, written as a CSV."""
    report = fleet.nameplate_capacity(_t(spark, folder, "gen_units"), _t(spark, folder, "storage_devices"))
    out_dir = out_dir or new_run_dir(spark, "nameplate_capacity")
    write_csv_report(report, f"{out_dir}/nameplate_capacity", ["resource_type", "resource"])
    return report


def collapse_storage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per battery from its head and tail export rows."""
    return fleet.collapse_storage_pairs(_t(spark, folder, "storage_devices"))


def build_area_interchanges(spark: SparkSession, folder: str) -> DataFrame:
    """Directed interchange limits between the areas of each line's ends."""
    return network.build_interchanges(_t(spark, folder, "grid_lines"), _t(spark, folder, "grid_buses"))


def parse_reserve_members(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve member lists split into rows, flagged when absent from the fleet."""
    return edits.parse_reserve_members(_t(spark, folder, "reserve_defs"), _t(spark, folder, "gen_units"))


def attach_outage_rates(spark: SparkSession, folder: str) -> DataFrame:
    """MTTR and hourly failure probability per generator."""
    stats = with_row_ordinal(_t(spark, folder, "outage_stats"))
    return fleet.attach_outage_rates(_t(spark, folder, "gen_units"), stats)


def unmatched_outage_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Generators without outage statistics and statistics without a generator."""
    return fleet.unmatched_outage_keys(_t(spark, folder, "gen_units"), _t(spark, folder, "outage_stats"))


def parse_line_ext(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of the lines' extension dictionaries."""
    return network.parse_line_ext(_t(spark, folder, "grid_lines"))


def units_missing_fuel_price(spark: SparkSession, folder: str) -> DataFrame:
    """Thermal generators lacking a fuel price or curve."""
    return fleet.units_missing_fuel_price(_t(spark, folder, "gen_units"))


def snapshot_system(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Save the system tables under one folder (a table per subfolder), read back and compare.

    Writing to the same folder again replaces the earlier snapshot.
    """
    out_dir = out_dir or new_run_dir(spark, "system_snapshot")
    rows = []
    for name in SYSTEM_TABLES:
        original = _t(spark, folder, name)
        original.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        back = spark.read.parquet(f"{out_dir}/{name}")
        same_schema = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in original.schema]
        n_rows = back.count()
        equal = same_schema and n_rows == original.count() and \
            back.exceptAll(original).limit(1).count() == 0 and original.exceptAll(back).limit(1).count() == 0
        rows.append((name, n_rows, len(back.columns), bool(equal)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int, roundtrip_equal boolean")


def apply_descriptor(spark: SparkSession, folder: str) -> DataFrame:
    """Generator columns renamed to system field names by the descriptor."""
    return edits.apply_descriptor(_t(spark, folder, "gen_units"), edits.GENERATOR_DESCRIPTOR)


def derive_areas(spark: SparkSession, folder: str) -> DataFrame:
    """One area per bus, named after the bus; smallest bus id is the reference bus."""
    return edits.derive_areas(_t(spark, folder, "grid_buses"))


def set_market_imports_availability(spark: SparkSession, folder: str, flag: bool = False) -> DataFrame:
    """Market purchase units switched to ``flag``; every row kept."""
    return edits.set_availability(_t(spark, folder, "gen_units"), F.col("name").contains(PURCHASE_MARKER), flag)


def override_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Batteries start at one third charge; devices numbered 0-4 get half their discharge limit."""
    devices = edits.fold_devices(_t(spark, folder, "storage_devices"))
    overrides = devices.filter(F.col("device_name").rlike("[0-4]$")).select(
        "device_name", (F.col("discharge_max_mw") * 0.5).alias("discharge_max_mw"))
    return edits.override_storage(devices, overrides)


def reclassify_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Steam units listed by name become geothermal at zero fuel cost."""
    return edits.reclassify_fuel(_t(spark, folder, "gen_units"), F.col("name").contains(STEAM_MARKER))


def set_flat_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase (tuning) units get a flat 2,000 $/MWh price, other costs cleared."""
    return edits.set_flat_cost(_t(spark, folder, "gen_units"), F.col("name").contains(PURCHASE_MARKER))


def assign_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Thermal units other than purchases join every upward reserve."""
    return edits.assign_reserves(_t(spark, folder, "gen_units"), _t(spark, folder, "reserve_defs"),
                                 F.col("name").contains(PURCHASE_MARKER))


def demand_response_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Misfiled battery rows removed; four demand-response blocks added at the import bus."""
    units = _t(spark, folder, "gen_units")
    bus = units.filter(F.col("name") == IMPORT_UNIT).agg(F.min("bus_id")).scalar()
    return edits.demand_response_cleanup(units, edits.demand_response_units(spark), bus)


def supply_stack(spark: SparkSession, folder: str) -> DataFrame:
    """Generators and batteries in one table with their capacity."""
    return fleet.supply_stack(_t(spark, folder, "gen_units"), _t(spark, folder, "storage_devices"))


def capacity_by_area_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Available capacity and unit counts per area and unit class, with area totals."""
    return fleet.capacity_by_area_class(_t(spark, folder, "gen_units"), _t(spark, folder, "grid_buses"))


def grid_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Connected islands of the bus network (label rounds are checkpointed to the shared folder)."""
    work_dir(spark)
    return network.grid_islands(_t(spark, folder, "grid_buses"), _t(spark, folder, "grid_lines"))


# Name rules for units whose fuel is missing everywhere: (substring, fuel, prime mover),
# tried in this order, matched ignoring case.
NAME_FUEL_RULES = [
    ("Rooftop", "SOLAR", "PVe"),
    ("Solar", "SOLAR", "PVe"),
    ("Wind", "WIND", "WT"),
    ("Hydro", "WATER", "HY"),
    ("Dam", "WATER", "HY"),
    ("Geothermal", "GEOTHERMAL", "ST"),
    ("Battery", "OTHER", "BA"),
    ("Purchase", "OTHER", "OT"),
]


def infer_fuel(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing fuels and prime movers: device map, then fuel map, then name rules.

    The device map is learnt from the export itself: a unit name whose other
    rows carry exactly one fuel lends it to its rows without one.  The fuel
    map recodes every exported fuel label to its canonical spelling
    (trimmed, upper case, hydrogen and waste heat folded into OTHER).  Units
    still without a fuel fall to ``NAME_FUEL_RULES``.
    """
    units = _t(spark, folder, "gen_units")
    cleaned = F.upper(F.trim("fuel"))
    device_map = (units.filter(F.col("fuel").isNotNull())
                  .groupBy("name").agg(F.count_distinct(cleaned).alias("_n"), F.max(cleaned).alias("_f"))
                  .filter(F.col("_n") == 1)
                  .join(units.filter(F.col("fuel").isNull()).select("name").distinct(), "name", "left_semi")
                  .select("name", clean_fuel("_f").alias("fuel"), F.lit(None).cast("string").alias("prime_mover")))
    fuel_map = (units.select(F.col("fuel").alias("raw_fuel")).filter(F.col("raw_fuel").isNotNull()).distinct()
                .select("raw_fuel", clean_fuel("raw_fuel").alias("fuel"),
                        F.lit(None).cast("string").alias("prime_mover")))
    rules = spark.createDataFrame([(p, f, pm, i) for i, (p, f, pm) in enumerate(NAME_FUEL_RULES)],
                                  "pattern string, fuel string, prime_mover string, priority int")
    return fleet.infer_fuel(units, device_map, fuel_map, rules)


def classify_units(spark: SparkSession, folder: str) -> DataFrame:
    """Component kind of every generator row by the study's (fuel, prime mover) mapping."""
    rules = spark.createDataFrame(GENERATOR_KIND_RULES, "kind string, fuel string, prime_mover string")
    return fleet.classify_units(_t(spark, folder, "gen_units"), rules)


def curate_system(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build and curate the study system end to end, write it, and report capacity by kind.

    Steps, in the order the study applies them: type the generator export
    into canonical units with bus areas; switch market purchases off; make
    the listed steam units geothermal; price the tuning (purchase) units
    flat; remove misfiled battery rows and add the demand-response blocks at
    the import unit's bus; attach outage statistics (after the replacements,
    since the statistics name the new units).  Buses with their own areas,
    area interchanges, folded batteries starting at one third charge, reserve
    memberships and the curated units are written as one folder per table.
    Returns (kind, n_units, mw) of the available curated fleet.
    """
    out_dir = out_dir or new_run_dir(spark, "curated_system")
    raw = _t(spark, folder, "gen_units")
    # The buses' own areas come first, so that units and interchanges name the areas of the written bus table.
    buses = edits.derive_areas(_t(spark, folder, "grid_buses"))
    units, _ = fleet.build_fleet(raw, buses)
    units = curation.with_edit_columns(units)
    purchases = F.col("name").contains(PURCHASE_MARKER)
    units = curation.switch_availability(units, purchases & (F.col("kind") == "ThermalStandard"), False)
    units = curation.make_geothermal(units, F.col("name").contains(STEAM_MARKER))
    units = curation.flat_price(units, purchases, edits.TUNING_PRICE)
    misfiled_names = (raw.filter(F.col("unit_type") != "BA").select("name").distinct())
    removed = units.filter(F.col("kind") == "EnergyReservoirStorage").join(misfiled_names, "name", "left_semi")
    import_bus = raw.filter(F.col("name") == IMPORT_UNIT).agg(F.min("bus_id")).scalar()
    dr = edits.demand_response_units(spark).select(
        F.lit("ThermalStandard").alias("kind"), "name", import_bus.cast("int").alias("bus_id"),
        F.lit(True).alias("available"), "fuel", F.col("unit_type").alias("prime_mover"), "min_mw", "max_mw",
        F.lit(0.0).alias("fuel_cost"), F.lit(0.0).alias("vom_cost"), F.lit(0.0).alias("start_up"),
        F.lit(0.0).alias("fixed_cost"), "flat_cost")
    dr = dr.join(buses.select("bus_id", "area"), "bus_id", "left")
    units = curation.replace_units(units, removed, dr)
    units = curation.with_outage_rates(units, with_row_ordinal(_t(spark, folder, "outage_stats")))
    tables = {
        "units": units.select(*curation.CURATED_COLUMNS),
        "buses": buses,
        "interchanges": network.build_interchanges(_t(spark, folder, "grid_lines"), buses),
        "storage": edits.override_storage(edits.fold_devices(_t(spark, folder, "storage_devices")),
                                          spark.createDataFrame([], "device_name string, discharge_max_mw double")),
        "reserve_members": edits.assign_reserves(raw, _t(spark, folder, "reserve_defs"), purchases),
    }
    for name, df in tables.items():
        write_parquet(df, f"{out_dir}/{name}")
    return curation.capacity_by_kind(spark.read.parquet(f"{out_dir}/units"))


def select_components(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the study's standing component groups."""
    return fleet.component_groups(_t(spark, folder, "gen_units"), _t(spark, folder, "storage_devices"))


def thermal_fleet_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the simulation-ready thermal table and return it."""
    out_dir = out_dir or new_run_dir(spark, "thermal_fleet")
    write_parquet(fleet.thermal_fleet(_t(spark, folder, "gen_units"), _t(spark, folder, "heat_rate_coefficients"),
                                      with_row_ordinal(_t(spark, folder, "outage_stats"))), f"{out_dir}/units")
    return spark.read.parquet(f"{out_dir}/units")


def validate_study_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check the study's tables, write every failing item with its check, and return the counts of all checks."""
    out_dir = out_dir or new_run_dir(spark, "study_checks")
    names = ["gen_units", "grid_buses", "grid_lines", "outage_stats", "weather_profiles", "area_load", "adequacy_runs", "dispatch_results"]
    found = checks.study_checks(*[_t(spark, folder, name) for name in names])
    failing = [items.select(F.lit(name).alias("check"), "item") for name, (_, items) in found.items()]
    write_parquet(reduce(DataFrame.unionByName, failing), f"{out_dir}/failing")
    n_failed = spark.read.parquet(f"{out_dir}/failing").groupBy("check").agg(F.count("*").alias("n_failed"))
    totals = reduce(DataFrame.unionByName, [total.select(F.lit(name).alias("check"), "n_checked") for name, (total, _) in found.items()])
    return totals.join(n_failed, "check", "left").select("check", F.col("n_checked").cast("long"), F.coalesce("n_failed", F.lit(0)).alias("n_failed"))
