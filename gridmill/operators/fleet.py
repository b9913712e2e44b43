"""Fleet curation: typing the raw generator and storage exports, and fleet reports.

The fleet tables are dimensions (hundreds to thousands of rows per utility),
so joins among them are broadcast by Spark's size-based planning; nothing
here is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.functions.curves import between_points, curve_ok, fitted_heat
from gridmill.functions.fleet import clean_fuel, is_thermal, parse_available, unit_class, unit_kind
from gridmill.sources.tables import first_by_ordinal


UNIT_COLUMNS = ["kind", "name", "bus_id", "area", "available", "fuel", "prime_mover", "min_mw", "max_mw",
                "fuel_cost", "vom_cost", "start_up", "fixed_cost", "curve"]


def curve_pairs(xs="curve_mw", hs="curve_heat") -> Column:
    """(mw, heat) pairs zipped in list order; null if either list is null or lengths differ."""
    x, h = F.col(xs), F.col(hs)
    zipped = F.zip_with(x, h, lambda m, q: F.struct(m.alias("mw"), q.alias("heat")))
    return F.when(x.isNotNull() & h.isNotNull() & (F.size(x) == F.size(h)), zipped)


def typed_units(units: DataFrame) -> DataFrame:
    """Raw generator rows typed into the canonical unit columns (no bus join yet)."""
    return units.select(
        unit_kind("unit_type", "name").alias("kind"), "name", "bus_id",
        parse_available("available").alias("available"), clean_fuel("fuel").alias("fuel"),
        F.col("unit_type").alias("prime_mover"), "min_mw", "max_mw",
        F.coalesce("fuel_price", F.lit(0.0)).alias("fuel_cost"), F.col("vom_price").alias("vom_cost"),
        F.coalesce("startup_cost", F.lit(0.0)).alias("start_up"), "fixed_cost",
        curve_pairs().alias("curve"))


def build_fleet(units: DataFrame, buses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical unit table keyed by (kind, name), and the quarantined raw rows.

    Rows whose bus is unknown are quarantined with reason ``unknown_bus``.
    When two rows give one (kind, name), the one with the smaller prime mover
    is kept.
    """
    bus_area = buses.select("bus_id", "area")
    typed = typed_units(units)
    kept = typed.join(bus_area, "bus_id", "inner")
    others = [c for c in UNIT_COLUMNS if c not in ("kind", "name", "prime_mover")]
    best = F.min(F.struct("prime_mover", *others)).alias("_u")
    fleet = (kept.groupBy("kind", "name").agg(best)
             .select("kind", "name", *[F.col(f"_u.{c}").alias(c) for c in ["prime_mover", *others]])
             .select(*UNIT_COLUMNS))
    quarantine = (units.join(bus_area.select("bus_id"), "bus_id", "left_anti")
                  .withColumn("reason", F.lit("unknown_bus")))
    return fleet, quarantine


def collapse_storage_pairs(storage: DataFrame) -> DataFrame:
    """Fold the head and tail export rows of each battery into one device row."""
    head = F.col("name").endswith("_head")

    def shared(c: str) -> Column:
        agree = (F.min(c) == F.max(c)) & (F.count(c) == F.count("*"))
        return F.when(agree, F.max(c)).otherwise(F.coalesce(F.max(F.when(head, F.col(c))), F.max(c)))

    return (storage.groupBy("device_name")
            .agg(shared("bus_id").alias("bus_id"),
                 F.bool_or(parse_available("available")).alias("available"),
                 shared("input_efficiency").alias("input_efficiency"),
                 shared("output_efficiency").alias("output_efficiency"),
                 F.max("storage_capacity_mwh").alias("energy_mwh"),
                 F.max("input_limit_max").alias("charge_max_mw"),
                 F.max("output_limit_max").alias("discharge_max_mw"),
                 F.count("*").alias("n_rows")))


def nameplate_capacity(units: DataFrame, storage: DataFrame) -> DataFrame:
    """Installed capacity of available generators and batteries, per resource."""
    gens = (units.filter(parse_available("available"))
            .groupBy(F.col("name").alias("resource"))
            .agg(F.sum("max_mw").alias("mw_capacity"))
            .select("resource", F.lit("generator").alias("resource_type"), "mw_capacity"))
    batteries = (storage.groupBy(F.col("device_name").alias("resource"))
                 .agg(F.bool_or(parse_available("available")).alias("available"),
                      F.max("output_limit_max").alias("mw_capacity"))
                 .filter("available")
                 .select("resource", F.lit("storage").alias("resource_type"), "mw_capacity"))
    return gens.unionByName(batteries)


def supply_stack(units: DataFrame, storage: DataFrame) -> DataFrame:
    """Every generator (name, unit_type) and every battery with its capacity."""
    gens = (units.groupBy("name", "unit_type").agg(F.max("max_mw").alias("mw"))
            .select("name", "unit_type", F.lit("generator").alias("source"), "mw"))
    batteries = (storage.groupBy(F.col("device_name").alias("name"))
                 .agg(F.max("output_limit_max").alias("mw"))
                 .select("name", F.lit("BA").alias("unit_type"), F.lit("storage").alias("source"), "mw"))
    return gens.unionByName(batteries)


def capacity_by_area_class(units: DataFrame, buses: DataFrame) -> DataFrame:
    """Available capacity and unit counts per (area, unit class), plus area 'ALL' per class.

    One aggregation with two grouping sets.
    """
    rows = (units.filter(parse_available("available"))
            .join(buses.select("bus_id", F.col("area").alias("_area")), "bus_id", "left")
            .select(F.coalesce("_area", F.lit("UNASSIGNED")).alias("area"),
                    unit_class("unit_type").alias("unit_class"), "max_mw"))
    agg = rows.groupingSets([["area", "unit_class"], ["unit_class"]], "area", "unit_class") \
        .agg(F.count("*").alias("n_units"), F.sum("max_mw").alias("mw"))
    return agg.select(F.coalesce("area", F.lit("ALL")).alias("area"), "unit_class", "n_units", "mw")


def outage_rate(efor="efor", mttr="mttr_h") -> Column:
    """Hourly failure probability EFOR / (MTTR x (1 - EFOR)); 0 when MTTR or EFOR is 0."""
    e, m = F.col(efor), F.col(mttr)
    return F.when((m == 0) | (e == 0), F.lit(0.0)).otherwise(F.try_divide(e, m * (F.lit(1.0) - e)))


def attach_outage_rates(units: DataFrame, stats_with_ordinal: DataFrame) -> DataFrame:
    """Repair time and failure probability per generator name (first exact match in file order)."""
    first = first_by_ordinal(stats_with_ordinal.select("item", "mttr_h", "efor", "row_ordinal"), "item")
    names = units.select("name").distinct()
    return (names.join(first, names["name"] == first["item"], "left")
            .select("name", F.col("item").isNotNull().alias("matched"), "mttr_h", "efor",
                    F.when(F.col("item").isNotNull(), outage_rate()).alias("p_fail")))


def unmatched_outage_keys(units: DataFrame, stats: DataFrame) -> DataFrame:
    """Generators without statistics and statistics naming no generator, with near matches."""
    names = units.select(F.col("name").alias("key_value")).distinct()
    items = stats.select(F.col("item").alias("key_value")).distinct()

    def norm(df: DataFrame) -> DataFrame:
        return df.select(F.lower(F.trim("key_value")).alias("_norm")).distinct() \
            .withColumn("near_match", F.lit(True))

    def side(left: DataFrame, right: DataFrame, label: str) -> DataFrame:
        missing = left.join(right, "key_value", "left_anti")
        return (missing.withColumn("_norm", F.lower(F.trim("key_value")))
                .join(norm(right), "_norm", "left")
                .select(F.lit(label).alias("side"), "key_value",
                        F.coalesce("near_match", F.lit(False)).alias("near_match")))

    return side(names, items, "unit_without_stats").unionByName(side(items, names, "stats_without_unit"))


def units_missing_fuel_price(units: DataFrame) -> DataFrame:
    """Thermal generator rows lacking a fuel price or a fuel curve."""
    missing_price = F.col("fuel_price").isNull()
    missing_curve = F.col("curve_mw").isNull() | F.col("curve_heat").isNull()
    return (units.filter(is_thermal("unit_type") & (missing_price | missing_curve))
            .select("name", "unit_type", missing_price.alias("missing_price"),
                    missing_curve.alias("missing_curve"))
            .dropDuplicates(["name", "unit_type"]))


def infer_fuel(units: DataFrame, device_map: DataFrame, fuel_map: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Fill missing fuel and prime mover by three rule tiers, first hit wins.

    ``device_map`` (name, fuel, prime_mover) names single devices;
    ``fuel_map`` (raw_fuel, fuel, prime_mover) recodes an exported fuel label;
    ``name_rules`` (pattern, fuel, prime_mover, priority) matches a
    case-insensitive substring of the unit name, lowest priority first.  A
    value given in the export is kept; only nulls are filled.  All three rule
    tables are configuration-sized and joined by broadcast; the substring rules
    are a broadcast theta join whose hits are reduced to one per row.
    """
    dev = device_map.select("name", F.col("fuel").alias("_dev_fuel"),
                                                F.col("prime_mover").alias("_dev_pm"))
    fmap = fuel_map.select(F.col("raw_fuel").alias("fuel"), F.col("fuel").alias("_map_fuel"),
                                                F.col("prime_mover").alias("_map_pm"))
    rules = name_rules.select("pattern", F.col("fuel").alias("_rule_fuel"),
                                                   F.col("prime_mover").alias("_rule_pm"), "priority")
    hits = (units.select("name").distinct()
            .join(rules, F.instr(F.lower(F.col("name")), F.lower(F.col("pattern"))) > 0)
            .groupBy("name")
            .agg(F.min(F.struct("priority", "_rule_fuel", "_rule_pm")).alias("_hit"))
            .select("name", F.col("_hit._rule_fuel").alias("_rule_fuel"), F.col("_hit._rule_pm").alias("_rule_pm")))
    joined = units.join(dev, "name", "left").join(fmap, "fuel", "left").join(hits, "name", "left")
    fuel = F.coalesce(F.col("_dev_fuel"), F.col("_map_fuel"), F.col("fuel"), F.col("_rule_fuel"))
    pm = F.coalesce(F.col("unit_type"), F.col("_dev_pm"), F.col("_map_pm"), F.col("_rule_pm"))
    source = (F.when(F.col("_dev_fuel").isNotNull(), F.lit("device_map"))
              .when(F.col("_map_fuel").isNotNull(), F.lit("fuel_map"))
              .when(F.col("fuel").isNotNull(), F.lit("export"))
              .when(F.col("_rule_fuel").isNotNull(), F.lit("name_rule"))
              .otherwise(F.lit("unresolved")))
    return joined.select("name", F.col("unit_type").alias("unit_type_export"), F.col("fuel").alias("fuel_export"),
                         fuel.alias("fuel"), pm.alias("unit_type"), source.alias("fuel_source"))


def remap_prime_mover(units: DataFrame, mapping_with_ordinal: DataFrame) -> DataFrame:
    """Thermal units take the prime mover of the first mapping row naming them.

    ``mapping_with_ordinal`` has (name, prime_mover, row_ordinal); repeated
    names in the mapping resolve to their first row in file order.  Units of
    other classes, and thermal units the mapping does not name, keep theirs.
    """
    first = first_by_ordinal(mapping_with_ordinal.select("name", "prime_mover", "row_ordinal"), "name")
    thermal = is_thermal("unit_type")
    joined = units.join(first.withColumnRenamed("prime_mover", "_mapped"),
                        "name", "left")
    remapped = thermal & F.col("_mapped").isNotNull()
    return joined.select("name", F.col("unit_type").alias("unit_type_export"),
                         F.when(remapped, F.col("_mapped")).otherwise(F.col("unit_type")).alias("unit_type"),
                         remapped.alias("remapped"), "max_mw")


def classify_units(units: DataFrame, rules: DataFrame) -> DataFrame:
    """Component kind of every generator row from (fuel, prime mover) rules.

    ``rules`` (kind, fuel, prime_mover) treat null as a wildcard.  Fuel and
    prime mover are compared trimmed and upper case.  Three broadcast left
    joins, one per rule tier, replace a per-row search: a rule naming both
    wins, then one naming the prime mover only, then one naming the fuel only.
    ``tier`` says which matched; unmatched rows keep a null kind.
    """
    key_fuel, key_pm = F.upper(F.trim("fuel")), F.upper(F.trim("unit_type"))
    r = rules.select("kind", F.upper(F.trim("fuel")).alias("rf"), F.upper(F.trim("prime_mover")).alias("rp"))
    both = r.filter(F.col("rf").isNotNull() & F.col("rp").isNotNull()) \
        .groupBy("rf", "rp").agg(F.first("kind").alias("_k_both"))
    by_pm = r.filter(F.col("rf").isNull() & F.col("rp").isNotNull()).groupBy("rp").agg(F.first("kind").alias("_k_pm"))
    by_fuel = r.filter(F.col("rf").isNotNull() & F.col("rp").isNull()) \
        .groupBy("rf").agg(F.first("kind").alias("_k_fuel"))
    keyed = units.select("name", "unit_type", "fuel", key_fuel.alias("rf"), key_pm.alias("rp"))
    joined = (keyed.join(both, ["rf", "rp"], "left")
              .join(by_pm, "rp", "left")
              .join(by_fuel, "rf", "left"))
    tier = (F.when(F.col("_k_both").isNotNull(), F.lit("fuel_and_prime_mover"))
            .when(F.col("_k_pm").isNotNull(), F.lit("prime_mover"))
            .when(F.col("_k_fuel").isNotNull(), F.lit("fuel")).otherwise(F.lit("unmatched")))
    return joined.select("name", "unit_type", "fuel", F.coalesce("_k_both", "_k_pm", "_k_fuel").alias("kind"),
                         tier.alias("tier"))


def attach_fuel_curves(units: DataFrame, points: DataFrame) -> DataFrame:
    """Install piecewise heat curves from a long points table; keep the other costs.

    ``points`` (name, point, mw, heat) holds each unit's curve points, with
    ``point`` giving their order.  A unit that receives a curve gets it as
    ``curve_mw`` / ``curve_heat`` arrays in point order and a fixed cost of 0;
    fuel price, VOM and start cost are kept, and units without points keep
    their own curve and fixed cost.  The points are grouped per unit first,
    so the join with the units is one row per unit.
    """
    curves = (points.groupBy("name")
              .agg(F.array_sort(F.collect_list(F.struct("point", "mw", "heat"))).alias("_pts"))
              .select("name", F.transform("_pts", lambda p: p["mw"]).alias("_mw"),
                      F.transform("_pts", lambda p: p["heat"]).alias("_heat")))
    joined = units.join(curves, "name", "left")
    got = F.col("_mw").isNotNull()
    return joined.withColumns({
        "curve_mw": F.when(got, F.col("_mw")).otherwise(F.col("curve_mw")),
        "curve_heat": F.when(got, F.col("_heat")).otherwise(F.col("curve_heat")),
        "fixed_cost": F.when(got, F.lit(0.0)).otherwise(F.col("fixed_cost")),
    }).drop("_mw", "_heat")


def thermal_fleet(units: DataFrame, fitted_curves: DataFrame, stats_with_ordinal: DataFrame) -> DataFrame:
    """Thermal units ready for simulation: prime mover, heat curve form, cost at full load and outage data.

    Parts of combined-cycle plants count as combined cycle.  Curve points win over a fitted curve, which is quadratic or
    linear.  ``missing`` names what a unit lacks: curve, fuel_price, outage.
    """
    rows = units.filter(is_thermal()).dropDuplicates(["name", "unit_type"])
    rates = attach_outage_rates(rows, stats_with_ordinal).drop("efor")
    joined = rows.join(fitted_curves.select("name", "heat_rate_a0", "heat_rate_a1", "heat_rate_a2"), "name", "left").join(rates, "name")
    form = (F.when(curve_ok("curve_mw", "curve_heat", 2), "points").when(F.col("heat_rate_a1").isNull(), "none")
            .when(F.col("heat_rate_a2").isNull(), "linear").otherwise("quadratic"))
    heat = F.when(F.col("curve_form") == "points", between_points("curve_mw", "curve_heat", "max_mw")) \
        .otherwise(fitted_heat("heat_rate_a0", "heat_rate_a1", "heat_rate_a2", "max_mw"))
    cost = F.try_divide(F.col("full_load_heat") * F.coalesce("fuel_price", F.lit(0.0)), F.col("max_mw")) + F.coalesce("vom_price", F.lit(0.0))
    lacks = F.array_compact(F.array(F.when(F.col("curve_form") == "none", "curve"), F.when(F.col("fuel_price").isNull(), "fuel_price"),
                                    F.when(~F.col("matched"), "outage")))
    return (joined.withColumn("curve_form", form).withColumn("full_load_heat", heat)
            .select("name", "unit_type", F.when(F.upper("unit_type").isin("CA", "CS"), "CC").otherwise(F.col("unit_type")).alias("prime_mover"),
                    "curve_form", "full_load_heat", cost.alias("full_load_cost"), "mttr_h", "p_fail", lacks.alias("missing")))


def component_groups(units: DataFrame, storage: DataFrame) -> DataFrame:
    """Members of the study's standing groups; a unit belongs to every group that fits, available or not.

    ``n_rows`` counts the export rows that put the name into the group.
    """
    kind, mover = unit_kind(), F.lower("unit_type")
    groups = {
        "generators": kind != "EnergyReservoirStorage",
        "thermal": kind == "ThermalStandard",
        "renewable": kind == "RenewableDispatch",
        "solar": (kind == "RenewableDispatch") & (mover == "pve"),
        "wind": (kind == "RenewableDispatch") & (mover == "wt"),
        "rooftop": kind == "RenewableNonDispatch",
        "hydro": kind == "HydroDispatch",
        "purchases": (kind == "ThermalStandard") & F.col("name").contains("Purchases"),
        "storage": kind == "EnergyReservoirStorage",
    }
    fitting = F.array_compact(F.array(*[F.when(fits, F.lit(group)) for group, fits in groups.items()]))
    members = units.select(F.explode(fitting).alias("component_group"), "name").unionByName(
        storage.select(F.lit("storage").alias("component_group"), F.col("device_name").alias("name")))
    return members.groupBy("component_group", "name").agg(F.count("*").alias("n_rows"))
