"""Edits of the canonical unit table that chain: each takes and returns the whole table.

The canonical table is the one ``fleet.build_fleet`` writes (kind, name,
bus_id, area, available, fuel, prime_mover, min_mw, max_mw, fuel_cost,
vom_cost, start_up, fixed_cost, curve).  Every edit is one projection or a
union, so a chain of edits is one narrow plan over the fleet; the fleet is a
dimension table and nothing here shuffles a fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.operators.fleet import UNIT_COLUMNS, outage_rate
from gridmill.sources.tables import first_by_ordinal

CURATED_COLUMNS = [*UNIT_COLUMNS, "flat_cost", "mttr_h", "p_fail"]


def with_edit_columns(units: DataFrame) -> DataFrame:
    """The canonical table with the columns edits fill (flat cost, outage parameters) added as nulls."""
    return units.withColumns({"flat_cost": F.lit(None).cast("double"), "mttr_h": F.lit(None).cast("int"),
                              "p_fail": F.lit(None).cast("double")})


def switch_availability(units: DataFrame, matched: Column, flag: bool) -> DataFrame:
    return units.withColumn("available", F.when(matched, F.lit(flag)).otherwise(F.col("available")))


def make_geothermal(units: DataFrame, matched: Column, fuel: str = "GEOTHERMAL") -> DataFrame:
    """Matched units burn ``fuel`` at zero fuel cost, unless they burn it already."""
    changed = matched & ~F.coalesce(F.col("fuel") == F.lit(fuel), F.lit(False))
    return units.withColumns({"fuel": F.when(changed, F.lit(fuel)).otherwise(F.col("fuel")),
                              "fuel_cost": F.when(changed, F.lit(0.0)).otherwise(F.col("fuel_cost"))})


def flat_price(units: DataFrame, matched: Column, price: float) -> DataFrame:
    """Matched units offer at a flat price with every other cost cleared and no curve."""
    def zero(c: str) -> Column:
        return F.when(matched, F.lit(0.0)).otherwise(F.col(c))

    return units.withColumns({"flat_cost": F.when(matched, F.lit(price)).otherwise(F.col("flat_cost")),
                              "vom_cost": zero("vom_cost"), "fixed_cost": zero("fixed_cost"),
                              "start_up": zero("start_up"), "fuel_cost": zero("fuel_cost"),
                              "curve": F.when(matched, F.lit(None)).otherwise(F.col("curve"))})


def replace_units(units: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Drop the (kind, name) keys of ``removed`` and append ``added`` (canonical columns, missing ones null)."""
    kept = units.join(removed.select("kind", "name").distinct(),
                      ["kind", "name"], "left_anti")
    extra = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(units.schema[c].dataType).alias(c)
                           for c in units.columns])
    return kept.unionByName(extra)


def with_outage_rates(units: DataFrame, stats_with_ordinal: DataFrame) -> DataFrame:
    """Repair time and hourly failure probability from the first statistics row naming the unit."""
    first = first_by_ordinal(stats_with_ordinal.select("item", "mttr_h", "efor", "row_ordinal"), "item")
    rates = first.select(F.col("item").alias("name"), F.col("mttr_h").alias("_mttr"), outage_rate().alias("_p"))
    return (units.join(rates, "name", "left")
            .withColumns({"mttr_h": F.coalesce("_mttr", "mttr_h"), "p_fail": F.coalesce("_p", "p_fail")})
            .drop("_mttr", "_p"))


def capacity_by_kind(units: DataFrame) -> DataFrame:
    """Available units and MW per kind of a curated fleet."""
    return (units.filter("available").groupBy("kind")
            .agg(F.count("*").alias("n_units"), F.sum("max_mw").alias("mw")))
