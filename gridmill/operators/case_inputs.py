"""Hourly inputs of production-cost cases, bound through a series manifest.

What a case needs follows from its realised results: a fuel price for every thermal unit, a limit for every market
purchase and hydro unit, a requirement for every upward reserve, in every hour that the case covers.  Pointers of the
manifest say which series serves which need.  They are chosen before hours are laid out, so the hourly series meet the
hourly needs in one join, and a unit without a price of its own simply points to the shared fallback series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.operators.components import FUEL_PRICE, MAX_ACTIVE_POWER, REQUIREMENT
from gridmill.operators.dispatch import realised_rows, select_results

FROM_FILE, FROM_FALLBACK = "file", "fallback"
PURCHASES = "Purchases"
SERIES = ["component", "series", "of_case"]


def case_scope(results: DataFrame, stage: str = "DA") -> DataFrame:
    """The hours (``ts``) and the units (``kind``, ``name``) with realised rows in each case, from one pass over the results."""
    rows = realised_rows(select_results(results, stage))
    found = rows.groupingSets([["case_id", "ts"], ["case_id", "kind", "name"]], "case_id", "ts", "kind", "name")
    return found.agg(F.count("*").alias("rows"))


def needed_series(scope: DataFrame, reserves: DataFrame) -> DataFrame:
    """(case_id, component, series) that each case needs.

    ``reserves`` is configuration, a few rows: the names of its upward reserves are read on the Spark driver.
    """
    thermal = F.col("kind") == "ThermalStandard"
    limited = (thermal & F.col("name").contains(PURCHASES)) | (F.col("kind") == "HydroDispatch")
    series = F.array_compact(F.array(F.when(thermal, F.lit(FUEL_PRICE)), F.when(limited, F.lit(MAX_ACTIVE_POWER))))
    of_units = scope.filter("name is not null").select("case_id", F.col("name").alias("component"), F.explode(series).alias("series"))
    upward = [row["name"] for row in reserves.filter(F.lower("direction") == "up").select("name").distinct().collect()]
    names = F.array(*map(F.lit, upward)).cast("array<string>")
    of_reserves = scope.select("case_id").distinct().select("case_id", F.explode(names).alias("component"), F.lit(REQUIREMENT).alias("series"))
    return of_units.union(of_reserves).distinct()


def choose_pointers(needs: DataFrame, pointers: DataFrame, fallback_price: str) -> DataFrame:
    """Every need with the manifest series (``pointer``) that serves it and its ``source``.

    A pointer for one case goes before one for all cases.  A thermal unit without a price series takes that of the
    component ``fallback_price``.  Other needs without a pointer keep their hours, without values.
    """
    listed = pointers.select("component", "series", F.col("case_id").alias("of_case")).distinct()
    fits = F.col("of_case").isNull() | (F.col("of_case") == F.col("case_id"))
    served = needs.join(listed.withColumn("listed", F.lit(True)), ["component", "series"], "left").groupBy("case_id", "component", "series") \
        .agg(F.max(F.when(fits, F.col("listed"))).alias("listed"), F.max(F.when(fits, F.col("of_case"))).alias("of_case"))
    falls_back = F.col("listed").isNull() & (F.col("series") == FUEL_PRICE)
    pointer = F.struct(F.when(falls_back, F.lit(fallback_price)).otherwise(F.col("component")).alias("component"), "series", "of_case")
    return served.select("case_id", "component", "series", pointer.alias("pointer"),
                         F.when(falls_back, FROM_FALLBACK).otherwise(FROM_FILE).alias("source"))


def bind_inputs(scope: DataFrame, chosen: DataFrame, values: DataFrame) -> DataFrame:
    """(case_id, component, series, ts, value, source) for every need and every hour of its case.

    ``values`` are the manifest's series.  Where one is listed twice, the larger value of an hour counts.
    """
    hours = scope.filter("ts is not null").select("case_id", "ts")
    hourly = values.groupBy(F.col("name").alias("component"), "series", F.col("case_id").alias("of_case"), "ts").agg(F.max("value").alias("value"))
    needed = chosen.join(hours, "case_id").alias("needed")
    return needed.join(hourly.alias("hourly"), _same_series() & (F.col("needed.ts") == F.col("hourly.ts")), "left") \
        .select("needed.case_id", "needed.component", "needed.series", "needed.ts", "hourly.value", "needed.source")


def _same_series() -> Column:
    component, series, of_case = (F.col(f"needed.pointer.{part}").eqNullSafe(F.col(f"hourly.{part}")) for part in SERIES)
    return component & series & of_case


def unknown_pointers(pointers: DataFrame, units: DataFrame, reserves: DataFrame, fallback_price: str) -> DataFrame:
    """Pointers whose component is neither a unit nor a reserve; the fallback price belongs to no component."""
    known = units.select(F.col("name").alias("component")).union(reserves.select("name"))
    return pointers.filter(F.col("component") != fallback_price).join(known, "component", "left_anti")
