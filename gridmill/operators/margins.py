"""How close a dispatch runs to its limits: spare thermal capacity, interchanges and market purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.operators.dispatch import FLOW, INTERCHANGE_KIND, POWER, realized

PURCHASES = "Purchases"


def largest_capacity(units: DataFrame) -> DataFrame:
    """(name, capacity_mw): a name may stand in several rows of the fleet."""
    return units.groupBy("name").agg(F.max("max_mw").alias("capacity_mw"))


def reserve_shortage(results: DataFrame, units: DataFrame, required: DataFrame) -> DataFrame:
    """Spare capacity of the running thermal units in every realised hour, against the upward reserves required.

    ``required`` (hour_of_day, required_mw) sums up the reserves.  Every thermal unit except market purchases serves
    them all; a unit unknown to the fleet has nothing to spare.  Hours without a running unit stay.
    """
    serves = (F.col("quantity") == POWER) & (F.col("kind") == "ThermalStandard") & ~F.contains("name", F.lit(PURCHASES))
    runs = serves & (F.col("value") > 0)
    spare = F.greatest(F.col("capacity_mw") - F.col("value"), F.lit(0.0))
    hours = (realized(results).join(largest_capacity(units), "name", "left").groupBy("case_id", "stage", "ts")
             .agg(F.count_if(runs).alias("running_units"), F.coalesce(F.sum(F.when(runs, spare)), F.lit(0.0)).alias("spare_mw"))
             .withColumn("hour_of_day", F.hour("ts")))
    return (hours.join(required, "hour_of_day", "left").withColumn("required_mw", F.coalesce("required_mw", F.lit(0.0)))
            .select("case_id", "stage", "ts", "required_mw", "running_units", "spare_mw",
                    F.greatest(F.col("required_mw") - F.col("spare_mw"), F.lit(0.0)).alias("shortage_mw")))


def congestion(flow_results: DataFrame, lines: DataFrame, results: DataFrame, units: DataFrame) -> DataFrame:
    """Use of every interchange, by direction, and of every market purchase, and the hours at their limit.

    Flows against a direction count as 0 there.  Hours without a limit above 0 are left out.
    """
    series = ["case_id", "stage", "direction", "name"]
    flows = realized(flow_results.filter((F.col("quantity") == FLOW) & (F.col("kind") == INTERCHANGE_KIND)))
    ways = F.explode(F.array(*[F.struct(F.lit(way).alias("direction"), (F.col("value") * sign).alias("flow"), F.abs(rating).alias("limit_mw"))
                               for way, sign, rating in [("forward", 1, "rating_up"), ("reverse", -1, "rating_down")]]))
    between = (flows.filter(F.col("value").isNotNull()).join(lines.select("name", "rating_up", "rating_down"), "name")
               .select("case_id", "stage", "name", ways.alias("w")).select("case_id", "stage", "w.direction", "name", "w.flow", "w.limit_mw"))
    bought = realized(results.filter((F.col("quantity") == POWER) & (F.col("kind") == "ThermalStandard") & F.contains("name", F.lit(PURCHASES))))
    imports = (bought.filter(F.col("value").isNotNull()).join(largest_capacity(units), "name")
               .select("case_id", "stage", F.lit("import").alias("direction"), "name", F.col("value").alias("flow"), F.col("capacity_mw").alias("limit_mw")))
    return (between.unionByName(imports).filter(F.col("limit_mw") > 0).withColumn("flow", F.greatest("flow", F.lit(0.0)))
            .groupBy(*series).agg(F.count("*").alias("n_hours"), F.count_if(F.col("flow") >= F.col("limit_mw")).alias("limit_hours"),
                                  F.sum("flow").alias("energy_mwh"), (F.sum("flow") / F.sum("limit_mw")).alias("use")))
