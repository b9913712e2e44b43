"""Production-cost (dispatch) result analytics.

``dispatch_results`` is the long form of a rolling-horizon simulator's output:
one row per (case_id, stage, quantity, kind, name, initial_time, ts) with the
window start ``initial_time`` and a 48-hour horizon every 24 hours.  Only the
first ``interval`` hours of each window are realised; the rest is look-ahead.

Plan shape: realised rows are hash-partitioned once on (case_id, ts).  Every
later grouping that contains (case_id, ts) - de-duplication, per-hour pivots
of available versus dispatched power, per-hour category sums - reuses that
partitioning, and a (case, hour) group holds at most one row per component
and quantity, so a component with a large share of all rows is still spread
over all hours.  Per-unit time windows are partitioned by (case_id, name): a
partition then holds one unit's realised hours of one case (bounded by the
study year), never a skewed key's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.functions.calendar import study_start
from gridmill.functions.fleet import clean_fuel
from gridmill.operators.asof import last_known
from gridmill.sources.tables import spread

SERIES_KEY = ["case_id", "stage", "quantity", "kind", "name"]
ARRIVAL_KEY = [*SERIES_KEY, "initial_time", "ts"]
UNIT_KEY = ["case_id", "kind", "name"]

POWER = "ActivePowerVariable"
AVAILABLE = "ActivePowerTimeSeriesParameter"
COST = "ProductionCostExpression"
ON = "OnVariable"

# Hours of a day (hour-beginning) in the peak block.
PEAK_HOURS = (6, 21)

CURTAILMENT_EPSILON = 1e-6
STORED_TOLERANCE = 1e-6



def realized(results: DataFrame, interval_hours: int = 24) -> DataFrame:
    """Realised values: each window's first ``interval_hours``, look-ahead dropped.

    Repeated deliveries count once (latest arrival); where windows overlap the
    later window wins.  One row per (case_id, stage, quantity, kind, name, ts).
    """
    return _latest_window(realised_rows(results, interval_hours))


def realised_rows(results: DataFrame, interval_hours: int = 24) -> DataFrame:
    """Rows in the first ``interval_hours`` of their window, repeated deliveries included."""
    return results.filter((F.col("ts") >= F.col("initial_time")) & (F.col("ts") < _realised_until(interval_hours)))


def look_ahead(results: DataFrame, interval_hours: int = 24) -> DataFrame:
    """What each window foresaw beyond its realised hours; where windows overlap the later window wins."""
    return _latest_window(results.filter(F.col("ts") >= _realised_until(interval_hours)))


def _realised_until(interval_hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(interval_hours), F.col("initial_time"))


def _latest_window(kept: DataFrame) -> DataFrame:
    best = F.max(F.struct("initial_time", "written_at", "value")).alias("_b")
    return (kept.repartition("case_id", "ts")
            .groupBy(*SERIES_KEY, "ts").agg(best)
            .select(*SERIES_KEY, "ts", F.col("_b.value").alias("value")))


def fuel_by_name(units: DataFrame) -> DataFrame:
    """A component's fuel category: its one cleaned fuel, else UNKNOWN."""
    fuels = units.select("name", clean_fuel("fuel").alias("fuel"))
    return (fuels.groupBy("name")
            .agg(F.count_distinct("fuel").alias("_n"), F.max("fuel").alias("_f"))
            .select("name", F.when(F.col("_n") == 1, F.col("_f")).otherwise(F.lit("UNKNOWN")).alias("fuel")))


def available_vs_dispatched(real: DataFrame) -> DataFrame:
    """Dispatchable-renewable hours with both available and dispatched power."""
    rd = real.filter(F.col("kind") == "RenewableDispatch")
    return (rd.groupBy("case_id", "name", "ts")
            .agg(F.max(F.when(F.col("quantity") == AVAILABLE, F.col("value"))).alias("available"),
                 F.max(F.when(F.col("quantity") == POWER, F.col("value"))).alias("dispatched"))
            .filter(F.col("available").isNotNull() & F.col("dispatched").isNotNull())
            .withColumn("curtailed", F.greatest(F.col("available") - F.col("dispatched"), F.lit(0.0))))


def curtailment(results: DataFrame) -> DataFrame:
    """Hourly curtailment of each dispatchable renewable unit."""
    return available_vs_dispatched(realized(results)).select(
        "case_id", "name", "ts", "available", "dispatched", "curtailed")


def curtailment_periods(results: DataFrame, epsilon: float = CURTAILMENT_EPSILON) -> DataFrame:
    """Continuous periods of positive curtailment per unit and case."""
    c = available_vs_dispatched(realized(results)).filter(F.col("curtailed") > F.lit(epsilon))
    hour_no = F.timestamp_diff("HOUR", study_start(), F.col("ts"))
    island = hour_no - F.row_number().over(Window.partitionBy("case_id", "name").orderBy("ts"))
    return (c.withColumn("island", island)
            .groupBy("case_id", "name", "island")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("last_ts"),
                 F.count("*").alias("hours"), F.sum("curtailed").alias("mwh"))
            .select("case_id", "name", "start_ts",
                    F.timestamp_add("HOUR", F.lit(1), F.col("last_ts")).alias("end_ts"), "hours", "mwh"))


def generation_by_fuel(results: DataFrame, units: DataFrame) -> DataFrame:
    """Hourly realised generation per fuel category, plus BTM and CURTAILMENT.

    Available and dispatched power of a unit meet in one row, which gives every category it adds to.
    """
    rows = realized(results.filter(F.col("quantity").isin(POWER, AVAILABLE)))

    def power(quantity: str, name: str) -> list[Column]:
        here = F.col("quantity") == quantity
        return [F.max(F.when(here, F.col("value"))).alias(name), F.bool_or(here).alias(f"has_{name}")]

    hourly = (rows.groupBy("case_id", "ts", "stage", "kind", "name").agg(*power(POWER, "dispatched"), *power(AVAILABLE, "available"))
              .join(fuel_by_name(units), "name", "left"))

    def part(applies: Column, category: Column, mw: Column) -> Column:
        return F.when(applies, F.struct(category.alias("category"), mw.alias("mw")))

    curtailed = F.greatest(F.col("available") - F.col("dispatched"), F.lit(0.0))
    both = F.col("available").isNotNull() & F.col("dispatched").isNotNull()
    parts = F.array_compact(F.array(
        part(F.col("has_dispatched"), F.coalesce("fuel", F.lit("UNKNOWN")), F.col("dispatched")),
        part(F.col("has_available") & (F.col("kind") == ROOFTOP_KIND), F.lit("BTM"), F.col("available")),
        part(both & (F.col("kind") == "RenewableDispatch"), F.lit("CURTAILMENT"), curtailed)))
    return (hourly.select("case_id", "ts", F.explode(parts).alias("p"))
            .groupBy("case_id", "ts", "p.category").agg(F.sum("p.mw").alias("mw")))


def peak_offpeak(results: DataFrame, peak_hours: tuple[int, int] = PEAK_HOURS) -> DataFrame:
    """Realised energy per unit in the peak and off-peak blocks of each case."""
    lo, hi = peak_hours
    block = F.when(F.hour("ts").between(lo, hi), F.lit("peak")).otherwise(F.lit("offpeak"))
    return (realized(results).filter(F.col("quantity") == POWER)
            .withColumn("block", block)
            .groupBy("case_id", "kind", "name", "block")
            .agg(F.sum("value").alias("mwh"), F.count("*").alias("hours")))


def slice_forecasts(results: DataFrame, start: str = "2030-03-01 00:00:00", count: int = 7) -> DataFrame:
    """The first ``count`` forecast windows at or after ``start`` of every series.

    Windows are summarised first (one row per series and window), so the rank
    window only sees one row per window.
    """
    steps = (results.filter(F.col("initial_time") >= F.expr(f"TIMESTAMP_NTZ'{start}'"))
             .select(*SERIES_KEY, "initial_time", "ts"))
    windows = (spread(steps, [*SERIES_KEY, "initial_time"], results.count())
               .groupBy(*SERIES_KEY, "initial_time")
               .agg(F.count_distinct("ts").alias("n_steps"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts")))
    rank = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("initial_time"))
    return (windows.withColumn("window_rank", rank.cast("int"))
            .filter(F.col("window_rank") <= count)
            .select(*SERIES_KEY, "initial_time", "window_rank", "n_steps", "first_ts", "last_ts"))


def report_totals(real: DataFrame) -> DataFrame:
    """Per case, quantity and kind: components, hours, total and null count."""
    return (real.groupBy("case_id", "quantity", "kind")
            .agg(F.count_distinct("name").alias("n_components"),
                 F.count_distinct("ts").alias("n_hours"),
                 F.sum("value").alias("total"),
                 F.count_if(F.col("value").isNull()).alias("n_null")))


# Quantities of battery output and input in dispatch results.
STORAGE_KIND = "EnergyReservoirStorage"
DISCHARGE = "ActivePowerOutVariable"
CHARGE = "ActivePowerInVariable"
INTERCHANGE_KIND = "AreaInterchange"
FLOW = "FlowActivePowerVariable"
GENERATING_KINDS = ["ThermalStandard", "RenewableDispatch", "HydroDispatch"]
ROOFTOP_KIND = "RenewableNonDispatch"


def energy_balance(real: DataFrame, unit_area: DataFrame, load: DataFrame,
                   interchange: DataFrame | None = None) -> DataFrame:
    """Per case, area and hour: generation + rooftop + discharge − charge + net imports − load.

    ``real`` are realised results (case_id, quantity, kind, name, ts, value);
    ``unit_area`` (name, area) places components (fleet-sized, broadcast by
    Spark's size-based planning); ``load`` (case_id, area, ts, load_mw) is
    the load each case was solved against; optional
    ``interchange`` (case_id, area, ts, net_import_mw).  Rooftop output is a
    parameter, not a dispatch variable, so it is read from the available
    power of non-dispatchable units.  One aggregation pivots the terms.
    """
    term = (F.when((F.col("quantity") == POWER) & F.col("kind").isin(GENERATING_KINDS), F.lit("generation"))
            .when((F.col("kind") == ROOFTOP_KIND) & (F.col("quantity") == AVAILABLE), F.lit("rooftop"))
            .when((F.col("kind") == STORAGE_KIND) & (F.col("quantity") == DISCHARGE), F.lit("discharge"))
            .when((F.col("kind") == STORAGE_KIND) & (F.col("quantity") == CHARGE), F.lit("charge")))
    rows = (real.withColumn("term", term).filter(F.col("term").isNotNull())
            .join(unit_area.select("name", "area"), "name", "left")
            .withColumn("area", F.coalesce("area", F.lit("UNASSIGNED"))))
    sums = [F.coalesce(F.sum(F.when(F.col("term") == t, F.col("value"))), F.lit(0.0)).alias(t)
            for t in ["generation", "rooftop", "discharge", "charge"]]
    supply = rows.groupBy("case_id", "area", "ts").agg(*sums)
    out = supply.join(load.select("case_id", "area", "ts", "load_mw"), ["case_id", "area", "ts"], "full_outer")
    if interchange is not None:
        out = out.join(interchange.select("case_id", "area", "ts", "net_import_mw"), ["case_id", "area", "ts"], "full_outer")
    else:
        out = out.withColumn("net_import_mw", F.lit(0.0))
    z = F.lit(0.0)
    terms = {t: F.coalesce(F.col(t), z) for t in ["generation", "rooftop", "discharge", "charge", "net_import_mw",
                                                   "load_mw"]}
    balance = (terms["generation"] + terms["rooftop"] + terms["discharge"] - terms["charge"]
               + terms["net_import_mw"] - terms["load_mw"])
    return out.select("case_id", "area", "ts", *[terms[t].alias(t) for t in terms], balance.alias("balance_mw"))


def storage_cycling(real: DataFrame, devices: DataFrame) -> DataFrame:
    """Charge, discharge and stored energy path of each battery per case, hour by hour.

    ``real`` are realised hourly results of kind EnergyReservoirStorage with
    charge (``ActivePowerInVariable``) and discharge (``ActivePowerOutVariable``)
    in MW; ``devices`` (name, energy_mwh, eff_in, eff_out, initial_soc).
    Stored energy = initial_soc × energy_mwh + running Σ(charge × eff_in −
    discharge / eff_out).  Totals per (case, battery) are energy in and out
    and cycles = energy out / energy_mwh.  ``out_of_range`` marks hours whose
    stored energy is below zero or above what the battery holds.  The running sum is a window
    partitioned by (case_id, name): one battery's hours of one case.
    """
    rows = (real.filter((F.col("kind") == STORAGE_KIND) & F.col("quantity").isin(CHARGE, DISCHARGE))
            .groupBy("case_id", "name", "ts")
            .agg(F.coalesce(F.sum(F.when(F.col("quantity") == CHARGE, F.col("value"))), F.lit(0.0)).alias("charge_mw"),
                 F.coalesce(F.sum(F.when(F.col("quantity") == DISCHARGE, F.col("value"))), F.lit(0.0))
                 .alias("discharge_mw")))
    dev = devices.select("name", "energy_mwh", "eff_in", "eff_out", "initial_soc")
    joined = rows.join(dev, "name", "left")
    delta = F.col("charge_mw") * F.col("eff_in") - F.try_divide(F.col("discharge_mw"), F.col("eff_out"))
    path = Window.partitionBy("case_id", "name").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("case_id", "name")
    stored = F.coalesce(F.col("initial_soc"), F.lit(0.0)) * F.col("energy_mwh") + F.sum(delta).over(path)
    return joined.select(
        "case_id", "name", "ts", "charge_mw", "discharge_mw", stored.alias("stored_mwh"),
        ((stored < -STORED_TOLERANCE) | (stored > F.col("energy_mwh") + STORED_TOLERANCE)).alias("out_of_range"),
        F.sum("charge_mw").over(whole).alias("energy_in_mwh"),
        F.sum("discharge_mw").over(whole).alias("energy_out_mwh"),
        F.try_divide(F.sum("discharge_mw").over(whole), F.col("energy_mwh")).alias("cycles"))


def align_stages(coarse: DataFrame, fine: DataFrame, min_mw: DataFrame, tolerance: float = 1e-6,
                 fixed_kinds: tuple[str, ...] = ("HydroDispatch", "RenewableNonDispatch")) -> DataFrame:
    """Carry coarse-stage commitments onto fine steps and flag rule breaches.

    ``coarse`` holds the coarse stage's realised on/off (``OnVariable``) and
    power per (case_id, kind, name, ts); ``fine`` the fine stage's power per
    step.  Neither needs regular steps: a fine step takes the latest coarse
    step at or before its start.  ``min_mw`` (name, min_mw) gives lower bounds.  Flags:

    * ``on_off``: the coarse stage has the unit off but the fine step produces;
    * ``lower_bound``: the unit is on but produces below its minimum;
    * ``fixed_value``: a unit of a fixed-schedule kind departs from its
      coarse value by more than ``tolerance``.
    """
    c = (coarse.filter(F.col("quantity").isin(ON, POWER)).groupBy(*UNIT_KEY, "ts")
         .agg(F.max(F.when(F.col("quantity") == ON, F.col("value"))).alias("coarse_on"),
              F.max(F.when(F.col("quantity") == POWER, F.col("value"))).alias("coarse_mw"))
         .select(*UNIT_KEY, "ts", F.struct(F.col("ts").alias("coarse_ts"), "coarse_on", "coarse_mw").alias("coarse")))
    f = fine.filter(F.col("quantity") == POWER).select(*UNIT_KEY, "ts", F.col("value").alias("fine_mw"))
    joined = (last_known(f, c, UNIT_KEY, ["coarse"]).select(*UNIT_KEY, "ts", "fine_mw", "coarse.*")
              .join(min_mw.groupBy("name").agg(F.max("min_mw").alias("min_mw")), "name", "left"))
    fine_mw = F.coalesce(F.col("fine_mw"), F.lit(0.0))
    on_off = (F.col("coarse_on") <= 0.5) & (fine_mw > tolerance)
    lower = (F.col("coarse_on") > 0.5) & (fine_mw < F.col("min_mw") - tolerance)
    fixed = F.col("kind").isin(list(fixed_kinds)) & (F.abs(fine_mw - F.col("coarse_mw")) > tolerance)
    return joined.select(*UNIT_KEY, "ts", "coarse_ts", "fine_mw", "coarse_mw", "coarse_on", "min_mw",
                         F.coalesce(on_off, F.lit(False)).alias("on_off_breach"),
                         F.coalesce(lower, F.lit(False)).alias("lower_bound_breach"),
                         F.coalesce(fixed, F.lit(False)).alias("fixed_value_breach"))


def compare_stages(schedule: DataFrame, steps: DataFrame) -> DataFrame:
    """Energy that real time moved up or down against the schedule, per unit, and time run against commitment.

    ``schedule`` holds realised power and on/off values; ``steps`` (case_id, kind, name, ts, minutes, mw) the real-time
    stage in steps of any length.  A step is measured against the latest scheduled power at or before its start.
    ``off_minutes`` is null for units without on/off values.
    """
    facts = schedule.filter(F.col("quantity").isin(POWER, ON)).select(
        *UNIT_KEY, "ts", F.when(F.col("quantity") == POWER, F.col("value")).alias("scheduled"),
        F.when(F.col("quantity") == ON, F.col("value")).alias("committed"))
    hours = F.col("minutes") / 60
    change = (F.col("mw") - F.col("scheduled")) * hours
    matched = F.col("scheduled").isNotNull()
    off = (F.col("mw") > 0) & (F.col("committed") < 0.5)
    committed = facts.filter(F.col("committed").isNotNull()).select(*UNIT_KEY, F.lit(True).alias("has_commitment")).distinct()

    def energy(mwh: Column) -> Column:
        return F.coalesce(F.sum(F.when(matched, mwh)), F.lit(0.0))

    found = last_known(steps, facts, UNIT_KEY, ["scheduled", "committed"]).groupBy(*UNIT_KEY).agg(
        F.count_if(~matched).alias("unmatched_steps"), energy(F.col("scheduled") * hours).alias("scheduled_mwh"),
        energy(F.col("mw") * hours).alias("realtime_mwh"), energy(F.greatest(change, F.lit(0.0))).alias("up_mwh"),
        energy(F.greatest(-change, F.lit(0.0))).alias("down_mwh"), F.sum(F.when(off, F.col("minutes")).otherwise(0)).alias("off_minutes"))
    return found.join(committed, UNIT_KEY, "left").withColumn("off_minutes", F.when(F.col("has_commitment"), F.col("off_minutes"))) \
        .drop("has_commitment")


def hourly_by_kind(results: DataFrame) -> DataFrame:
    """Realised energy and production cost of each kind of unit, per case, stage and hour."""
    output = F.when(F.col("kind") == ROOFTOP_KIND, AVAILABLE).otherwise(POWER)
    return (realized(results).groupBy("case_id", "stage", "ts", "kind")
            .agg(F.sum(F.when(F.col("quantity") == output, F.col("value"))).alias("mwh"),
                 F.sum(F.when(F.col("quantity") == COST, F.col("value"))).alias("cost")))


def compare_cases(hourly: DataFrame, cases: DataFrame) -> DataFrame:
    """Energy and cost of each kind of unit per case, and how they differ from the case's base case.

    ``hourly`` comes from :func:`hourly_by_kind`; ``cases`` names the base case of each case.  Where the base case has
    results in the stage, only hours that both cases have count, on both sides.  A case without such a base counts all
    its hours, and its changes are null.  A kind that only one of the two has counts as 0 in the other.
    """
    hours = hourly.select("case_id", "stage", "ts").distinct()
    stages = hours.select("case_id", "stage").distinct()

    def as_base(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("case_id", "base_case_id")

    linked = (stages.join(cases.select("case_id", "base_case_id").distinct(), "case_id")
              .join(as_base(stages), ["base_case_id", "stage"]))
    shared = (linked.join(hours, ["case_id", "stage"]).join(as_base(hours), ["base_case_id", "stage", "ts"])
              .select("case_id", "stage", "ts", F.lit(True).alias("shared")))
    key, hour = ["case_id", "stage"], ["case_id", "stage", "ts"]
    own = (hourly.join(linked, key, "left").join(shared, hour, "left")
           .select(*key, "kind", F.lit(1).alias("side"), F.col("base_case_id").isNotNull().alias("compared"),
                   (F.col("base_case_id").isNull() | F.col("shared")).alias("counts"), "mwh", "cost"))
    other = (linked.join(as_base(hourly), ["base_case_id", "stage"]).join(shared, hour, "left")
             .select(*key, "kind", F.lit(-1).alias("side"), F.lit(True).alias("compared"), F.col("shared").alias("counts"), "mwh", "cost"))

    def total(value: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("counts") & rows, F.col(value) * F.col("side"))), F.lit(0.0))

    ours, all_rows, compared = F.col("side") == 1, F.lit(True), F.max("compared")
    return own.unionByName(other).groupBy(*key, "kind").agg(
        total("mwh", ours).alias("energy_mwh"), total("cost", ours).alias("cost"),
        F.when(compared, total("mwh", all_rows)).alias("energy_change_mwh"), F.when(compared, total("cost", all_rows)).alias("cost_change"))


def select_results(results: DataFrame, stage: str | None = None, quantity: str | None = None,
                   kind: str | None = None) -> DataFrame:
    """One result variable, parameter or expression by stage and (quantity, kind) key.

    The filters reach the Parquet scan as pushed predicates.
    """
    cond = F.lit(True)
    for column, value in [("stage", stage), ("quantity", quantity), ("kind", kind)]:
        if value is not None:
            cond = cond & (F.col(column) == value)
    return results.filter(cond)


def combined_output(results: DataFrame) -> DataFrame:
    """Realised power and production cost of every utility generator side by side, one row per unit and hour."""
    rows = realized(results.filter(F.col("kind").isin(GENERATING_KINDS) & F.col("quantity").isin(POWER, COST)))
    return (rows.groupBy("case_id", "stage", "kind", "name", "ts")
            .agg(F.max(F.when(F.col("quantity") == POWER, F.col("value"))).alias("mw"),
                 F.max(F.when(F.col("quantity") == COST, F.col("value"))).alias("cost")))


def interchange_flows(results: DataFrame, interchanges: DataFrame) -> DataFrame:
    """Realised hourly flow of every interchange, positive from ``from_area`` to ``to_area``."""
    rows = realized(results.filter((F.col("quantity") == FLOW) & (F.col("kind") == INTERCHANGE_KIND)))
    return (rows.join(interchanges.select("name", "from_area", "to_area"), "name", "left")
            .select("case_id", "stage", "name", "ts", "from_area", "to_area", F.col("value").alias("flow_mw")))


def net_imports(flows: DataFrame) -> DataFrame:
    """Hourly imports less exports of every area; lines within one area cancel out."""
    arriving = flows.select("case_id", F.col("to_area").alias("area"), "ts", F.col("flow_mw").alias("mw"))
    leaving = flows.select("case_id", F.col("from_area").alias("area"), "ts", (-F.col("flow_mw")).alias("mw"))
    return (arriving.unionByName(leaving).groupBy("case_id", F.coalesce("area", F.lit("UNASSIGNED")).alias("area"), "ts")
            .agg(F.sum("mw").alias("net_import_mw")))
