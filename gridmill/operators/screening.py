"""Adequacy screening from outages and load, without a sampler.

Outage intervals become spans of study hours, and these become the spans in
which an area's capacity stays the same.  What is shuffled grows with the
number of outages, not with the hours they cover.  Capacity and load then meet
on (weather year, area, block of hours) equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmill.functions.calendar import HOURS_PER_YEAR, is_leap_day, member_weather_year, period_ts, study_start, hour_index
from gridmill.functions.fleet import parse_available
from gridmill.sources.tables import fan_out_ready, first_by_ordinal

PARTS_PER_MW = 1_000_000_000
# Hours of load that one array holds: a twelfth of the study year.
BLOCK_HOURS = HOURS_PER_YEAR // 12


def _hours_from_start(ts) -> F.Column:
    return F.timestamp_diff("MICROSECOND", study_start(), F.col(ts)) / F.lit(3_600_000_000)


def outage_spans(outages: DataFrame, runs: DataFrame) -> DataFrame:
    """The hours a unit is out in each run of ``runs`` (run_id, n_hours), as spans ``first``..``last`` that do not overlap.

    Hour h is out when some interval has start_ts <= hour start < end_ts.  An
    interval gives the hours that no earlier one of its unit covers.  A window
    holds one unit's intervals in one run.
    """
    first = F.greatest(F.ceil(_hours_from_start("start_ts")) + 1, F.lit(1))
    last = F.least(F.ceil(_hours_from_start("end_ts")), F.col("n_hours"))
    before = Window.partitionBy("run_id", "unit_name").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return (outages.join(runs.select("run_id", "n_hours"), "run_id")
            .select("run_id", "unit_name", first.alias("first"), last.alias("last"))
            .filter(F.col("first") <= F.col("last"))
            .withColumn("covered", F.max("last").over(before))
            .select("run_id", "unit_name", F.greatest("first", F.col("covered") + 1).alias("first"), "last")
            .filter(F.col("first") <= F.col("last")))


def outage_hours(outages: DataFrame, runs: DataFrame, n_hours: int = HOURS_PER_YEAR) -> DataFrame:
    """(run_id, unit_name, hour) for every study hour a unit is out in an ok run; overlaps give the hour once."""
    spans = outage_spans(outages, _ok_runs(runs, n_hours))
    return spans.select("run_id", "unit_name", F.explode(F.sequence(F.col("first").cast("int"), F.col("last").cast("int"))).alias("hour"))


def _ok_runs(runs: DataFrame, n_hours: int) -> DataFrame:
    return runs.filter(F.col("status") == "ok").select("run_id", F.lit(n_hours).alias("n_hours"))


def area_units(units: DataFrame, buses: DataFrame) -> DataFrame:
    """Available generator rows with their (non-null) bus area."""
    return (units.filter(parse_available("available"))
            .join(buses.select("bus_id", "area"), "bus_id")
            .filter(F.col("area").isNotNull())
            .select("name", "area", "max_mw"))


def _installed(fleet: DataFrame) -> DataFrame:
    return fleet.groupBy("area").agg((F.sum(_parts(F.col("max_mw"))) / PARTS_PER_MW).alias("installed_mw"))


def _parts(mw: F.Column) -> F.Column:
    """Capacity in whole billionths of a MW: their sums are exact in any order, so capacity that comes back leaves no rest."""
    return F.round(mw * PARTS_PER_MW).cast("long")


def outage_steps(outages: DataFrame, runs: DataFrame, fleet: DataFrame, covered: DataFrame | None = None) -> DataFrame:
    """Spans ``first``..``last`` of hours in which an area lacks the same capacity ``out_mw`` in a run (run_id, n_hours).

    Each outage counts at the two hours where it changes the sum, never hour by hour.  Only hours with a unit out have
    a span, unless ``covered`` (run_id, area) asks for all hours; these spans are cut at blocks of ``BLOCK_HOURS``.
    """
    lost = outage_spans(outages, runs).join(fleet.withColumnRenamed("name", "unit_name"), "unit_name")
    mw, sign = _parts(F.col("max_mw")), F.col("sign")
    changes = (lost.withColumn("sign", F.explode(F.array(F.lit(1).cast("long"), F.lit(-1).cast("long"))))
               .select("run_id", "area", F.when(sign > 0, F.col("first")).otherwise(F.col("last") + 1).cast("int").alias("first"),
                       (sign * mw).alias("mw"), sign.alias("units"), F.when(mw.isNull(), 0).otherwise(sign).alias("known")))
    if covered is not None:
        starts = F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_YEAR), F.lit(BLOCK_HOURS))).alias("first")
        none = F.lit(0).cast("long")
        changes = changes.unionByName(covered.select("run_id", "area", starts, none.alias("mw"), none.alias("units"), none.alias("known")))
    changes = changes.groupBy("run_id", "area", "first").agg(*[F.sum(c).alias(c) for c in ("mw", "units", "known")])
    in_order = Window.partitionBy("run_id", "area").orderBy("first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    steps = changes.select("run_id", "area", "first", (F.coalesce(F.lead("first").over(in_order), F.lit(HOURS_PER_YEAR + 1)) - 1).alias("last"),
                           F.sum("units").over(so_far).alias("units"), F.sum("known").over(so_far).alias("known"),
                           (F.coalesce(F.sum("mw").over(so_far), F.lit(0)) / PARTS_PER_MW).alias("mw"))
    wanted = F.col("first") <= F.col("last")
    return (steps.filter(wanted if covered is not None else wanted & (F.col("units") > 0))
            .select("run_id", "area", "first", "last", F.when((F.col("known") > 0) | (F.col("units") == 0), F.col("mw")).alias("out_mw")))


def available_capacity(units: DataFrame, buses: DataFrame, runs: DataFrame, outages: DataFrame) -> DataFrame:
    """Per ok run, area and hour with a unit out: installed, out and available MW."""
    fleet = area_units(units, buses)
    steps = outage_steps(outages, _ok_runs(runs, HOURS_PER_YEAR), fleet).join(_installed(fleet), "area")
    return (fan_out_ready(steps, ["run_id", "area"])
            .select("run_id", "area", F.explode(F.sequence("first", "last")).alias("hour"), "installed_mw", "out_mw",
                    (F.col("installed_mw") - F.col("out_mw")).alias("available_mw")))


def area_hourly_load(area_load: DataFrame, buses: DataFrame) -> DataFrame:
    """Load MW per weather year, area and study hour (repeats once, largest value; null areas dropped)."""
    rows = area_load.filter(~is_leap_day()).withColumn("weather_year", member_weather_year())
    dedup = rows.groupBy("load_name", "bus_id", "weather_year", "month", "day", "period") \
        .agg(F.max("mw").alias("mw"))
    return (dedup.join(buses.select("bus_id", "area"), "bus_id")
            .filter(F.col("area").isNotNull())
            .groupBy("weather_year", "area", hour_index(period_ts()).alias("hour"))
            .agg(F.sum("mw").alias("load_mw"))
            .filter(F.col("load_mw").isNotNull()))


def short_hours(load: DataFrame, fleet: DataFrame, run_year: DataFrame, outages: DataFrame) -> DataFrame:
    """Run, area and hour of each load above the capacity left after the run's outages.

    ``load`` comes from :func:`area_hourly_load` and is read more than once; ``fleet`` comes
    from :func:`area_units`; ``run_year`` has run_id and weather_year.  Spans of equal capacity meet the loads of a block of hours as one array.  A span becomes hours only
    where the block's peak load exceeds its capacity, and nothing is shuffled after that.
    """
    block = F.floor((F.col("hour") - 1) / BLOCK_HOURS).cast("int").alias("block")
    with_load = load.select("weather_year", "area").distinct()
    every_hour = with_load.select("weather_year", "area", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_YEAR))).alias("hour"),
                                  F.lit(None).cast("double").alias("load_mw"))
    curves = (load.unionByName(every_hour).groupBy("weather_year", "area", "hour").agg(F.max("load_mw").alias("load_mw"))
              .groupBy("weather_year", "area", block)
              .agg(F.array_sort(F.collect_list(F.struct("hour", "load_mw"))).alias("hours"), F.max("load_mw").alias("peak_mw"))
              .join(_installed(fleet), "area", "left")
              .select("weather_year", "area", "block", F.col("hours.load_mw").alias("loads"), "peak_mw",
                      F.coalesce("installed_mw", F.lit(0.0)).alias("installed_mw")))
    concerned = fleet.join(with_load.select("area").distinct(), "area", "left_semi")
    steps = outage_steps(outages, run_year.select("run_id", F.lit(HOURS_PER_YEAR).alias("n_hours")), concerned,
                         run_year.join(with_load, "weather_year").select("run_id", "area"))
    steps = steps.join(run_year, "run_id").withColumn("block", F.floor((F.col("first") - 1) / BLOCK_HOURS).cast("int"))
    capacity = F.col("installed_mw") - F.col("out_mw")
    place = (F.col("first") - 1) % BLOCK_HOURS + 1
    return (fan_out_ready(steps, ["weather_year", "area", "block"]).join(curves, ["weather_year", "area", "block"])
            .filter(F.col("peak_mw") > capacity)
            .select("run_id", "weather_year", "area", "first", capacity.alias("capacity_mw"),
                    F.posexplode(F.slice("loads", place, F.col("last") - F.col("first") + 1)).alias("after", "load_mw"))
            .filter(F.col("load_mw") > F.col("capacity_mw"))
            .select("run_id", "weather_year", "area", (F.col("first") + F.col("after")).alias("hour"), "load_mw", "capacity_mw",
                    (F.col("load_mw") - F.col("capacity_mw")).alias("shortfall_mw")))


def adequacy_screen(units: DataFrame, buses: DataFrame, area_load: DataFrame, runs: DataFrame,
                    outages: DataFrame) -> DataFrame:
    """Shortfall per ok run, area and hour: load above capacity left after the run's outages."""
    run_year = runs.filter(F.col("status") == "ok").select("run_id", "weather_year")
    load = area_hourly_load(area_load, buses).checkpoint()
    return short_hours(load, area_units(units, buses), run_year, outages).drop("weather_year")


def outage_hours_by_unit(outages: DataFrame, runs: DataFrame, stats_with_ordinal: DataFrame,
                         n_hours: int = HOURS_PER_YEAR) -> DataFrame:
    """Forced-outage hours per unit over the ok runs against its statistical rate."""
    n_runs = runs.filter(F.col("status") == "ok").agg(F.count("*")).scalar()
    hours = (outage_spans(outages, _ok_runs(runs, n_hours)).groupBy("unit_name")
             .agg(F.sum(F.col("last") - F.col("first") + 1).alias("out_hours")))
    efor = first_by_ordinal(stats_with_ordinal.select("item", "efor", "row_ordinal"), "item") \
        .withColumnRenamed("item", "unit_name")
    return (outages.select("unit_name").distinct()
            .join(hours, "unit_name", "left").join(efor, "unit_name", "left")
            .select("unit_name", n_runs.alias("n_runs_total"),
                    F.coalesce("out_hours", F.lit(0)).cast("bigint").alias("out_hours"),
                    (F.coalesce("out_hours", F.lit(0)) / (n_runs * F.lit(n_hours))).alias("observed_rate"),
                    "efor"))


def shortfall_drivers(outages: DataFrame, good_runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """How much unserved energy falls in the hours when each unit is out, against how often the unit is out.

    ``hourly`` has the shortfall of every short hour of the valid runs.  A run's shortfall is summed up once along its
    hours; a span of outage then holds the difference of two such sums, so no span is spread over its hours.  Units that
    are out together each count the full shortfall.
    """
    spans = outage_spans(outages, good_runs)
    short = hourly.filter(F.col("mw") > 0).select("run_id", "hour", "mw")
    ends = spans.select("run_id", "unit_name", F.explode(F.array(
        F.struct((F.col("first") - 1).alias("hour"), F.lit(-1).alias("sign")), F.struct(F.col("last").alias("hour"), F.lit(1).alias("sign")))).alias("e"))
    upto = Window.partitionBy("run_id").orderBy("hour", F.col("sign").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    sums = (short.unionByName(ends.select("run_id", "unit_name", "e.*"), allowMissingColumns=True)
            .withColumns({"so_far": F.coalesce(F.sum("mw").over(upto), F.lit(0.0)), "n_so_far": F.count("mw").over(upto)})
            .filter(F.col("sign").isNotNull()).groupBy("unit_name")
            .agg(F.sum(F.col("sign") * F.col("n_so_far")).alias("short_out_hours"), F.sum(F.col("sign") * F.col("so_far")).alias("unserved_mwh")))
    out = spans.groupBy("unit_name").agg(F.sum(F.col("last") - F.col("first") + 1).cast("long").alias("out_hours"))
    all_hours = good_runs.agg(F.sum("n_hours")).scalar()
    all_mwh = short.agg(F.sum("mw")).scalar()
    return (out.join(sums, "unit_name")
            .select("unit_name", "out_hours", "short_out_hours", "unserved_mwh", (F.col("out_hours") / all_hours).alias("out_share"),
                    (F.col("unserved_mwh") / all_mwh).alias("unserved_share"))
            .withColumn("lift", F.col("unserved_share") / F.col("out_share")))
