"""Cost curves, offers, production cost and merit-order dispatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.functions.curves import cumulative_cost_points, curve_ok, heat_at, heat_of_any_form, segments
from gridmill.functions.fleet import is_thermal, parse_available
from gridmill.operators.dispatch import COST, POWER, realized
from gridmill.sources.tables import fan_out_ready


# Running MW sums are rounded to this many decimals, so that a load equal to
# a capacity boundary leaves exactly zero for the next unit whatever the
# order the sums were taken in (no 1e-13 MW slivers of output).
MW_DIGITS = 6


def heat_curve_segments(units: DataFrame) -> DataFrame:
    """Segments of every valid heat curve: slope (MMBtu/MWh), flat flag and midpoint heat."""
    seg = (units.filter(curve_ok("curve_mw", "curve_heat", 2))
           .select("name", "unit_type", F.explode(segments("curve_mw", "curve_heat")).alias("s"))
           .select("name", "unit_type", "s.*"))
    width = F.col("mw_to") - F.col("mw_from")
    rise = F.col("heat_to") - F.col("heat_from")
    return seg.select(
        "name", "unit_type", F.col("segment").cast("int"), "mw_from", "mw_to",
        F.when(width != 0, rise / width).alias("slope"),
        (rise == 0).alias("flat"),
        ((F.col("heat_from") + F.col("heat_to")) / 2).alias("heat_mid"))


def offers_from_fuel_price(units: DataFrame) -> DataFrame:
    """Stepwise energy offers of thermal units: segment slope x fuel price + VOM.

    Zero-width segments are dropped; offer_rank numbers the kept ones.
    """
    rows = units.filter(is_thermal("unit_type") & F.col("fuel_price").isNotNull()
                        & curve_ok("curve_mw", "curve_heat", 2))
    kept = F.filter(segments("curve_mw", "curve_heat"), lambda s: s["mw_to"] != s["mw_from"])
    seg = (rows.select("name", "unit_type", "fuel_price", F.coalesce("vom_price", F.lit(0.0)).alias("vom"),
                       F.posexplode(kept).alias("pos", "s")))
    slope = (F.col("s.heat_to") - F.col("s.heat_from")) / (F.col("s.mw_to") - F.col("s.mw_from"))
    return seg.select("name", "unit_type", (F.col("pos") + 1).cast("int").alias("offer_rank"),
                      F.col("s.mw_from").alias("mw_from"), F.col("s.mw_to").alias("mw_to"),
                      (slope * F.col("fuel_price") + F.col("vom")).alias("price"))


def step_offers(units: DataFrame) -> DataFrame:
    """Each thermal unit's offer as breakpoints, step prices and the cost at the first point.

    The initial cost is fuel at the first output point plus VOM on that output.
    """
    offers = offers_from_fuel_price(units)
    steps = (offers.groupBy("name", "unit_type")
             .agg(F.array_sort(F.collect_list(F.struct("offer_rank", "mw_from", "mw_to", "price"))).alias("st")))
    first = units.filter(is_thermal("unit_type")).select(
        "name", "unit_type",
        (F.get(F.col("curve_heat"), 0) * F.col("fuel_price")
         + F.coalesce("vom_price", F.lit(0.0)) * F.get(F.col("curve_mw"), 0)).alias("initial_cost"))
    return (steps.join(first.dropDuplicates(["name", "unit_type"]), ["name", "unit_type"])
            .select("name", "unit_type",
                    F.concat(F.array(F.get(F.col("st"), 0)["mw_from"]),
                             F.transform("st", lambda s: s["mw_to"])).alias("breakpoints"),
                    F.transform("st", lambda s: s["price"]).alias("prices"),
                    "initial_cost"))


def offer_points(offers: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Step offers (breakpoints, prices, initial_cost) to cumulative cost points.

    Point k is (breakpoint k, initial cost + sum of price x width of the
    steps below it); the initial cost enters the first point only.
    """
    keys = keys or [c for c in offers.columns if c not in ("breakpoints", "prices", "initial_cost")]
    pts = cumulative_cost_points("breakpoints", "prices", "initial_cost")
    return (offers.select(*keys, F.posexplode(pts).alias("pos", "p"))
            .select(*keys, (F.col("pos") + 1).cast("int").alias("point"),
                    F.col("p.mw").alias("mw"), F.col("p.cost").alias("cost")))


def thermal_unit_costs(units: DataFrame) -> DataFrame:
    """One cost record per thermal name: its row with the smallest unit_type."""
    cols = ["fuel_price", "vom_price", "fixed_cost", "startup_cost", "curve_mw", "curve_heat"]
    best = F.min(F.struct("unit_type", *cols)).alias("_u")
    return (units.filter(is_thermal("unit_type")).groupBy("name").agg(best)
            .select("name", *[F.col(f"_u.{c}").alias(c) for c in cols]))


def production_cost(results: DataFrame, units: DataFrame) -> DataFrame:
    """Cost of the realised thermal dispatch of each case.

    Hourly cost = heat(mw) x fuel price + VOM x mw + fixed cost while on, plus
    the start-up cost when a unit turns on after a realised hour at 0 MW.  The
    start detection is a lag over one unit's hours in one case.
    """
    power = (realized(results)
             .filter((F.col("quantity") == POWER) & (F.col("kind") == "ThermalStandard")
                     & F.col("value").isNotNull())
             .select("case_id", "name", "ts", F.greatest(F.col("value"), F.lit(0.0)).alias("mw")))
    prev = F.lag("mw").over(Window.partitionBy("case_id", "name").orderBy("ts"))
    hourly = (power.withColumn("prev_mw", prev)
              .join(thermal_unit_costs(units), "name", "left"))
    on = F.col("mw") > 0
    start = on & (F.col("prev_mw") == 0)
    cost = (heat_at("curve_mw", "curve_heat", "mw") * F.coalesce("fuel_price", F.lit(0.0))
            + F.coalesce("vom_price", F.lit(0.0)) * F.col("mw")
            + F.when(on, F.col("fixed_cost")).otherwise(F.lit(0.0))
            + F.when(start, F.coalesce("startup_cost", F.lit(0.0))).otherwise(F.lit(0.0)))
    return (hourly.withColumn("start", F.coalesce(start, F.lit(False))).withColumn("cost", cost)
            .groupBy("case_id", "name")
            .agg(F.sum("mw").alias("mwh"), F.count_if("start").alias("starts"),
                 F.sum("cost").alias("cost"), F.count_if(F.col("cost").isNull()).alias("null_hours")))


def reconcile_production_cost(results: DataFrame, units: DataFrame, fitted_curves: DataFrame) -> DataFrame:
    """The simulator's cost of each thermal unit against one recomputed from its heat curve and prices.

    ``fitted_curves`` (name, heat_rate_a0, heat_rate_a1, heat_rate_a2) serves units without curve points.  Power and
    cost meet in the hour, and only hours with both a reported and an expected cost are summed.  Hours without an
    expected cost, because the unit or its curve is unknown or the output lies outside the curve, are counted.
    """
    thermal = results.filter((F.col("kind") == "ThermalStandard") & F.col("quantity").isin(POWER, COST))
    unit = ["case_id", "stage", "name"]
    hourly = (realized(thermal).groupBy(*unit, "ts")
              .agg(F.max(F.when((F.col("quantity") == POWER) & F.col("value").isNotNull(), F.greatest("value", F.lit(0.0)))).alias("mw"),
                   F.max(F.when(F.col("quantity") == COST, F.col("value"))).alias("reported"))
              .filter(F.col("mw").isNotNull())
              .withColumn("before", F.lag("mw").over(Window.partitionBy(*unit).orderBy("ts"))))
    known = thermal_unit_costs(units).withColumn("known", F.lit(True)).join(
        fitted_curves.select("name", "heat_rate_a0", "heat_rate_a1", "heat_rate_a2"), "name", "left")

    def price(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    heat = heat_of_any_form("curve_mw", "curve_heat", "heat_rate_a0", "heat_rate_a1", "heat_rate_a2", "mw")
    start = F.when(F.col("before") == 0, price("startup_cost")).otherwise(0.0)
    running = heat * price("fuel_price") + price("vom_price") * F.col("mw") + price("fixed_cost") + start
    expected = F.when(F.col("known") & (F.col("mw") == 0), 0.0).when(F.col("known"), running)
    rows = hourly.join(known, "name", "left").withColumn("expected", expected)
    both = F.col("reported").isNotNull() & F.col("expected").isNotNull()
    return (rows.groupBy(*unit)
            .agg(F.count_if(both).alias("hours"),
                 F.coalesce(F.sum(F.when(both, F.col("reported"))), F.lit(0.0)).alias("reported_cost"),
                 F.coalesce(F.sum(F.when(both, F.col("expected"))), F.lit(0.0)).alias("expected_cost"),
                 F.count_if(F.col("expected").isNull()).alias("unpriced_hours"))
            .select(*unit, "hours", "reported_cost", "expected_cost",
                    (F.col("reported_cost") - F.col("expected_cost")).alias("cost_gap"), "unpriced_hours"))


def merit_order_price(units: DataFrame) -> DataFrame:
    """Available units with an energy price: average heat rate at full output x fuel + VOM."""
    last_mw = F.get(F.col("curve_mw"), F.size("curve_mw") - 1)
    last_heat = F.get(F.col("curve_heat"), F.size("curve_heat") - 1)
    fuel = F.coalesce(F.try_divide(last_heat, last_mw) * F.col("fuel_price"), F.lit(0.0))
    price = F.when(curve_ok("curve_mw", "curve_heat", 1), fuel).otherwise(F.lit(0.0)) \
        + F.coalesce("vom_price", F.lit(0.0))
    return (units.filter(parse_available("available"))
            .dropDuplicates(["name", "unit_type"])
            .select("name", "unit_type", "max_mw", price.alias("price")))


def merit_order_dispatch(load: DataFrame, units: DataFrame) -> DataFrame:
    """Fill each (weather_year, ts) load with units cheapest first.

    ``load`` has weather_year, ts, load_mw (rounded to ``MW_DIGITS``).  The supply stack is ranked once and read as one
    array, a few numbers for each unit of the fleet.  An hour takes the units whose place on the capacity axis begins
    below its load and expands to just these output rows, so no join has a rank that every hour shares.
    """
    upto = Window.orderBy("price", "name", "unit_type").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (merit_order_price(units).withColumn("cum_after", F.round(F.sum("max_mw").over(upto), MW_DIGITS))
              .withColumn("rank", F.count("*").over(upto)).filter(F.col("max_mw") > 0))
    unit = F.struct("rank", "name", "unit_type", "max_mw", "price", "cum_after",
                    F.round(F.col("cum_after") - F.col("max_mw"), MW_DIGITS).alias("cum_before"))
    stack = ranked.agg(F.array_sort(F.collect_list(unit))).scalar()
    hours = fan_out_ready(load.filter(F.col("load_mw") > 0), ["weather_year", "ts"]).withColumn("stack", stack)
    running = F.filter("stack", lambda u: u["cum_before"] < F.col("load_mw"))
    last = F.get(F.col("running"), F.size("running") - 1)
    total_mw = F.get(F.col("stack"), F.size("stack") - 1)["cum_after"]
    return (hours.withColumn("running", running)
            .select("weather_year", "ts", "load_mw", last["price"].alias("marginal_price"),
                    F.greatest(F.col("load_mw") - total_mw, F.lit(0.0)).alias("unserved_mw"), F.explode("running").alias("u"))
            .select("weather_year", "ts", "u.name", "u.unit_type", F.least("u.max_mw", F.col("load_mw") - F.col("u.cum_before")).alias("mw"),
                    "marginal_price", "unserved_mw"))
