"""Invariants over generated inputs: daily energy adds up to the annual total, realising forecast
windows gives the series back, and merit-order output plus unserved energy meets the load."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridmill.operators import costs, dispatch, reliability, series

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

shortfall_rows = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["A", "B"]), st.integers(-2, 60),
              st.one_of(st.none(), st.integers(0, 40).map(float))),
    min_size=0, max_size=40)


@SETTINGS
@given(rows=shortfall_rows, repeats=st.integers(0, 3))
def test_daily_energy_sums_to_annual(spark, rows, repeats):
    runs = spark.createDataFrame(
        [(1, 1998, 1, 48, "ok", datetime(2030, 12, 31)), (2, 1998, 2, 30, "ok", datetime(2030, 12, 31)),
         (3, 1999, 1, 48, "failed", datetime(2030, 12, 31))],
        "run_id bigint, weather_year int, sample int, n_hours int, status string, finished_at timestamp_ntz")
    data = rows + rows[:repeats]
    shortfall = spark.createDataFrame([(r, a, h, mw, datetime(2030, 12, 31)) for r, a, h, mw in data],
                                      "run_id bigint, area string, hour int, mw double, written_at timestamp_ntz")
    daily = reliability.daily_report(runs, shortfall, "mwh").groupBy("weather_year").agg(F.sum("mwh").alias("d"))
    eue = reliability.eue_by_year(runs, shortfall)
    joined = eue.join(daily, "weather_year").collect()
    assert len(joined) == 1
    for r in joined:
        assert abs(r["d"] / r["n_samples"] - r["eue"]) <= 1e-9 * max(1.0, r["eue"])
    days = reliability.daily_report(runs, shortfall, "mwh").groupBy("weather_year", "sample").count().collect()
    assert sorted((r["weather_year"], r["sample"], r["count"]) for r in days) == [(1998, 1, 2), (1998, 2, 2)]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(0, 100, allow_nan=False)), min_size=96, max_size=96))
def test_realised_windows_give_the_series_back(spark, values):
    start = datetime(2030, 1, 1)
    hourly = spark.createDataFrame([("L", 1998, start + timedelta(hours=i), v) for i, v in enumerate(values)],
                                   "load_name string, weather_year int, ts timestamp_ntz, mw double")
    windows = series.forecast_windows(hourly, ["load_name", "weather_year"], n_hours=96)
    as_results = windows.select(F.lit(1).cast("bigint").alias("case_id"), F.lit("DA").alias("stage"),
                                F.lit("Load").alias("quantity"), F.lit("PowerLoad").alias("kind"),
                                F.col("load_name").alias("name"), "initial_time", "ts",
                                F.col("mw").alias("value"), F.col("initial_time").alias("written_at"))
    back = {r["ts"]: r["value"] for r in dispatch.realized(as_results).collect()}
    # complete 48-hour windows every 24 hours over 96 hours realise the first 72 hours
    assert sorted(back) == [start + timedelta(hours=i) for i in range(72)]
    assert all(back[start + timedelta(hours=i)] == values[i] for i in range(72))


@SETTINGS
@given(loads=st.lists(st.floats(0.5, 400, allow_nan=False), min_size=1, max_size=6),
       caps=st.lists(st.tuples(st.floats(0, 120, allow_nan=False), st.floats(0, 50, allow_nan=False)),
                     min_size=1, max_size=6))
def test_merit_order_meets_load(spark, loads, caps):
    start = datetime(2030, 1, 1)
    load = spark.createDataFrame([(1998, start + timedelta(hours=i), round(x, 3)) for i, x in enumerate(loads)],
                                 "weather_year int, ts timestamp_ntz, load_mw double")
    units = spark.createDataFrame(
        [(f"U{i}", "CT", "TRUE", round(mw, 3), round(vom, 3), None, None, None) for i, (mw, vom) in enumerate(caps)],
        "name string, unit_type string, available string, max_mw double, vom_price double, fuel_price double, "
        "curve_mw array<double>, curve_heat array<double>")
    out = costs.merit_order_dispatch(load, units)
    per_hour = {r["ts"]: (r["s"], r["u"]) for r in
                out.groupBy("ts").agg(F.sum("mw").alias("s"), F.max("unserved_mw").alias("u")).collect()}
    total = sum(round(mw, 3) for mw, _ in caps)
    for i, x in enumerate(loads):
        x = round(x, 3)
        served, unserved = per_hour.get(start + timedelta(hours=i), (0.0, max(x - total, 0.0)))
        assert abs(served + unserved - x) <= 1e-6, (x, served, unserved)


member_name = st.from_regex(r"[A-Z][a-z]{1,6}( [A-Z][a-z]{1,6})?( [0-9]{1,2}(, [0-9]{1,2})*(_[A-D])?)?", fullmatch=True)


@SETTINGS
@given(members=st.lists(member_name, min_size=0, max_size=6))
def test_member_lists_split_back_into_their_names(spark, members):
    from gridmill.operators.edits import reserve_members
    packed = "(" + ", ".join(members) + ")"
    reserves = spark.createDataFrame([("R", "Up", packed)], "name string, direction string, contributing_devices string")
    got = sorted((r["position"], r["member"]) for r in reserve_members(reserves).collect())
    first_seen: dict[str, int] = {}
    for i, m in enumerate(members, start=1):
        first_seen.setdefault(m, i)
    assert got == sorted((p, m) for m, p in first_seen.items())


@SETTINGS
@given(intervals=st.lists(st.tuples(st.integers(0, 3000), st.integers(1, 600), st.integers(0, 59)),
                          min_size=1, max_size=8))
def test_outage_hours_match_brute_force(spark, intervals):
    from gridmill.operators.screening import outage_hours
    start = datetime(2030, 1, 1)
    rows = [(1, "U", start + timedelta(minutes=60 * s + m), start + timedelta(minutes=60 * (s + d) + m))
            for s, d, m in intervals]
    outages = spark.createDataFrame(rows, "run_id bigint, unit_name string, start_ts timestamp_ntz, "
                                          "end_ts timestamp_ntz")
    runs = spark.createDataFrame([(1, "ok")], "run_id bigint, status string")
    got = sorted(r["hour"] for r in outage_hours(outages, runs, n_hours=8760).collect())
    expected = set()
    for _, _, a, b in rows:
        for h in range(1, 8761):
            begin = start + timedelta(hours=h - 1)
            if a <= begin < b:
                expected.add(h)
    assert got == sorted(expected)


@SETTINGS
@given(hours=st.dictionaries(st.integers(1, 60), st.integers(0, 9).map(float), max_size=40))
def test_shortfall_events_are_maximal_runs(spark, hours):
    runs = spark.createDataFrame([(1, 1998, 1, 60, "ok", datetime(2030, 12, 31))],
                                 "run_id bigint, weather_year int, sample int, n_hours int, status string, "
                                 "finished_at timestamp_ntz")
    shortfall = spark.createDataFrame([(1, "A", h, mw, datetime(2030, 12, 31)) for h, mw in hours.items()],
                                      "run_id bigint, area string, hour int, mw double, written_at timestamp_ntz")
    got = sorted((r["start_hour"], r["end_hour"], r["hours"], r["mwh"], r["peak_mw"])
                 for r in reliability.shortfall_events(runs, shortfall).collect())
    expected, current = [], []
    for h in range(1, 62):
        if hours.get(h, 0.0) > 0:
            current.append(h)
        elif current:
            mws = [hours[x] for x in current]
            expected.append((current[0], current[-1], len(current), sum(mws), max(mws)))
            current = []
    assert got == sorted(expected)
