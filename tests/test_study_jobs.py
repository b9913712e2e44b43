"""Hand-computed cases of the joined study operators.  All units, areas and runs are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from gridmill.operators import costs, dispatch, interconnection, reliability, renewables, screening
from gridmill.operators.asof import last_known
from gridmill.plans import series

T0 = datetime(2030, 1, 1)
RESULTS = "case_id long, stage string, quantity string, kind string, name string, initial_time timestamp_ntz, ts timestamp_ntz, " \
    "value double, written_at timestamp_ntz"
RUNS = "run_id long, weather_year int, sample int, n_hours int, status string, finished_at timestamp_ntz"
SHORTFALL = "run_id long, area string, hour int, mw double"


def results(spark, rows):
    """(case, quantity, kind, name, hour, value) in windows of one day."""
    return spark.createDataFrame([(case, "DA", quantity, kind, name, T0 + timedelta(days=hour // 24), T0 + timedelta(hours=hour), value, T0)
                                  for case, quantity, kind, name, hour, value in rows], RESULTS)


def test_adequacy_of_areas_alone_with_imports_and_pooled(spark):
    # North has units of 100 and 50 MW and can import 40 MW; the first unit is out in hours 2-4.  South has 90 MW to spare 30.
    units = spark.createDataFrame([("A", "TRUE", 1, 100.0), ("B", "true ", 1, 50.0), ("C", "True", 2, 90.0), ("off", "False", 1, 999.0)],
                                  "name string, available string, bus_id int, max_mw double")
    buses = spark.createDataFrame([(1, "North"), (2, "South"), (3, None)], "bus_id int, area string")
    lines = spark.createDataFrame([("l", 1, 2, 100.0, -40.0, None), ("inner", 1, 1, 500.0, 500.0, None), ("nowhere", 1, 3, 500.0, 500.0, None)],
                                  "name string, from_bus int, to_bus int, rating_up double, rating_down double, ext string")
    load = spark.createDataFrame([(name, bus, 1, 1, 1, p, mw) for p in range(1, 6) for name, bus, mw in [("n", 1, 120.0), ("s", 2, 60.0)]]
                                 + [("s", 2, 2, 1, 1, 1, 95.0)], "load_name string, bus_id int, member int, month int, day int, period int, mw double")
    runs = spark.createDataFrame([(1, 1998, 1, 8760, "ok", T0), (2, 1998, 2, 8760, "ok", T0)], RUNS)
    outages = spark.createDataFrame([(1, "A", T0 + timedelta(hours=1), T0 + timedelta(hours=3)), (1, "A", T0 + timedelta(hours=2), T0 + timedelta(hours=4))],
                                    "run_id long, unit_name string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = {(r.weather_year, r.mode): (r.n_runs, r.eue, r.lolh)
             for r in interconnection.interconnected_adequacy(units, buses, lines, load, runs, outages).collect()}
    # Alone North lacks 70 MW for three hours; imports cover 40 of them; together the areas lack 180 - 140 = 40.
    assert found == {(1998, "isolated"): (2, 105.0, 1.5), (1998, "imports"): (2, 45.0, 1.5), (1998, "pooled"): (2, 60.0, 1.5),
                     (1999, "isolated"): (0, None, None), (1999, "imports"): (0, None, None), (1999, "pooled"): (0, None, None)}


def test_firm_capacity_equals_a_search_over_all_peaks(spark):
    source = random.Random(1)
    runs = [(y * 100 + s, y, s, 240, "ok", T0) for y, n in [(1998, 20), (1999, 3), (2000, 10), (2001, 35)] for s in range(n)]
    rows = [(r[0], area, source.randint(1, 240), float(source.choice([5, 5, 10, 20, source.randint(1, 90)])))
            for r in runs if r[1] != 1999 for area in "ab" for _ in range(source.randint(0, 3))]
    rows = list({r[:3]: r for r in rows}.values())
    found = {r.weather_year: r for r in reliability.capacity_to_meet_standard(
        spark.createDataFrame(runs, RUNS), spark.createDataFrame(rows, SHORTFALL)).collect()}
    for year, n in [(1998, 20), (1999, 3), (2000, 10), (2001, 35)]:
        hours, days = {}, {}
        for run, _, hour, mw in rows:
            if run // 100 == year:
                hours[run, hour] = hours.get((run, hour), 0) + mw
        for (run, hour), mw in hours.items():
            days[run, (hour - 1) // 24] = max(days.get((run, (hour - 1) // 24), 0), mw)
        needed = min(c for c in [0, *days.values()] if sum(p > c for p in days.values()) / n <= 0.1)
        after = sum(p > needed for p in days.values()) / n
        assert (found[year].n_samples, found[year].lold, found[year].needed_mw, found[year].lold_after) == (n, len(days) / n, needed, after)


def test_reported_costs_meet_every_form_of_curve(spark):
    units = spark.createDataFrame(
        [("points", "CT", 3.0, 2.0, 1.0, 500.0, [10.0, 20.0, 30.0], [100.0, 180.0, 300.0]), ("square", "ST", 2.0, None, 0.0, None, None, None),
         ("line", "ST", 2.0, None, 0.0, None, None, None), ("bare", "ST", 2.0, None, 0.0, None, None, None), ("sun", "PVe", 0.0, 0.0, 0.0, 0.0, None, None)],
        "name string, unit_type string, fuel_price double, vom_price double, fixed_cost double, startup_cost double, "
        "curve_mw array<double>, curve_heat array<double>")
    fitted = spark.createDataFrame([("square", 5.0, 4.0, 0.5), ("line", None, 4.0, None), ("points", 0.0, 1.0, 0.0)],
                                   "name string, heat_rate_a0 double, heat_rate_a1 double, heat_rate_a2 double")
    power = [("points", [0.0, 25.0, 35.0, None]), ("square", [10.0]), ("line", [10.0]), ("bare", [10.0, 0.0]), ("ghost", [0.0]), ("sun", [1.0])]
    rows = [(1, quantity, "ThermalStandard", name, hour, 1_000.0 if quantity == dispatch.COST else mw)
            for name, values in power for hour, mw in enumerate(values) for quantity in (dispatch.POWER, dispatch.COST)]
    found = {r.name: tuple(r)[3:] for r in costs.reconcile_production_cost(results(spark, rows), units, fitted).collect()}
    # 25 MW needs 240 MMBtu: 240 × 3 + 25 × 2 + 1 and a start of 500; 35 MW lies beyond the curve.
    assert found["points"] == (2, 2_000.0, 1_271.0, 729.0, 1)
    assert found["square"] == (1, 1_000.0, 190.0, 810.0, 0) and found["line"] == (1, 1_000.0, 80.0, 920.0, 0)
    assert found["bare"] == (1, 1_000.0, 0.0, 1_000.0, 1) and found["ghost"] == found["sun"] == (0, 0.0, 0.0, 0.0, 1)


def test_profiles_by_own_name_alias_or_default(spark):
    profiles = spark.createDataFrame([("solar/Y1998.csv", p, 1, 1, 1, 0.5) for p in ("u1", "p", "Generic Solar Default")] + [("wind/Y2007.csv", "gone", 1, 1, 1, 0.5)],
                                     "source_file string, profile string, month int, day int, period int, value double")
    aliases = spark.createDataFrame([("u1", "p"), ("u2", "p"), ("u3", "gone")], "unit_name string, profile string")
    fleet = spark.createDataFrame([(u, "solar") for u in ("u1", "u2", "u3", "u4")], "unit string, unit_class string")
    found = {r.unit: (r.profile, r.tier) for r in renewables.choose_profiles(fleet, profiles, aliases).collect()}
    default = ("Generic Solar Default", "default")
    assert found == {"u1": ("u1", "own"), "u2": ("p", "alias"), "u3": default, "u4": default}


def test_cases_are_compared_over_the_hours_they_share(spark):
    thermal, rooftop = "ThermalStandard", "RenewableNonDispatch"
    rows = [(1, dispatch.POWER, thermal, "g", h, 10.0) for h in range(4)] + [(1, dispatch.COST, thermal, "g", h, 5.0) for h in range(4)]
    rows += [(2, dispatch.POWER, thermal, "g", h, 12.0) for h in range(2, 7)] + [(2, dispatch.AVAILABLE, rooftop, "r", 3, 4.0)]
    rows += [(3, dispatch.POWER, thermal, "g", 0, 1.0), (4, dispatch.POWER, thermal, "g", 99, 1.0)]
    cases = spark.createDataFrame([(1, None), (2, 1), (3, 77), (4, 1)], "case_id long, base_case_id long")
    found = {(r.case_id, r.kind): tuple(r)[3:] for r in dispatch.compare_cases(dispatch.hourly_by_kind(results(spark, rows)), cases).collect()}
    assert found == {(1, thermal): (40.0, 20.0, None, None), (2, thermal): (24.0, 0.0, 4.0, -10.0), (2, rooftop): (4.0, 0.0, 4.0, 0.0),
                     (3, thermal): (1.0, 0.0, None, None), (4, thermal): (0.0, 0.0, 0.0, 0.0)}


def test_last_known_values_equal_a_scan(spark):
    source = random.Random(7)

    def times(n):
        return [T0 + timedelta(minutes=source.randrange(0, 60 * 24 * 120, 15)) for _ in range(n)]

    facts = list({(k, t): (k, t, source.choice([None, source.random()]), source.choice([None, source.random()])) for k in "abc" for t in times(40)}.values())
    events = [(k, t, n) for n, (k, t) in enumerate((k, t) for k in "abcd" for t in times(80))]
    found = last_known(spark.createDataFrame(events, "k string, ts timestamp_ntz, n int"),
                       spark.createDataFrame(facts, "k string, ts timestamp_ntz, x double, y double"), ["k"], ["x", "y"]).collect()
    assert len(found) == len(events)
    for r in found:
        for place, value in ((2, r.x), (3, r.y)):
            earlier = [f for f in facts if f[0] == r.k and f[1] <= r.ts and f[place] is not None]
            assert value == (max(earlier, key=lambda f: f[1])[place] if earlier else None)


def test_overlapping_outages_count_each_hour_once(spark):
    source = random.Random(3)
    rows = [(run, unit, T0 + timedelta(minutes=30 * a), T0 + timedelta(minutes=30 * (a + source.randint(0, 30))))
            for run in (1, 2) for unit in "xy" for a in [source.randint(-5, 90) for _ in range(8)]]
    runs = spark.createDataFrame([(1, 40), (2, 48)], "run_id long, n_hours int")
    spans = screening.outage_spans(spark.createDataFrame(rows, "run_id long, unit_name string, start_ts timestamp_ntz, end_ts timestamp_ntz"), runs)
    found = [(r.run_id, r.unit_name, h) for r in spans.collect() for h in range(r.first, r.last + 1)]
    expected = {(run, unit, h) for run, unit, a, b in rows for h in range(1, (40 if run == 1 else 48) + 1) if a <= T0 + timedelta(hours=h - 1) < b}
    assert len(found) == len(set(found)) and set(found) == expected


def test_every_weather_year_has_the_base_case(spark, sf_small, scratch_dir):
    root = f"{scratch_dir}/inputs"
    summary = series.adequacy_inputs_job(spark, sf_small, root)
    chosen = summary.agg({"weather_year": "max"}).first()[0]
    year = {(r.kind, r.component): r for r in summary.filter(summary.weather_year == chosen).collect()}
    hourly = series.adequacy_inputs(spark, root, chosen).groupBy("kind", "component").agg({"mw": "sum"}).collect()
    assert {"thermal", "hydro", "load", "solar"} <= {r.kind for r in hourly}
    for r in hourly:
        assert r["sum(mw)"] == pytest.approx(year[r.kind, r.component].energy_mwh)
