"""What the screening jobs shuffle, and that capacity comes back whole after outages.  All rows are made up for the tests."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from gridmill.functions.calendar import HOURS_PER_YEAR
from gridmill.operators import interconnection, reliability, screening

START = datetime(2030, 1, 1)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def study(spark):
    """Three units that do not add up exactly in binary, all out for hours 3 to 4 of run 1; run 2 has no outage."""
    units = spark.createDataFrame([("a", 0.1, "true", 1), ("b", 0.2, "true", 1), ("c", 0.3, "true", 1), ("d", 9.0, "true", 2)],
                                  "name string, max_mw double, available string, bus_id int")
    buses = spark.createDataFrame([(1, "north"), (2, "south")], "bus_id int, area string")
    load = spark.createDataFrame([("l", 1, 1, 1, 1, hour, mw) for hour, mw in ((1, 0.5), (2, 0.7), (3, 0.0), (4, 0.5), (24, 0.7))],
                                 "load_name string, bus_id int, member int, month int, day int, period int, mw double")
    runs = spark.createDataFrame([(1, 1998, 1, HOURS_PER_YEAR, "ok", START), (2, 1998, 2, HOURS_PER_YEAR, "ok", START)],
                                 "run_id long, weather_year int, sample int, n_hours int, status string, finished_at timestamp_ntz")
    out = [(1, name, START + timedelta(hours=first), START + timedelta(hours=4)) for name, first in (("a", 2), ("b", 2), ("c", 2), ("c", 3))]
    outages = spark.createDataFrame(out, "run_id long, unit_name string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    lines = spark.createDataFrame([("x", 2, 1, 0.05, 0.0)], "name string, from_bus int, to_bus int, rating_up double, rating_down double")
    return {"units": units, "buses": buses, "area_load": load, "runs": runs, "outages": outages}, lines


def test_screen_turns_spans_into_hours_after_its_last_shuffle(study):
    tables, _ = study
    found = screening.adequacy_screen(**tables)
    assert "Exchange" not in plan(found).split("Generate", 1)[0]
    assert sorted((r.run_id, r.hour, round(r.shortfall_mw, 9)) for r in found.collect()) == [
        (1, 2, 0.1), (1, 4, 0.5), (1, 24, 0.1), (2, 2, 0.1), (2, 24, 0.1)]


def test_capacity_turns_spans_into_hours_after_its_last_shuffle(study):
    tables, _ = study
    found = screening.available_capacity(*[tables[name] for name in ("units", "buses", "runs", "outages")])
    # Only the even deal of spans over tasks, which comes before, is a shuffle.
    assert "Exchange" not in plan(found).split("Generate", 1)[0]
    assert sorted((r.run_id, r.area, r.hour, r.available_mw) for r in found.collect()) == [(1, "north", 3, 0.0), (1, "north", 4, 0.0)]


def test_energy_of_screened_hours_is_summed_before_the_shuffle(study):
    tables, _ = study
    rows = screening.adequacy_screen(**tables).withColumnRenamed("shortfall_mw", "mw")
    found = reliability.eue_by_year(tables["runs"], rows, repeated=False)
    assert not re.search(r"hashpartitioning\(run_id#\d+L, hour#", plan(found))
    assert [round(r.eue, 9) for r in found.collect()] == [0.45]


def test_sharing_of_capacity_shuffles_no_hours(study):
    tables, lines = study
    found = interconnection.interconnected_adequacy(tables["units"], tables["buses"], lines, tables["area_load"], tables["runs"], tables["outages"])
    assert not re.search(r"hashpartitioning\(run_id#\d+L, hour#", plan(found))
    assert {r["mode"]: (round(r["eue"], 9), r["lolh"]) for r in found.collect()} == {"isolated": (0.45, 2.5), "imports": (0.325, 2.5), "pooled": (0.0, 0.0)}
