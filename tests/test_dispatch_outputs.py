"""Combined, interchange and battery results on small hand-made rows, and sampling convergence by brute force."""

from __future__ import annotations

import glob
import math
from datetime import datetime, timedelta
from statistics import mean, stdev

from gridmill.operators import dispatch, fleet
from gridmill.operators.reliability import sampling_convergence
from gridmill.plans import adequacy
from gridmill.plans import dispatch as jobs
from gridmill.sources.tables import read_table

START = datetime(2030, 1, 1)
SCHEMA = ("case_id long, stage string, quantity string, kind string, name string, initial_time timestamp_ntz, "
          "ts timestamp_ntz, value double, written_at timestamp_ntz")


def row(quantity, kind, name, hour, value, stage="DA", case=1):
    return case, stage, quantity, kind, name, START, START + timedelta(hours=hour), value, START


def test_combined_output_keeps_kinds_and_stages_apart(spark):
    rows = [row(dispatch.POWER, "ThermalStandard", "a", 0, 5.0), row(dispatch.COST, "ThermalStandard", "a", 0, 50.0),
            row(dispatch.POWER, "HydroDispatch", "a", 0, 7.0), row(dispatch.POWER, "ThermalStandard", "a", 0, 6.0, "RT"),
            row(dispatch.POWER, "RenewableNonDispatch", "roof", 0, 1.0), row(dispatch.COST, "ThermalStandard", "b", 1, None),
            row(dispatch.POWER, "ThermalStandard", "a", 30, 9.0)]
    found = dispatch.combined_output(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()
    assert sorted((r.stage, r.kind, r.name, r.mw, r.cost) for r in found if r.name == "a") == [
        ("DA", "HydroDispatch", "a", 7.0, None), ("DA", "ThermalStandard", "a", 5.0, 50.0), ("RT", "ThermalStandard", "a", 6.0, None)]
    assert [(r.mw, r.cost) for r in found if r.name == "b"] == [(None, None)] and len(found) == 4


def test_net_imports_cancel_over_all_areas(spark):
    lines = spark.createDataFrame([("l", "A", "B"), ("m", "B", "B")], "name string, from_area string, to_area string")
    rows = [row(dispatch.FLOW, dispatch.INTERCHANGE_KIND, "l", 0, -4.0), row(dispatch.FLOW, dispatch.INTERCHANGE_KIND, "m", 0, 3.0)]
    flows = dispatch.interchange_flows(spark.createDataFrame(rows, SCHEMA), lines)
    assert {r.area: r.net_import_mw for r in dispatch.net_imports(flows).collect()} == {"A": 4.0, "B": -4.0}


def test_battery_hours_outside_its_capacity_are_marked(spark):
    rows = [row(dispatch.CHARGE, dispatch.STORAGE_KIND, "s", 0, 6.0), row(dispatch.CHARGE, dispatch.STORAGE_KIND, "s", 1, 6.0),
            row(dispatch.DISCHARGE, dispatch.STORAGE_KIND, "s", 2, 5.0)]
    devices = spark.createDataFrame([("s", 10.0, 1.0, 1.0, 0.0)], "name string, energy_mwh double, eff_in double, eff_out double, initial_soc double")
    found = dispatch.storage_cycling(spark.createDataFrame(rows, SCHEMA), devices).orderBy("ts").collect()
    assert [(r.stored_mwh, r.out_of_range) for r in found] == [(6.0, False), (12.0, True), (7.0, False)]


def test_component_groups(spark):
    units = spark.createDataFrame([("Rooftop x", "PVe"), ("Sun", "Pve"), ("Sun", "CT"), ("Big Purchases", "OT"), ("B", "BA")], "name string, unit_type string")
    found = fleet.component_groups(units, spark.createDataFrame([("B",), ("B",)], "device_name string")).collect()
    assert {(r.component_group, r.name): r.n_rows for r in found} == {
        ("generators", "Rooftop x"): 1, ("generators", "Sun"): 2, ("generators", "Big Purchases"): 1, ("rooftop", "Rooftop x"): 1,
        ("renewable", "Sun"): 1, ("solar", "Sun"): 1, ("thermal", "Sun"): 1, ("thermal", "Big Purchases"): 1,
        ("purchases", "Big Purchases"): 1, ("storage", "B"): 3}


def test_convergence_ends_at_the_expected_energy(spark, sf_small):
    found = adequacy.sampling_convergence(spark, sf_small).collect()
    whole = {r.weather_year: r for r in adequacy.eue_by_year(spark, sf_small).collect()}
    last = {r.weather_year: r for r in sorted(found, key=lambda r: r.n_samples)}
    assert last.keys() == whole.keys()
    for year, r in last.items():
        assert r.n_samples == whole[year].n_samples and math.isclose(r.eue, whole[year].eue, abs_tol=1e-9)
    runs = spark.createDataFrame([(n, 2000, n, 24, "ok", START) for n in (1, 2, 3)], read_table(spark, sf_small, "adequacy_runs").select("run_id", "weather_year", "sample", "n_hours", "status", "finished_at").schema)
    short = spark.createDataFrame([(1, "A", 1, 4.0), (3, "A", 2, 2.0)], "run_id long, area string, hour int, mw double")
    steps = sorted(sampling_convergence(runs, short).collect(), key=lambda r: r.n_samples)
    assert [r.eue for r in steps] == [mean(e) for e in ([4], [4, 0], [4, 0, 2])]
    assert steps[0].std_error is None and math.isclose(steps[2].std_error, stdev([4, 0, 2]) / math.sqrt(3))


def test_wide_reports_and_balance_from_stored_results(spark, sf_small, tmp_path):
    combined = jobs.combine_results(spark, sf_small, f"{tmp_path}/combined")
    first = combined.select("case_id", "stage").first()
    for measure in ("mw", "cost"):
        files = glob.glob(f"{tmp_path}/combined/{measure}/case_id={first.case_id}/stage={first.stage}/*.csv")
        assert len(files) == 1 and open(files[0]).readline().startswith("DateTime,")
    assert jobs.tx_flow_report(spark, sf_small, f"{tmp_path}/flows").count() > 0
    assert jobs.storage_cycling(spark, sf_small).filter("charge_mw > 0").count() > 0
    balance = jobs.energy_balance(spark, sf_small)
    assert balance.filter("net_import_mw != 0").count() > 0 and balance.filter("charge > 0").count() > 0
