"""Hand-computed cases for fleet inference, series edits and dispatch balances.

All inputs are small frames invented for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridmill.operators import components, dispatch, fleet
from gridmill.sources.series_files import read_series_manifest
from gridmill.sources.tables import read_csv_table, with_row_ordinal

T0 = datetime(2030, 1, 1, 0)
T1 = datetime(2030, 1, 1, 1)
T2 = datetime(2030, 1, 1, 2)


class Bag(list):
    """Rows compared as a multiset, whatever their order."""

    def __eq__(self, other):
        return sorted(self, key=str) == sorted(other, key=str)

    __hash__ = None


def rows(df, *cols):
    return Bag(tuple(r[c] for c in cols) for r in df.collect())


def test_infer_fuel_tiers(spark):
    units = spark.createDataFrame(
        [("Alpha CT 1", None, "CT"), ("Alpha CT 1", "natural_gas", "CT"), ("Big Wind 2", None, "WT"),
         ("Mystery 3", None, None), ("Coal ST", "COAL", "ST")],
        "name string, fuel string, unit_type string")
    device = spark.createDataFrame([("Mystery 3", "OTHER", "OT")], "name string, fuel string, prime_mover string")
    fmap = spark.createDataFrame([("natural_gas", "NATURAL_GAS", None)],
                                 "raw_fuel string, fuel string, prime_mover string")
    rules = spark.createDataFrame([("wind", "WIND", "WT", 0), ("w", "OTHER", "OT", 1)],
                                  "pattern string, fuel string, prime_mover string, priority int")
    out = fleet.infer_fuel(units, device, fmap, rules)
    assert rows(out, "name", "fuel", "unit_type", "fuel_source") == sorted([
        ("Alpha CT 1", None, "CT", "unresolved"), ("Alpha CT 1", "NATURAL_GAS", "CT", "fuel_map"),
        ("Big Wind 2", "WIND", "WT", "name_rule"), ("Mystery 3", "OTHER", "OT", "device_map"),
        ("Coal ST", "COAL", "ST", "export")], key=str)


def test_remap_prime_mover_first_row_wins(spark, tmp_path):
    path = str(tmp_path / "map.csv")
    with open(path, "w") as fh:
        fh.write("name,prime_mover\n\"Plant, A\",CC\nSolar B,ST\n\"Plant, A\",GT\n")
    mapping = with_row_ordinal(read_csv_table(spark, path, "name string, prime_mover string"))
    units = spark.createDataFrame([("Plant, A", "CT", 10.0), ("Solar B", "PVe", 5.0), ("Other", "ST", 1.0)],
                                  "name string, unit_type string, max_mw double")
    out = fleet.remap_prime_mover(units, mapping)
    assert rows(out, "name", "unit_type", "remapped") == [("Other", "ST", False), ("Plant, A", "CC", True),
                                                          ("Solar B", "PVe", False)]


def test_allocate_load_shares_sum_to_system(spark):
    values = spark.createDataFrame([("a", T0, 30.0), ("b", T0, 10.0), ("a", T1, 10.0), ("b", T1, 50.0)],
                                   "load_name string, ts timestamp_ntz, mw double")
    shares = components.monthly_shares(values, "load_name")
    assert rows(shares, "load_name", "share") == [("a", 0.4), ("b", 0.6)]
    system = spark.createDataFrame([(1998, T0, 100.0)], "weather_year int, ts timestamp_ntz, system_mw double")
    out = components.allocate_load(system, shares, "load_name")
    assert rows(out, "load_name", "mw") == [("a", 40.0), ("b", 60.0)]


def test_convert_btm_units(spark):
    units = spark.createDataFrame([("Roof", 7, 10.0)], "name string, bus_id int, max_mw double")
    pu = spark.createDataFrame([("Roof", 1998, T0, 0.2), ("Roof", 1998, T1, 0.5)],
                               "unit string, weather_year int, ts timestamp_ntz, value double")
    ratings = spark.createDataFrame([("Roof", 4.0)], "name string, rating double")
    new_units, series = components.convert_btm_units(units, pu, ratings)
    assert rows(new_units, "old_name", "name", "kind", "rating") == [("Roof", "Roof ND", "RenewableNonDispatch", 4.0)]
    got = rows(series, "name", "series", "ts", "value")
    assert got == [("Roof ND", "Rating Factor", T0, 0.4), ("Roof ND", "Rating Factor", T1, 1.0),
                   ("Roof ND", "max_active_power", T0, 0.5), ("Roof ND", "max_active_power", T1, 1.25)]


def test_constrain_market_imports(spark):
    units = spark.createDataFrame([("North Purchases", "CT", 1, "TRUE", 100.0), ("Gas 1", "CT", 1, "TRUE", 50.0)],
                                  "name string, unit_type string, bus_id int, available string, max_mw double")
    limits = spark.createDataFrame([("North Purchases", T0, 80.0), ("Gas 1", T0, 1.0)],
                                   "name string, ts timestamp_ntz, limit_mw double")
    out, caps = components.constrain_market_imports(units, limits, F.col("name").contains("Purchases"))
    assert rows(out, "kind", "name", "available") == [("RenewableDispatch", "North Purchases", True),
                                                      ("ThermalStandard", "Gas 1", True),
                                                      ("ThermalStandard", "North Purchases", False)]
    assert rows(caps, "name", "value", "per_unit") == [("North Purchases", 80.0, False)]


def _series(spark, data):
    return spark.createDataFrame(data, "kind string, name string, series string, weather_year int, "
                                       "ts timestamp_ntz, value double, per_unit boolean")


def test_replace_and_backfill_series(spark):
    existing = _series(spark, [("HydroDispatch", "Dam", "max_active_power", 0, T0, 1.0, True),
                               ("HydroDispatch", "Dam", "inflow", 0, T0, 3.0, False),
                               ("RenewableDispatch", "Sun", "max_active_power", 0, T0, 0.5, True)])
    owners = spark.createDataFrame([("HydroDispatch", "Dam", 200.0)], "kind string, name string, max_mw double")
    fixed = spark.createDataFrame([("Dam", T0, 50.0)], "name string, ts timestamp_ntz, mw double")
    out = components.replace_series(existing, owners, ["max_active_power"], fixed)
    assert rows(out, "name", "series", "value") == [("Dam", "inflow", 3.0), ("Dam", "max_active_power", 0.25),
                                                    ("Sun", "max_active_power", 0.5)]
    prices = _series(spark, [("ThermalStandard", "A", "fuel_price", 0, T0, 4.0, False)])
    listed = spark.createDataFrame([("ThermalStandard", "A"), ("ThermalStandard", "B")], "kind string, name string")
    fallback = spark.createDataFrame([("A", T0, 9.0), ("B", T0, 9.0), ("C", T0, 9.0)],
                                     "name string, ts timestamp_ntz, value double")
    filled = components.backfill_series(prices, fallback, listed)
    assert rows(filled, "name", "value") == [("A", 4.0), ("B", 9.0)]


def test_bind_fuel_price_brute_force(spark):
    units = spark.createDataFrame([("A", 2.0), ("B", None)], "name string, fuel_price double")
    prices = spark.createDataFrame([("A", T1, 3.0), ("B", T2, 5.0)], "name string, ts timestamp_ntz, value double")
    out = components.bind_fuel_price(units, prices, n_hours=3)
    expected = [("A", T0, 2.0), ("A", T1, 3.0), ("A", T2, 2.0), ("B", T0, None), ("B", T1, None), ("B", T2, 5.0)]
    assert rows(out, "name", "ts", "fuel_price") == sorted(expected, key=str)


def test_attach_reserve_requirements(spark):
    reserves = spark.createDataFrame([("Spin", 50.0, 10.0, "Up"), ("Reg Down", 5.0, 5.0, "DOWN")],
                                     "name string, requirement double, timeframe double, direction string")
    req = spark.createDataFrame([("Spin", T0, 40.0), ("Reg Down", T0, 4.0)], "reserve string, ts timestamp_ntz, value double")
    edited, series = components.attach_reserve_requirements(reserves, req)
    assert rows(edited, "name", "requirement", "has_series") == [("Reg Down", 5.0, False), ("Spin", 1.0, True)]
    assert rows(series, "name", "value") == [("Spin", 40.0)]


def test_series_manifest_round_trip(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(f"{root}/Data")
    with open(f"{root}/Data/s.csv", "w") as fh:
        fh.write('DateTime,"Unit, A",Unit.B\n2030-01-01T00:00:00,0.5,1\n2030-01-01T01:00:00,NA,2\n')
    with open(f"{root}/manifest.json", "w") as fh:
        json.dump([{"component": "Unit, A", "kind": "RenewableDispatch", "series": "max_active_power",
                    "file": "Data/s.csv", "column": "Unit, A", "per_unit": True},
                   {"component": "Unit.B", "kind": "ThermalStandard", "series": "fuel_price",
                    "file": "Data/s.csv", "column": "Unit.B", "per_unit": False}], fh)
    out = read_series_manifest(spark, f"{root}/manifest.json")
    assert rows(out, "name", "series", "ts", "value") == sorted([
        ("Unit, A", "max_active_power", T0, 0.5), ("Unit, A", "max_active_power", T1, None),
        ("Unit.B", "fuel_price", T0, 1.0), ("Unit.B", "fuel_price", T1, 2.0)], key=str)
    owners = spark.createDataFrame([("Unit, A", 10.0)], "name string, max_mw double")
    attached = components.attach_series(out, owners)
    assert rows(attached.filter("ts = TIMESTAMP_NTZ'2030-01-01 00:00:00'"), "name", "owner_found", "value_mw") == [
        ("Unit, A", True, 5.0), ("Unit.B", False, 1.0)]


def _results(spark, data):
    return spark.createDataFrame(data, "case_id bigint, quantity string, kind string, name string, "
                                       "ts timestamp_ntz, value double")


def test_energy_balance_hand_case(spark):
    real = _results(spark, [(1, "ActivePowerVariable", "ThermalStandard", "G", T0, 70.0),
                            (1, "ActivePowerTimeSeriesParameter", "RenewableNonDispatch", "Roof", T0, 5.0),
                            (1, "ActivePowerTimeSeriesParameter", "RenewableDispatch", "W", T0, 99.0),
                            (1, "ActivePowerVariable", "ThermalStandard", "G", T1, 10.0)])
    areas = spark.createDataFrame([("G", "A"), ("Roof", "A"), ("W", "B")], "name string, area string")
    load = spark.createDataFrame([(1, "A", T0, 80.0), (1, "B", T1, 20.0)],
                                 "case_id bigint, area string, ts timestamp_ntz, load_mw double")
    out = dispatch.energy_balance(real, areas, load)
    assert rows(out, "area", "ts", "balance_mw") == [("A", T0, -5.0), ("A", T1, 10.0), ("B", T1, -20.0)]


def test_storage_cycling_running_energy(spark):
    real = _results(spark, [(1, "ActivePowerInVariable", "EnergyReservoirStorage", "Bat", T0, 10.0),
                            (1, "ActivePowerOutVariable", "EnergyReservoirStorage", "Bat", T1, 9.0),
                            (1, "ActivePowerOutVariable", "EnergyReservoirStorage", "Bat", T2, 0.0)])
    devices = spark.createDataFrame([("Bat", 100.0, 0.9, 0.9, 0.5)],
                                    "name string, energy_mwh double, eff_in double, eff_out double, initial_soc double")
    out = dispatch.storage_cycling(real, devices)
    got = rows(out, "ts", "stored_mwh", "energy_out_mwh", "cycles")
    assert Bag((t, round(s, 9), e, c) for t, s, e, c in got) == [(T0, 59.0, 9.0, 0.09), (T1, 49.0, 9.0, 0.09),
                                                             (T2, 49.0, 9.0, 0.09)]


@pytest.mark.parametrize("fine_mw,expected", [(0.0, (False, True, False)), (5.0, (True, False, False)),
                                              (30.0, (False, False, True))])
def test_align_stages_flags(spark, fine_mw, expected):
    coarse = _results(spark, [(1, "OnVariable", "ThermalStandard", "G", T0, 1.0),
                              (1, "ActivePowerVariable", "ThermalStandard", "G", T0, 20.0),
                              (1, "OnVariable", "ThermalStandard", "H", T0, 0.0)])
    fine = _results(spark, [(1, "ActivePowerVariable", "ThermalStandard", "H", datetime(2030, 1, 1, 0, 35), fine_mw),
                            (1, "ActivePowerVariable", "ThermalStandard", "G", datetime(2030, 1, 1, 0, 55), fine_mw)])
    mins = spark.createDataFrame([("G", 10.0), ("H", 10.0)], "name string, min_mw double")
    out = dispatch.align_stages(coarse, fine, mins, fixed_kinds=())
    flags = {r["name"]: (r["on_off_breach"], r["lower_bound_breach"], r["fixed_value_breach"]) for r in out.collect()}
    on_off, lower, _ = expected
    assert flags["H"][0] == (fine_mw > 0)
    assert flags["G"][1] == (fine_mw < 10.0)
    assert all(r["coarse_ts"] == T0 for r in out.collect())
    del on_off, lower


def test_attach_fuel_curves(spark):
    units = spark.createDataFrame(
        [("Gas 1", 5.0, [10.0], [100.0], 12.0), ("Coal 2", 2.0, [50.0], [400.0], 30.0)],
        "name string, fuel_price double, curve_mw array<double>, curve_heat array<double>, fixed_cost double")
    points = spark.createDataFrame([("Gas 1", 2, 40.0, 300.0), ("Gas 1", 1, 20.0, 170.0), ("Ghost", 1, 1.0, 1.0)],
                                   "name string, point int, mw double, heat double")
    out = {r["name"]: r for r in fleet.attach_fuel_curves(units, points).collect()}
    assert out["Gas 1"]["curve_mw"] == [20.0, 40.0] and out["Gas 1"]["curve_heat"] == [170.0, 300.0]
    assert out["Gas 1"]["fixed_cost"] == 0.0 and out["Gas 1"]["fuel_price"] == 5.0
    assert out["Coal 2"]["curve_mw"] == [50.0] and out["Coal 2"]["fixed_cost"] == 30.0
    assert set(out) == {"Gas 1", "Coal 2"}


def test_select_results_pushes_filters(spark, sf_small):
    results = spark.read.parquet(f"{sf_small}/dispatch_results.parquet")
    chosen = dispatch.select_results(results, stage="DA", quantity="ActivePowerVariable", kind="ThermalStandard")
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "ActivePowerVariable" in plan
    assert chosen.filter(F.col("kind") != "ThermalStandard").count() == 0


def test_classify_units_rule_priority(spark):
    rules = spark.createDataFrame([("Both", "GAS", "CT"), ("TypeOnly", None, "CT"), ("FuelOnly", "GAS", None),
                                   ("OtherType", None, "ST")], "kind string, fuel string, prime_mover string")
    units = spark.createDataFrame([("a", "gas ", "CT"), ("b", "COAL", "CT"), ("c", "GAS", "XX"), ("d", None, "ST"),
                                   ("e", "COAL", "XX")], "name string, fuel string, unit_type string")
    got = rows(fleet.classify_units(units, rules), "name", "kind", "tier")
    assert got == [("a", "Both", "fuel_and_prime_mover"), ("b", "TypeOnly", "prime_mover"),
                   ("c", "FuelOnly", "fuel"), ("d", "OtherType", "prime_mover"), ("e", None, "unmatched")]
