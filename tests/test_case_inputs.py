"""Which series of a manifest feeds each component of a dispatch case, on made-up cases small enough to follow by hand."""

from __future__ import annotations

from datetime import datetime

from gridmill.operators import case_inputs

T0, T1, NEXT_DAY = datetime(2030, 1, 1, 0), datetime(2030, 1, 1, 1), datetime(2030, 1, 2, 0)


def _pointers(spark):
    rows = [("Coal 1", "fuel_price", None), ("gas", "fuel_price", None), ("River", "max_active_power", None),
            ("River", "max_active_power", 2), ("Spin", "requirement", None), ("Gone", "fuel_price", None)]
    return spark.createDataFrame(rows, "component string, series string, case_id bigint")


def _scope(spark):
    results = [(case, "DA", "ActivePowerVariable", kind, name, T0, ts, 1.0, T0)
               for case in (1, 2) for kind, name in [("ThermalStandard", "Coal 1"), ("ThermalStandard", "Hub Purchases"), ("HydroDispatch", "River")]
               for ts in (T0, T1, T1, NEXT_DAY)]
    results.append((3, "RT", "ActivePowerVariable", "ThermalStandard", "Coal 1", T0, T0, 1.0, T0))
    return case_inputs.case_scope(spark.createDataFrame(
        results, "case_id bigint, stage string, quantity string, kind string, name string, initial_time timestamp_ntz, "
                 "ts timestamp_ntz, value double, written_at timestamp_ntz"))


def _reserves(spark):
    return spark.createDataFrame([("Spin", "Up"), ("Down", "DOWN")], "name string, direction string")


def test_every_need_of_a_case_gets_its_series(spark):
    scope, pointers = _scope(spark), _pointers(spark)
    chosen = case_inputs.choose_pointers(case_inputs.needed_series(scope, _reserves(spark)), pointers, "gas")
    prices = {("Coal 1", None): 2.0, ("gas", None): 3.0, ("River", None): 0.5, ("River", 2): 0.7, ("Spin", None): 40.0}
    series = {"Coal 1": "fuel_price", "gas": "fuel_price", "River": "max_active_power", "Spin": "requirement"}
    # the second hour of the reserve is missing from its file, and the first one of coal stands there twice
    values = [(name, series[name], case, ts, value + (ts == T1)) for (name, case), value in prices.items() for ts in (T0, T1) if (name, ts) != ("Spin", T1)]
    values.append(("Coal 1", "fuel_price", None, T0, 1.0))
    bound = case_inputs.bind_inputs(scope, chosen, spark.createDataFrame(
        values, "name string, series string, case_id bigint, ts timestamp_ntz, value double"))

    def expected(case: int, river: float) -> set:
        return {(case, "Coal 1", "fuel_price", T0, 2.0, "file"), (case, "Coal 1", "fuel_price", T1, 3.0, "file"),
                (case, "Hub Purchases", "fuel_price", T0, 3.0, "fallback"), (case, "Hub Purchases", "fuel_price", T1, 4.0, "fallback"),
                (case, "Hub Purchases", "max_active_power", T0, None, "file"), (case, "Hub Purchases", "max_active_power", T1, None, "file"),
                (case, "River", "max_active_power", T0, river, "file"), (case, "River", "max_active_power", T1, river + 1, "file"),
                (case, "Spin", "requirement", T0, 40.0, "file"), (case, "Spin", "requirement", T1, None, "file")}

    found = [tuple(row) for row in bound.collect()]
    assert len(found) == 20 and set(found) == expected(1, 0.5) | expected(2, 0.7)


def test_no_upward_reserve_and_no_results(spark):
    scope = _scope(spark)
    none = _reserves(spark).filter("direction = 'DOWN'")
    assert case_inputs.needed_series(scope, none).filter("series = 'requirement'").count() == 0
    assert case_inputs.needed_series(scope.filter("false"), _reserves(spark)).count() == 0


def test_pointers_to_unknown_components(spark):
    units = spark.createDataFrame([("Coal 1",), ("River",)], "name string")
    unknown = case_inputs.unknown_pointers(_pointers(spark), units, _reserves(spark), "gas")
    assert [row["component"] for row in unknown.collect()] == ["Gone"]
