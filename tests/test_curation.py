"""The curated system: every edit visible in the written unit table, capacity adding up."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridmill.plans import fleet
from tests.conftest import data_root


def test_curate_system_edits(spark, scratch_dir):
    folder = f"{data_root()}/sf0.01"
    out = f"{scratch_dir}/curated"
    report = {r["kind"]: (r["n_units"], r["mw"]) for r in fleet.curate_system(spark, folder, out_dir=out).collect()}
    units = spark.read.parquet(f"{out}/units")
    rows = {(r["kind"], r["name"]): r for r in units.collect()}
    assert len(rows) == units.count()
    purchases = [r for (k, n), r in rows.items() if "Purchases" in n and k == "ThermalStandard"]
    assert purchases and all(not r["available"] and r["flat_cost"] == 2000.0 and r["curve"] is None
                             for r in purchases)
    dr = [r for (k, n), r in rows.items() if n.startswith("DR Block")]
    assert sorted((r["name"], r["max_mw"], r["flat_cost"]) for r in dr) == [
        ("DR Block 1", 283.0, 3000.0), ("DR Block 2", 4.0, 3000.0), ("DR Block 3", 278.0, 3000.0),
        ("DR Block 4", 4.0, 3000.0)]
    import_bus = (spark.read.parquet(f"{folder}/gen_units.parquet")
                  .filter(F.col("name") == "Tamarask Valley Market Purchases").agg(F.min("bus_id")).first()[0])
    assert {r["bus_id"] for r in dr} == {import_bus}
    steam = [r for (k, n), r in rows.items() if " ST " in n]
    assert all(r["fuel"] == "GEOTHERMAL" and (r["fuel_cost"] == 0.0 or r["fuel_cost"] is None) for r in steam)
    assert not any(k == "EnergyReservoirStorage" and any(k2 != k and n2 == n for (k2, n2) in rows)
                   for (k, n) in rows)
    expected = {}
    for (k, _), r in rows.items():
        if r["available"]:
            n, mw = expected.get(k, (0, 0.0))
            expected[k] = (n + 1, mw + r["max_mw"])
    assert set(report) == set(expected)
    assert all(report[k][0] == expected[k][0] and abs(report[k][1] - expected[k][1]) < 1e-6 for k in report)
    for table in ["buses", "interchanges", "storage", "reserve_members"]:
        assert spark.read.parquet(f"{out}/{table}").count() > 0, table
