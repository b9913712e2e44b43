"""Queries without a single exact answer: checked against brute force or a round trip."""

from __future__ import annotations

import math

import pytest

from gridmill.operators import reference_sql
from gridmill.plans import adequacy, fleet
from pyspark.sql import functions as F

from tests.conftest import data_root, duck_views



@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_energy_quantiles_within_rank_tolerance(spark, folder):
    path = f"{data_root()}/{folder}"
    energies: dict[int, list[float]] = {}
    for year, e in duck_views(path).execute(reference_sql.statement("_run_energy")).fetchall():
        energies.setdefault(year, []).append(e)
    got = {r["weather_year"]: r for r in adequacy.shortfall_energy_quantiles(spark, path).collect()}
    assert set(got) == set(energies)
    for year, values in energies.items():
        values.sort()
        n = len(values)
        assert got[year]["n_samples"] == n
        slack = math.ceil(0.01 * n)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[year][col]) <= 1e-9 * max(1.0, abs(v))]
            assert any(abs(r - target) <= slack for r in ranks), (year, col, got[year][col], target)


def test_snapshot_round_trip_and_replace(spark, scratch_dir):
    folder = f"{data_root()}/sf0.001"
    out = f"{scratch_dir}/snapshot"
    first = {r["table_name"]: r for r in fleet.snapshot_system(spark, folder, out_dir=out).collect()}
    again = {r["table_name"]: r for r in fleet.snapshot_system(spark, folder, out_dir=out).collect()}
    con = duck_views(folder)
    for name, row in again.items():
        assert row["roundtrip_equal"], name
        assert row["n_rows"] == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        assert row == first[name]


def test_upsert_rerun_leaves_table_unchanged(spark, scratch_dir):
    from gridmill.plans import dispatch
    folder = f"{data_root()}/sf0.001"
    root = f"{scratch_dir}/dispatch_table"
    first = sorted(tuple(r) for r in dispatch.merge_dispatch_results(spark, folder, root=root).collect())
    again = sorted(tuple(r) for r in dispatch.merge_dispatch_results(spark, folder, root=root).collect())
    assert first == again and len(first) > 0


def test_upsert_merges_by_key_however_the_rows_are_split(spark, tmp_path):
    """Rows that land later on the same day, repeated deliveries and a repeated batch all end in the same table."""
    from gridmill.sources.upsert import KeyedUpsertTable

    def rows(*values):
        return spark.createDataFrame(values, "case_id long, name string, value double, written_at string")

    first = rows((1, "a", 1.0, "2030-01-01 08"), (1, "b", 2.0, "2030-01-01 08"), (2, "a", 3.0, "2030-01-01 08"))
    later = rows((1, "a", 9.0, "2030-01-01 17"), (1, "c", 4.0, "2030-01-01 17"), (1, "b", 0.0, "2030-01-01 07"))
    table = KeyedUpsertTable(spark, str(tmp_path / "t"), ["case_id", "name"], "written_at", {"case": F.col("case_id")})
    for batch in (first, later, first, later):
        table.upsert(batch)
    assert sorted((r.case_id, r.name, r.value) for r in table.read().select("case_id", F.col("name"), "value").collect()) == [
        (1, "a", 9.0), (1, "b", 2.0), (1, "c", 4.0), (2, "a", 3.0)]
