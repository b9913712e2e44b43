"""Large tables are dealt by key before they are grouped, so that no scan task groups a whole file split."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gridmill.operators import checks, dispatch
from gridmill.sources import tables
from gridmill.sources.upsert import KeyedUpsertTable
from gridmill.streaming import dispatch as stream_dispatch


def groups_while_scanning(df) -> bool:
    return "Aggregate" in df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


@pytest.fixture(scope="module")
def results(spark):
    at = datetime(2030, 3, 1)
    return spark.createDataFrame([(1, "DA", "q", "k", "n", at, at, 1.0, at)] * 2, "case_id long, stage string, quantity string, "
                                 "kind string, name string, initial_time timestamp_ntz, ts timestamp_ntz, value double, written_at timestamp_ntz")


def test_parts_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 100)
    assert tables.spread(spark.range(1000), ["id"], 1000).select(F.spark_partition_id()).distinct().count() == 11


def test_forecast_windows_are_grouped_after_the_deal(results):
    found = dispatch.slice_forecasts(results)
    assert not groups_while_scanning(found)
    assert [(r.window_rank, r.n_steps) for r in found.collect()] == [(1, 1)]


def test_upsert_merges_after_the_deal(spark, results, scratch_dir):
    table = KeyedUpsertTable(spark, f"{scratch_dir}/dealt", dispatch.ARRIVAL_KEY, "written_at", {"case": F.col("case_id")})
    found = table._latest(results.withColumns(table.partitions), list(table.partitions), 2)
    assert not groups_while_scanning(found)
    assert found.count() == 1


def test_hours_of_a_series_are_counted_after_the_deal(spark):
    rows = spark.createDataFrame([("s", 1, 1, 1, 0.5), ("s", 1, 1, 1, 0.5), ("s", 1, 1, 2, None)],
                                 "series string, month int, day int, period int, value double")
    checked, missing = checks.incomplete_series(rows, ["series"], "value", F.lit(1))
    assert not groups_while_scanning(checked)
    assert (checked.first()[0], missing.count()) == (8760, 8759)


def test_landed_power_is_summed_by_day_after_the_deal(results):
    landed = results.select("*", F.to_date("ts").alias("date"), F.lit("2030-03").alias("month"), F.lit(0).alias("epoch"))
    found = stream_dispatch._daily_energy(landed, 2)
    assert not groups_while_scanning(found)
    assert [(r.mwh, r.n_units) for r in found.collect()] == [(1.0, 1)]
