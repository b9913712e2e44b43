"""Wide report files read back, and a keyed table whose run stops between two partitions."""

from __future__ import annotations

import glob
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from gridmill.operators import costs
from gridmill.operators.series import compare_series
from gridmill.sources.sinks import write_wide_csv
from gridmill.sources.upsert import KeyedUpsertTable


def test_wide_files_hold_every_cell(spark, tmp_path):
    rows = [("one", date(2030, 1, 2), 'b "x", y', 3), ("one", date(2030, 1, 1), "a", 1), ("one", date(2030, 1, 1), "c", None), ("one", date(2030, 1, 2), "c", 0),
            ("two", date(2030, 1, 1), "a", 9)]
    write_wide_csv(spark.createDataFrame(rows, "part string, date date, name string, n int"), f"{tmp_path}/wide", {"Day": "date"}, "name", "n", ["part"])
    texts = {}
    for part in ("one", "two"):
        files = glob.glob(f"{tmp_path}/wide/part={part}/*.csv")
        assert len(files) == 1
        texts[part] = open(files[0]).read()
    assert texts == {"one": 'Day,a,"b ""x"", y",c\n2030-01-01,1,,\n2030-01-02,,3,0\n', "two": "Day,a\n2030-01-01,9\n"}


def test_columns_follow_the_order_given(spark, tmp_path):
    rows = [(1, f"1998_x{n}", n, float(n)) for n in (1, 2, 10)]
    write_wide_csv(spark.createDataFrame(rows, "hour int, label string, sample int, mw double"), f"{tmp_path}/runs", {"hour": "hour"}, "label", "mw",
                   label_order=["sample"])
    assert open(glob.glob(f"{tmp_path}/runs/*.csv")[0]).read() == "hour,1998_x1,1998_x2,1998_x10\n1,1.0,2.0,10.0\n"


def test_a_stopped_upsert_loses_no_row(spark, tmp_path, monkeypatch):
    def table() -> KeyedUpsertTable:
        return KeyedUpsertTable(spark, f"{tmp_path}/keyed", ["k"], "at", {"tens": F.floor(F.col("k") / 10)})

    old = spark.createDataFrame([(n, 1, "old") for n in range(20)], "k int, at int, v string")
    new = spark.createDataFrame([(3, 2, "new"), (13, 2, "new"), (25, 2, "new")], "k int, at int, v string")
    table().upsert(old)

    def stop(self, merged):
        # As Spark may leave it: an old partition is gone and the new one not yet in place.
        shutil.rmtree(f"{tmp_path}/keyed/table/part_tens=0")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(KeyedUpsertTable, "_replace", stop)
        with pytest.raises(RuntimeError):
            table().upsert(new)
    expected = {n: "new" if n in (3, 13, 25) else "old" for n in [*range(20), 25]}
    assert {r.k: r.v for r in table().read().collect()} == expected
    table().upsert(new)
    assert {r.k: r.v for r in table().read().collect()} == expected


def test_offers_become_cumulative_points(spark):
    offers = spark.createDataFrame([("g", [0.0, 10.0, 30.0], [5.0, 8.0], 12.0)], "name string, breakpoints array<double>, prices array<double>, initial_cost double")
    points = costs.offer_points(offers).orderBy("point").collect()
    assert [(r.point, r.mw, r.cost) for r in points] == [(1, 0.0, 12.0), (2, 10.0, 62.0), (3, 30.0, 222.0)]


def test_versions_of_a_series_are_lined_up(spark):
    left = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None), (4, 4.0)], "hour int, value double")
    right = spark.createDataFrame([(1, 1.0), (2, 2.5), (3, 3.0), (5, 5.0)], "hour int, value double")
    found = {r.hour: (r.difference, r.presence, r.differs) for r in compare_series(left, right, ["hour"], 0.1).collect()}
    assert found == {1: (0.0, "both", False), 2: (-0.5, "both", True), 3: (None, "both", True), 4: (None, "left_only", True), 5: (None, "right_only", True)}
