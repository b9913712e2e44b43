"""Folder readers: wide profile years, load ensembles and CSV exports, on files the tests write."""

from __future__ import annotations

import os

from gridmill.sources.profile_files import read_load_ensemble, read_weather_dir
from gridmill.sources.tables import read_csv_table


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_weather_dir_binds_columns_by_name(spark, tmp_path):
    folder = str(tmp_path / "solar")
    # two years whose profile columns come in different orders; one name holds a comma
    _write(f"{folder}/Y1998.csv", 'Month,Day,Period,"Plant, North",South\n1,1,1,0.5,0.1\n2,29,1,0.7,NA\n')
    _write(f"{folder}/Y1999.csv", '﻿Month,Day,Period,South,"Plant, North"\r\n1,1,1,0.2,0.6\r\n')
    got = sorted(tuple(r) for r in read_weather_dir(spark, folder, "solar").collect())
    assert got == sorted([
        ("solar/Y1998.csv", "Plant, North", 1, 1, 1, 0.5), ("solar/Y1998.csv", "South", 1, 1, 1, 0.1),
        ("solar/Y1998.csv", "Plant, North", 2, 29, 1, 0.7), ("solar/Y1998.csv", "South", 2, 29, 1, None),
        ("solar/Y1999.csv", "South", 1, 1, 1, 0.2), ("solar/Y1999.csv", "Plant, North", 1, 1, 1, 0.6)],
        key=str)


def test_load_ensemble_members(spark, tmp_path):
    north = str(tmp_path / "load files + 100%" / "north.csv")
    south = str(tmp_path / "load files + 100%" / "south.csv")
    _write(north, "Month,Day,Period,1,2\n1,1,1,100,110\n1,1,2,101,111\n")
    _write(south, "Period,Month,Day,2,1\n1,1,1,55,50\n")
    files = spark.createDataFrame([(north, "North Load", 1), (south, "South Load", 2)],
                                  "path string, load_name string, bus_id int")
    got = sorted(tuple(r) for r in read_load_ensemble(spark, files).collect())
    assert got == sorted([
        ("North Load", 1, 1, 1, 1, 1, 100.0), ("North Load", 1, 2, 1, 1, 1, 110.0),
        ("North Load", 1, 1, 1, 1, 2, 101.0), ("North Load", 1, 2, 1, 1, 2, 111.0),
        ("South Load", 2, 2, 1, 1, 1, 55.0), ("South Load", 2, 1, 1, 1, 1, 50.0)])


def test_csv_export_quotes_and_na(spark, tmp_path):
    path = str(tmp_path / "bus.csv")
    _write(path, 'bus_id,name,area\n1,"Mill, East",NA\n2,West,"A ""quoted"" area"\n')
    got = sorted(tuple(r) for r in read_csv_table(spark, path, "bus_id int, name string, area string").collect())
    assert got == [(1, "Mill, East", None), (2, "West", 'A "quoted" area')]
