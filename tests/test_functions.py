"""Column functions and small operators on frames the tests build."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from gridmill.functions.calendar import run_sample, scenario_year, year_label
from gridmill.operators.edits import apply_defaults
from gridmill.operators.series import index_hours


def test_scenario_labels_round_trip(spark):
    labels = ["Y1998", "max_active_power_Y2004", "Sierra Y2010", "WY_2022", "1999_x3", "Y2001.csv", "Default",
              None]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = [(r["label"], r["y"], r["s"]) for r in
           df.select("label", scenario_year("label").alias("y"), run_sample("label").alias("s")).collect()]
    assert got == [("Y1998", 1998, None), ("max_active_power_Y2004", 2004, None), ("Sierra Y2010", 2010, None),
                   ("WY_2022", 2022, None), ("1999_x3", 1999, 3), ("Y2001.csv", 2001, None),
                   ("Default", None, None), (None, None, None)]
    years = spark.createDataFrame([(1998,), (2022,)], "weather_year int")
    back = years.select(scenario_year(year_label("weather_year", "WY_")).alias("y")).collect()
    assert [r["y"] for r in back] == [1998, 2022]


def test_index_hours_per_series(spark):
    df = spark.createDataFrame([("a", 3, 0.3), ("a", 1, 0.1), ("b", 7, 0.7), ("a", 2, 0.2)],
                               "series string, position int, value double")
    got = sorted((r["series"], r["hour"], r["ts"], r["value"])
                 for r in index_hours(df, ["series"], "position").collect())
    assert got == [("a", 1, datetime(2030, 1, 1, 0), 0.1), ("a", 2, datetime(2030, 1, 1, 1), 0.2),
                   ("a", 3, datetime(2030, 1, 1, 2), 0.3), ("b", 1, datetime(2030, 1, 1, 0), 0.7)]


def test_apply_defaults(spark):
    df = spark.createDataFrame([("x", None, 5.0), ("y", 2.0, None)], "name string, fuel_price double, r double")
    out = apply_defaults(df, constants={"r": 0.0, "base_power": 1.0}, fills={"fuel_price": 0.0, "missing": 1.0})
    assert sorted(tuple(r) for r in out.select("name", "fuel_price", "r", F.col("base_power")).collect()) == [
        ("x", 0.0, 0.0, 1.0), ("y", 2.0, 0.0, 1.0)]
