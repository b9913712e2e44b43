"""Readers for series exported as files: wide CSVs and a JSON manifest of them.

A wide series file has a time column followed by one column per component;
the manifest is a JSON array of pointers
``{"component", "kind", "series", "file", "column", "per_unit", "case_id"}``
naming which column of which file is which component's series.  A series with
``case_id`` serves only that dispatch case.  Component names are always values
after reading, never column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.sources.profile_files import plain_path, quoted, read_wide_files, unschemed

MANIFEST_SCHEMA = "component string, kind string, series string, file string, column string, per_unit boolean, case_id bigint"


def read_wide_series(spark: SparkSession, paths: str | list[str], time_col: str = "DateTime") -> DataFrame:
    """Wide CSV files as long rows (file, ts, column, value); files with the same header share a scan.

    Every column is read as text so names holding dots, commas or brackets
    survive; values are cast to double and the time column to timestamp_ntz.
    """
    return read_wide_files(spark, paths, [time_col]).select(
        "file", F.to_timestamp_ntz(quoted(time_col)).alias("ts"), "column", F.col("text").cast("double").alias("value"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(path)


def read_series_manifest(spark: SparkSession, manifest_path: str, base_dir: str | None = None) -> DataFrame:
    """The series a manifest lists, as (kind, name, series, weather_year, ts, value, per_unit, case_id).

    The manifest is configuration (one entry per series), so its distinct
    file list is read on the Spark driver to plan one scan for all files with
    the same header; the series values themselves stay distributed.  ``file`` entries are
    relative to ``base_dir`` (default: the manifest's folder).
    """
    manifest = read_manifest(spark, manifest_path)
    base = (base_dir or manifest_path.rsplit("/", 1)[0]).rstrip("/")
    files = sorted({r["file"] for r in manifest.select("file").distinct().collect()})
    if not files:
        return spark.createDataFrame([], "kind string, name string, series string, weather_year int, "
                                         "ts timestamp_ntz, value double, per_unit boolean, case_id bigint")
    # an entry is either the file itself or a folder of part files holding it
    path = plain_path("file")
    values = read_wide_series(spark, [f"{base}/{f}" for f in files]).withColumn(
        "_path", F.explode(F.array(path, F.regexp_replace(path, r"/[^/]*$", "")))).drop("file")
    manifest = manifest.withColumn("_path", unschemed(F.concat(F.lit(f"{base}/"), F.col("file"))))
    return (values.join(manifest, ["_path", "column"])
            .select("kind", F.col("component").alias("name"), "series", F.lit(0).alias("weather_year"),
                    "ts", "value", F.coalesce("per_unit", F.lit(False)).alias("per_unit"), "case_id"))
