"""Readers for folders of wide CSV exports: weather-profile years and load ensembles.

Profile folders hold one file per weather year (``solar/Y1998.csv``) whose
columns are ``Month``, ``Day``, ``Period`` and one column per profile; load
ensembles hold one file per load whose columns are ``Month``, ``Day``,
``Period`` and ``1`` .. ``25`` (ensemble members).  Files of one folder need
not share a header.  Their header lines are gathered first; files with the
same header are then read together by Spark's CSV reader, so there is one scan
for each distinct header, however many files have it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_COLUMNS = ["Month", "Day", "Period"]
BYTE_ORDER_MARK = "\ufeff"


def quoted(name: str) -> Column:
    """A column reference that takes ``name`` literally (dots, spaces, backticks)."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_wide_files(spark: SparkSession, paths: str | list[str], id_columns: list[str]) -> DataFrame:
    """Long rows (file, <id columns>, column, text) of wide CSV files with header lines.

    The id columns may stand anywhere in a file, in any case.  Component names are values after reading, never column
    names.  Empty fields and NA are null, and spaces around values are dropped.
    """
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file"), F.lower("value").alias("line"), "value")
    is_header = reduce(Column.__and__, [F.contains("line", F.lit(c.lower())) for c in id_columns])
    groups = lines.filter(is_header).groupBy("value").agg(F.collect_set(_reader_path("file")).alias("files")).collect()
    parts = [_long_rows(spark, group["files"], id_columns) for group in groups]
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ["file", *id_columns, "column", "text"]))
    return reduce(DataFrame.unionByName, parts)


def _reader_path(uri: str) -> Column:
    """The path that a reader takes for a row's file: not in percent form, and without patterns."""
    return F.regexp_replace(_decoded(F.col(uri)), r"([\[\]{}*?\\])", r"\\$1")


def _long_rows(spark: SparkSession, files: list[str], id_columns: list[str]) -> DataFrame:
    """Files that share one header."""
    raw = (spark.read.option("header", True).option("nullValue", "NA").option("escape", '"')
           .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(sorted(files)))
    names = {c: c.lstrip(BYTE_ORDER_MARK) for c in raw.columns}
    ids = {c.lower(): c for c in id_columns}
    keys = [quoted(c).alias(ids[name.lower()]) for c, name in names.items() if name.lower() in ids]
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("column"), F.when(quoted(c) != "", quoted(c)).alias("text"))
                                for c, name in names.items() if name.lower() not in ids]))
    return (raw.select(F.col("_metadata.file_path").alias("file"), *keys, cells.alias("cell"))
            .select("file", *id_columns, "cell.column", "cell.text"))


def read_weather_dir(spark: SparkSession, folder: str, profile_class: str) -> DataFrame:
    """Every ``Y<year>.csv`` of one profile folder in the ``weather_profiles`` layout.

    ``source_file`` is ``<profile_class>/<file name>``; the weather year stays
    in that name, as in the study tables.
    """
    long_df = read_wide_files(spark, f"{folder.rstrip('/')}/*.csv", CALENDAR_COLUMNS)
    # the year file's own name, also when it is a folder of part files written by Spark
    name = F.regexp_extract("file", r"([^/=]*Y\d{4}[^/]*\.csv)", 1)
    return long_df.select(F.concat(F.lit(f"{profile_class}/"), name).alias("source_file"),
                          F.col("column").alias("profile"),
                          F.col("Month").cast("int").alias("month"), F.col("Day").cast("int").alias("day"),
                          F.col("Period").cast("int").alias("period"),
                          F.col("text").cast("double").alias("value"))


def unschemed(path: Column) -> Column:
    """A path for equality joins: without ``file:`` and with single slashes."""
    return F.regexp_replace(F.regexp_replace(path, r"^file:", ""), r"/+", "/")


def plain_path(uri: str) -> Column:
    """The file of a row as such a path."""
    return unschemed(_decoded(F.col(uri)))


def _decoded(uri: Column) -> Column:
    """Spark names the file of a row as a URI, with spaces and other characters in percent form."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def read_load_ensemble(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Load-ensemble files in the ``area_load`` layout.

    ``files`` (path, load_name, bus_id) names each file's load; every other
    column of a file is an ensemble member number.  The file list is
    configuration, read on the Spark driver to plan the scan; rows meet their
    load through an equality join on the normalised path of the file or of
    its folder (a listed path may be a folder of part files).
    """
    paths = [r["path"] for r in files.select("path").distinct().collect()]
    # a listed path is either the file itself or a folder of part files holding it
    plain = plain_path("file")
    long_df = read_wide_files(spark, paths, CALENDAR_COLUMNS).withColumn(
        "_path", F.explode(F.array(plain, F.regexp_replace(plain, r"/[^/]*$", ""))))
    owners = files.select(unschemed(F.col("path")).alias("_path"), "load_name", "bus_id")
    return long_df.join(owners, "_path").select(
        "load_name", F.col("bus_id").cast("int"), F.col("column").cast("int").alias("member"),
        F.col("Month").cast("int").alias("month"), F.col("Day").cast("int").alias("day"),
        F.col("Period").cast("int").alias("period"), F.col("text").cast("double").alias("mw"))
