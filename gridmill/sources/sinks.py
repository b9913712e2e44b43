"""Report writers.

Long tables are written as Parquet.  Study reports that users open in a
spreadsheet are wide CSV files: a time column first, then one column per
component or run, rows in time order.  Writers refuse to replace an existing
path unless the caller asks for it, so a job never deletes data it did not
write in the same run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write a table; by default refuse to replace anything already at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write a table partitioned by ``key``, with few files for each value.

    Rows of one value are brought together first; adaptive execution splits a large value and merges small ones.
    """
    write_parquet(df.hint("rebalance", F.col(key)), path, partition_by=[key])


def write_csv_report(df: DataFrame, path: str, order_by: list[str], mode: str = "errorifexists") -> None:
    """Write a report as a single header CSV file in the given row order.

    Reports are bounded by the calendar (days or hours of a study year), so
    one writer task per report is the intended shape.
    """
    (df.repartition(1).sortWithinPartitions(*order_by)
       .write.mode(mode).option("header", True)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
       .csv(path))


def write_reports(reports: list[Callable[[], None]], max_parallel: int = 4) -> None:
    """Run several report writers as concurrent Spark jobs.

    A report ends in one task per file; run one after another they leave most
    of the cluster idle, so up to ``max_parallel`` are submitted at once from
    driver threads, which Spark's scheduler runs side by side.  The first
    failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        for done in [pool.submit(report) for report in reports]:
            done.result()


def write_wide_csv(long_df: DataFrame, path: str, index: dict[str, str], label: str, value: str, group_cols: list[str] | None = None,
                   label_order: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write one wide CSV file per group: the index columns, then one column per label.

    ``index`` gives the header of each index column and its name in ``long_df``, whose rows are the cells.  Columns
    are ordered by ``label_order``, by default by label; nulls and missing cells stay empty.  Labels are values
    throughout, so the plan does not grow with them.  Each line is put together where its cells meet, from the cells in
    order of their column and the commas between them.  Only finished lines come together in the task that writes a
    group's file, at most one for each step of the calendar.
    """
    groups, order = group_cols or [], label_order or []
    times = list(index.values())
    named = long_df.select(*groups, F.struct(*order, F.col(label).alias("label")).alias("_l")).distinct()
    labels = named.groupBy(*groups).agg(F.array_sort(F.collect_list("_l")).alias("_labels"))
    places = labels.select(*groups, F.size("_labels").alias("_n"), F.posexplode("_labels").alias("_place", "_l"))
    key = [*groups, "_label"]
    cells = long_df.withColumn("_label", F.col(label)).join(places.withColumn("_label", F.col("_l.label")).drop("_l"), key)
    cell = F.struct("_place", F.coalesce(F.col(value).cast("string"), F.lit("")).alias("text"))
    lines = cells.groupBy(*groups, *times).agg(F.array_sort(F.collect_list(cell)).alias("_cells"), F.first("_n").alias("_n"))

    def with_commas(one: Column, n: Column) -> Column:
        before = F.when(n == 0, -1).otherwise(F.get(F.col("_cells"), n - 1)["_place"])
        return F.concat(F.repeat(F.lit(","), one["_place"] - before), one["text"])

    def time_text(column: str) -> Column:
        is_time = long_df.schema[column].dataType.typeName().startswith("timestamp")
        return F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss") if is_time else F.col(column).cast("string")

    last = F.get(F.col("_cells"), F.size("_cells") - 1)["_place"]
    body = lines.select(*groups, F.lit(1).alias("_part"), *times, F.concat(
        F.concat_ws(",", *map(time_text, times)), F.array_join(F.transform("_cells", with_commas), ""),
        F.repeat(F.lit(","), F.col("_n") - 1 - last)).alias("value"))
    header = labels.select(*groups, F.lit(0).alias("_part"), F.concat_ws(
        ",", *map(F.lit, index), F.transform("_labels", lambda one: _csv_field(one["label"]))).alias("value"))
    together = header.unionByName(body, allowMissingColumns=True)
    together = together.repartition(*groups) if groups else together.repartition(1)
    # The lines are complete: a separator and a quote that no text holds keep the writer from touching them.
    writer = (together.sortWithinPartitions(*groups, "_part", *times).select(*groups, "value").write.mode(mode)
              .option("sep", "\u0001").option("quote", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    (writer.partitionBy(*groups) if groups else writer).csv(path)


def _csv_field(c: Column) -> Column:
    text = c.cast("string")
    return F.when(text.rlike('[",\\n]'), F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))).otherwise(text)
