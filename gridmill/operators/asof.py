"""As-of joins: what was last known when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(events: DataFrame, facts: DataFrame, keys: list[str], values: list[str], at: str = "ts") -> DataFrame:
    """Each event with the latest non-null of every value of its keys at or before it, however old; else null.

    Both tables are sorted together by month, so that a key's whole history never lies in one task.  What was last
    known at the end of a month is carried into the later ones.  Facts at the same instant as an event count for it;
    of several facts at one instant with different values any may win.
    """
    month = F.trunc(at, "month")
    known = facts.select(*keys, at, *values).withColumn("_month", month)
    rest = [c for c in events.columns if c not in (*keys, at)]
    asked = events.select(*keys, at, F.struct(F.lit(True).alias("_"), *rest).alias("_event")).withColumn("_month", month)

    upto = Window.partitionBy(*keys, "_month").orderBy(at, F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    together = known.unionByName(asked, allowMissingColumns=True)
    within = together.withColumns({v: F.last(v, ignorenulls=True).over(upto) for v in values}).filter(F.col("_event").isNotNull())

    month_ends = known.groupBy(*keys, "_month").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(at))).alias(v) for v in values])
    earlier = Window.partitionBy(*keys).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = month_ends.unionByName(asked.select(*keys, "_month").distinct(), allowMissingColumns=True) \
        .groupBy(*keys, "_month").agg(*[F.first(v, ignorenulls=True).alias(v) for v in values])
    carried = months.select(*keys, "_month", *[F.last(v, ignorenulls=True).over(earlier).alias(f"_before_{v}") for v in values])
    return (within.join(carried, [*keys, "_month"])
            .select(*keys, at, *[F.col("_event")[c].alias(c) for c in rest],
                    *[F.coalesce(v, f"_before_{v}").alias(v) for v in values]))
