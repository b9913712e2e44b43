"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.llm.frames import stored


def component_roots(links: DataFrame, folder: str | None = None) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of links ``a``-``b``.

    Each round a node takes the smallest root among its neighbours' and then that root's own root, so the
    rounds grow with the logarithm of a component's diameter.  Every round is written to the shared folder,
    or to a ``folder`` of ``scratch_folder``.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links", folder)
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")), "roots", folder)
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "root")
        least = roots.union(near).groupBy("node").agg(F.min("root").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        step = stored(least.join(further, "root").select("node", F.least("root", "beyond").alias("root")), "roots", folder)
        moved = step.join(roots.withColumnRenamed("root", "old"), "node").filter("root != old").limit(1).count()
        roots = step
        if not moved:
            return roots
