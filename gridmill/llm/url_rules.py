"""Allow and block rules for URLs, judged by a sort-merge sweep.

A rule names a host, which stands for its subdomains too, and a path prefix.  Hosts are written label by label
from the right (``example.org`` becomes ``org.example``) and joined to the path, so a rule covers one interval
of the sorted keys.  A URL is looked up once under its own host and once under each parent domain.  Rules and
lookups are sorted together in range partitions and swept in order; the last rule passed brings the stack of
rules that are still open around it, and the innermost one that covers the lookup decides.  Hosts of any size
are split between partitions, because the sort continues inside a host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.frames import packed, partitions_for, stored, unpacked

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Ends the host in a key; lower than any character of a host or path.
HOST_END = "\x01"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row with ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains when the URL's path starts with the rule's.  The longest fitting rule wins; of equally long
    ones that with the longer host.  Rules that repeat a host and path count once, ``block`` first.  Without a
    fitting rule ``rule`` is null and the verdict is ``default``; so are null URLs and those without ``://``.
    """
    rows = packed(pages, host=url_host(F.col(f"`{url}`")), path=url_path(F.col(f"`{url}`")))
    stacks = stored(_rule_stacks(rules), "url-rule-stacks")
    urls = stored(rows.select("host", "path").distinct(), "distinct-urls")
    decided = stored(_decide(_sweep(_lookups(urls), stacks)), "url-verdicts")
    return unpacked(rows.join(decided, ["host", "path"], "left"), host=F.col("host"), path=F.col("path"),
                    rule=F.col("rule"), verdict=F.coalesce("verdict", F.lit(default)))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules open at it: itself and every rule whose key begins its own."""
    one = (rules.select(F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
           .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
           .select(F.concat(_reversed(F.col("host")), F.lit(HOST_END), "path").alias("key"),
                   F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                            F.concat("host", "path").alias("rule"), "verdict").alias("entry")))
    begins = one.select("key", F.explode(F.sequence(F.instr("key", HOST_END), F.length("key"))).alias("n")) \
        .select("key", F.expr("substring(key, 1, n)").alias("outer"))
    return (begins.join(one.withColumnRenamed("key", "outer"), "outer")
            .groupBy("key").agg(F.collect_list(F.struct(F.col("outer").alias("begin"), "entry")).alias("stack")))


def _lookups(urls: DataFrame) -> DataFrame:
    """One key for the URL's host and one for each parent domain."""
    labels = F.reverse(F.split("host", r"\."))
    return (urls.withColumn("labels", labels)
            .select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")),
                                                          lambda n: F.slice("labels", 1, n))).alias("part"))
            .select("host", "path", F.concat(F.array_join("part", "."), F.lit(HOST_END), "path").alias("key")))


def _sweep(lookups: DataFrame, stacks: DataFrame) -> DataFrame:
    """Each lookup with the stack of the last rule at or before its key."""
    none = F.lit(None)
    events = (lookups.select("key", F.lit(1).alias("kind"), "host", "path", none.cast(stacks.schema["stack"].dataType).alias("stack"))
              .unionByName(stacks.select("key", F.lit(0).alias("kind"), none.cast("string").alias("host"),
                                         none.cast("string").alias("path"), "stack")))
    ordered = stored(events.repartitionByRange(partitions_for(lookups), "key", "kind", "host", "path")
                     .withColumn("part", F.spark_partition_id()), "url-sweep")
    # A partition begins with the stack that the nearest earlier partition with a rule left open.
    # One row per partition takes part in this window.
    last = ordered.groupBy("part").agg(F.max(F.when(F.col("kind") == 0, F.struct("key", "stack"))).alias("last"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("last.stack", ignorenulls=True).over(before).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (ordered.join(F.broadcast(carried), "part")
            .withColumn("open", F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "carried"))
            .filter("kind = 1"))


def _decide(swept: DataFrame) -> DataFrame:
    """The longest covering rule over all lookups of a URL."""
    covering = F.filter("open", lambda e: F.col("key").startswith(e["begin"]))
    best = F.array_max(F.transform(covering, lambda e: e["entry"]))
    return (swept.select("host", "path", best.alias("best")).filter("best is not null")
            .groupBy("host", "path").agg(F.max("best").alias("best"))
            .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
