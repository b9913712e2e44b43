"""Bounded re-delivery de-duplication in the EUE stream gives the exact answer when the bound holds."""

from __future__ import annotations

from gridmill.streaming import shortfall as stream_shortfall
from tests.conftest import data_root


def test_watermarked_dedup_equals_exact(spark, tmp_path):
    folder = f"{data_root()}/sf0.001"
    rows = spark.read.parquet(f"{folder}/shortfall_samples.parquet")
    runs = spark.read.parquet(f"{folder}/adequacy_runs.parquet")
    root = str(tmp_path)
    rows.write.parquet(f"{root}/landing")
    results = []
    for label, bound in [("exact", None), ("bounded", "3650 days")]:
        stream = spark.readStream.schema(rows.schema).parquet(f"{root}/landing")
        stream_shortfall.start_shortfall_eue(spark, stream, runs, f"{root}/{label}/cp", f"{root}/{label}/sink",
                                             redelivery_within=bound).awaitTermination()
        results.append(sorted(tuple(r) for r in
                              stream_shortfall.shortfall_eue_report(spark, f"{root}/{label}/sink", runs).collect()))
    assert results[0] == results[1] and len(results[0]) > 0
