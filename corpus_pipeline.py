"""The training-corpus pipeline: from raw documents to token ids.

Each stage reads what the one before it kept, and its result is written as Parquet before the next one starts.
A lost executor costs only the tasks it ran; a new run begins with the first stage, in new folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmill.llm import jobs
from gridmill.llm.frames import stored
from gridmill.sources.tables import read_table

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("exact dedup", jobs.drop_exact_copies),
    ("near dedup", jobs.drop_near_copies),
    ("benchmark decontamination", jobs.drop_leaked_documents),
    ("byte-level BPE", jobs.tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the tokenised corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
