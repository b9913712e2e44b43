"""Corpus jobs: each takes ``(spark, folder)``, applies one operator to its whole table and returns the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm import (bpe, decontamination, exact_dedup, frames, katz, near_dedup, quality, secret_scan, shard_table,
                          source_divergence, span_dedup, url_rules, warc_archive)
from gridmill.session import new_run_dir
from gridmill.sources.tables import read_table

# Shards of the training set.
SHARDS = [f"shard-{n:04d}" for n in range(256)]

# Which parts of the crawl the corpus takes.
CRAWL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
               ("org", "/fr/", "allow")]

# Documents at or above this quality score stay in the corpus.
KEEP_SCORE = 0.7


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the evidence."""
    return decontamination.find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                                      read_table(spark, folder, "benchmark"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, the number of copies and the text's SHA-256."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = exact_dedup.mark_exact_duplicates(docs, carry=["doc_id"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back, and list their records."""
    archive = new_run_dir(spark, "warc")
    warc_archive.write_archive(read_table(spark, folder, "pages"), archive)
    return warc_archive.read_archive(spark, archive).withColumnRenamed("key", "page_id")


def crawl_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl's URL rules allow or block each page, and the rule that decides."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return shard_table.assign_shards(docs, SHARDS)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with passages cut that already stand in an earlier document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return span_dedup.remove_repeated_passages(docs).withColumn("changed", F.col("removed_spans") > 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the digests of both."""
    ranks = bpe.read_ranks(bpe.rank_file())
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks, carry=["doc_id"])
    decoded = bpe.decode(encoded, ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labels."""
    docs, model = read_table(spark, folder, "documents"), quality_model(spark, folder)
    scored = quality.score(docs.select("doc_id", "text"), model, carry=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, folder: str, labelled_documents: int = 50_000) -> quality.CompressionModel:
    """Fitted on about ``labelled_documents`` labelled documents that are not held out, chosen by hash.

    The bound lets their labels be broadcast, so that no text is shuffled.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out(F.col("doc_id"))).distinct()
    total = max(labels.count(), 1)
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < labelled_documents)
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    with frames.scratch_folder(spark, "quality") as folder:
        return quality.fit(frames.stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled-texts", folder))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels only measure the classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a backoff model learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = katz.learn(docs.filter(~unseen))
    scored = katz.score(docs, model, carry=["doc_id"])
    return scored.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens; the digest covers the three basic kinds."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"), carry=["doc_id"])
    basic = ["assign", "access", "hex"]

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *map(of_kind, basic),
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language, and the words that stand out."""
    return source_divergence.audit_sources(read_table(spark, folder, "documents").select("text", "lang", "source"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Without labels of both kinds there is no classifier, and all documents stay.
    """
    model = quality_model(spark, folder)
    if not model.tells_apart:
        return docs
    scored = quality.score(frames.packed(docs, text=F.col("text")), model, carry=["row"])
    return frames.unpacked(scored.filter(F.col("score") >= KEEP_SCORE).select("row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that remains."""
    ranks = bpe.read_ranks(bpe.rank_file())
    return bpe.encode(docs, ranks, carry=["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids"))
