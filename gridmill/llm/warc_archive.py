"""Writing a table of pages as WARC archives, and reading archives back.

Records are ranged into shards by key, sorted inside each shard, and written to files that roll at a compressed
size, so the same table gives the same files whatever the cluster does.  A task writes under a temporary name
and renames the finished file; the manifest, written last, commits the archive, and readers open only the
files that it lists.  A lost task leaves at most an unlisted temporary file behind.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmill.llm.exact_dedup import mark_exact_duplicates
from gridmill.llm.frames import partitions_for
from gridmill.llm.warc_format import build_record, gzip_member, read_records

MANIFEST = "manifest"
MANIFEST_SCHEMA = "shard long, file string, records long, bytes long, sha256 string"
RECORD_SCHEMA = "key long, payload_bytes long, payload_digest string, record_type string, refers_to long"
# Rows without a key are dealt over this many shards of their own, numbered below zero.
KEYLESS_SHARDS = 64


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                  keys_per_shard: int = 2_000, roll_bytes: int = 64 << 20, min_revisit_bytes: int = 100,
                  date: str = "2030-01-01T00:00:00Z", level: int = 6) -> DataFrame:
    """Write every row as one record and return the manifest.

    The payload is the text in UTF-8; null is an empty payload.  Of equal payloads of at least
    ``min_revisit_bytes`` the row with the smallest key is a response and the others are revisits of it.
    Rows that repeat a key all get a record.  ``folder`` must be one that all executors see (a path or a URI
    that pyarrow opens) and must not hold an archive yet.  A folder without pages gets an empty manifest.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(f"`{payload}`"), F.lit(""))
    rows = pages.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{url}`").alias("url"), body.alias("payload"))
    marked = mark_exact_duplicates(rows, "key", "payload", keep_largest=False)
    revisit = ~F.col("kept") & (F.octet_length("payload") >= min_revisit_bytes)
    shard = F.coalesce(F.floor(F.col("key") / keys_per_shard), -1 - F.pmod(F.xxhash64("text_sha256", "url"), F.lit(KEYLESS_SHARDS)))
    records = marked.select(shard.alias("shard"), "key", "url", F.octet_length("payload").cast("long").alias("length"),
                            F.col("text_sha256").alias("digest"), revisit.alias("is_revisit"),
                            F.when(revisit, F.col("keep_id")).alias("refers_to"),
                            F.when(revisit, F.lit("")).otherwise(F.col("payload")).alias("payload"))
    ordered = records.repartition(partitions_for(pages), "shard") \
        .sortWithinPartitions("shard", "key", "digest", "url", "is_revisit")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shelf = _Shelf(folder, roll_bytes)
        for batch in batches:
            for r in _rows(batch):
                record = build_record(r["key"], r["url"], r["payload"].encode(), r["length"], r["digest"], date,
                                      r["refers_to"], r["is_revisit"])
                shelf.add(r["shard"], gzip_member(record, level))
        shelf.close()
        yield pa.RecordBatch.from_pylist(shelf.done, schema=_arrow_manifest())

    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the archive's manifest, with digests checked against the payloads."""
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    found = list(read_records(stream))
                yield pa.RecordBatch.from_pylist(found, schema=_arrow_records())

    return files.repartition(partitions_for(files), "file").mapInArrow(read, RECORD_SCHEMA)


class _Shelf:
    """The open file of the current shard; starts the next one when the shard changes or the file is full."""

    def __init__(self, folder: str, roll_bytes: int) -> None:
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.roll_bytes, self.shard, self.number = roll_bytes, None, 0
        self.out, self.done = None, []

    def add(self, shard: int, member: bytes) -> None:
        if self.out and (shard != self.shard or self.size >= self.roll_bytes):
            self.close()
        if shard != self.shard:
            self.shard, self.number = shard, 0
        if not self.out:
            self.store.create_dir(self.root, recursive=True)
            self.name = f"pages-{shard:08d}-{self.number:04d}.warc.gz"
            self.draft = f"{self.root}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.sha = self.store.open_output_stream(self.draft, compression=None), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.sha.update(member)
        self.size += len(member)
        self.records += 1

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.store.move(self.draft, f"{self.root}/{self.name}")
            self.done.append({"shard": self.shard, "file": self.name, "records": self.records, "bytes": self.size,
                              "sha256": self.sha.hexdigest()})
            self.out, self.number = None, self.number + 1


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    names = batch.schema.names
    for n in range(batch.num_rows):
        yield {name: batch.column(c)[n].as_py() for c, name in enumerate(names)}


def _arrow_manifest() -> pa.Schema:
    return pa.schema([("shard", pa.int64()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()),
                      ("sha256", pa.string())])


def _arrow_records() -> pa.Schema:
    return pa.schema([("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64())])
