"""Byte-level BPE encoding and decoding with one global encoding of each distinct word.

Texts are cut into words where no match of the split pattern can reach across, so a word's tokens depend on nothing
else.  For the pattern of the rank files these are the places where a space follows other text: cutting there needs no
regular expression, and the tokenizer applies the pattern once to each distinct word.  Documents are dealt into blocks; each block sends the list of its distinct words, cut by word hash, to the task that owns that part of
the vocabulary.  There each word is encoded once for the whole corpus, and the token ids go back in list order
to the block, which puts them together by the words' positions in its texts.  Decoding looks every id up in the
token-byte table.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import bound_batches, packed, partitions_for, unpacked

# The split pattern of the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What the pattern may take as white space, and more: a text with any of it after a space is cut with more care.
BLANK = r"[\s\x1c-\x1f\x85]"
BLOCK_TEXT_BYTES = 6 << 20
WORDS_PER_ROW = 20_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN,
           carry: list[str] | None = None) -> DataFrame:
    """Every row with ``ids``, the token ids of its whole text.

    Equal to encoding each match of ``pattern`` by itself without special tokens.  A null or empty text has no
    ids.  ``carry`` names the input columns to return, all by default.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = packed(docs, carry, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")).cast("long"))).first()[0] or 0
    blocks = max(partitions_for(docs), total // BLOCK_TEXT_BYTES + 1)
    parts = partitions_for(docs)
    table = spark.sparkContext.broadcast(ranks)

    # The hash covers the whole row, so copies of a text are dealt over all blocks.
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks)).cast("int"))
    # Both uses of the blocks take all their columns, so Spark shuffles them once.
    dealt = dealt.mapInArrow(_squeeze, T.StructType([rows.schema["row"], *T.StructType.fromDDL("text binary, block int").fields])) \
        .repartition(blocks, "block")
    words = dealt.mapInArrow(_distinct_words(pattern, parts), "part int, block int, slice int, words binary")
    encoded = words.repartition(parts, "part").mapInArrow(_encode_words(table, pattern), "block int, part int, slice int, sizes binary, ids binary")
    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    joined = dealt.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(_reassemble(pattern, parts, _id_type(ranks)), schema)
    return unpacked(joined, ids=F.col("ids"))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """Every row with ``decoded``, the bytes of its token ids; null and empty lists decode to no bytes."""
    table = tokens.sparkSession.sparkContext.broadcast(ranks)
    rows = packed(tokens, carry, ids=F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _token_bytes(table.value)
        for batch in batches:
            lists = batch.column(1)
            joined = pieces.take(lists.flatten())
            byte_ends = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
            bounds = byte_ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()] if len(joined) else np.zeros(len(lists) + 1, np.int64)
            data = memoryview(joined.buffers()[2] or b"")
            texts = [bytes(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], names=["row", "decoded"])

    schema = T.StructType([rows.schema["row"], T.StructField("decoded", T.BinaryType())])
    return unpacked(rows.mapInArrow(run, schema), decoded=F.col("decoded"))


def _id_type(ranks: dict[bytes, int]) -> np.dtype:
    """The smallest type that holds every token id, for what the shuffle writes."""
    return np.min_scalar_type(max(ranks.values(), default=0))


def _token_bytes(ranks: dict[bytes, int]) -> pa.LargeBinaryArray:
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return pa.array(table, pa.large_binary())


def word_splitter(pattern: str = PATTERN) -> Callable[[str], list[str]]:
    """A function that cuts a text into words, each of which holds whole matches of ``pattern`` only.

    No match of ``PATTERN`` goes from other text on to white space, nor past the last space before other text.
    """
    if pattern != PATTERN:
        return regex.compile(pattern).findall
    blank_after_space = regex.compile(f" (?:{BLANK}|$)").search
    blanks_and_text = regex.compile(f"{BLANK}*[^\\s\\x1c-\\x1f\\x85]+|{BLANK}+").findall

    def split(text: str) -> list[str]:
        if blank_after_space(text):
            return blanks_and_text(text)
        first, *others = text.split(" ")
        words = [" " + word for word in others]
        return [first, *words] if first else words

    return split


def _word_lists(texts: list[list[str]], parts: int) -> list[list[str]]:
    """The distinct words of a block, cut by hash and in a fixed order, so that both sides number them alike."""
    lists: list[list[str]] = [[] for _ in range(parts)]
    for word in set().union(*texts):
        lists[zlib.crc32(word.encode()) % parts].append(word)
    for words in lists:
        words.sort()
    return lists


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in zstandard form, which halves what the shuffle writes."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([pack(t.as_py().encode()) for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, batch.column(2)], names=["row", "text", "block"])


def _unsqueezed(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    unpack = zstandard.ZstdDecompressor().decompress
    return (unpack(t.as_py()).decode() for t in texts)


def _distinct_words(pattern: str, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, seen = word_splitter(pattern), defaultdict(set)
        for batch in batches:
            for block, text in zip(batch.column(2).to_pylist(), _unsqueezed(batch.column(1))):
                seen[block].update(split(text))
        pack = zstandard.ZstdCompressor().compress
        for block, found in seen.items():
            rows = [{"part": part, "block": block, "slice": n, "words": pack(json.dumps(words[n:n + WORDS_PER_ROW], ensure_ascii=False).encode())}
                    for part, words in enumerate(_word_lists([found], parts)) for n in range(0, len(words), WORDS_PER_ROW)]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("slice", pa.int32()), ("words", pa.binary())]))

    return run


def _encode_words(table, pattern: str):
    """Token ids of every word list; a word met in several blocks is encoded once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        id_type = _id_type(table.value)
        encode_word = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=table.value, special_tokens={}).encode_ordinary
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            sizes, ids = [], []
            for words in _unsqueezed(batch.column(3)):
                found = []
                for word in json.loads(words):
                    if (tokens := known.get(word)) is None:
                        tokens = known[word] = encode_word(word)
                    found.append(tokens)
                sizes.append(pack(np.array([len(t) for t in found], np.int32).tobytes()))
                ids.append(pack(np.fromiter(chain.from_iterable(found), id_type).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), batch.column(2), pa.array(sizes, pa.binary()),
                                              pa.array(ids, pa.binary())], names=["block", "part", "slice", "sizes", "ids"])

    return run


def _reassemble(pattern: str, parts: int, id_type: np.dtype):
    """The token ids of each text of a block, by the positions of its words."""

    def run(texts: pa.Table, encoded: pa.Table) -> pa.Table:
        split = word_splitter(pattern)
        words = [split(t) for t in _unsqueezed(texts.column("text"))]
        number = {word: n for n, word in enumerate(chain.from_iterable(_word_lists(words, parts)))}
        encoded = encoded.sort_by([("part", "ascending"), ("slice", "ascending")])
        unpack = zstandard.ZstdDecompressor().decompress
        sizes = np.frombuffer(b"".join(map(unpack, encoded.column("sizes").to_pylist())), np.int32).astype(np.int64)
        ids = np.frombuffer(b"".join(map(unpack, encoded.column("ids").to_pylist())), id_type).astype(np.int32)
        begins = np.cumsum(sizes) - sizes
        lists, bounds = [], [0]
        for found in words:
            at = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
            length = sizes[at]
            ends = np.cumsum(length)
            total = int(ends[-1]) if len(ends) else 0
            lists.append(ids[np.repeat(begins[at] - ends + length, length) + np.arange(total)])
            bounds.append(bounds[-1] + total)
        flat = np.concatenate(lists) if lists else np.empty(0, np.int32)
        return pa.table({"row": texts.column("row").combine_chunks(),
                         "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))})

    return run
