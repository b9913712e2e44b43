"""A Katz backoff bigram model that learns from and scores whole tables of texts.

Tokens are runs of non-space characters with A-Z in lower case, then one end token per text, which also stands
before the first word.  Good-Turing estimates discount the counts; what they free goes to the words not seen
after a history, in proportion to the unigram model, through a backoff weight that makes each distribution sum
to exactly one.  The unigram model is discounted alike and leaves its freed share to unknown words.

Words are counted first, then pairs.  A pair is counted in the part that its word belongs to, so the part knows
the word's share of the unigram model; pairs that end in one of the few most common words are spread over all parts.
The model is a table of packed pair counts, one row per part, and a table of word counts and backoff weights.

For scoring, texts are dealt into blocks.  A block asks for each of its distinct words and pairs once; the requests
and the model meet in parts cut by hash, so a frequent word costs one request per block.  Only packed lists of hashes
and values are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import packed, stored, unpacked
from gridmill.llm.word_hash import BASE, NON_SPACE, hash_words, mix, small_batches

# The end token's place among the word hashes, and what stands for the history in entries that have none.
END, COUNT, BACKOFF = 0, 1, 2
# Counts above this give up half an occurrence, so that every history frees something.
LARGEST_DISCOUNTED = 5
# A Python worker needs about twenty times these sizes at its peak.
BLOCK_TEXT_BYTES = 8 << 20
PART_TEXT_BYTES = 8 << 20
TOKENS_PER_LIST = 3 << 19
# Log10 weights are multiples of one such step, which changes no probability by more than a billionth of it.
WEIGHT_STEPS = float(1 << 32)
ENTRIES_PER_LIST = 1 << 20
ENTRY_LISTS = "part int, keys binary, count binary, weight binary"


@dataclass
class KatzModel:
    """``pair_lists`` holds packed pair counts; ``word_entries`` each word's count and log10 backoff weight."""

    pair_lists: DataFrame
    word_entries: DataFrame
    tokens: int
    words: int
    known_share: float
    unknown: float
    word_discounts: dict[int, float]
    pair_discounts: dict[int, float]

    @property
    def entries(self) -> DataFrame:
        """(history, word, value): pair counts, word counts under ``COUNT``, log10 weights under ``BACKOFF``."""
        pairs = self.pair_lists.mapInArrow(_pair_rows, "history long, word long, value double")
        for kind, value in ((COUNT, "count"), (BACKOFF, "weight")):
            pairs = pairs.unionByName(self.word_entries.select(F.lit(kind).cast("long").alias("history"), "word", F.col(value).alias("value")))
        return pairs


def learn(texts: DataFrame, text: str = "text") -> KatzModel:
    """Fit a model on a table of texts; null counts as empty, and every row has at least its end token."""
    rows = texts.select(F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    parts = _text_bytes(texts, text) // PART_TEXT_BYTES + 1
    counts = stored(rows.mapInArrow(_word_lists(parts), "part int, word binary, value binary")
                    .groupBy("part").applyInArrow(_add_words, "word long, value double"), "word-counts")
    of_words = counts.groupBy(F.least("value", F.lit(LARGEST_DISCOUNTED + 2.0)).cast("int").alias("seen")) \
        .agg(F.count("*").alias("entries"), F.sum("value").alias("total")).collect()
    word_discounts = _discounts({r["seen"]: r["entries"] for r in of_words})
    tokens, words = int(sum(r["total"] for r in of_words)), sum(r["entries"] for r in of_words)
    mass = sum(r["entries"] * r["seen"] * word_discounts[r["seen"]] if r["seen"] in word_discounts
               else r["total"] - r["entries"] / 2 for r in of_words)
    unknown = (tokens - mass) / tokens if tokens else 1.0
    known_share = 1 / tokens if tokens else 0.0

    # Words with more than a part's share of all tokens: fewer than there are parts.
    common = counts.filter(F.col("value") * parts > tokens).orderBy("word").collect()
    common_words, common_counts = np.array([r["word"] for r in common], np.int64), np.array([r["value"] for r in common], float)
    pairs = stored(rows.mapInArrow(_pair_lists(parts, common_words), "part int, names binary, codes binary, value binary")
                   .groupBy("part").applyInArrow(_add_pairs, "names binary, codes binary, value binary, seen array<long>"), "pair-counts")
    of_pairs = pairs.agg(*[F.sum(F.col("seen")[r]).alias(str(r)) for r in range(LARGEST_DISCOUNTED + 2)]).first()
    pair_discounts = _discounts({r: n for r, n in enumerate(of_pairs) if n})

    followers = pairs.mapInArrow(_masses(common_words, common_counts, word_discounts, pair_discounts), "word long, pair_mass double, word_mass double") \
        .groupBy("word").agg(F.sum("pair_mass").alias("pair_mass"), (F.sum("word_mass") * known_share).alias("word_mass"))
    weight = F.log10((1 - F.col("pair_mass") / F.col("value")) / (1 - F.col("word_mass")))
    # Every word leads a pair: the end token leads the first word of each text.
    entries = stored(followers.join(counts, "word").select("word", F.col("value").alias("count"),
                                                           (F.round(weight * WEIGHT_STEPS) / WEIGHT_STEPS).alias("weight")), "backoff-weights")
    return KatzModel(pairs, entries, tokens, words, known_share, unknown, word_discounts, pair_discounts)


def score(docs: DataFrame, model: KatzModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Every row with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text with its end; ``base_score`` that of an add-one
    unigram model over the same counts.  A null text counts as empty and is scored by its end token.
    All unknown words count as one outcome, in both scores: each gets what the model leaves to unknown words
    together, so compare texts with many of them by ``n_known`` too.  ``carry`` names the input columns to return,
    all by default.
    """
    size = _text_bytes(docs, text)
    blocks = size // BLOCK_TEXT_BYTES + 1
    parts = (size + 8 * model.tokens) // PART_TEXT_BYTES + 1
    rows = packed(docs, carry, text=F.coalesce(F.col(f"`{text}`"), F.lit("")))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks)).cast("int"))
    # Both uses of the blocks take all their columns, so Spark shuffles them once.
    dealt = dealt.mapInArrow(_squeeze, T.StructType([rows.schema["row"], *T.StructType.fromDDL("text binary, block int").fields])) \
        .repartition(blocks, "block")
    requests = dealt.groupBy("block").applyInArrow(_requests(parts), "part int, block int, keys binary")
    entries = model.pair_lists.mapInArrow(_pair_entry_lists(parts), ENTRY_LISTS) \
        .unionByName(model.word_entries.mapInArrow(_entry_lists(parts), ENTRY_LISTS))
    answers = requests.groupBy("part").cogroup(entries.groupBy("part")).applyInArrow(_answer, "block int, part int, count binary, weight binary")

    results = T.StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")
    scalars = (model.tokens, model.words, model.known_share, model.unknown, model.word_discounts, model.pair_discounts)
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInArrow(_score_block(*scalars), T.StructType([rows.schema["row"], *results.fields]))
    return unpacked(scored, **{name: F.col(name) for name in results.names})


def _text_bytes(df: DataFrame, text: str) -> int:
    return df.agg(F.sum(F.octet_length(F.col(f"`{text}`")).cast("long"))).first()[0] or 0


def _tokens(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of a column, the token before each, and where each text's tokens begin."""
    words = hash_words(texts, NON_SPACE, latin=False)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], END)
    # The token before a text's first word is the end token of the text before it.
    return tokens, np.append(END, tokens[:-1]), words.bounds[:-1] + np.arange(len(texts))


def _keys(history: np.ndarray | int, word: np.ndarray) -> np.ndarray:
    """One hash for each pair, or for each word under ``COUNT``."""
    return mix(np.asarray(history, np.int64).view(np.uint64) * np.uint64(BASE) + word.view(np.uint64))


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts are ranges of the hash, so keys in order are also in order of their parts."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _pack(values: np.ndarray) -> bytes:
    """Eight-byte numbers in zstandard form, like bytes together."""
    return zstandard.ZstdCompressor(1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _steps(keys: np.ndarray) -> np.ndarray:
    """Sorted keys as differences, which have fewer bytes."""
    return np.diff(keys, prepend=np.zeros(1, keys.dtype))


def _slices(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts that occur in a sorted column and where they stand."""
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    for begin, end in zip(begins, np.append(begins[1:], len(part))):
        yield int(part[begin]), slice(begin, end)


def _pack_pairs(history: np.ndarray, word: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Pairs as places in a list of their distinct words, which takes a third of the bytes of two hashes each."""
    names, at = np.unique(np.concatenate([history, word]), return_inverse=True)
    codes = at[len(history):] * len(names) + at[:len(history)]
    order = np.argsort(codes)
    return [_pack(_steps(names)), _pack(_steps(codes[order])), _pack(count[order])]


def _unpack_pairs(names: bytes, codes: bytes, count: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, the places of each pair's history and word among them, and the pair's count."""
    names, codes = (np.cumsum(_unpack(b, np.int64)) for b in (names, codes))
    word, history = np.divmod(codes, len(names))
    return names, history, word, _unpack(count, np.int64)


def _packed_lists(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    return map(_unpack_pairs, *(batch.column(name).to_pylist() for name in ("names", "codes", "value")))


def _token_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and those before them, many at a time: the more texts a list covers, the fewer entries repeat."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in small_batches(batches, 0, BLOCK_TEXT_BYTES):
        held.append(_tokens(batch.column(0))[:2])
        if sum(len(tokens) for tokens, _ in held) >= TOKENS_PER_LIST:
            yield tuple(map(np.concatenate, zip(*held)))
            held = []
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _word_lists(parts: int):
    """Counts of the distinct words of many texts, one list for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _token_runs(batches):
            word, count = np.unique(tokens.view(np.uint64), return_counts=True)
            for n, at in _slices(_parts(word, parts)):
                yield pa.RecordBatch.from_pydict({"part": pa.array([n], pa.int32()), "word": [_pack(_steps(word[at]))], "value": [_pack(count[at])]})

    return run


def _add_words(lists: pa.Table) -> pa.Table:
    word = np.concatenate([_unpack_keys(b) for b in lists.column("word").to_pylist()])
    count = np.concatenate([_unpack(b, np.int64) for b in lists.column("value").to_pylist()])
    first, total = _totals(word, count)
    return pa.table({"word": word[first].view(np.int64), "value": total.astype(float)})


def _totals(keys: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and the sum of its counts."""
    order = np.argsort(keys)
    ordered = keys[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return order[begins], np.add.reduceat(count[order], begins)


def _pair_lists(parts: int, common: np.ndarray):
    """Counts of the distinct pairs of many texts, one list for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, before in _token_runs(batches):
            keys = _keys(before, tokens)
            first, count = _totals(keys, np.ones(len(keys), np.int64))
            history, word = before[first], tokens[first]
            part = _parts(np.where(np.isin(word, common), keys[first], word.view(np.uint64)), parts)
            order = np.argsort(part)
            part, history, word, count = part[order], history[order], word[order], count[order]
            for n, at in _slices(part):
                names, codes, value = _pack_pairs(history[at], word[at], count[at])
                yield pa.RecordBatch.from_pydict({"part": pa.array([n], pa.int32()), "names": [names], "codes": [codes], "value": [value]})

    return run


def _add_pairs(lists: pa.Table) -> pa.Table:
    """All pairs of a part in one list, and how many of them were seen once, twice and so on."""
    found = [(names[history], names[word], count) for names, history, word, count in _packed_lists(lists)]
    history, word, count = map(np.concatenate, zip(*found))
    first, total = _totals(_keys(history, word), count)
    names, codes, value = _pack_pairs(history[first], word[first], total)
    seen = np.bincount(np.minimum(total, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)
    return pa.table({"names": [names], "codes": [codes], "value": [value], "seen": [seen[:LARGEST_DISCOUNTED + 2].tolist()]})


def _masses(common: np.ndarray, common_counts: np.ndarray, word_discounts: dict, pair_discounts: dict):
    """For each history the discounted counts of its pairs in a part, and those of the words that follow it there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, history, word, count in _packed_lists(batch):
                # Each token ends one pair, so the pairs of a word add up to its count, but for words spread over parts.
                totals = np.bincount(word, count, len(names))
                spread = np.isin(names, common)
                totals[spread] = common_counts[np.searchsorted(common, names[spread])]
                pair_mass = np.bincount(history, _kept(count, pair_discounts), len(names))
                word_mass = np.bincount(history, _kept(totals, word_discounts)[word], len(names))
                leads = pair_mass > 0
                yield pa.RecordBatch.from_pydict({"word": names[leads], "pair_mass": pair_mass[leads], "word_mass": word_mass[leads]})

    return run


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for names, history, word, count in _packed_lists(batch):
            yield pa.RecordBatch.from_pydict({"history": names[history], "word": names[word], "value": count.astype(float)})


def _requests(parts: int):
    def run(texts: pa.Table) -> pa.Table:
        tokens, before, _ = _tokens(_unsqueezed(texts))
        keys = _block_keys(tokens, before)
        found = [(n, _pack(_steps(keys[at]))) for n, at in _slices(_parts(keys, parts))]
        return pa.table({"part": pa.array([n for n, _ in found], pa.int32()),
                         "block": pa.array([texts.column("block")[0].as_py()] * len(found), pa.int32()),
                         "keys": pa.array([k for _, k in found], pa.binary())})

    return run


def _block_keys(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The model entries that a block's tokens need, each once and in order."""
    words = _distinct(tokens)
    return _distinct(np.concatenate([_keys(before, tokens), _keys(COUNT, words)]))


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order; sorting numbers takes a tenth of the time of numpy's hashing ``unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def _places(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands; looking them up in order keeps the search within the processor's cache."""
    order = np.argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    places[order] = np.searchsorted(ordered, wanted[order])
    return places


def _key_lists(keys: np.ndarray, count: np.ndarray, weight: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    order = np.argsort(keys)
    keys, count, weight = keys[order], count[order], weight[order]
    for n, at in _slices(_parts(keys, parts)):
        yield pa.RecordBatch.from_pydict({"part": pa.array([n], pa.int32()), "keys": [_pack(_steps(keys[at]))],
                                          "count": [_pack(count[at])], "weight": [_pack_weights(weight[at])]})


def _pack_weights(weight: np.ndarray) -> bytes:
    """Pairs have no weight, so the weights of words stand together behind a mark for each entry."""
    has = weight != 0
    return _pack(np.concatenate([np.packbits(np.append(has, np.zeros(-len(has) % 64, bool))).view(np.float64), weight[has]]))


def _unpack_weights(data: bytes, entries: int) -> np.ndarray:
    values = _unpack(data, np.float64)
    marks = -(-entries // 64)
    weight = np.zeros(entries)
    weight[np.unpackbits(values[:marks].view(np.uint8), count=entries).astype(bool)] = values[marks:]
    return weight


def _pair_entry_lists(parts: int):
    """Pair counts packed for each part of the scoring."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, history, word, count in _packed_lists(batch):
                yield from _key_lists(_keys(names[history], names[word]), count, np.zeros(len(count)), parts)

    return run


def _entry_lists(parts: int):
    """Word counts and backoff weights packed for each part of the scoring."""

    def lists(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, count, weight = (np.concatenate([b.column(n).to_numpy() for b in held]) for n in range(3))
        yield from _key_lists(_keys(COUNT, word), count.astype(np.int64), weight, parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ENTRIES_PER_LIST:
                yield from lists(held)
                held = []
        if held:
            yield from lists(held)

    return run


def _answer(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """For each list of keys the counts and weights in the model, zero where it has none."""
    lists = [_unpack_keys(b) for b in entries.column("keys").to_pylist()]
    keys = np.concatenate([np.empty(0, np.uint64), *lists])
    count = np.concatenate([np.empty(0, np.int64), *(_unpack(b, np.int64) for b in entries.column("count").to_pylist())])
    weight = np.concatenate([np.empty(0), *(_unpack_weights(b, len(k)) for b, k in zip(entries.column("weight").to_pylist(), lists))])
    order = np.argsort(keys)
    keys, count, weight = np.append(keys[order], np.uint64(0)), np.append(count[order], 0), np.append(weight[order], 0.0)
    counts, weights = [], []
    for wanted in map(_unpack_keys, requests.column("keys").to_pylist()):
        at = np.searchsorted(keys[:-1], wanted)
        found = keys[at] == wanted
        counts.append(_pack(np.where(found, count[at], 0)))
        weights.append(_pack_weights(np.where(found, weight[at], 0.0)))
    return pa.table({"block": requests.column("block"), "part": requests.column("part"),
                     "count": pa.array(counts, pa.binary()), "weight": pa.array(weights, pa.binary())})


def _score_block(n_tokens: int, n_words: int, known_share: float, unknown: float, word_discounts: dict, pair_discounts: dict):
    """Each token's probability: from its pair where the model has it, else backed off to the word, else to the unknown."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, before, begins = _tokens(_unsqueezed(texts))
        keys, words = _block_keys(tokens, before), _distinct(tokens)
        answers = answers.sort_by("part")
        counts = [_unpack(b, np.int64) for b in answers.column("count").to_pylist()]
        weights = np.concatenate([_unpack_weights(b, len(c)) for b, c in zip(answers.column("weight").to_pylist(), counts)])
        counts, of_words = np.concatenate(counts), _places(keys, _keys(COUNT, words))
        count, weight = counts[of_words], weights[of_words]
        pair = counts[_places(keys, _keys(before, tokens))]
        at = _places(words, tokens)
        prior = np.append(np.searchsorted(words, [END]), at[:-1])

        known = count > 0
        share = np.log10(np.where(known, _kept(count, word_discounts) * known_share, unknown))
        base = np.log10((count + 1) / (n_tokens + n_words + 1))
        found = pair > 0
        log_p = weight[prior] + share[at]
        log_p[found] = np.log10(_kept(pair[found], pair_discounts) / count[prior[found]])
        return pa.table({"row": texts.column("row"), "n_tokens": np.diff(begins, append=len(tokens)),
                         "n_known": np.add.reduceat(known[at].astype(np.int64), begins),
                         "base_score": np.add.reduceat(base[at], begins), "score": np.add.reduceat(log_p, begins)})

    return run


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in zstandard form, which halves what the shuffle writes."""
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = pa.array([pack(t.as_py().encode()) for t in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, batch.column(2)], names=["row", "text", "block"])


def _unsqueezed(texts: pa.Table) -> pa.StringArray:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(t.as_py()).decode() for t in texts.column("text")], pa.string())


def _discounts(spectrum: dict[int, int]) -> dict[int, float]:
    """Katz's discount for each small count; where the counts are too few for it, half an occurrence goes."""
    k = LARGEST_DISCOUNTED
    first = spectrum.get(1, 0)
    beyond = (k + 1) * spectrum.get(k + 1, 0) / first if first else 1.0
    found = {}
    for r in range(1, k + 1):
        share = (r + 1) * spectrum.get(r + 1, 0) / (r * spectrum[r]) if spectrum.get(r) else 1.0
        value = (share - beyond) / (1 - beyond) if beyond != 1 else 1.0
        found[r] = value if 0 < value < 1 else (r - 0.5) / r
    return found


def _kept(count: np.ndarray, discounts: dict[int, float]) -> np.ndarray:
    out = np.maximum(count - 0.5, 0.5)
    for r, value in discounts.items():
        out[count == r] = r * value
    return out
