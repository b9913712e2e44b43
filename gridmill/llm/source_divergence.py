"""How far the sources of each language differ in the words they use.

Terms are runs of letters with A-Z in lower case.  A language keeps those that enough of its documents hold; an exact
count decides that, in a first pass over the texts.  The kept terms are dealt into shards, and each shard gets a
minimal perfect hash with its terms stored beside it.  The hashes are broadcast, and a second pass counts each term in
the slot that its number gives, in one dense row of slots for each source.  A broadcast takes about
``broadcast_bytes``; the shards of a larger vocabulary are counted in several passes.

Each source has a share p for every kept term, in parts of a billion and with one occurrence added to each count.  Two
shares differ by (p - q)² / q.  Everything is counted in whole numbers, so no order of the rows changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.llm.frames import bound_batches, stored
from gridmill.llm.perfect_hash import PerfectHash, build, hash_terms
from gridmill.llm.word_hash import small_batches

WHOLE = 1_000_000_000
# Slots of all sources of a language together that one task holds, and the most terms in a shard.
SHARD_SLOTS, SHARD_TERMS = 1 << 22, 1 << 16
# Memory for dense rows of slots in a task that counts; sources beyond it send their counts on at once.
DENSE_BYTES = 64 << 20

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_documents: int = 3,
                  top: int = 200, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Compare every source with the other sources of its language, and with the language as a whole.

    Returns lang, source, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for each other source:
    the sum of the differences over all kept terms, 0 without any.  Part ``term`` has the ``top`` terms that the source
    uses more than its language does.  Ranks count from 1, by falling value and then by item.  Nulls count as empty
    text, repeated rows count each, and other columns are not read.  An empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    rows = docs.select(*[F.coalesce(F.col(f"`{name}`"), F.lit("")).alias(alias)
                         for name, alias in ((text, "text"), (lang, "lang"), (source, "source"))])
    groups = stored(rows.select("lang", "source").distinct(), "source-groups")
    shards = stored(term_shards(rows, groups, least_documents), "term-shards")
    counts = stored(count_terms(rows, shards, broadcast_bytes), "term-counts")

    known = shards.groupBy("lang").agg(F.sum("terms").alias("known"))
    found = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = (groups.join(found, ["lang", "source"], "left").join(known, "lang", "left")
             .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("known", F.lit(0)).alias("known")))
    result = _pairs(counts, shards, sizes).unionByName(_terms_above(counts, shards, sizes, top))
    return result.select("lang", "source", "part", "item", "value", "rank")


def term_shards(rows: DataFrame, groups: DataFrame, least_documents: int) -> DataFrame:
    """The kept terms of each language in perfect hashes: lang, shard, shards (of the language), terms and ``hash``."""
    held = (rows.select("text", "lang").mapInArrow(_document_counts, "lang string, term string, documents long")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least_documents))
    kept = stored(held.select("lang", "term"), "kept-terms")
    most = F.least(F.lit(SHARD_TERMS), F.greatest(F.lit(1), F.floor(SHARD_SLOTS / F.first("sources"))))
    shards = (kept.groupBy("lang").agg(F.count("*").alias("terms")).join(groups.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
              .groupBy("lang").agg((F.floor(F.first("terms") / most) + 1).cast("int").alias("shards")))
    return (kept.join(shards, "lang").mapInArrow(_with_shard, "lang string, term string, shards int, shard int")
            .groupBy("lang", "shard").applyInArrow(_build_shard, "lang string, shard int, shards int, terms long, hash binary"))


def count_terms(rows: DataFrame, shards: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Occurrences of each kept term by source: lang, source, shard, slot and ``n`` above 0."""
    context = rows.sparkSession.sparkContext
    passes = (shards.agg(F.sum(F.octet_length("hash"))).first()[0] or 0) // broadcast_bytes + 1
    found = None
    for number in range(passes):
        taken = shards.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == number)
        held = context.broadcast([tuple(r) for r in taken.select("lang", "shard", "shards", "hash").collect()])
        part = stored(rows.mapInArrow(_recount(held), "lang string, source string, shard int, slot int, n long")
                      .groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "counted-terms")
        held.unpersist()
        found = part if found is None else found.unionByName(part)
    return found


def _terms(texts: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of a column, and how many each text has."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.append(_LETTERS[data], False)
    first = np.zeros(len(inside), bool)
    first[offsets] = True
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1] | first[1:]
    end[:-1] &= ~inside[1:] | first[1:]
    begins = np.flatnonzero(begin)
    bounds = np.append(0, np.cumsum(np.flatnonzero(end) + 1 - begins)).astype(np.int32)
    letters = _LOWER[data[inside[:-1]]]
    terms = pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(letters))
    return terms.dictionary_encode(), np.diff(np.searchsorted(begins, offsets))


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a batch each term of a language stands."""
    for batch in small_batches(batches, 0, 4 << 20):
        terms, lengths = _terms(batch.column(0))
        langs, lang_names = _codes(batch.column(1))
        many = max(1, len(terms.dictionary))
        text = np.repeat(np.arange(len(lengths)), lengths)
        once = _distinct(text * many + terms.indices.to_numpy())[0]
        keys, documents = _distinct(langs[once // many] * many + once % many)
        yield pa.RecordBatch.from_arrays([lang_names.take(pa.array(keys // many)), terms.dictionary.take(pa.array(keys % many)),
                                          pa.array(documents)], names=["lang", "term", "documents"])


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs."""
    values = np.sort(values)
    begins = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[begins], np.diff(begins, append=len(values))


def _shard_of(hashes: np.ndarray, shards: np.ndarray | int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.asarray(shards).astype(np.uint64)).astype(np.int32)


def _with_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, term, shards = batch.columns
        shard = _shard_of(hash_terms(term), shards.to_numpy())
        yield pa.RecordBatch.from_arrays([lang, term, shards, pa.array(shard)], names=["lang", "term", "shards", "shard"])


def _build_shard(rows: pa.Table) -> pa.Table:
    terms = rows.column("term").combine_chunks()
    built = build(terms, hash_terms(terms))
    return pa.table({"lang": rows.column("lang")[:1], "shard": rows.column("shard")[:1], "shards": rows.column("shards")[:1],
                     "terms": pa.array([len(terms)], pa.int64()), "hash": pa.array([_packed(built)], pa.binary())})


def _packed(built: PerfectHash) -> bytes:
    """The terms as one Arrow column and the cells of each table, in one Arrow stream."""
    sink = pa.BufferOutputStream()
    for name, column in (("terms", built.terms), ("sizes", pa.array([size for size, _ in built.tables], pa.int64())),
                         ("cells", pa.array([cells for _, cells in built.tables], pa.binary()))):
        batch = pa.RecordBatch.from_arrays([column], names=[name])
        with pa.ipc.new_stream(sink, batch.schema) as stream:
            stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> PerfectHash:
    source = pa.BufferReader(data)
    terms, sizes, cells = (pa.ipc.open_stream(source).read_all().column(0).combine_chunks() for _ in range(3))
    return PerfectHash(terms, list(zip(sizes.to_pylist(), cells.to_pylist())))


def _recount(held):
    """Count the terms of the broadcast shards, by source, in dense rows of slots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, dict[int, tuple[int, PerfectHash]]] = {}
        width, all_shards = {}, {}
        for lang, shard, of_lang, data in held.value:
            built = _unpacked(data)
            shards.setdefault(lang, {})[shard] = (width.get(lang, 0), built)
            width[lang], all_shards[lang] = width.get(lang, 0) + len(built.terms), of_lang
        dense: dict[tuple[str, str], np.ndarray] = {}
        used = 0

        def counted(lang: str, source: str, places: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            begins = np.array([begin for begin, _ in shards[lang].values()])
            at = np.searchsorted(begins, places, "right") - 1
            shard = np.array(list(shards[lang]), np.int32)[at]
            return pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(places)), pa.repeat(source, len(places)), pa.array(shard),
                 pa.array((places - begins[at]).astype(np.int32)), pa.array(n.astype(np.int64))], names=["lang", "source", "shard", "slot", "n"])

        for batch in small_batches(batches, 0, 4 << 20):
            terms, lengths = _terms(batch.column(0))
            (langs, lang_names), (sources, source_names) = _codes(batch.column(1)), _codes(batch.column(2))
            many = max(1, len(terms.dictionary))
            group = langs * len(source_names) + sources
            keys, n = _distinct(np.repeat(group, lengths) * many + terms.indices.to_numpy())
            hashes = hash_terms(terms.dictionary)
            places: dict[str, np.ndarray] = {}
            for of_group in _distinct(keys // many)[0]:
                lang, source = lang_names[of_group // len(source_names)].as_py(), source_names[of_group % len(source_names)].as_py()
                if lang not in shards:
                    continue
                if lang not in places:
                    places[lang] = _places(terms.dictionary, hashes, shards[lang], all_shards[lang])
                begin, end = np.searchsorted(keys, [of_group * many, (of_group + 1) * many])
                place, count = places[lang][keys[begin:end] % many], n[begin:end]
                place, count = place[place >= 0], count[place >= 0]
                if (lang, source) not in dense and used + 8 * width[lang] <= DENSE_BYTES:
                    dense[lang, source] = np.zeros(width[lang], np.int64)
                    used += 8 * width[lang]
                if (lang, source) in dense:
                    dense[lang, source][place] += count
                else:
                    order = np.argsort(place)
                    yield counted(lang, source, place[order], count[order])
        for (lang, source), row in dense.items():
            place = np.flatnonzero(row)
            yield counted(lang, source, place, row[place])

    return run


def _places(terms: pa.StringArray, hashes: np.ndarray, shards: dict[int, tuple[int, PerfectHash]], of_lang: int) -> np.ndarray:
    """Where each term stands among all slots of its language, -1 for terms that it does not keep."""
    found = np.full(len(terms), -1)
    shard = _shard_of(hashes, of_lang)
    for number, (begin, built) in shards.items():
        asked = np.flatnonzero(shard == number)
        slots = built.numbers(terms.take(pa.array(asked)), hashes[asked])
        found[asked] = np.where(slots >= 0, slots + begin, -1)
    return found


def _pairs(counts: DataFrame, shards: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed differences of each source from each other source of its language."""
    parts = sizes.join(shards.select("lang", "shard", "terms"), "lang", "left") \
        .select("lang", F.coalesce("shard", F.lit(0)).alias("shard"), "source", "total", "known", F.coalesce("terms", F.lit(0)).alias("terms"))
    sums = (parts.groupBy("lang", "shard").cogroup(counts.groupBy("lang", "shard"))
            .applyInArrow(_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", _rank("source").alias("rank"))


def _rank(source: str) -> Column:
    return F.row_number().over(Window.partitionBy("lang", source).orderBy(F.desc("value"), "item"))


def _differences(sources: pa.Table, counts: pa.Table) -> pa.Table:
    names = sources.column("source").combine_chunks()
    slots = np.zeros((len(names), sources.column("terms")[0].as_py()), np.int64)
    if counts.num_rows:
        row = pa.compute.index_in(counts.column("source"), names).to_numpy()
        slots[row, counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    total = sources.column("total").to_numpy() + sources.column("known").to_numpy()
    shares = _shares(slots, total[:, None])
    items, values = [], []
    others = np.arange(len(names))
    for n in others:
        gap = shares[n] - shares
        items.append(others[others != n])
        values.append((gap * gap // shares).sum(axis=1)[items[-1]])
    item = np.concatenate(items).astype(np.int64)
    own = np.repeat(others, len(names) - 1)
    return pa.table({"lang": pa.repeat(sources.column("lang")[0], len(item)), "source": names.take(pa.array(own)),
                     "item": names.take(pa.array(item)), "value": np.concatenate(values).astype(np.int64)})


def _shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + WHOLE * (count + 1) // total, in three steps of long division so that no product leaves 64 bits."""
    left, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, left = np.divmod(left * 1_000, np.maximum(total, 1))
        share = share * 1_000 + digits
    return share + 1


def _terms_above(counts: DataFrame, shards: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language does."""
    def share(n: str, total: str) -> Column:
        return F.expr(f"1 + (cast({n} + 1 as decimal(20, 0)) * {WHOLE}) div cast({total} + known as decimal(20, 0))")

    place = ["lang", "shard", "slot"]
    names = shards.select("lang", "shard", "hash").mapInArrow(_slot_names, "lang string, shard int, slot int, item string")
    whole = counts.groupBy(*place).agg(F.sum("n").alias("lang_n")).join(names, place)
    totals = sizes.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    compared = (counts.join(whole, place).join(sizes, ["lang", "source"]).join(totals, "lang")
                .select("lang", "source", "item", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
                .filter(F.col("p") > F.col("q")))
    ranked = compared.select("lang", "source", F.lit("term").alias("part"), "item", F.expr("(p - q) * (p - q) div q").alias("value"))
    return ranked.withColumn("rank", _rank("source")).filter(F.col("rank") <= top)


def _slot_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, shard, data in zip(*(column.to_pylist() for column in batch.columns)):
            terms = _unpacked(data).terms
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(terms)), pa.repeat(pa.scalar(shard, pa.int32()), len(terms)),
                 pa.array(np.arange(len(terms), dtype=np.int32)), terms], names=["lang", "shard", "slot", "item"])
