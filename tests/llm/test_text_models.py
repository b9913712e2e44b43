"""Tokeniser, quality classifier, language model and leak search on small tables."""

from __future__ import annotations

import math
import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from gridmill.llm import bpe, decontamination, jobs, katz, quality

SCHEMA = "doc_id long, text string, row string, ids int"
ODD_TEXTS = ["Hello  world's 12 tests!", None, "", " \n\n\t x", "ÉÀ ß 漢字 🙂  y", "word " * 30_000, "a" * 5_000, "same", "same"]


def table(spark, texts):
    return spark.createDataFrame([(n, t, "mine", 5) for n, t in enumerate(texts)], SCHEMA)


def test_bpe_equals_the_library_and_round_trips(spark):
    ranks = bpe.read_ranks(bpe.rank_file(folder=os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = bpe.decode(bpe.encode(table(spark, ODD_TEXTS), ranks), ranks).collect()
    assert len(found) == len(ODD_TEXTS)
    for r in found:
        assert r.ids == library.encode_ordinary(ODD_TEXTS[r.doc_id] or "") and r.row == "mine"
        assert bytes(r.decoded).decode() == (ODD_TEXTS[r.doc_id] or "")
    assert bpe.encode(table(spark, []), ranks).count() == 0


def test_quality_separates_made_up_styles(spark):
    source = random.Random(5)
    words = ["".join(source.choices("aeioulmnrst", k=source.randint(2, 7))) for _ in range(300)]

    def text(good: bool) -> str:
        """Invented prose, or the same words shouted with signs."""
        chosen = source.choices(words, k=60)
        return " ".join(chosen) if good else " ".join(w.upper() + "$$#" for w in chosen)

    rows = [(n, text(n % 3 > 0), int(n % 3 > 0)) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(docs.filter("doc_id < 400"))
    found = quality.score(docs.filter("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in found) >= 0.97 * len(found)
    odd = quality.score(table(spark, ODD_TEXTS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    unlabelled = quality.fit(docs.filter("false"))
    assert {r.score for r in quality.score(table(spark, ODD_TEXTS), unlabelled).collect()} == {0.5}


@pytest.mark.parametrize("part_bytes", [katz.PART_TEXT_BYTES, 64])
def test_backoff_distributions_sum_to_one(spark, monkeypatch, part_bytes):
    # In small parts, the common words' pairs are spread over all of them.
    monkeypatch.setattr(katz, "PART_TEXT_BYTES", part_bytes)
    source = random.Random(3)
    texts = [" ".join(source.choices("abcdefghij", weights=range(1, 11), k=12)) for _ in range(60)] + [None, "", "Z z"]
    # One word always follows another, often enough for its count to be trusted.
    texts += ["q r"] * 8
    model = katz.learn(table(spark, texts))
    value = {(r.history, r.word): r.value for r in model.entries.collect()}
    count = {word: n for (kind, word), n in value.items() if kind == katz.COUNT}
    assert model.tokens == sum(count.values()) == 60 * 13 + 5 + 8 * 3 and model.words == len(count) == 14

    def kept(n, discounts):
        return n * discounts[n] if n in discounts else n - 0.5

    def word_share(word):
        return kept(count[word], model.word_discounts) / model.tokens if word in count else model.unknown

    def share(history, word):
        if (history, word) in value:
            return kept(value[history, word], model.pair_discounts) / count[history]
        return 10 ** value.get((katz.BACKOFF, history), 0) * word_share(word)

    for history in count:
        assert math.isclose(sum(share(history, word) for word in [*count, "unheard"]), 1)

    tried = ["a b", "unheard", None, None, "J i\tj h " * 50, *texts[:9]]
    scored = katz.score(table(spark, tried), model).collect()
    assert len(scored) == len(tried)
    for r in scored:
        tokens, before, _ = katz._tokens(pa.array([tried[r.doc_id] or ""]))
        assert math.isclose(r.score, sum(math.log10(share(h, w)) for h, w in zip(before.tolist(), tokens.tolist())))
        base = [math.log10((count.get(w, 0) + 1) / (model.tokens + model.words + 1)) for w in tokens.tolist()]
        assert math.isclose(r.base_score, sum(base)) and r.row == "mine"
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in count for w in tokens.tolist()))
    assert katz.score(table(spark, []), model).count() == 0
    assert [r.n_known for r in katz.score(table(spark, ["a b"]), katz.learn(table(spark, []))).collect()] == [0]


def test_pairs_seen_once_count(spark):
    model = katz.learn(table(spark, ["a b", "a b", "c b", "d f", "g f", "h i"]))
    scores = {r.doc_id: r.score for r in katz.score(table(spark, ["c b", "c f"]), model).collect()}
    stored = {(r.history, r.word): r.value for r in model.entries.collect()}
    tokens, before, _ = katz._tokens(pa.array(["h i"]))
    assert all((h, w) in stored for h, w in zip(before.tolist(), tokens.tolist())) and (katz.BACKOFF, int(tokens[0])) in stored
    assert scores[0] > scores[1]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    source = random.Random(9)
    vocabulary = ["".join(source.choices("abcdefghijkl", k=5)) for _ in range(3_000)]

    def prose(n: int) -> list[str]:
        return source.choices(vocabulary, k=n)

    items = [prose(25) for _ in range(12)]
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    reworded = [w if n % 4 else "instead" for n, w in enumerate(items[2][:-5])] + items[2][-5:]
    unanswered = [w if n % 3 else "instead" for n, w in enumerate(items[3])]
    texts = [" ".join(prose(80) + items[0] + prose(80)), " ".join(items[1]).upper(), " ".join(prose(40) + reworded + prose(9)),
             " ".join(prose(40) + unanswered), " ".join(prose(500)), None, "", " ".join(items[4] + items[5])]
    docs = table(spark, texts)
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (7, 4), (7, 5)}
    kept = decontamination.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontamination.find_leaks(docs, benchmark.filter("false")).count() == 0
    assert decontamination.drop_leaked(docs.filter(F.lit(False)), benchmark).count() == 0


def test_long_items_are_found(spark):
    source = random.Random(4)
    vocabulary = ["".join(source.choices("abcdefghijkl", k=5)) for _ in range(3_000)]
    items = [source.choices(vocabulary, k=n) for n in (100, 500, 100, 500)]
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    around = [source.choices(vocabulary, k=77) for _ in items]
    texts = [" ".join(a + i + a) for a, i in zip(around, items[:2])] + [" ".join(i[:len(i) // 2] + a) for a, i in zip(around, items[2:])]
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.common_share) for r in found} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_items_longer_than_a_block_are_found_in_pieces(spark):
    source = random.Random(14)
    vocabulary = ["".join(source.choices("abcdefghijkl", k=5)) for _ in range(3_000)]
    item = " ".join(source.choices(vocabulary, k=5_000))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [f"before {item} after", " ".join(source.choices(vocabulary, k=500))]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1)}


def test_documents_stay_without_labels_to_learn_from(spark, tmp_path):
    docs = table(spark, ["some words", "other words", None])
    for name, labels in (("none", []), ("one", [(0, 1), (1, 1)])):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert jobs.keep_good_documents(spark, docs, f"{tmp_path}/{name}").count() == 3


def test_widespread_leaks_are_found(spark):
    source = random.Random(6)
    vocabulary = ["".join(source.choices("abcdefghijkl", k=5)) for _ in range(3_000)]
    items = [source.choices(vocabulary, k=25) for _ in range(40)]
    benchmark = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)], "item_id long, text string")
    texts = [" ".join(source.choices(vocabulary, k=50) + items[0] * (n % 2) + source.choices(vocabulary, k=50)) for n in range(600)]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert found == {(n, 0) for n in range(1, 600, 2)}


def test_bpe_words_hold_whole_matches():
    """Cut at spaces, a text has the same matches as when it is whole; the texts are made up."""
    matches = regex.compile(bpe.PATTERN).findall
    cut = bpe.word_splitter()
    assert cut("it's one-way, no?") == ["it's", " one-way,", " no?"]
    for text in ["", " ", "a", " a  b ", "a \n b", "a\n\n b\tc", "x\u00a0 y", "it's 12ab  'll", "\u00e9t\u00e9 \u3000\u5b57"]:
        words = cut(text)
        assert "".join(words) == text
        assert [m for word in words for m in matches(word)] == matches(text)
