"""Exact, near and passage de-duplication on small tables against brute force."""

from __future__ import annotations

import hashlib
import itertools
import random

import pyarrow as pa
import pytest

from gridmill.llm import near_dedup
from gridmill.llm.exact_dedup import drop_exact_duplicates, fitting_bits, mark_exact_duplicates
from gridmill.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from gridmill.llm.span_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, row string, kept int"


def sentence(seed: int, words: int) -> str:
    """Made-up words."""
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefgh", k=6)) for _ in range(words))


@pytest.mark.parametrize("filter_bits", [2 ** 20, 64])
def test_exact_groups(spark, filter_bits):
    """A filter that is far too small sends more rows to the shuffle and changes no result."""
    texts = [(1, "a"), (2, "b"), (3, "a"), (4, ""), (5, None), (6, "A"), (7, "a"), (7, "a"), (None, "a"), (8, "x" * 100_000)]
    rows = [(i, t, "mine", 5) for i, t in texts]
    found = mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA), filter_bits=filter_bits).collect()
    assert len(found) == len(rows) and {r.row for r in found} == {"mine"}
    for r in found:
        same = [i for i, t in texts if (t or "") == (r.text or "")]
        assert r.keep_id == max(i for i in same if i is not None) and r.group_size == len(same)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    # One row of each text stays, also where two rows share key and text.
    assert sorted(r.doc_id for r in found if r.kept) == [2, 5, 6, 7, 8]
    kept = drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "row", "kept"] and kept.count() == 5


def test_near_classes(spark):
    base = sentence(1, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    far = " ".join(w if n % 5 else "other" for n, w in enumerate(words))
    rows = [(5, base), (3, near), (9, near.upper()), (4, far), (7, ""), (8, None), (6, "two words"), (2, sentence(2, 200)), (1, "?!")]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_duplicate_classes(docs).collect()}
    assert found == {5: (3, 3, False), 3: (3, 3, True), 9: (3, 3, False), 4: (4, 1, True), 7: (7, 2, True), 8: (7, 2, False),
                     6: (6, 1, True), 2: (2, 1, True), 1: (1, 1, True)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]


def test_near_classes_of_a_large_group(spark):
    """Copies with up to four changed words share classes just as a comparison of all pairs says."""
    source, words = random.Random(8), sentence(1, 200).split()
    texts = []
    for n in range(400):
        copy = words.copy()
        for place in source.sample(range(200), source.randint(1, 4)):
            copy[place] = f"changed{n}x{place}"
        texts.append(copy)
    held = [{tuple(t[i:i + 5]) for i in range(196)} for t in texts]
    roots = list(range(400))
    for a in range(400):
        for b in range(a):
            if roots[a] != roots[b] and len(held[a] & held[b]) >= 0.8 * len(held[a] | held[b]):
                old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
                roots = [new if r == old else r for r in roots]
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(roots))


def test_near_classes_equal_all_pairs_around_the_threshold(spark):
    """Families of texts with 0 to 9 changed words, one above the other in size, and unrelated texts."""
    source, texts = random.Random(21), []
    for family in range(25):
        words = sentence(family + 100, source.randint(60, 250)).split()
        for n in range(source.randint(1, 12)):
            copy = words.copy()
            for place in source.sample(range(len(words)), source.randint(0, 9)):
                copy[place] = f"changed{family}x{n}x{place}"
            texts.append(copy)
    docs = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")
    weights = near_dedup._slot_weights(docs.select("text"))
    assert weights.min() < weights.max() == 1
    found = [near_dedup.shingles(near_dedup.hash_words(pa.array([" ".join(t)])), 0, 5) for t in texts]
    sets = [near_dedup._weighted(f, weights) for f in found]
    roots = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if roots[a] != roots[b] and near_dedup._jaccard(sets[a], sets[b]) >= 0.8:
            old, new = max(roots[a], roots[b]), min(roots[a], roots[b])
            roots = [new if r == old else r for r in roots]
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(roots))


def test_repeated_passages(spark):
    passage = ". ".join(sentence(n, 9) for n in range(10, 17)) + "."
    rows = [(2, f"{sentence(3, 30)}. {passage} {sentence(4, 30)}."), (1, f"Start. {passage}"), (3, f"{sentence(5, 40)}."),
            (4, "Short. Short. Short."), (5, None), (6, ""), (7, f"{sentence(3, 5)}\n{passage.upper()}\nEnd é.")]
    docs = spark.createDataFrame([(i, t, "mine", 5) for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    before = dict(rows)
    assert {i for i, r in found.items() if r.removed_spans} == {2, 7}
    assert all(found[i].text == before[i] for i in (1, 3, 4, 5, 6))
    assert found[2].text == f"{sentence(3, 30)}. {sentence(4, 30)}." and found[7].text == f"{sentence(3, 5)}\nEnd é."


def test_repeated_passages_inside_sentences(spark):
    """A passage without any clause end is cut, up to fewer than 16 words at its ends."""
    passage = sentence(20, 50)
    texts = {n: f"{sentence(n + 30, 20)} {passage} {sentence(n + 40, 20)}" for n in range(6)}
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found[0].text == texts[0]
    for n in range(1, 6):
        left = found[n].text.split()
        assert found[n].removed_spans == 1 and left[:20] == texts[n].split()[:20] and left[-20:] == texts[n].split()[-20:]
        assert len(left) - 40 <= 30


def test_passages_of_documents_with_text_keys(spark):
    passage = sentence(60, 60)
    rows = [("b", f"{sentence(61, 20)}. {passage}."), ("a", f"{sentence(62, 20)}. {passage}."), (None, f"{passage}."), ("c", f"{sentence(63, 90)}.")]
    rows += [("b", rows[0][1]), ("d", sentence(64, 60_000))]
    found = [(r.doc_id, r.removed_spans) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()]
    assert sorted(found, key=str) == sorted([("a", 0), ("b", 1), ("b", 1), ("c", 0), ("d", 0), (None, 1)], key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for run in (mark_exact_duplicates, drop_exact_duplicates, near_duplicate_classes, drop_near_duplicates, remove_repeated_passages):
        assert run(none).count() == 0


def test_filter_grows_with_the_rows_up_to_its_bound():
    assert fitting_bits(0) == fitting_bits(1_000_000) == 2 ** 26
    assert 16 * 20_000_000 <= fitting_bits(20_000_000) < 32 * 20_000_000
    assert fitting_bits(10 ** 12) == 2 ** 30
