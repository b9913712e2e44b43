"""The comparison of sources against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from gridmill.llm import source_divergence
from gridmill.llm.perfect_hash import build, hash_terms
from gridmill.llm.source_divergence import audit_sources

SCHEMA = "text string, lang string, source string, item int, value string"


def expected(rows: list[tuple], top: int) -> set[tuple]:
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()

    def share(count, total, known):
        return 1 + 10 ** 9 * (count + 1) // (total + known)

    for (lang, source), own in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        of_lang = {s: c for (of, s), c in groups.items() if of == lang}
        totals = {s: sum(c[t] for t in kept) for s, c in of_lang.items()}

        def ranked(part, values):
            order = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))
            return {(lang, source, part, item, value, n) for n, (item, value) in enumerate(order, 1) if part == "pair" or n <= top}

        p = {t: share(own[t], totals[source], len(kept)) for t in kept}
        pairs = {}
        for other in of_lang.keys() - {source}:
            q = {t: share(of_lang[other][t], totals[other], len(kept)) for t in kept}
            pairs[other] = sum((p[t] - q[t]) ** 2 // q[t] for t in kept)
        q = {t: share(sum(c[t] for c in of_lang.values()), sum(totals.values()), len(kept)) for t in kept}
        found |= ranked("pair", pairs) | ranked("term", {t: (p[t] - q[t]) ** 2 // q[t] for t in kept if own[t] and p[t] > q[t]})
    return found


def sample() -> list[tuple]:
    source = random.Random(12)
    words = ["".join(source.choices("abcdeéß漢", k=source.randint(1, 4))) for _ in range(400)]
    rows = [(" ".join(w.upper() if source.random() < 0.1 else w for w in source.choices(words[n % 7 * 20:], k=source.randint(0, 60))) + " 12-x_y",
             source.choice(["en", "de", None]), source.choice(["web", "web", "books", "news", None])) for n in range(500)]
    return rows + [(None, "fr", "web"), ("rare words", "fr", "books"), ("", "it", "alone"), ("long " * 60_000, "en", "web")] + [("same text", "en", "web")] * 40


def check(spark, rows: list[tuple], **options) -> None:
    table = spark.createDataFrame([(*r, 5, "mine") for r in rows], SCHEMA)
    found = [tuple(r) for r in audit_sources(table, **options).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, options.get("top", 200))


def test_audit_equals_plain_counting(spark):
    check(spark, sample())


def test_audit_is_the_same_in_many_shards_and_passes(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", 50)
    check(spark, sample(), broadcast_bytes=4_000, top=5)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([10 ** 15, 0, 7 * 10 ** 12]), np.array([3 * 10 ** 15] * 3)
    assert source_divergence._shares(counts, total).tolist() == [1 + 10 ** 9 * (int(c) + 1) // (3 * 10 ** 15) for c in counts]


def test_perfect_hash_numbers_every_term_once():
    terms = pa.array([f"term-{n}" for n in range(5_000)])
    hashes = hash_terms(terms)
    hashes[:3] = hashes[0]  # as if three terms shared a hash
    built = build(terms, hashes)
    assert sorted(built.numbers(terms, hashes)) == list(range(5_000))
    unknown = pa.array(["other", "term-5001"])
    assert built.numbers(unknown, hashes[[0, 9]]).tolist() == [-1, -1]
    assert len(build(terms.slice(0, 0), hashes[:0]).terms) == 0
