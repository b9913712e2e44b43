"""Secret scans against Python's regular expressions on whole texts.  All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re

from gridmill.llm.secret_scan import RULES, Rule, find_secrets, trigram_query

SCHEMA = "doc_id long, text string, secrets string, hash int"


def expected(text: str | None, rules: list[Rule]) -> list[tuple[str, int, int]]:
    found = [(m.start(), n, m.end(), rule.kind) for n, rule in enumerate(rules)
             for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def check(spark, texts: list[str | None], rules: list[Rule] | None = None) -> int:
    table = spark.createDataFrame([(n, t, "mine", 5) for n, t in enumerate(texts)], SCHEMA)
    rows = find_secrets(table, rules=rules).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert [tuple(s) for s in r.secrets] == expected(texts[r.doc_id], rules or RULES), texts[r.doc_id]
        assert r.hash == 5
    return sum(len(r.secrets) for r in rows)


def test_queries_hold_what_a_match_must_contain():
    queries = {rule.kind: trigram_query(rule.pattern) for rule in RULES}
    assert queries["hex"] == [] and queries["access"] == [{frozenset({"aki", "kia"})}]
    assert frozenset({"tok", "oke", "ken"}) in queries["assign"][0] and len(queries["assign"]) == 1
    assert len(queries["private_key"]) == 2 and len(queries["github"][0]) == 5
    assert trigram_query("ab?c") == trigram_query("(?:abc|x)y*") == [] and trigram_query("(?:abcd)+") == [{frozenset({"abc", "bcd"})}]


def test_spans_equal_a_full_scan(spark):
    source = random.Random(8)
    pieces = ["password", "PassWd", "secret", "api_key", "apikey", "token", " = ", ": ", "=", '"', "'", "short", "longer-value_1", "é漢🙂",
              "AKIA" + "Q7" * 9, "AKIA12", "0123456789abcdef" * 2, "deadbeef", " ", "\n", "ghp_" + "a1B2" * 10, "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(source.choices(pieces, k=source.randint(1, 25))) for _ in range(600)]
    texts += [None, "", "secret=token: abcdefgh", "clean words only", "clean words only", "token=" * 3_000, "x " * 100_000 + "token=abcdef"]
    assert check(spark, texts) > 1_000


def test_other_rules_and_empty_tables(spark):
    assert check(spark, ["ticket AB-1234", "ab-12", None], [Rule("ticket", "(?i)ab-[0-9]{4}"), Rule("digits", "[0-9]{2}")]) == 4
    assert check(spark, [None, "ABC"], [Rule("digits", "[0-9]")]) == 0
    assert check(spark, []) == 0
