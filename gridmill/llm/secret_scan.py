"""Secret scans behind a trigram index.

Most texts hold no secret, so most regular expressions need not run.  Each rule's expression is turned into a Boolean
query over three-character pieces that every match must contain: all of some set, or all of another.  An inverted
index lists the texts that hold each of these pieces, without regard to case.  Intersecting and joining its lists
gives the candidates, and only they meet the expression itself.  A rule that needs no particular piece, such as a run
of hexadecimal digits, scans every text.

Texts stand in the index under their hash, so copies share an entry, and two texts with one hash only add a candidate.
The lists are kept by blocks of texts, which bounds their length.  A Bloom filter of the candidates tells which
documents can be left where they are; the others meet the candidates in a join.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce
from re import _constants as kind
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmill.llm.exact_dedup import filter_slots, marked_slots, with_hits
from gridmill.llm.frames import packed, stored, unpacked


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
]

# A part of an expression that stands for more texts than this is not spelled out.
MOST_SPELLINGS = 48
# Texts in a block of the index, on average.
BLOCK_TEXTS = 20_000

# Alternatives, one of which a text must hold in full.
Clause = frozenset[frozenset[str]]


def find_secrets(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None, filter_bits: int = 2 ** 26,
                 carry: list[str] | None = None) -> DataFrame:
    """Every row with ``secrets``: kind, start and end of each match, by start and then in the order of the rules.

    Positions count characters from 0, and ``end`` is exclusive.  Matches of one rule do not overlap; those of
    different rules may.  A null text counts as empty, and a text without secrets gets an empty array.  Repeated rows
    all stay.  ``carry`` names the input columns to return, all by default.  An empty table gives an empty result.
    """
    rules = rules or RULES
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule]]
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    found = stored(candidates(docs.select(value.alias("text")), {rule.kind: queries[rule] for rule in indexed}), "secret-candidates")
    half = filter_bits // 2
    slots = found.select(F.explode(F.array(*filter_slots(F.col("hash"), half))).alias("slot"))
    marked = stored(marked_slots(slots, least=1), "candidate-filter")
    rows = packed(docs, carry, text=value, hash=F.xxhash64(value))
    tested = with_hits(rows, marked, filter_slots(F.col("hash"), half))

    everywhere = [(n, rule, F.lit(True)) for n, rule in enumerate(rules) if not queries[rule]]
    asked = everywhere + [(n, rule, F.array_contains("kinds", rule.kind)) for n, rule in enumerate(rules) if queries[rule]]
    apart = unpacked(tested.filter("not maybe"), secrets=_secrets(everywhere))
    together = unpacked(tested.filter("maybe").join(found, "hash", "left"), secrets=_secrets(asked))
    return apart.unionByName(together)


def candidates(texts: DataFrame, queries: dict[str, list[Clause]]) -> DataFrame:
    """Hashes of the texts that satisfy a query, with the ``kinds`` whose queries they satisfy."""
    pieces = sorted({piece for query in queries.values() for clause in query for option in clause for piece in option})
    blocks = texts.count() // BLOCK_TEXTS + 1
    lowered = texts.select(F.xxhash64("text").alias("hash"), F.lower("text").alias("text"))
    held = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(F.contains("text", F.lit(p)), F.lit(p)) for p in pieces]))
    postings = (lowered.select("hash", F.pmod("hash", F.lit(blocks)).alias("block"), F.explode(held).alias("piece"))
                .groupBy("block", "piece").agg(F.collect_set("hash").alias("hashes")))
    index = postings.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("piece", "hashes"))).alias("lists"))

    def list_of(piece: str) -> Column:
        return F.coalesce(F.col("lists")[piece], F.array().cast("array<bigint>"))

    def answer(query: list[Clause]) -> Column:
        return reduce(F.array_intersect, [
            reduce(F.array_union, [reduce(F.array_intersect, map(list_of, sorted(option))) for option in sorted(clause, key=sorted)])
            for clause in query])

    none = F.array().cast("array<struct<hash:bigint,kind:string>>")
    hits = F.concat(none, *[_labelled(answer(query), name) for name, query in queries.items()])
    return index.select(F.explode(hits).alias("hit")).groupBy("hit.hash").agg(F.collect_set("hit.kind").alias("kinds"))


def _labelled(hashes: Column, name: str) -> Column:
    return F.transform(hashes, lambda h: F.struct(h.alias("hash"), F.lit(name).alias("kind")))


def trigram_query(pattern: str) -> list[Clause]:
    """What every match of ``pattern`` must contain, in lower case: one option of each clause.

    Empty when no clause can be derived.
    """
    return _clauses(expressions.parse(pattern))


def _clauses(parts) -> list[Clause]:
    found, spelled = [], {""}
    for part in parts:
        more = _spellings([part])
        if more is not None and len(more) * len(spelled) <= MOST_SPELLINGS:
            spelled = {a + b for a, b in itertools.product(spelled, more)}
            continue
        found.append(_clause(spelled))
        spelled = more or {""}
        if more is None and part[0] is kind.SUBPATTERN:
            found += _clauses(part[1][3])
        elif more is None and part[0] is kind.MAX_REPEAT and part[1][0] > 0:
            found += _clauses(part[1][2])
    return [clause for clause in dict.fromkeys([*found, _clause(spelled)]) if clause]


def _clause(spelled: set[str]) -> Clause:
    """The trigrams of each spelling, without options that include another; nothing when a spelling has none."""
    options = {frozenset(s[n:n + 3] for n in range(len(s) - 2)) for s in spelled}
    return frozenset() if frozenset() in options else frozenset(o for o in options if not any(other < o for other in options))


def _spellings(parts) -> set[str] | None:
    """All texts that a part of an expression stands for, in lower case; None when they are too many or not plain."""
    spelled = {""}
    for what, value in parts:
        if what is kind.LITERAL:
            more = {chr(value).lower()}
        elif what is kind.IN and all(item is kind.LITERAL for item, _ in value):
            more = {chr(code).lower() for _, code in value}
        elif what is kind.SUBPATTERN:
            more = _spellings(value[3])
        elif what is kind.BRANCH:
            branches = [_spellings(branch) for branch in value[1]]
            more = None if None in branches else set().union(*branches)
        elif what is kind.MAX_REPEAT and value[1] == 1:
            more = _spellings(value[2])
            more = more and (more | {""} if value[0] == 0 else more)
        else:
            more = None
        if more is None or len(more) * len(spelled) > MOST_SPELLINGS:
            return None
        spelled = {a + b for a, b in itertools.product(spelled, more)}
    return spelled


def _secrets(asked: list[tuple[int, Rule, Column]]) -> Column:
    """Matches of every rule whose condition holds for the row."""
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    found = [F.when(applies & F.col("text").rlike(rule.pattern), _matches(F.col("text"), n, rule)).otherwise(none)
             for n, rule, applies in asked]
    return F.transform(F.array_sort(F.concat(none, *found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _matches(text: Column, place: int, rule: Rule) -> Column:
    """Spans of a rule's matches, from the lengths of the matches and of what stands between them."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    values = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    lengths = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), values.alias("value"))

    def total(upto: Column) -> Column:
        return F.aggregate(F.slice(lengths, 1, upto), F.lit(0), lambda sum_, pair: sum_ + pair["gap"] + pair["match"])

    spans = F.transform(F.filter(lengths, lambda x: x["match"].isNotNull()), lambda x, n: F.struct(
        (total(n) + x["gap"]).alias("start"), F.lit(place).alias("place"), (total(n) + x["gap"] + x["match"]).alias("end"),
        F.lit(rule.kind).alias("kind"), x["value"].alias("value")))
    kept = F.filter(spans, lambda s: s["value"] >= rule.least)
    return F.transform(kept, lambda s: F.struct(*[s[name].alias(name) for name in ("start", "place", "end", "kind")]))
