"""Conversation repair against a search over all edit scripts."""

from __future__ import annotations

import hashlib
import itertools
import random

from gridmill.llm.conversation_repair import DUPLICATE, Turn, edit_script, repair_summary, repair_turns

SCHEMA = "conv_id long, turn int, role string, text string, edit string, position int"
LEGAL = ("su", "ua", "au")


def legal(roles: str) -> bool:
    """An optional system turn, then pairs of user and assistant, or nothing."""
    pairs = roles.removeprefix("s")
    return not roles or (len(pairs) > 0 and pairs == "ua" * (len(pairs) // 2))


def cheapest(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best script, by trying all of them."""
    choices = []
    for turn in turns:
        must_go = turn.fault in ("blank", "duplicate")
        stays = 1 if turn.fault == "truncated" else 0
        own = [("D", "", 3)] + ([] if must_go else [("K", turn.role[:1] or "?", stays), ("R", "u", 2 + stays), ("R", "a", 2 + stays)])
        choices.append([("I" * len(new) + letter, new + role, 2 * len(new) + cost)
                        for new in ("", "u", "a", "ua", "au") for letter, role, cost in own])
    choices.append([("I" * len(new), new, 2 * len(new)) for new in ("", "u", "a", "ua", "au")])
    return min((sum(c[2] for c in script), "".join(c[0] for c in script))
               for script in itertools.product(*choices) if legal("".join(c[1] for c in script)))


def price(edits) -> int:
    costs = {"K": 0, "R": 2, "D": 3, "I": 2}
    return sum(costs[e.letter] + (e.role is not None and e.turn is not None and e.turn.fault == "truncated") for e in edits)


def test_scripts_equal_an_exhaustive_search():
    source = random.Random(2)
    for _ in range(150):
        turns = [Turn(n, source.choice(["system", "user", "user", "assistant", "tool", ""]), "made up",
                      source.choice([None, None, None, "blank", "duplicate", "truncated"])) for n in range(source.choice([0, 1, 2, 3, 3]))]
        edits = list(edit_script(turns))
        assert (price(edits), "".join(e.letter for e in edits)) == cheapest(turns), turns
        assert [e.turn for e in edits if e.turn] == turns
        assert legal("".join(e.role[:1] for e in edits if e.role is not None))


def test_edits_leave_as_soon_as_they_are_final():
    read = 0

    def endless():
        nonlocal read
        for n in range(100_000):
            read += 1
            yield Turn(n, "assistant" if n % 2 else "user", "made up", DUPLICATE if n % 50 == 7 else None)

    first = list(itertools.islice(edit_script(endless()), 1_000))
    assert len(first) == 1_000 and read < 1_100


def test_long_open_ends_are_resolved():
    edits = list(edit_script([Turn(n, "user", "made up", None) for n in range(5_001)]))
    assert legal("".join(e.role[:1] for e in edits if e.role is not None)) and price(edits) == 5_002


def test_tables(spark):
    # All turns are made up for this test.
    rows = [(1, 1, "user", "Hello."), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "Bye"),
            (2, None, None, None), (2, None, "user", " \t"), (3, 1, "user", "word " * 50_000 + "."), (3, 2, "assistant", "é."),
            (None, 1, "system", "Be kind.")]
    table = spark.createDataFrame([(*r, "mine", 7) for r in rows], SCHEMA)
    found = {r.conv_id: r for r in repair_summary(table).collect()}
    assert len(found) == 4
    r = found[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (2, 0, 1, 1, 1, 6, "KKDD")
    assert r.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi.").hexdigest()
    assert (found[2].gaps, found[2].blank, found[2].audit, found[2].cost) == (0, 2, "DD", 6)
    assert found[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (found[3].audit, found[3].cost) == ("KK", 0) and found[None].audit == "D"
    turns = repair_turns(table)
    assert turns.columns == ["conv_id", "position", "edit", "turn", "old_role", "role", "text", "fault"]
    edits = {}
    for e in sorted(turns.collect(), key=lambda e: e.position):
        edits[e.conv_id] = edits.get(e.conv_id, "") + e.edit
    assert edits == {key: r.audit for key, r in found.items()}
    assert repair_summary(table.filter("false")).count() == repair_turns(table.filter("false")).count() == 0
