"""Repair of damaged chat logs: the cheapest edits that make a conversation alternate between user and assistant.

A repaired conversation has an optional system turn, then pairs of a user and an assistant turn, or no turn at all.
Every turn is kept, deleted or given another role, and empty turns are inserted where one is missing.  Blank and
repeated turns must go.  The edits are written as letters: K keep, R rerole, D delete, I insert.  Of equally cheap
scripts the one whose letters come first in the alphabet wins.

The search is a Viterbi pass over the turns in order.  It keeps the best script for each of four states: nothing
written yet, or the role of the last turn written.  The scripts share their beginnings in a tree of backpointers whose
nodes count what hangs on them.  Once all survivors descend from one node, the edits up to it are final and leave
memory, so a task holds only the turns whose fate is still open.  Scripts of equal cost are compared in full: as no
script is a prefix of another after a turn, their order never changes, and a rank of each survivor carries it along.

A conversation passes through one task, turn by turn.  Memory does not grow with it, unless its end decides over
everything before, as with turns of one role only.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmill.llm.frames import bound_batches

REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
# A turn that stays although its text breaks off.
TRUNCATED_COST = 1

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The roles that may follow each state, by their first letter.
FOLLOWERS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The empty turns that complete a conversation.
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# From any state, so much more at most buys whatever another state can still reach: a dearer survivor cannot win.
MOST_TO_CATCH_UP = INSERT_COST + DELETE_COST

SPACE = r"\x20\x09-\x0D"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """``turn`` is None for an inserted turn, ``role`` for a deleted one."""

    letter: str
    turn: Turn | None
    role: str | None


def repair_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per edit, in ``position`` order: what became of each turn, and the turns inserted.

    Returns the conversation's id, ``position``, ``edit``, ``turn``, ``old_role``, ``role`` (null when deleted),
    ``text`` and ``fault`` (blank, duplicate, truncated or null).  Turns are taken by number, those without a number
    first; equal numbers by role and text.  A null role or text counts as empty, and rows without an id form one
    conversation.  Other columns are not read.  An empty table gives an empty result.
    """
    rows = _prepared(turns, conversation, turn, role, text)
    found = T.StructType([T.StructField(conversation, rows.schema["id"].dataType), *T.StructType.fromDDL(
        "position long, edit string, turn long, old_role string, role string, text string, fault string").fields])
    return rows.mapInArrow(_edit_rows(conversation), found)


def repair_summary(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its damage, the edits that repair it and a digest of the repaired text.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count turns by their first fault; ``illegal`` counts neighbours whose roles cannot follow each other; ``cost`` and
    ``audit`` are those of the edits; ``repaired_sha256`` covers the lines ``role:text`` of the repaired turns.
    The rows are read as in :func:`repair_turns`.
    """
    rows = _prepared(turns, conversation, turn, role, text)
    found = T.StructType([T.StructField(conversation, rows.schema["id"].dataType), *T.StructType.fromDDL(
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string").fields])
    return rows.mapInArrow(_summary_rows(conversation), found)


def _prepared(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order."""
    bound_batches(turns.sparkSession)
    rows = turns.select(F.col(f"`{conversation}`").alias("id"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        *[F.coalesce(F.col(f"`{name}`"), F.lit("")).alias(alias) for name, alias in ((role, "role"), (text, "text"))])
    # Spark counts repeats within the same partitions, so the texts are shuffled once.
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("seen") > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))
    return (rows.repartition("id").withColumn("seen", seen)
            .select("id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text"))


def edit_script(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits of one conversation, each as soon as it is final."""
    survivors = {NOTHING: None}
    standing: tuple = ((NOTHING, 0, 0),)
    # Live nodes of each turn not yet decided.  A node is [parent, letters, turn, number of children and survivors].
    levels: deque[list[list]] = deque()
    state = NOTHING
    for turn in turns:
        standing, steps = _step(standing, turn.role[:1], turn.fault)
        level, before = [], survivors
        survivors = {}
        for new, old, letters in steps:
            parent = before[old]
            node = [parent, letters, turn, 1]
            if parent:
                parent[3] += 1
            level.append(node)
            survivors[new] = node
        levels.append(level)
        for node in before.values():
            _release(node, levels)
        while levels and len(levels[0]) == 1:
            node = levels.popleft()[0]
            state = yield from _edits(state, node[1], node[2])
            node[0] = None
    last = min(standing, key=lambda s: (s[1] + INSERT_COST * len(ENDINGS[s[0]]), s[2]))[0]
    node, path = survivors[last], []
    # Edits before the first open level have left already.
    for _ in levels:
        path.append(node)
        node = node[0]
    for node in reversed(path):
        state = yield from _edits(state, node[1], node[2])
    yield from _edits(state, ENDINGS[last], None)


def _release(node: list | None, levels: deque[list[list]]) -> None:
    """Take one dependant from a node; a node without any leaves the tree, and so may its parents."""
    at = len(levels) - 2
    while node and at >= 0:
        node[3] -= 1
        if node[3]:
            return
        levels[at] = [other for other in levels[at] if other is not node]
        node, at = node[0], at - 1


@lru_cache(maxsize=100_000)
def _step(standing: tuple, initial: str, fault: str | None) -> tuple[tuple, list[tuple[int, int, str]]]:
    """Carry the survivors (state, cost above the cheapest, rank) over one turn.

    Returns the new survivors, and for each its state, the state it came from and the letters added.
    """
    best: dict[int, tuple] = {}
    for old, cost, rank in standing:
        for new, more, letters in _moves(old, initial, fault):
            found = (cost + more, rank, letters, old)
            if new not in best or found < best[new]:
                best[new] = found
    least = min(found[0] for found in best.values())
    kept = sorted((found[1:3], found[0] - least, new, found[3]) for new, found in best.items() if found[0] - least <= MOST_TO_CATCH_UP)
    return (tuple((new, cost, rank) for rank, (_, cost, new, _) in enumerate(kept)),
            [(new, old, letters) for (_, letters), _, new, old in kept])


def _moves(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, str]]:
    """The ways over one turn: up to two insertions, then what becomes of the turn itself."""
    cut = TRUNCATED_COST if fault == TRUNCATED else 0
    for inserted in range(3):
        cost, letters = INSERT_COST * inserted, "I" * inserted
        yield state, cost + DELETE_COST, letters + "D"
        if fault not in (BLANK, DUPLICATE):
            for role, new in FOLLOWERS[state].items():
                if role == initial:
                    yield new, cost + cut, letters + "K"
                if new in ROLES:
                    yield new, cost + cut + REROLE_COST, letters + "R"
        state = _inserted(state)


def _inserted(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(state: int, letters: str, turn: Turn | None):
    """Yield the edits that ``letters`` stand for, and return the state after them."""
    for letter in letters:
        if letter == "I":
            state = _inserted(state)
            yield Edit(letter, None, ROLES[state])
        elif letter == "D":
            yield Edit(letter, turn, None)
        elif letter == "K":
            state = FOLLOWERS[state][turn.role[:1]]
            yield Edit(letter, turn, turn.role)
        else:
            state = _inserted(state)
            yield Edit(letter, turn, ROLES[state])
    return state


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation's id and its turns, read as they are asked for."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    ahead = next(rows, None)

    def turns(key) -> Iterator[Turn]:
        nonlocal ahead
        while ahead and ahead[0] == key:
            now, ahead = ahead, next(rows, None)
            yield Turn(*now[1:])

    while ahead:
        key = ahead[0]
        yield key, turns(key)


def _in_batches(rows: Iterator[tuple], names: list[str], like: pa.DataType, most_rows: int = 10_000,
                most_characters: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches; the first column has the type ``like``."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held))
        kinds = [like] + [pa.int64() if name in WHOLE_NUMBERS else pa.string() for name in names[1:]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) >= most_rows or size >= most_characters:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


WHOLE_NUMBERS = {"position", "turn", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"}


def _typed(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType | None, Iterator[pa.RecordBatch]]:
    """The type of the id column, and the same batches."""
    first = next(batches, None)
    if first is None:
        return None, iter(())

    def again() -> Iterator[pa.RecordBatch]:
        yield first
        yield from batches

    return first.column(0).type, again()


def _edit_rows(conversation: str):
    names = [conversation, "position", "edit", "turn", "old_role", "role", "text", "fault"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, turns in _conversations(batches):
            for position, edit in enumerate(edit_script(turns), 1):
                number, old_role, text, fault = edit.turn or (None, None, "", None)
                yield key, position, edit.letter, number, old_role, edit.role, text, fault

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _typed(batches)
        yield from _in_batches(rows(batches), names, kind)

    return run


def _summary_rows(conversation: str):
    names = [conversation, "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _typed(batches)
        yield from _in_batches(((key, *_summary(edit_script(turns))) for key, turns in _conversations(batches)), names, kind)

    return run


def _summary(edits: Iterable[Edit]) -> tuple:
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    first = last = before = None
    numbers = illegal = cost = 0
    letters, digest, written = [], hashlib.sha256(), False
    for letter, turn, role in edits:
        letters.append(letter)
        cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[letter]
        if turn:
            if turn.fault:
                faults[turn.fault] += 1
                cost += TRUNCATED_COST if turn.fault == TRUNCATED and role is not None else 0
            if turn.turn is not None and turn.turn != last:
                first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
            initial = turn.role[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        if role is not None:
            digest.update(f"{chr(10) if written else ''}{role}:{turn.text if turn else ''}".encode())
            written = True
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, "".join(letters), digest.hexdigest()
