"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A repaired conversation is empty or a possible system turn followed by pairs of a user and
an assistant turn. Turns are kept, given the other role, deleted or inserted at the prices
in COSTS. Of the edit scripts with the lowest cost the first in ASCII order counts.

The cheapest script is found turn by turn, with one survivor for each state that a repaired
conversation can be in. Survivors are leaves of a tree of edits that counts the references
to each edit. As soon as all survivors descend from one edit, the edits up to it are final:
they are passed on and forgotten. So memory holds only what is still open, however long the
conversation; scripts with equal costs are compared over all of their open part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remessa.llm.words import WORD_PATTERN

COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}  # keep, give another role, delete, insert
TRUNCATED_COST = 3  # for each truncated turn that stays
WHITE_SPACE = " \t\n\v\f\r"

# What a conversation may hold so far, and the state after a further turn by the initial of its role.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class _Edit:
    """An edit in the tree: ``used`` counts the edits and survivors that follow it."""

    __slots__ = ("before", "letter", "turn", "role", "length", "used", "followers")

    def __init__(self, before: _Edit | None, letter: str, turn: Turn | None, role: str | None):
        self.before, self.letter, self.turn, self.role = before, letter, turn, role
        self.length = before.length + 1 if before else 0
        self.used, self.followers = 0, set()

    def hold(self) -> None:
        self.used += 1
        if self.used == 1 and self.before:
            self.before.followers.add(self)
            self.before.hold()

    def release(self) -> None:
        edit = self
        while edit:
            edit.used -= 1
            if edit.used or not edit.before:
                return
            edit.before.followers.discard(edit)
            edit = edit.before


def _first_in_order(a: _Edit, b: _Edit) -> bool:
    """Whether the script that ends in ``a`` comes before that of ``b``, from where the two part."""
    letters_a, letters_b = [], []
    while a is not b:
        if a.length >= b.length:
            letters_a.append(a.letter)
            a = a.before
        else:
            letters_b.append(b.letter)
            b = b.before
    return letters_a[::-1] < letters_b[::-1]


def repairs(turns: Iterable[Turn]) -> Iterator[tuple[str, Turn | None, str | None]]:
    """The cheapest edits of a conversation in order: (letter, turn or None if inserted, role afterwards)."""
    root = _Edit(None, "", None, None)
    survivors = {START: (0, root)}
    root.hold()

    def offer(best: dict, state: int, cost: int, edit: _Edit) -> None:
        if state not in best or (cost, 0) < (best[state][0], 0) or cost == best[state][0] and _first_in_order(edit, best[state][1]):
            best[state] = cost, edit

    def inserted(best: dict) -> dict:
        """Also reach states by inserting a user turn, an assistant turn or both."""
        for initial in "ua":
            for state, (cost, edit) in list(best.items()):
                if (state, initial) in NEXT:
                    offer(best, NEXT[state, initial], cost + COSTS["I"], _Edit(edit, "I", None, ROLES[initial]))
        # After an assistant turn, anything may follow that may after a system turn, and after
        # nothing too but for a system turn, which can be deleted. Dearer survivors can't win.
        dearest = {START: best[ASSISTANT][0] + COSTS["D"], SYSTEM: best[ASSISTANT][0]}
        return {state: found for state, found in best.items() if found[0] <= dearest.get(state, found[0])}

    def settled(best: dict) -> Iterator[tuple[str, Turn | None, str | None]]:
        """Make ``best`` the survivors, and pass on the edits that all of them share."""
        nonlocal root, survivors
        for _, edit in best.values():
            edit.hold()
        for _, edit in survivors.values():
            edit.release()
        survivors = best
        while root.used == 1 and len(root.followers) == 1:
            root = root.followers.pop()
            root.before = None
            yield root.letter, root.turn, root.role

    yield from settled(inserted(dict(survivors)))
    for turn in turns:
        best: dict[int, tuple[int, _Edit]] = {}
        stay = TRUNCATED_COST if turn.fault == "truncated" else 0
        for state, (cost, edit) in survivors.items():
            offer(best, state, cost + COSTS["D"], _Edit(edit, "D", turn, None))
            if turn.fault in ("blank", "duplicate"):
                continue
            if (state, turn.role[:1]) in NEXT:
                offer(best, NEXT[state, turn.role[:1]], cost + COSTS["K"] + stay, _Edit(edit, "K", turn, turn.role))
            for initial, role in ROLES.items():
                if (state, initial) in NEXT and initial != turn.role[:1]:
                    offer(best, NEXT[state, initial], cost + COSTS["R"] + stay, _Edit(edit, "R", turn, role))
        yield from settled(inserted(best))
    ends: dict[int, tuple[int, _Edit]] = {}
    for state in (START, ASSISTANT):
        if state in survivors:
            offer(ends, START, *survivors[state])
    yield from settled(ends)


def _fault(turn: str, role: str, text: str, key: str) -> Column:
    earlier = F.row_number().over(Window.partitionBy(key, role, text).orderBy(F.asc_nulls_first(turn))) > 1
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return (F.when(~F.col(text).rlike(WORD_PATTERN), "blank").when(earlier, "duplicate")
            .when(~last.isin(".", "!", "?"), "truncated"))


def _in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with their faults, each conversation together and in order."""
    rows = turns.select(F.col(key).cast("bigint").alias("key"), F.col(turn).cast("bigint").alias("turn"),
                        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.repartition("key").withColumn("fault", _fault("turn", "role", "text", "key"))
    return rows.sortWithinPartitions("key", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in ("key", *Turn._fields))))
    for key, turns in groupby(rows, lambda row: row[0]):
        yield key, (Turn(*row[1:]) for row in turns)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every edit of every conversation, in order: (key, edit, turn, fault, role, text).

    Deleted turns keep their text but have no role; inserted turns have a role, an empty
    text and no turn number. Turns are taken by number, missing ones first, and then by role
    and text. A missing role or text counts as empty. Turns without a key form a
    conversation of their own. An empty table gives no rows.
    """
    schema = pa.schema([(key, pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("fault", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((k, letter, t and t.turn, t and t.fault, new_role, t.text if t else "")
                for k, told in _conversations(batches) for letter, t, new_role in repairs(told))
        return _batches(rows, schema)

    return _in_order(turns, key, turn, role, text).mapInArrow(
        edited, f"`{key}` bigint, edit string, turn bigint, fault string, role string, text string")


class _Report:
    """Faults counted over the turns of one conversation as they pass."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.gaps = self.illegal = 0

    def watched(self, turns: Iterator[Turn]) -> Iterator[Turn]:
        last, before = None, None
        for turn in turns:
            if turn.fault:
                self.faults[turn.fault] += 1
            if turn.turn is not None:
                self.gaps += max(turn.turn - last - 1, 0) if last is not None else 0
                last = turn.turn
            if before is not None and before + turn.role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            before = turn.role[:1]
            yield turn


def repair_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: what is wrong with it, the cost and letters of its edits, and a digest of the repaired turns.

    Columns: key, gaps (turn numbers missing), blank, duplicate, truncated, illegal
    (neighbouring turns out of order), cost, audit (one letter per edit) and
    repaired_sha256 (of the lines ``role:text``). Odd rows count as in ``repair_conversations``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([(key, pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for k, told in _conversations(batches):
            report, digest, audit, cost, lines = _Report(), hashlib.sha256(), [], 0, 0
            for letter, edited, new_role in repairs(report.watched(told)):
                audit.append(letter)
                cost += COSTS[letter]
                if new_role is not None:
                    cost += TRUNCATED_COST if edited and edited.fault == "truncated" else 0
                    digest.update(f"{chr(10) if lines else ''}{new_role}:{edited.text if edited else ''}".encode())
                    lines += 1
            yield k, report.gaps, *report.faults.values(), report.illegal, cost, "".join(audit), digest.hexdigest()

    return _in_order(turns, key, turn, role, text).mapInArrow(
        lambda batches: _batches(rows(batches), schema),
        f"`{key}` bigint, {', '.join(f'{c} bigint' for c in counts)}, audit string, repaired_sha256 string")
