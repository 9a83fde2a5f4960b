"""The cheapest repair, found turn by turn, equals the best of all edit scripts of short conversations."""

from __future__ import annotations

import hashlib
import random
import re

from remessa.llm import conversation_repair as C

LEGAL = re.compile("(s?(ua)+)?")


def best_script(turns: list[C.Turn]) -> tuple[int, str, list[str]]:
    """Cost, letters and lines of the best script, among all that cost no more than deleting every turn."""
    found = []

    def extend(i: int, cost: int, audit: str, lines: list[str], added: int) -> None:
        if cost > 4 * len(turns):
            return
        if i == len(turns) and LEGAL.fullmatch("".join(line[:1] for line in lines)):
            found.append((cost, audit, lines))
        if added < 2:
            for role in ("user", "assistant"):
                extend(i, cost + 3, audit + "I", [*lines, role + ":"], added + 1)
        if i < len(turns):
            t = turns[i]
            extend(i + 1, cost + 4, audit + "D", lines, 0)
            if t.fault not in ("blank", "duplicate"):
                stay = 3 if t.fault == "truncated" else 0
                extend(i + 1, cost + stay, audit + "K", [*lines, f"{t.role}:{t.text}"], 0)
                for role in ("user", "assistant"):
                    extend(i + 1, cost + stay + 3, audit + "R", [*lines, f"{role}:{t.text}"], 0)

    extend(0, 0, "", [], 0)
    return min(found)


def test_repairs_are_the_best_of_all_scripts():
    pick = random.Random(3)
    for _ in range(250):  # made-up turns
        turns = [C.Turn(i, pick.choice(["user", "assistant", "system", "tool", ""]), f"t{i}",
                        pick.choice([None, None, None, "truncated", "blank", "duplicate"])) for i in range(pick.randint(0, 5))]
        edits = list(C.repairs(turns))
        cost = sum(C.COSTS[letter] + (3 if role is not None and t and t.fault == "truncated" else 0) for letter, t, role in edits)
        lines = [f"{role}:{t.text if t else ''}" for _, t, role in edits if role is not None]
        assert (cost, "".join(e[0] for e in edits), lines) == best_script(turns), turns


def test_final_edits_are_passed_on_while_turns_arrive():
    read = 0

    def turns():
        nonlocal read
        for i in range(10_000):
            read += 1
            yield C.Turn(i, "assistant" if i % 2 else "user", "made up.", None)

    waiting = [read - i for i, _ in enumerate(C.repairs(turns()))]
    assert len(waiting) == 10_000 and max(waiting) < 10


def test_report_counts_faults_and_hashes_the_repaired_turns(spark):
    rows = [  # made-up chat turns
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "and then \n"),
        (2, None, "user", " \t"), (3, 2, "system", "Rules."), (3, 3, "assistant", "Yes."), (None, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in C.repair_report(turns).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (2, 0, 1, 1, 1, 8, "KKDD", sha("user:Hello.", "assistant:Hi!"))
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 4, "D", sha(""))
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 1, 3, "KIK", sha("system:Rules.", "user:", "assistant:Yes."))
    assert tuple(got[None])[1:8] == (0, 1, 0, 0, 0, 4, "D")
    edits = C.repair_conversations(turns.where("conv_id = 3")).collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in edits] == [
        ("K", 2, "system", "Rules."), ("I", None, "user", ""), ("K", 3, "assistant", "Yes.")]
    assert C.repair_report(turns.limit(0)).count() == 0
