"""Repair of conversations against a search over all edits. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from aqilake.llm.conversation_repair import (
    MOST_ALIGNED, plan_at_once, plan_by_length, plan_edits, repair_report, repair_turns,
)

TURNS = "conv_id bigint, turn bigint, role string, text string, step string"


def cheapest(turns: str) -> tuple[int, str]:
    """All edits in order of cost and name, one after another, until some give a well-formed conversation."""
    onward = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting, best = [(0, "", 0, "")], None
    while waiting:
        cost, edits, at, last = heapq.heappop(waiting)
        if best and cost > best[0]:
            return best
        if at == len(turns) and last in ("", "a"):
            best = min(best or (cost, edits), (cost, edits))
            continue
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, due))
        if at < len(turns):
            turn, extra = turns[at], int(turns[at].isupper())
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, last))
            if turn != "-":
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, due))
                if turn.lower() in onward[last]:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, turn.lower()))
    return best


def test_plans_match_a_full_search():
    pick = random.Random(1)
    for _ in range(400):
        turns = "".join(pick.choice("suaxSUAX-uauaua") for _ in range(pick.randint(0, 6)))
        assert plan_by_length(turns) == plan_at_once(turns) == cheapest(turns), turns
    for _ in range(60):
        turns = "".join(pick.choice("suaxSUAX-uauaua") for _ in range(pick.randint(10, 40)))
        assert plan_by_length(turns) == plan_at_once(turns), turns


def test_very_long_conversation():
    assert plan_edits("ua" * 50_000 + "-") == (3, "K" * 100_000 + "D")


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello.", "x"),
        (2, None, "system", "Be kind.", "x"), (2, 3, "user", "And now", "x"), (2, 3, "user", "And now", "x"), (2, 6, "user", " \t\n", "x"),
        (3, 0, None, None, None), (3, None, None, None, None),
        (None, 0, "user", "Who?", "x"), (None, 1, "tool", "Nobody.", "x"),
        *((5, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}." + " " * 5000, "x") for k in range(2 * MOST_ALIGNED)),
    ]
    log = repair_turns(spark.createDataFrame(rows, TURNS)).checkpoint()
    found = {r.conv_id: r for r in repair_report(log).collect()}
    assert {k: r.audit for k, r in found.items()} == {1: "KK", 2: "KKDDI", 3: "DD", None: "KR", 5: "KK" * MOST_ALIGNED}
    assert tuple(found[2])[1:7] == (2, 1, 1, 1, 2, 9)
    assert found[2].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:And now\nassistant:").hexdigest()
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    turns = [(r.role, r.text) for r in sorted(log.where("conv_id is null").collect(), key=lambda r: r.step)]
    assert turns == [("user", "Who?"), ("assistant", "Nobody.")]
    assert repair_report(repair_turns(spark.createDataFrame([], TURNS))).count() == 0
