"""Repair the turn structure of chat conversations at least cost.

A well-formed conversation has an optional system turn, then user and assistant
in turn, ending with the assistant. The turns of each conversation are aligned by
Wagner and Fischer's edit distance to that pattern at every length that can still
be as cheap as the best so far. The best cost also bounds how far a path may stray
from the diagonal (Ukkonen's band). Of equally cheap alignments, the one whose
sequence of edits sorts first wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which equal costs are decided
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
WHITE_SPACE = " \t\n\v\f\r"
FOLLOWS = {"": "user", "s": "user", "a": "user", "u": "assistant"}  # the role due after a turn, by its initial
LEGAL_NEIGHBOURS = ("su", "ua", "au")
MOST_ALIGNED = 64  # turns; longer conversations take all lengths at once
BATCH_ROWS = 5000

# A conversation is planned from one letter per turn: the role's initial (x for any
# other role), in upper case if the text is truncated, or - if the turn must go.


def _replace_cost(turn: str, wanted: str) -> float:
    if turn == "-":
        return inf
    extra = TRUNCATED_COST if turn.isupper() else 0
    if turn.lower() == wanted:
        return COST[KEEP] + extra
    return inf if wanted == "s" else COST[REROLE] + extra


def _insert_cost(wanted: str) -> float:
    return inf if wanted == "s" else COST[INSERT]


def _least_cost(surplus: int) -> int:
    """What it costs at least to lose (or, if negative, gain) so many turns."""
    return COST[DELETE] * surplus if surplus > 0 else -COST[INSERT] * surplus


def align(turns: str, target: str, limit: float) -> tuple[float, str]:
    """Cost and edits that turn ``turns`` into ``target``; the cost is infinite if it exceeds ``limit``."""
    n, m = len(turns), len(target)
    surplus = n - m
    if _least_cost(surplus) > limit:
        return inf, ""
    both = COST[DELETE] + COST[INSERT]
    low = -((limit - COST[DELETE] * surplus) // both)  # the band: i - j of cells on paths within the limit
    high = (limit + COST[INSERT] * surplus) // both
    rest: dict[tuple[int, int], float] = {(n, m): 0}  # cost from a cell to the end
    for i in range(n, -1, -1):
        for j in range(min(m, int(i - low)), max(0, int(i - high)) - 1, -1):
            if (i, j) == (n, m):
                continue
            best = inf
            if i < n:
                best = COST[DELETE] + rest.get((i + 1, j), inf)
            if j < m:
                best = min(best, _insert_cost(target[j]) + rest.get((i, j + 1), inf))
            if i < n and j < m:
                best = min(best, _replace_cost(turns[i], target[j]) + rest.get((i + 1, j + 1), inf))
            rest[i, j] = best
    total = rest.get((0, 0), inf)
    if total > limit:
        return inf, ""
    edits, i, j = [], 0, 0
    while (i, j) != (n, m):
        left = rest[i, j]
        if i < n and COST[DELETE] + rest.get((i + 1, j), inf) == left:
            edits.append(DELETE)
            i += 1
        elif j < m and _insert_cost(target[j]) + rest.get((i, j + 1), inf) == left:
            edits.append(INSERT)
            j += 1
        else:
            edits.append(KEEP if turns[i].lower() == target[j] else REROLE)
            i, j = i + 1, j + 1
    return total, "".join(edits)


def plan_by_length(turns: str) -> tuple[int, str]:
    """The cheapest edits over all lengths of the pattern."""
    n, lost = len(turns), turns.count("-")
    best = (COST[DELETE] * n, DELETE * n)  # the empty conversation

    def least(target: str) -> int:
        deleted = max(lost, n - len(target))
        return COST[DELETE] * deleted + COST[INSERT] * (len(target) - n + deleted)

    targets = [start + "ua" * pairs for start in ("", "s") for pairs in range(1, n + 2)]
    for target in sorted(targets, key=least):
        if least(target) > best[0]:
            break
        found = align(turns, target, best[0])
        if found[0] < inf:
            best = min(best, found)
    return best


def plan_at_once(turns: str) -> tuple[int, str]:
    """The same edits in time linear in the number of turns: positions of the pattern that go on alike are one."""
    onward = {"": "su", "s": "u", "u": "a", "a": "u"}  # by the last turn's initial

    def with_inserts(cost: dict[str, float]) -> dict[str, float]:
        for _ in range(3):
            cost = {q: min(cost[q], COST[INSERT] + cost["a" if q == "u" else "u"]) for q in cost}
        return cost

    rest = [with_inserts({"": 0, "a": 0, "s": inf, "u": inf})]
    for turn in reversed(turns):
        after = rest[-1]
        rest.append(with_inserts({
            q: min([COST[DELETE] + after[q], *(_replace_cost(turn, w) + after[w] for w in onward[q])]) for q in onward
        }))
    rest.reverse()
    edits, i, last = [], 0, ""
    while i < len(turns) or rest[i][last]:
        left, due = rest[i][last], "a" if last == "u" else "u"
        if i < len(turns) and COST[DELETE] + rest[i + 1][last] == left:
            edits.append(DELETE)
            i += 1
        elif COST[INSERT] + rest[i][due] == left:
            edits.append(INSERT)
            last = due
        else:
            own = turns[i].lower()
            keep = own in onward[last] and _replace_cost(turns[i], own) + rest[i + 1][own] == left
            edits.append(KEEP if keep else REROLE)
            last = own if keep else due
            i += 1
    return int(rest[0][""]), "".join(edits)


@lru_cache(maxsize=1 << 16)
def plan_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits of one conversation, given by a letter per turn."""
    return plan_by_length(turns) if len(turns) <= MOST_ALIGNED else plan_at_once(turns)


LOG = "step bigint, edit string, fault string, turn bigint, old_role string, role string, text string"


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The edits of every conversation and the turns that they give.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns are
    read in order of ``turn``, nulls first, then of role and text. Returns ``conv_id`` and a row
    per edit, numbered by ``step``: ``edit`` (K keep, R change the role, D delete, I insert an empty
    turn), ``fault`` (blank, duplicate, truncated or null), ``turn`` and ``old_role`` as they were,
    and ``role`` and ``text`` as they are now, null if deleted. A conversation's rows follow one
    another in one partition.

    Null roles and texts count as empty; blank turns and repetitions of an earlier role and text
    are always deleted. Rows with a null ``conv_id`` are one conversation. An empty table gives no rows.
    Each conversation is read twice by one task, first for its faults and then for its
    text, so that only a few bytes per turn are held.
    """
    end = F.expr(r"right(trim(TRAILING ' \t\n\u000B\f\r' FROM text), 1)")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = conversations.select(
        "conv_id", F.col("turn").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ).repartition("conv_id")
    placed = turns.select("*", F.row_number().over(order).alias("place"), end.alias("end"))
    faults = F.struct(F.lit(0).alias("reading"), F.md5(F.concat_ws("\n", "role", "text")).alias("content"))
    texts = F.struct(F.lit(1).alias("reading"), F.col("text").alias("content"))
    twice = placed.select("conv_id", "place", "turn", "role", "end", F.inline(F.array(faults, texts)))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return twice.sortWithinPartitions("conv_id", "reading", "place").mapInArrow(_repair, f"conv_id {kind}, {LOG}")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text"]
    out: list[tuple] = []
    types: list[pa.DataType] = []

    def written() -> pa.RecordBatch:
        columns = zip(*out, strict=True)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)
        out.clear()
        return batch

    conversation = _Conversation(None)
    begun = False
    for batch in batches:
        types = types or [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3]
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "reading", "turn", "role", "end", "content"))
        for key, reading, turn, role, end, content in zip(*columns, strict=True):
            if not begun or key != conversation.key:
                out += conversation.rest()
                conversation, begun = _Conversation(key), True
            if reading == 0:
                conversation.note(role, end, content)
            else:
                out += conversation.apply(turn, role, content)
            if len(out) >= BATCH_ROWS:
                yield written()
    out += conversation.rest()
    if out:
        yield written()


class _Conversation:
    """One conversation as its turns pass by: first their faults, then their texts."""

    def __init__(self, key) -> None:
        self.key, self.seen, self.letters, self.faults = key, set(), [], []
        self.edits, self.step, self.place, self.last = None, 0, 0, ""

    def note(self, role: str, end: str, content: str) -> None:
        fault = "blank" if not end else "duplicate" if content in self.seen else None if end in ".!?" else "truncated"
        self.seen.add(content)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        self.letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        self.faults.append(fault)

    def _log(self, edit: str, fault: str | None, turn: int | None, old: str | None, role: str | None, text: str | None) -> tuple:
        self.step += 1
        if role is not None:
            self.last = role[:1]
        return self.key, self.step, edit, fault, turn, old, role, text

    def _inserted(self) -> Iterator[tuple]:
        while self.step < len(self.edits) and self.edits[self.step] == INSERT:
            yield self._log(INSERT, None, None, None, FOLLOWS[self.last], "")

    def apply(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self.edits is None:
            self.seen.clear()
            self.edits = plan_edits("".join(self.letters))[1]
        yield from self._inserted()
        edit, fault = self.edits[self.step], self.faults[self.place]
        self.place += 1
        if edit == DELETE:
            yield self._log(edit, fault, turn, role, None, None)
        else:
            yield self._log(edit, fault, turn, role, role if edit == KEEP else FOLLOWS[self.last], text)

    def rest(self) -> Iterator[tuple]:
        return self._inserted() if self.edits is not None else iter(())


REPORT = (
    "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"
)


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the rows of ``repair_turns``, in the order in which that returns them.

    ``gaps`` counts the numbers missing between the first and the last turn, ``illegal`` the
    neighbouring turns whose roles may not follow each other, ``audit`` is the string of
    edits and ``repaired_sha256`` the hash of the repaired turns as lines of ``role:text``.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_report, f"conv_id {kind}, {REPORT}")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *(x.split()[0] for x in REPORT.split(", "))]
    current = None
    for batch in batches:
        types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
        done = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text")), strict=True):
            if row[1] == 1:
                if current:
                    done.append(current.result())
                current = _Report(row[0])
            current.add(*row[2:])
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(current.result(), types, strict=True)], names=names)


class _Report:
    def __init__(self, key) -> None:
        self.key, self.first, self.turn, self.turns = key, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.before = 0, 0, [], None
        self.digest, self.lines = hashlib.sha256(), 0

    def add(self, edit: str, fault: str | None, turn: int | None, old: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            if self.before is not None and self.before + old[:1] not in LEGAL_NEIGHBOURS:
                self.illegal += 1
            self.before = old[:1]
        if role is not None:
            self.digest.update(("\n" if self.lines else "").encode() + f"{role}:{text}".encode())
            self.lines += 1

    def result(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.key, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()
