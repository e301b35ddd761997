"""Repair of damaged conversations with the fewest and cheapest edits.

A sound conversation is empty, or pairs of a user's and an assistant's turn, with a
system turn before them at most. Turns may be kept, given another role or deleted, and
empty ones inserted. A Viterbi search reads the turns in order and keeps the cheapest way
to each state. The survivors share a tree of edits with reference counts: as soon as they
all stem from one node, the edits up to there are final and leave the memory. Memory thus
depends on how long a choice stays open, not on the length of the conversation, while ways
of equal cost are still compared over everything that is open between them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a truncated turn costs more unless it is deleted.
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: States: nothing yet, after a system, a user's and an assistant's turn; the ends that are sound.
START, SYSTEM, USER, ASSISTANT = range(4)
_ENDS = (START, ASSISTANT)
#: The state to which a turn leads, by the first letter of its role.
_NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an edited turn gets in each state, and where it leads.
_WRITTEN = (("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER))
#: What it costs at most to go on from one state (row) as from another (column).
_DETOUR = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))
#: Open edits from which on it is worth looking for final ones.
_MIN_OPEN = 16


class Turn(NamedTuple):
    """A turn with what decides about its edits."""

    role: str
    text: str
    must_go: bool = False
    truncated: bool = False


class _Edit:
    """A node of the tree: an edit, the one before it, and how many edits or survivors follow."""

    __slots__ = ("before", "kind", "turn", "followers")

    def __init__(self, before: _Edit | None, kind: str, turn: Turn | None):
        self.before, self.kind, self.turn, self.followers = before, kind, turn, 0
        if before:
            before.followers += 1


def _release(edit: _Edit | None) -> None:
    """Forget an edit that nothing follows, and those before it that only led there."""
    while edit and not edit.followers and edit.before:
        edit.before.followers -= 1
        edit.before, edit = None, edit.before


def _back(edit: _Edit) -> list[_Edit]:
    """The open edits up to this one, the last final one first."""
    path = [edit]
    while path[-1].before:
        path.append(path[-1].before)
    return path[::-1]


def _kinds(edit: _Edit) -> str:
    return "".join(e.kind for e in _back(edit)[1:])


class Repair:
    """The cheapest edits of one conversation; ties go to the first in ASCII order of their initials.

    `add` and `finish` yield final edits as (kind, role, text), in order; a deleted turn has neither
    role nor text. After `finish`, ``cost`` is that of all edits.
    """

    def __init__(self):
        self.root = _Edit(None, "", None)
        self.state, self.cost, self.added, self.look_at = START, 0, 0, _MIN_OPEN
        self.survivors: dict[int, tuple[int, _Edit]] = {START: (0, self.root)}
        self.root.followers = 1
        self._settle(self.survivors)

    def add(self, turn: Turn) -> Iterator[tuple[str, str | None, str | None]]:
        more = TRUNCATED_COST if turn.truncated else 0
        reached: dict[int, tuple[int, _Edit]] = {}
        for state, (cost, edit) in self.survivors.items():
            self._offer(reached, state, cost + COSTS[DELETE], edit, DELETE, None)
            if not turn.must_go:
                kept = _NEXT[state].get(turn.role[:1])
                if kept is not None:
                    self._offer(reached, kept, cost + COSTS[KEEP] + more, edit, KEEP, turn)
                self._offer(reached, _WRITTEN[state][1], cost + COSTS[REROLE] + more, edit, REROLE, turn)
        self._settle(reached)
        self.added += 1
        if self.added >= self.look_at:
            yield from self._final()

    def finish(self) -> Iterator[tuple[str, str | None, str | None]]:
        ends = [self.survivors[s] for s in _ENDS if s in self.survivors]
        self.cost = min(cost for cost, _ in ends)
        best = min((edit for cost, edit in ends if cost == self.cost), key=_kinds)
        yield from map(self._written, _back(best)[1:])

    @staticmethod
    def _offer(reached: dict, state: int, cost: int, before: _Edit, kind: str, turn: Turn | None) -> None:
        """Let a way to a state survive if it is the best one so far."""
        if state in reached:
            old_cost, old = reached[state]
            if cost > old_cost or cost == old_cost and _kinds(before) + kind > _kinds(old):
                return
            old.followers -= 1
            _release(old)
        edit = _Edit(before, kind, turn)
        edit.followers = 1
        reached[state] = cost, edit

    def _settle(self, reached: dict[int, tuple[int, _Edit]]) -> None:
        """Insert turns where that is cheapest, and make what was reached the survivors."""
        waiting = set(reached)
        while waiting:
            state = min(waiting, key=lambda s: reached[s][0])
            waiting.remove(state)
            cost, edit = reached[state]
            target, cost = _WRITTEN[state][1], cost + COSTS[INSERT]
            if target not in reached or cost <= reached[target][0]:
                self._offer(reached, target, cost, edit, INSERT, None)
                waiting.add(target)
        # A state is hopeless if another one can do the same for less.
        hopeless = [s for s in reached if any(reached[t][0] + _DETOUR[t][s] < reached[s][0] for t in reached)]
        dropped = [reached.pop(s)[1] for s in hopeless]
        if reached is not self.survivors:
            dropped += [edit for _, edit in self.survivors.values()]
        for edit in dropped:
            edit.followers -= 1
            _release(edit)
        self.survivors = reached

    def _final(self) -> Iterator[tuple[str, str | None, str | None]]:
        """Yield the edits that all survivors share."""
        path = _back(next(iter(self.survivors.values()))[1])
        shared = 0
        while shared + 1 < len(path) and path[shared].followers == 1:
            shared += 1
        yield from map(self._written, path[1:shared + 1])
        self.root = path[shared]
        self.root.before = None
        self.look_at = self.added + max(_MIN_OPEN, len(path) - shared)

    def _written(self, edit: _Edit) -> tuple[str, str | None, str | None]:
        if edit.kind == DELETE:
            return DELETE, None, None
        if edit.kind == KEEP:
            self.state = _NEXT[self.state][edit.turn.role[:1]]
            return KEEP, edit.turn.role, edit.turn.text
        role, self.state = _WRITTEN[self.state]
        return edit.kind, role, edit.turn.text if edit.turn else ""


def _in_order(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """Each conversation's turns one after the other, with those marked that repeat an earlier one."""
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" "))
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"),
                        blank(role).alias("role"), blank(text).alias("text")).repartition("key")
    equal = Window.partitionBy("key", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return rows.withColumn("seen", F.row_number().over(equal) > 1).sortWithinPartitions(
        "key", F.asc_nulls_first("turn"), "role", "text", "seen")


class _Report:
    """What is wrong with a conversation and how it was repaired, found turn by turn."""

    def __init__(self, key):
        self.key, self.repair = key, Repair()
        self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.first = self.last = None
        self.initial, self.n_written = "", 0

    def add(self, number: int | None, role: str, text: str, seen: bool) -> Iterator[tuple]:
        words = text.strip(_WHITE_SPACE)
        truncated = bool(words) and not seen and words[-1] not in ".!?"
        self.blank += not words
        self.duplicate += bool(words) and seen
        self.truncated += truncated
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.distinct = number, self.distinct + 1
        self.illegal += self.initial != "" and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1] or " "
        return self.repair.add(Turn(role, text, not words or seen, truncated))

    def values(self) -> dict:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return {"key": self.key, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
                "truncated": self.truncated, "illegal": self.illegal, "cost": self.repair.cost}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Report, Iterator[tuple], bool]]:
    """For each turn, its conversation's report and the edits that are final by now; True at the end."""
    report = None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if report is None or key != report.key:
                if report:
                    yield report, report.repair.finish(), True
                report = _Report(key)
            yield report, report.add(*turn), False
    if report:
        yield report, report.repair.finish(), True


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``key``, position (from 0), edit (K, R or I), ``role`` and ``text``.

    Turns are taken by ``turn``, nulls first, then by role and text. Blank turns and those that
    repeat an earlier role and text are deleted. A null role or text counts as a space, so such a
    text is blank. Turns without a key form a conversation of their own. A conversation of which
    nothing is left has no rows, and an empty table gives an empty result. Other columns are left out.
    """
    rows = _in_order(turns, key, turn, role, text)
    names = ["key", "position", "edit", "role", "text"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, out = pa.null(), []

        def observed() -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.column(0).type
                yield batch

        def batch_of(out: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)

        for report, edits, _ in _repaired(observed()):
            for edit, new_role, new_text in edits:
                if edit != DELETE:
                    out.append((report.key, report.n_written, edit, new_role, new_text))
                    report.n_written += 1
            if len(out) >= 1000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(repair, f"key {kind}, position long, edit string, role string, text string") \
        .withColumnsRenamed({"key": key, "role": role, "text": text})


def conversation_report(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the edits that repair it, and a digest of the result.

    Columns: ``key``; gaps (numbers missing between the first and the last turn); blank, duplicate and
    truncated (turns, each counted for its first fault); illegal (neighbours whose roles may not
    follow each other); cost and audit (initials of the edits); repaired_sha256 of the repaired
    ``role:text``, joined by line breaks. Input is read as by `repair_conversations`.
    """
    rows = _in_order(turns, key, turn, role, text)
    kind = rows.schema["key"].dataType.simpleString()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, digest, out = [], hashlib.sha256(), []
        for report, edits, is_end in _repaired(batches):
            for edit, new_role, new_text in edits:
                audit.append(edit)
                if edit != DELETE:
                    line = f"{new_role}:{new_text}"
                    digest.update(("\n" + line if report.n_written else line).encode())
                    report.n_written += 1
            if is_end:
                out.append(report.values() | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                audit, digest = [], hashlib.sha256()
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out)
                out = []
        if out:
            yield pa.RecordBatch.from_pylist(out)

    schema = f"key {kind}, " + "".join(f"{c} long, " for c in counts) + "audit string, repaired_sha256 string"
    return rows.mapInArrow(tell, schema).withColumnRenamed("key", key)
