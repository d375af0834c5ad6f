"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of turn.

A well-formed conversation is empty or, after at most one system turn, alternates between
user and assistant and ends with the assistant.  The cheapest edits that lead there come
from a Viterbi search over four states: nothing kept yet, a system turn, a user turn or an
assistant turn kept last.  Each state's best edits are a path in one tree.  A step that no
path needs any more is dropped by its count of references, and as soon as all paths share
their first steps, these are final and leave the tree.  So memory holds only what is still
open, however long a conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.common import map_arrow, pieces

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACES = "\t\n\v\f\r "
BATCH_CHARS = 1 << 20

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The state after a turn of each role, by the state before it.
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# BEHIND[x][y]: the most that it can cost to go on from state y as from state x.  A path in x that
# costs more than one in y and this cannot win.
BEHIND = {NOTHING: {SYSTEM: 6, USER: 7, ASSISTANT: 4}, SYSTEM: {NOTHING: 0, USER: 3, ASSISTANT: 0},
          USER: {NOTHING: 3, SYSTEM: 3, ASSISTANT: 3}, ASSISTANT: {NOTHING: 0, SYSTEM: 6, USER: 3}}

EDITS = "conv_id long, place long, edit string, turn long, was string, role string, text string, fault string, cost long"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Step:
    """An edit in the tree; ``result`` is what it yields.  ``uses`` counts the steps and paths that build on it."""

    __slots__ = ("edit", "result", "parent", "depth", "uses", "next")

    def __init__(self, edit: str, result: tuple, parent: "Step | None"):
        self.edit, self.result, self.parent = edit, result, parent
        self.depth = parent.depth + 1 if parent else 0
        self.uses, self.next = 0, []


class Repair:
    """Finds the cheapest edits of one conversation; ``add`` and ``finish`` return those that are final.

    Of equally cheap edits, those whose letters come first in ASCII order win.
    """

    def __init__(self):
        self.root = Step("", (), None)
        self.root.uses = 1
        self.paths: dict[int, tuple[int, Step]] = {NOTHING: (0, self.root)}
        self.place = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        """Go on by one row of the conversation."""
        self._move(self._inserts())
        options, extra = [], TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, step) in self.paths.items():
            options.append((state, cost + COST[DELETE], step, DELETE, (turn, role, None, None, fault, COST[DELETE])))
            if fault in (BLANK, DUPLICATE):
                continue
            kept = AFTER.get(role[:1], {}).get(state)
            if kept is not None:
                options.append((kept, cost + extra, step, KEEP, (turn, role, role, text, fault, extra)))
            other = ASSISTANT if state == USER else USER
            price = COST[REROLE] + extra
            options.append((other, cost + price, step, REROLE, (turn, role, ROLES[other], text, fault, price)))
        self._move(options)
        return self._final()

    def finish(self) -> list[tuple]:
        """The edits that were open at the end of the conversation."""
        self._move(self._inserts())
        ends = [(cost, step) for state, (cost, step) in self.paths.items() if state in (NOTHING, ASSISTANT)]
        best = ends[0]
        for other in ends[1:]:
            if other[0] < best[0] or other[0] == best[0] and self._before(other[1], "", best[1], ""):
                best = other
        found, step = [], best[1]
        while step is not self.root:
            found.append(step)
            step = step.parent
        return self._numbered(found[::-1])

    def _inserts(self) -> list[tuple]:
        """Every path as it is, and with a turn inserted behind it."""
        options = []
        for state, (cost, step) in self.paths.items():
            options.append((state, cost, step, "", ()))
            other = ASSISTANT if state == USER else USER
            options.append((other, cost + COST[INSERT], step, INSERT, (None, None, ROLES[other], "", None, COST[INSERT])))
        return options

    def _move(self, options: list[tuple]) -> None:
        """Take the best option that leads to each state, unless another state makes it hopeless."""
        best: dict[int, tuple] = {}
        for option in options:
            state, cost, step, edit, _ = option
            known = best.get(state)
            if known is None or cost < known[1] or cost == known[1] and self._before(step, edit, known[2], known[3]):
                best[state] = option
        old, self.paths = self.paths, {}
        for state, (_, cost, step, edit, result) in best.items():
            if any(cost > best[other][1] + most for other, most in BEHIND[state].items() if other in best):
                continue
            if edit:
                above, step = step, Step(edit, result, step)
                above.uses += 1
                above.next.append(step)
            step.uses += 1
            self.paths[state] = cost, step
        for _, step in old.values():
            self._release(step)

    def _release(self, step: Step) -> None:
        step.uses -= 1
        while not step.uses and step is not self.root:
            step.parent.next.remove(step)
            step = step.parent
            step.uses -= 1

    def _before(self, a: Step, a_edit: str, b: Step, b_edit: str) -> bool:
        """Whether the letters of one path come before those of another; both are compared whole from where they part."""
        one, other = [a_edit], [b_edit]
        while a is not b:
            if a.depth >= b.depth:
                one.append(a.edit)
                a = a.parent
            else:
                other.append(b.edit)
                b = b.parent
        return "".join(reversed(one)) < "".join(reversed(other))

    def _final(self) -> list[tuple]:
        """Take the steps out of the tree that all paths share."""
        found = []
        while self.root.uses == 1 and self.root.next:
            self.root = self.root.next[0]
            self.root.parent = None
            found.append(self.root)
        return self._numbered(found)

    def _numbered(self, steps: list[Step]) -> list[tuple]:
        self.place += len(steps)
        return [(place, step.edit, *step.result) for place, step in enumerate(steps, self.place - len(steps) + 1)]


def edits(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, in order.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.  Rows are
    taken by ``turn``, nulls first, then by role and text.  A null role or text is empty;
    rows without a ``conv_id`` are left out.  A row has at most one fault: it is ``blank``, a
    ``duplicate`` of an earlier row's role and text, or ``truncated``, which means that it
    ends with none of ``.!?``.

    Blank rows and duplicates are deleted; others are kept, deleted or given the role that
    fits, and turns with an empty text are inserted.  Returns one row per edit: its ``place``,
    its letter (K, R, D or I), the row's ``turn`` and role (``was``), the ``role`` and
    ``text`` that it leaves (null if deleted), the row's ``fault`` and the ``cost``.

    A conversation is searched in one task, since each edit depends on those before it; its
    rows come sorted from disk, and only the open ones are in memory.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    by_turn = F.col("turn").asc_nulls_first()
    same = Window.partitionBy("conv_id", "said").orderBy(by_turn)
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts)
            .repartition("conv_id").withColumn("said", said).withColumn("again", F.row_number().over(same) > 1).drop("said")
            .sortWithinPartitions("conv_id", by_turn, "role", "text", "again"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, repair, out, size = None, None, [], 0
        for batch in pieces(batches, 3):
            for number, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
                if number != last:
                    if repair:
                        out += [(last, *edit) for edit in repair.finish()]
                    last, repair = number, Repair()
                out += [(number, *edit) for edit in repair.add(turn, role, text, fault_of(text, again))]
                size += len(text)
                if out and size >= BATCH_CHARS:
                    yield _edits(out)
                    out, size = [], 0
        if repair:
            out += [(last, *edit) for edit in repair.finish()]
        if out:
            yield _edits(out)

    return map_arrow(rows, run, EDITS)


def fault_of(text: str, again: bool) -> str | None:
    """The first fault of a row."""
    end = text.rstrip(SPACES)
    return BLANK if not end else DUPLICATE if again else None if end[-1] in ".!?" else TRUNCATED


def _edits(rows: list[tuple]) -> pa.RecordBatch:
    whole, text = pa.int64(), pa.string()
    names = ["conv_id", "place", "edit", "turn", "was", "role", "text", "fault", "cost"]
    kinds = [whole, whole, text, whole, text, text, text, text, whole]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


class Summary:
    """Counts over the edits of one conversation."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.turns, self.first, self.turn, self.role = 0, None, None, None
        self.illegal, self.cost, self.audit, self.digest, self.lines = 0, 0, [], sha256(), 0

    def add(self, edit: str, turn: int | None, was: str | None, role: str | None, text: str | None, fault: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if self.role is not None and self.role + was[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = was[:1]
            if turn is not None and turn != self.turn:
                self.turns, self.turn = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
        if role is not None:
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation, and what its repair costs.

    ``ids`` may name further conversations (``conv_id``), which have no turns.  ``gaps``
    counts the missing turn numbers, ``illegal`` the neighbours whose roles cannot follow
    each other, ``audit`` has the letters of the edits, and ``repaired_sha256`` is the digest
    of the repaired turns as lines of ``role:text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, summary = None, None
        for batch in pieces(batches, 5):
            out = []
            for number, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if number != last:
                    if summary:
                        out.append((last, *summary.row()))
                    last, summary = number, Summary()
                summary.add(*edit)
            if out:
                yield _report(out)
        if summary:
            yield _report([(last, *summary.row())])

    # The edits of a conversation follow each other in one partition.
    found = map_arrow(edits(turns).select("conv_id", "edit", "turn", "was", "role", "text", "fault", "cost"), run, REPORT)
    if ids is None:
        return found
    rest = (ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
            .join(turns.select(F.col("conv_id").cast("long")).distinct(), "conv_id", "left_anti"))
    none = Summary().row()
    names = [part.split()[0] for part in REPORT.split(", ")[1:]]
    return found.unionByName(rest.select("conv_id", *[F.lit(x).cast("string" if isinstance(x, str) else "long").alias(n)
                                                      for n, x in zip(names, none)]))


def _report(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in zip(*rows)], [part.split()[0] for part in REPORT.split(", ")])
