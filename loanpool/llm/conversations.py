"""Repair conversations whose turns don't alternate, at the lowest cost.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. What to do with a turn depends on all that follow, so
each conversation is read twice in order, within the task that its rows were dealt
to: from its last turn back, which leaves on each row the best edit for every
state the conversation can be in before it, and then from the first turn on, which
follows these edits. Spark's sort lies between the two readings and spills to disk,
so a task holds four costs and one batch of rows, however long a conversation is.

Blank means without any character but blanks, tabs and line breaks. Null roles and
texts count as one blank, null turns come first, and rows without a conversation
form one together. Equal turns are ordered by role and text. Further columns are
left out, whatever their names, and no rows give no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, CUT_OFF = 3, 2, 2, 1

# States of a conversation by its last role, and where each role's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
LEGAL = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The only role that can be put in at each state.
PUT_IN = ("user", "user", "assistant", "user")
AFTER_PUT_IN = (USER, USER, ASSISTANT, USER)
# What it costs to end soundly from each state.
AT_END = (0, 2 * INSERT, INSERT, 0)

REPAIRED = "conv_id long, turn long, role string, text string, fault string, edit string, new_role string"
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def best_edits(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """For each state before a turn: the least cost from there on, and the first edit that leads to it.

    ``after`` holds the costs after the turn, less the lowest, so that few different
    ones occur. Edits are K(eep), R(erole), D(elete) and I(nsert a turn before);
    among equally cheap ones the first in the alphabet is taken.
    """
    options = [{"D": DELETE + cost} for cost in after]
    if fault not in ("blank", "duplicate"):
        stays = CUT_OFF if fault == "truncated" else 0
        for state, option in enumerate(options):
            option["R"] = REROLE + stays + after[AFTER_PUT_IN[state]]
            if initial in LEGAL[state]:
                option["K"] = stays + after[LEGAL[state][initial]]
    for _ in options:  # each pass allows for one more inserted turn
        costs = [min(option.values()) for option in options]
        for state, option in enumerate(options):
            option["I"] = INSERT + costs[AFTER_PUT_IN[state]]
    costs = [min(option.values()) for option in options]
    return (tuple(cost - min(costs) for cost in costs),
            "".join(min(option, key=lambda edit: (option[edit], edit)) for option in options))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its ``fault`` and ``edit``, and the inserted ones.

    ``fault`` is blank, duplicate (role and text occurred before), truncated (the text
    doesn't end in ``.``, ``!`` or ``?``) or null. ``new_role`` is null for a deleted turn.
    The rows of a conversation follow each other in order.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    judged = rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    order = ["turn", "role", "text", "copy"]
    back = judged.sortWithinPartitions("conv_id", *[F.desc(c) for c in order])
    planned = back.mapInArrow(_plan, "conv_id long, turn long, role string, text string, copy int, fault string, edits string")
    return planned.sortWithinPartitions("conv_id", *order).mapInArrow(_follow, REPAIRED)


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, breaks of the order of roles, and the repair with a digest of its result.

    ``audit`` holds the edits' initials in order. ``repaired_sha256`` is taken over the
    repaired turns as ``role:text``, joined by line breaks.
    """
    return repaired_turns(turns).mapInArrow(_report, REPORT)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the best edit for every state to each row, reading each conversation from its end."""
    current, after = object(), AT_END
    for batch in batches:
        edits = []
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv_id != current:
                current, after = conv_id, AT_END
            after, edit = best_edits(after, role[:1], fault)
            edits.append(edit)
        yield batch.append_column("edits", pa.array(edits, pa.string()))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the planned edits, reading each conversation from its start."""
    current, state, out = None, START, []

    def insert() -> None:
        nonlocal state
        out.append((current, None, None, "", None, "I", PUT_IN[state]))
        state = AFTER_PUT_IN[state]

    def finish() -> None:
        while AT_END[state]:
            insert()

    for batch in batches:
        for conv_id, turn, role, text, fault, edits in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "turn", "role", "text", "fault", "edits"))):
            if conv_id != current:
                finish()
                current, state = conv_id, START
            while edits[state] == "I":
                insert()
            edit, new_role = edits[state], None
            if edit == "K":
                new_role, state = role, LEGAL[state][role[:1]]
            elif edit == "R":
                new_role, state = PUT_IN[state], AFTER_PUT_IN[state]
            out.append((conv_id, turn, role, text, fault, edit, new_role))
        yield from _batches(out, REPAIRED)
        out.clear()
    finish()
    yield from _batches(out, REPAIRED)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each conversation up as its repaired turns pass by."""
    summary, out = None, []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if summary is None or row[0] != summary.conv_id:
                if summary:
                    out.append(summary.row())
                summary = _Summary(row[0])
            summary.add(*row[1:])
        yield from _batches(out, REPORT)
        out.clear()
    if summary:
        yield from _batches([summary.row()], REPORT)


class _Summary:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.faults, self.illegal, self.cost, self.audit = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns, self.digest, self.written = 0, hashlib.sha256(), False

    def add(self, turn, role, text, fault, edit, new_role) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if new_role is not None:
            self.digest.update(f"{chr(10) if self.written else ''}{new_role}:{text}".encode())
            self.written = True
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.last_initial is not None and self.last_initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_initial = role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    types = {"long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, kind in zip(zip(*rows), kinds)], names=list(names))
