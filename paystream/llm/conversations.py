"""Repairs the structure of conversations: the cheapest edits after which roles alternate.

A Viterbi search reads the turns of a conversation in order and keeps one survivor for each
state of the repaired conversation: the cheapest edits that lead there. Survivors are paths in
a tree of backpointers. Every node counts the references to it, so branches that no survivor
needs disappear, and once all survivors have an ancestor in common, the edits up to it are
final. They are handed on and forgotten: what is kept is what is still open, however long the
conversation is. (If the last turn decides about the first, as when one user's turn follows
another throughout, all edits stay open.) Equally cheap paths are compared by all their open
edits; before those, they are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
BLANKS = " \t\n\x0b\f\r"

# Edits, and characters of their texts, that are handed on at a time.
EDITS_AT_ONCE, TEXT_AT_ONCE = 5_000, 4_000_000

# A state is the initial of the last role so far. Repaired conversations are empty, or have a
# system turn or none, then pairs of a user's and an assistant's turn.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# The most that it costs to go on from the first state as one could from the second. A survivor
# dearer than another by more can never win, and would only keep edits open.
SWITCH = {
    ("a", ""): DELETE_COST, ("a", "s"): 0, ("a", "u"): INSERT_COST,
    ("u", ""): INSERT_COST + DELETE_COST, ("u", "s"): INSERT_COST, ("u", "a"): INSERT_COST,
    ("s", "u"): INSERT_COST, ("", "s"): 0, ("", "a"): 0, ("", "u"): INSERT_COST,
}


class Edit(NamedTuple):
    """One edit, with the role and text that it leaves; deleted turns keep theirs."""

    kind: str
    role: str
    text: str
    cost: int


class _Node:
    """An edit in the tree, and how many survivors and later edits refer to it."""

    __slots__ = ("before", "edit", "later", "references")

    def __init__(self, before: _Node | None, edit: Edit | None):
        self.before, self.edit, self.later, self.references = before, edit, [], 1
        if before is not None:
            before.later.append(self)
            before.references += 1

    def release(self) -> None:
        """Drops one reference, and every edit that nothing refers to any more."""
        node = self
        while node is not None:
            node.references -= 1
            if node.references:
                return
            if node.before is not None:
                node.before.later.remove(node)
            node = node.before


class Repair:
    """The search over one conversation. ``turn`` and ``end`` return the edits that have become final."""

    def __init__(self):
        self.root = _Node(None, None)
        self.survivors = {"": (0, self.root)}
        self._insert()

    def turn(self, role: str, text: str, fault: str | None) -> list[Edit]:
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        delete, keep = Edit(DELETE, role, text, DELETE_COST), Edit(KEEP, role, text, extra)
        ways: dict[str, list] = {}
        for state, (cost, node) in self.survivors.items():
            ways.setdefault(state, []).append((cost + DELETE_COST, node, delete))
            for after in FOLLOWERS[state] if fault not in (BLANK, DUPLICATE) else "":
                if role[:1] == after:
                    ways.setdefault(after, []).append((cost + extra, node, keep))
                if after in ROLES:
                    rerole = Edit(REROLE, ROLES[after], text, extra + REROLE_COST)
                    ways.setdefault(after, []).append((cost + rerole.cost, node, rerole))
        earlier = self.survivors
        self.survivors = {}
        for state, options in ways.items():
            cost, node, edit = self._least(options)
            self.survivors[state] = cost, _Node(node, edit)
        for _, node in earlier.values():
            node.release()
        self._insert()
        return self._settled()

    def end(self) -> list[Edit]:
        _, node, _ = self._least([(*self.survivors[s], None) for s in COMPLETE if s in self.survivors])
        return self._open(node)

    def _insert(self) -> None:
        """Lets survivors go on with inserted turns, then drops those that can't win."""
        for after, role in ROLES.items():
            inserted = Edit(INSERT, role, "", INSERT_COST)
            options = [(cost + INSERT_COST, node, inserted) for state, (cost, node) in self.survivors.items() if after in FOLLOWERS[state]]
            if after in self.survivors:
                options.append((*self.survivors[after], None))
            if options:
                cost, node, edit = self._least(options)
                if edit is not None:
                    new = _Node(node, edit)
                    if after in self.survivors:
                        self.survivors[after][1].release()
                    self.survivors[after] = cost, new
        costs = [(state, cost) for state, (cost, _) in self.survivors.items()]
        for state, cost in costs:
            if any(cost > other + SWITCH.get((instead, state), cost) for instead, other in costs):
                self.survivors.pop(state)[1].release()

    def _open(self, node: _Node) -> list[Edit]:
        """The edits from the last final one to ``node``."""
        edits = []
        while node is not self.root:
            edits.append(node.edit)
            node = node.before
        return edits[::-1]

    def _least(self, options: list) -> tuple:
        """The cheapest option; of equally cheap ones, the one whose edits' initials come first."""
        cheapest = min(o[0] for o in options)
        tied = [o for o in options if o[0] == cheapest]
        if len(tied) == 1:
            return tied[0]
        return min(tied, key=lambda o: "".join(e.kind for e in self._open(o[1])) + (o[2].kind if o[2] else ""))

    def _settled(self) -> list[Edit]:
        """Moves the root to the last ancestor of all survivors, and returns the edits on the way."""
        edits = []
        while self.root.references == 1 and self.root.later:
            self.root = self.root.later[0]
            self.root.before = None
            edits.append(self.root.edit)
        return edits


class Step(NamedTuple):
    """What one turn, or the end of a conversation (without ``role``), tells and settles."""

    conversation: int | None
    turn: int | None
    role: str | None
    fault: str | None
    edits: list[Edit]


def _fault(text: str, again: bool) -> str | None:
    inner = text.rstrip(BLANKS)
    if not inner:
        return BLANK
    return DUPLICATE if again else None if inner[-1] in ".!?" else TRUNCATED


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[Step]:
    """Repairs the conversations of a partition, whose rows come in order."""
    repair, current = None, None
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            for conversation, turn, role, text, again in zip(*(c.to_pylist() for c in batch.slice(first, 500).columns)):
                if repair is None or conversation != current:
                    if repair is not None:
                        yield Step(current, None, None, None, repair.end())
                    repair, current = Repair(), conversation
                fault = _fault(text, again)
                yield Step(conversation, turn, role, fault, repair.turn(role, text, fault))
    if repair is not None:
        yield Step(current, None, None, None, repair.end())


def _edit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "place", "edit", "role", "text", "cost"]
    rows, size, place = [], 0, 0
    for step in _steps(batches):
        for edit in step.edits:
            rows.append((step.conversation, place, *edit))
            place, size = place + 1, size + len(edit.text)
        if step.role is None:
            place = 0
        if len(rows) >= EDITS_AT_ONCE or size >= TEXT_AT_ONCE:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _EDITS)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _EDITS)


def _report_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, report = [], _Report()
    for step in _steps(batches):
        report.add(step)
        if step.role is None:
            done.append({"conversation": step.conversation} | report.row())
            report = _Report()
            if len(done) >= EDITS_AT_ONCE:
                yield pa.RecordBatch.from_pylist(done, _REPORT)
                done = []
    yield pa.RecordBatch.from_pylist(done, _REPORT)


class _Report:
    """Figures of one conversation, gathered step by step."""

    def __init__(self):
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = self.kept = 0
        self.audit, self.digest = [], hashlib.sha256()

    def add(self, step: Step) -> None:
        if step.role is not None:
            if step.fault:
                self.faults[step.fault] += 1
            if self.role is not None and self.role[:1] + step.role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = step.role
            if step.turn is not None and step.turn != self.last:
                self.first, self.last, self.turns = step.turn if self.first is None else self.first, step.turn, self.turns + 1
        for edit in step.edits:
            self.cost += edit.cost
            self.audit.append(edit.kind)
            if edit.kind != DELETE:
                self.digest.update((("\n" if self.kept else "") + f"{edit.role}:{edit.text}").encode("utf-8", "replace"))
                self.kept += 1

    def row(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.faults | {"gaps": gaps, "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                              "repaired_sha256": self.digest.hexdigest()}


_EDITS = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                    ("text", pa.string()), ("cost", pa.int64())])
_REPORT = pa.schema([("conversation", pa.int64()), ("gaps", pa.int64()), (BLANK, pa.int64()), (DUPLICATE, pa.int64()), (TRUNCATED, pa.int64()),
                     ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation's rows together and in order, marked where role and text were seen earlier.

    A conversation is read from one end to the other by one task, which holds no more of it than
    its open edits. Spark sorts the rows and spills them where memory is short.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    numbered = rows.repartition("conversation").withColumn("copy", F.row_number().over(same))
    return numbered.sortWithinPartitions("conversation", "turn", "role", "text", "copy").select(
        "conversation", "turn", "role", "text", (F.col("copy") > 1).alias("again"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation: ``conv_id``, ``place``, ``edit``, ``role``, ``text`` and ``cost``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows are taken by
    turn, nulls first, then by role and text. Null roles and texts count as one space, and rows
    without a ``conv_id`` are one conversation.

    A turn is blank without anything but white space, a duplicate if its role and text came
    earlier, and truncated if it does not end in a full stop, exclamation or question mark. Of
    these, the first that holds counts. Edits keep a turn (K), give it the role of user or
    assistant (R, 1), delete it (D, 2), or insert an empty turn (I, 5). Blank turns and duplicates
    must go; truncated ones cost 5 more if they stay. The cheapest edits are chosen that leave
    nothing, or pairs of user and assistant, after at most one system turn; of equally cheap ones,
    those whose letters come first. Without the rows of deleted turns, the result is the repaired
    conversation.
    """
    edits = _in_order(turns).mapInArrow(_edit_rows, "conversation long, place long, edit string, role string, text string, cost long")
    return edits.withColumnRenamed("conversation", "conv_id")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation on what was wrong and how ``repaired_turns`` mends it.

    ``gaps`` counts the numbers missing between its turns; ``blank``, ``duplicate`` and ``truncated`` its
    faulty turns; ``illegal`` neighbouring roles that can't follow each other; ``cost`` what the edits
    cost. ``audit`` has the edits' letters, and ``repaired_sha256`` the digest of the repaired lines
    ``role:text``. Conversations named in ``conversations`` (``conv_id``) that have no turns are reported too,
    with nothing wrong.
    """
    report = _in_order(turns).mapInArrow(
        _report_rows, "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    report = report.withColumnRenamed("conversation", "conv_id")
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").cast("long").alias("known")).distinct()
    joined = named.join(report, F.col("known").eqNullSafe(F.col("conv_id")), "left")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("known").alias("conv_id"), *[
        F.coalesce(c, F.lit(nothing.get(c, 0)).cast(report.schema[c].dataType)).alias(c) for c in report.columns if c != "conv_id"])
