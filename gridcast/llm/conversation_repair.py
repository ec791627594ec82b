"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. A Viterbi search keeps the cheapest way into
each state of that pattern. The ways form a tree of backpointers. Once all
that survive share an ancestor, the edits up to it are settled and leave
memory, so a conversation may be far longer than a task could hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridcast.llm.staging import prepare

SPACE = "\x20\t\n\x0b\x0c\r"
#: What edits cost. A turn that ends in the middle of a sentence costs more if it stays.
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
#: What it costs at most to go on as another state would: two inserts, and deleting a system turn.
BRIDGE = 2 * INSERT + DELETE
ROLES = {"u": "user", "a": "assistant"}
#: Neighbouring role initials that a sound conversation may have.
SOUND_PAIRS = {"su", "ua", "au"}
#: The role that must follow nothing, a system, a user and an assistant turn. States are named by the last role.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}


class _Way:
    """A node of the backpointer tree: the edits of one step and how many ways go on from it."""

    __slots__ = ("parent", "edits", "followers")

    def __init__(self, parent: _Way | None, edits: tuple):
        self.parent, self.edits, self.followers = parent, edits, set()
        if parent is not None:
            parent.followers.add(self)


class Repair:
    """Edits of one conversation, fed turn by turn.

    An edit is (kind, role, text), kind being K for keep, R for a new role, D
    for delete or I for insert. Of equally cheap repairs the one whose kinds
    come first in ASCII order wins. Survivors are kept in the order of their
    kinds since the start, so two ways compare by their survivors' places and
    their last steps. That is the same as comparing their whole strings: each
    step ends with the edit of its turn, so none is the beginning of another.
    """

    def __init__(self):
        self.root = _Way(None, ())
        self.survivors: list[tuple[str, int, _Way]] = [("", 0, self.root)]

    def feed(self, role: str, text: str, removed: bool, truncated: bool) -> list[tuple]:
        """Take the next turn and return the edits that are settled now; ``removed`` turns must go."""
        best: dict[str, tuple] = {}
        for place, (start, cost, way) in enumerate(self.survivors):
            # Two inserts in a row are never cheapest: they wait for the same role as before.
            for state, inserted in ((start, ()), (NEXT[start], (("I", ROLES[NEXT[start]], ""),))):
                wanted = NEXT[state]
                steps = [(DELETE, state, ("D", role, text))]
                if not removed:
                    stay = KEEP_TRUNCATED if truncated else 0
                    steps.append((REROLE + stay, wanted, ("R", ROLES[wanted], text)))
                    if role[:1] == wanted or (role[:1] == "s" and state == ""):
                        steps.append((stay, role[:1], ("K", role, text)))
                for price, to, edit in steps:
                    edits = (*inserted, edit)
                    rank = (cost + INSERT * len(inserted) + price, place, "".join(e[0] for e in edits))
                    if to not in best or rank < best[to][0]:
                        best[to] = (rank, way, edits)
        # A way so dear that the cheapest could take its place and still cost less can't win.
        most = min(rank[0] for rank, _, _ in best.values()) + BRIDGE
        best = {state: b for state, b in best.items() if b[0][0] <= most}
        before = [way for _, _, way in self.survivors]
        self.survivors = [
            (state, rank[0], _Way(way, edits)) for state, (rank, way, edits) in sorted(best.items(), key=lambda b: b[1][0][1:])]
        for way in before:
            while not way.followers and way.parent is not None:
                way.parent.followers.discard(way)
                way = way.parent
        settled = []
        while len(self.root.followers) == 1:
            self.root = self.root.followers.pop()
            self.root.parent = None
            settled += self.root.edits
        return settled

    def finish(self) -> tuple[int, list[tuple]]:
        """The cost of the whole repair, and the edits not returned yet."""
        ends = [
            (cost + INSERT * (state == "u"), place, (("I", ROLES["a"], ""),) * (state == "u"), way)
            for place, (state, cost, way) in enumerate(self.survivors) if state != "s"]
        cost, _, last, way = min(ends, key=lambda e: e[:2])
        steps = [last]
        while way is not self.root:
            steps.append(way.edits)
            way = way.parent
        return cost, [edit for step in reversed(steps) for edit in step]


def _marked(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns in order, a conversation in one task, each with its first fault.

    Repeated turns are found by sorting, so nothing has to remember the texts
    of a conversation.
    """
    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), as_text(role_col).alias("role"),
        as_text(text_col).alias("text"))
    same = Window.partitionBy("conv", "role", "text").orderBy("turn")
    stripped = F.rtrim(F.col("text"), F.lit(SPACE))
    fault = (F.when(stripped == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.repartition("conv").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
            .sortWithinPartitions("conv", "turn", "role", "text", "copy").drop("copy"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict | None, bool]]:
    """Each turn and whether it starts a conversation; (None, True) at the end."""
    last = object()
    for batch in batches:
        for row in batch.to_pylist():
            yield row, row["conv"] != last
            last = row["conv"]
    yield None, True


def _fed(repair: Repair, row: dict) -> list[tuple]:
    return repair.feed(row["role"], row["text"], row["fault"] in ("blank", "duplicate"), row["fault"] == "truncated")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation, position and edit, as soon as edits are settled."""
    repair, conv, places = None, None, count()
    for row, first in _conversations(batches):
        if first and repair:
            yield from [(conv, next(places), *edit) for edit in repair.finish()[1]]
        if row is not None:
            if first:
                repair, conv, places = Repair(), row["conv"], count()
            yield from [(conv, next(places), *edit) for edit in _fed(repair, row)]


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per edit: the conversation, ``position`` (from 0), ``edit``, ``role`` and ``text``.

    Rows with an edit other than D, by position, are the repaired
    conversation. Turns are taken by number, null numbers first, then by role
    and text. Blank turns and repeats of an earlier turn of the conversation
    go. A null role or text is one space. Turns with a null conversation are
    one conversation. Other columns are not read.
    """
    prepare(turns.sparkSession)
    kind = turns.schema[conv_col].dataType.simpleString()
    names = ["conv", "position", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for edit in _edits(batches):
            out.append(edit)
            size += len(edit[-1])
            if len(out) >= 10_000 or size > 4 << 20:
                yield _batch(out, types, names)
                out, size = [], 0
        if out:
            yield _batch(out, types, names)

    marked = _marked(turns, conv_col, turn_col, role_col, text_col)
    types = [to_arrow_type(marked.schema["conv"].dataType), pa.int64(), pa.string(), pa.string(), pa.string()]
    edits = marked.mapInArrow(run, f"conv {kind}, position long, edit string, role string, text string")
    return edits.withColumnRenamed("conv", conv_col)


class Report:
    """Faults of one conversation, and what its repair costs and leaves."""

    def __init__(self, conv):
        self.conv, self.faults, self.illegal, self.audit = conv, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, []
        self.turns, self.first, self.last, self.initial = 0, None, None, None
        self.repair, self.digest, self.lines = Repair(), hashlib.sha256(), 0

    def add(self, row: dict) -> None:
        if row["fault"]:
            self.faults[row["fault"]] += 1
        self.illegal += self.initial is not None and self.initial + row["role"][:1] not in SOUND_PAIRS
        self.initial = row["role"][:1]
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last, self.turns = row["turn"], self.turns + 1
        self._note(_fed(self.repair, row))

    def _note(self, edits: list[tuple]) -> None:
        for edit, role, text in edits:
            self.audit.append(edit)
            if edit != "D":
                self.digest.update(f"{'\n' if self.lines else ''}{role}:{text}".encode())
                self.lines += 1

    def close(self) -> tuple:
        cost, rest = self.repair.finish()
        self._note(rest)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.faults.values(), self.illegal, cost, "".join(self.audit), self.digest.hexdigest()


def report_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the repair that ``repair_conversations`` makes.

    ``gaps`` counts missing turn numbers between the first and the last;
    ``blank``, ``duplicate`` and ``truncated`` count turns by their first
    fault; ``illegal`` counts neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` are the price and kinds of the edits, and
    ``repaired_sha256`` digests the repaired turns as lines ``role:text``.
    Odd values are taken as in ``repair_conversations``.
    """
    prepare(turns.sparkSession)
    kind = turns.schema[conv_col].dataType.simpleString()
    names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, out = None, []
        for row, first in _conversations(batches):
            if first and report:
                out.append(report.close())
            if row is not None:
                report = Report(row["conv"]) if first else report
                report.add(row)
            if out and (row is None or len(out) >= 5_000):
                yield _batch(out, types, names)
                out = []

    marked = _marked(turns, conv_col, turn_col, role_col, text_col)
    types = [to_arrow_type(marked.schema["conv"].dataType), *[pa.int64()] * 6, pa.string(), pa.string()]
    schema = ", ".join(f"{n} {kind if n == 'conv' else 'string' if n in names[-2:] else 'long'}" for n in names)
    return marked.mapInArrow(run, schema).withColumnRenamed("conv", conv_col)
