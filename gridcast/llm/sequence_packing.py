"""Pack tokenized documents into training sequences of a fixed size, by best-fit decreasing.

Best-fit decreasing places the longest item first, each into the open sequence
with the least room that still holds it. It looks at lengths alone, so the
plan is made from the number of items of each length, which has at most one
row per possible length however large the corpus is. Items of one length that
meet equal sequences are placed together. The items then look up their places
all over the cluster.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, stage

#: How byte-level vocabularies of this family split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The marker that ends a document, as text, and the id that follows the last rank.
END_TEXT = "<|endoftext|>"


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Byte strings and their ranks: a line each, base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_TEXT: max(ranks.values()) + 1})


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, id_col: str = "doc_id", text_col: str = "text",
                 closing_id: int = 0) -> DataFrame:
    """Token ids of every document, closed by ``closing_id`` and cut where they exceed ``capacity``.

    One row per piece: the id, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). All pieces of a
    long document but the first are full. A null or empty text has the closing
    id alone. Repeated rows and null ids keep their rows; other columns are
    not read. ``vocabulary`` is read by the calling process only.
    """
    spark = prepare(docs.sparkSession)
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.schema[id_col].dataType.simpleString()
    closing = np.array([closing_id], "<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                tokens = np.concatenate([encode(text or "", allowed_special="all").astype("<u4"), closing])
                for piece, end in enumerate(range(len(tokens) % capacity or capacity, len(tokens) + 1, capacity)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(max(0, end - capacity))
                    ids.append(tokens[starts[-1] : end].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


class Rooms:
    """Open sequences by the room left in them, under a segment tree that finds the tightest fit.

    A leaf stands for an amount of room and an inner node says whether any
    leaf below it has sequences, so a search takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _mark(self, room: int, is_open: bool) -> None:
        node = self.leaves + room
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """Note ``count`` sequences from number ``first`` on with this room."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._mark(room, True)

    def take(self, least: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of sequences with the least room that is enough."""
        node = self.leaves + least
        while not self.open[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            self._mark(room, False)
        return room, first, count


def plan_places(counts: dict[int, int], capacity: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` items of each length, longest first.

    Yields (length, first item, items, first sequence, items in each
    sequence, offset of the first of them). While an item of some length still
    fits where the last one went, no other sequence is tighter, so each
    sequence takes all it can hold. There are at most a few runs of equal
    sequences per length, so the plan's size depends on ``capacity`` alone.
    """
    rooms, new = Rooms(capacity), 0
    for length in sorted(counts, reverse=True):
        item, left = 0, counts[length]
        while left:
            found = rooms.take(length)
            room, first, count = found or (capacity, new, -(-left // (capacity // length)))
            if not found:
                new += count
            each = room // length
            full = min(count, left // each)
            for sequences, per in ((full, each), (int(full < count and left % each > 0), left % each)):
                if sequences:
                    yield length, item, sequences * per, first, per, capacity - room
                    rooms.add(room - per * length, first, sequences)
                    item, left, first, count = item + sequences * per, left - sequences * per, first + sequences, count - sequences
            rooms.add(room, first, count)


def pack(items: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``items``, in as few sequences as best-fit decreasing needs.

    Offsets in a sequence follow on each other from 0. Lengths over
    ``capacity`` raise ValueError; rows whose length is null or not positive
    need no room and get nulls. Input columns of any other name are kept, but
    for ``sequence_id`` and ``offset``, which are replaced.
    """
    spark = items.sparkSession
    kept = [c for c in items.columns if c not in ("sequence_id", "offset")]
    row = F.monotonically_increasing_id()
    rows = stage(items.select(F.struct(*kept).alias("item"), F.col(length_col).cast("long").alias("length"), row.alias("row")), "items")
    rows = rows.withColumn("block", F.shiftright("row", 33))
    # Items of one length are numbered block by block: a block is what one task wrote.
    blocks = stage(rows.where("length > 0").groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "item-lengths")
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("n").alias("n")).where(F.col("length") <= capacity).collect()}
    if blocks.where(F.col("length") > capacity).take(1):
        raise ValueError(f"an item is longer than {capacity}")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy("row")) - 1
    numbered = rows.join(bases, ["length", "block"], "left").withColumn("number", F.col("base") + within)
    plan = spark.createDataFrame(
        list(plan_places(counts, capacity)),
        "plan_length long, first_item long, items long, first_sequence long, per_sequence long, first_offset long")
    nth = F.col("number") - F.col("first_item")
    placed = numbered.join(
        F.broadcast(plan), (F.col("length") == F.col("plan_length")) & (nth >= 0) & (nth < F.col("items")), "left")
    return placed.select(
        "item.*", (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("per_sequence") * F.col("length")).alias("offset"))
