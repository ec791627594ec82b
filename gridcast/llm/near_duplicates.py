"""Groups of near-duplicate texts: SimHash fingerprints linked through vantage-point trees.

A fingerprint is one 64-bit number per text. Two texts are linked when their
fingerprints differ in few bits, and linked texts form a group. Distances to
a vantage point bound the distance between two fingerprints (the triangle
inequality), so fingerprints are split by their distance to it: those on the
border go to both sides, and a pair within the limit always meets on one of
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import smallest_members
from gridcast.llm.staging import prepare, stage

#: Fingerprints that a shard of the tree should hold.
SHARD_SIZE = 4096
#: Fingerprints sampled to place the vantage points; it bounds the tree, not the search.
TREE_SAMPLE = 65_536
#: Sets up to this size are compared directly.
LEAF_SIZE = 384


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats counted.

    Words are runs without ASCII white space, A-Z in lower case. A text of
    fewer words is one shingle; without any word the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 32_768):
        part = hashes[i : i + 32_768]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


@dataclass
class Split:
    """One vantage point; ``near`` and ``far`` are splits or shard numbers."""

    vantage: int
    border: int
    near: Split | int
    far: Split | int


def _distances(points: np.ndarray, vantage: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(vantage))


def _sides(distances: np.ndarray, border: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Points up to the border, and points from ``max_bits`` before it on.

    Distances of two points within ``max_bits`` of each other differ by at
    most ``max_bits``, so the pair is together on one side at least.
    """
    return distances <= border, distances > border - max_bits


def _best_border(points: np.ndarray, vantage: int, max_bits: int) -> tuple[int, int]:
    """The border whose larger side is smallest, and that side's size."""
    up_to = np.cumsum(np.bincount(_distances(points, vantage), minlength=65))
    below = np.concatenate([np.zeros(max_bits, np.int64), up_to])[:65]
    larger = np.maximum(up_to, len(points) - below)
    return int(larger.argmin()), int(larger.min())


def _choose(points: np.ndarray, max_bits: int) -> tuple[int, int] | None:
    """Vantage point and border that split ``points`` best; None if nothing splits them."""
    tried = points[:: max(1, len(points) // 4)][:4]
    size, vantage, border = min(
        (s, int(v), b) for v in tried for b, s in [_best_border(points, int(v), max_bits)]
    )
    return (vantage, border) if size < 0.9 * len(points) else None


def build_tree(sample: np.ndarray, weight: float, max_bits: int, shard_size: int = SHARD_SIZE) -> tuple[Split | int, int]:
    """A tree over a sample in which each point stands for ``weight`` points; also its number of shards."""
    shards = 0

    def grow(points: np.ndarray) -> Split | int:
        nonlocal shards
        best = _choose(points, max_bits) if len(points) * weight > shard_size and len(points) >= 16 else None
        if best is None:
            shards += 1
            return shards - 1
        near, far = _sides(_distances(points, best[0]), best[1], max_bits)
        return Split(*best, grow(points[near]), grow(points[far]))

    return grow(sample), shards


def _route(tree: Split | int, points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every shard that ``points`` reach, with the points that reach it."""
    if not len(points):
        return
    if isinstance(tree, int):
        yield tree, points
        return
    near, far = _sides(_distances(points, tree.vantage), tree.border, max_bits)
    yield from _route(tree.near, points[near], max_bits)
    yield from _route(tree.far, points[far], max_bits)


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked points ``a`` and ``b`` the smallest label of their groups, in place."""
    while True:
        x, y = labels[a], labels[b]
        if (same := x == y).all():
            return
        np.minimum.at(labels, np.maximum(x, y)[~same], np.minimum(x, y)[~same])
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def groups_within(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the sorted, distinct ``points``, the position of the first in its group."""
    labels = np.arange(len(points))
    todo = [labels.copy()]
    while todo:
        own = todo.pop()
        best = _choose(points[own], max_bits) if len(own) > LEAF_SIZE else None
        if best:
            near, far = _sides(_distances(points[own], best[0]), best[1], max_bits)
            todo += [own[near], own[far]]
            continue
        for i in range(0, len(own), LEAF_SIZE):
            rows = own[i : i + LEAF_SIZE]
            for j in range(i, len(own), LEAF_SIZE):
                cols = own[j : j + LEAF_SIZE]
                a, b = np.nonzero(np.bitwise_count(points[rows, None] ^ points[cols]) <= max_bits)
                if len(a) > len(rows) or i != j:
                    _merge(labels, rows[a], cols[b])
    return labels


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """One row (``id``, ``bits``) per row of ``docs``; ``bits`` is the fingerprint as a signed number."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(bits.view(np.int64))], ["id", "bits"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, bits long")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id in its group. A null
    text counts as empty; texts without words share fingerprint 0 and are
    grouped like any others. Repeated rows stay repeated. Null ids are never
    a ``component_id`` unless the whole group has none. Other columns are not
    read, so their names cannot clash. An empty table gives an empty result.

    Equal fingerprints are merged before any comparison, so a text copied a
    million times is compared once. Only a bounded sample of fingerprints
    reaches Spark's driver, to place the vantage points.
    """
    spark = prepare(docs.sparkSession)
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("bits").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    total = distinct.count()
    sampled = distinct.select("bits")
    if total > TREE_SAMPLE:
        sampled = sampled.sample(TREE_SAMPLE / total, seed=7)
    sample = np.sort(np.array([r.bits for r in sampled.collect()], np.int64)).view(np.uint64)
    sample = np.random.default_rng(7).permutation(sample)
    tree, shards = build_tree(sample, total / max(1, len(sample)), max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
            for shard, own in _route(tree, points, max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), shard, np.int32)), pa.array(own.view(np.int64))], ["shard", "bits"]
                )

    def link(shard: pa.Table) -> pa.Table:
        points = np.sort(shard["bits"].to_numpy().view(np.uint64))
        labels = groups_within(points, max_bits)
        linked = np.flatnonzero(labels != np.arange(len(points)))
        return pa.table({"a": points[linked].view(np.int64), "b": points[labels[linked]].view(np.int64)})

    links = (
        distinct.select("bits").mapInArrow(route, "shard int, bits long")
        .groupBy("shard").applyInArrow(link, "a long, b long")
    )
    roots = smallest_members(links)
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    members = members.join(distinct, F.col("node") == F.col("bits")).select("bits", "root", "first_id")
    first = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = members.join(first, "root").select("bits", "group_id")
    first_ids = stage(
        distinct.join(linked, "bits", "left")
        .select("bits", F.coalesce("group_id", "first_id").alias("component_id")),
        "groups",
    )
    return prints.join(first_ids, "bits").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` without those that have an earlier near-duplicate in ``groups``.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    later = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_later_id"))
    return docs.join(later, docs[id_col] == later["_later_id"], "left_anti")
