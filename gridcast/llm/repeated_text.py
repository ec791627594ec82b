"""Remove long passages that occur more than once in a corpus, by a depth-limited radix sort of its suffixes.

Only the first ``length`` bytes of a suffix matter: suffixes that agree on
them are exactly the repeated windows. The sort takes a window's digits one at a
time, most significant first, and a group that shrinks to one member is done.
The first digit is the window's smallest gram by hash. Neighbouring windows
mostly share it, so one row stands for a run of about eighty windows instead
of a row per suffix. The second digit is the whole text under the run. Runs
that still differ there are compared window by window.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, stage

#: Bytes of a gram.
GRAM = 32
#: Bytes that are hashed at a time; longer texts are cut into overlapping pieces.
PIECE = 1 << 19
#: Runs with one gram that are compared in one place; the windows of more are counted by hash all over the cluster.
HOT_RUNS = 20_000
#: Windows gathered before they are compared.
GATHERED = 2_000_000

_STEP = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64)
_POWERS = np.cumprod(np.full(2 * PIECE + 4096, _STEP, np.uint64))
_INVERSES = np.cumprod(np.full(2 * PIECE + 4096, pow(_STEP, -1, 2**64), np.uint64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)


class Hashes:
    """Hashes of any substring of one array of bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _POWERS[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * _INVERSES[start])


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :]) if width > size else keys


def runs_of(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one smallest gram: text, first window, number of windows, gram and run hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    hashes, at = Hashes(data), np.arange(max(0, len(data) - GRAM + 1))
    mask = np.uint64((1 << 21) - 1)
    grams = hashes.of(at, at + GRAM)
    least = _smallest((grams & ~mask) | at.astype(np.uint64), length - GRAM + 1)
    windows = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), windows)
    first = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + starts[text]
    place = (least[first] & mask).astype(np.int64)
    begin = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(begin[1:], len(text)) - 1
    low, high, place, text = first[begin], first[last], place[begin], text[begin]
    whole = hashes.of(low, high + length) ^ _mixed(((place - low) * 1021 + high - low).astype(np.uint64))
    return text, low - starts[text], high - low + 1, grams[place], whole


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Texts in groups of bounded size: row, offset in the row, bytes. Pieces of one text share no window."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        for offset in range(0, max(0, len(text) - length + 1), PIECE):
            part = text[offset : offset + PIECE + length - 1]
            if parts and size + len(part) > PIECE + length:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
            rows.append(row)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
    if parts:
        yield rows, offsets, parts


def _runs(source: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = batch["key"].to_numpy(), batch["size"].to_numpy()
            for rows, offsets, parts in _pieces(batch["data"].to_pylist(), length):
                text, low, count, gram, whole = runs_of(parts, length)
                row, offset = np.array(rows)[text], np.array(offsets)[text]
                columns = [keys[row], sizes[row], low + offset, count.astype(np.int32), gram.view(np.int64),
                           whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _RUN)

    return source.mapInArrow(run, "key long, size long, low long, count int, gram long, whole long")


_RUN = ["key", "size", "low", "count", "gram", "whole"]


def _repeated_windows(slices: DataFrame, length: int) -> DataFrame:
    """Spans of windows that occur in two slices or more; slices with one gram are together."""
    def compare(rows: list[dict]) -> pa.RecordBatch:
        found, owners, places = [], [], []
        for i, row in enumerate(rows):
            data = np.frombuffer(row["data"], np.uint8)
            at = np.arange(len(data) - length + 1)
            found.append(Hashes(data).of(at, at + length) ^ np.uint64(row["gram"] & (2**64 - 1)))
            owners.append(np.full(len(at), i))
            places.append(at + row["low"])
        _, inverse, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        owner, place = np.concatenate(owners)[again], np.concatenate(places)[again]
        begin = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        last = np.append(begin[1:], len(owner))[: len(begin)] - 1
        keys, sizes = (np.array([r[c] for r in rows], np.int64)[owner[begin]] for c in ("key", "size"))
        columns = [keys, sizes, place[begin], place[last] + length]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "size", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, windows, group = [], 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if windows > GATHERED and row["gram"] != group:
                    yield compare(rows)
                    rows, windows = [], 0
                group = row["gram"]
                rows.append(row)
                windows += len(row["data"]) - length + 1
        if rows:
            yield compare(rows)

    placed = slices.repartition("gram").sortWithinPartitions("gram")
    return placed.mapInArrow(run, "key long, size long, start long, end long")


def _counted_windows(slices: DataFrame, length: int) -> DataFrame:
    """The spans of ``_repeated_windows`` for grams with any number of slices, from a count by gram and window.

    No task gathers the slices of a gram: equal windows are counted where they
    are read before their counts meet.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["data"], np.uint8)
                at = np.arange(len(data) - length + 1)
                same = [np.full(len(at), row[c], np.int64) for c in ("key", "size", "gram")]
                columns = [*same, at + row["low"], Hashes(data).of(at, at + length).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "gram", "start", "window"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, size, start = (batch[c].to_numpy() for c in ("key", "size", "start"))
            begins = np.ones(len(key), bool)
            begins[1:] = (np.diff(key) != 0) | (np.diff(size) != 0) | (np.diff(start) != 1)
            begin = np.flatnonzero(begins)
            last = np.append(begin[1:], len(key))[: len(begin)] - 1
            columns = [key[begin], size[begin], start[begin], start[last] + length]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "size", "start", "end"])

    windows = slices.mapInArrow(hashed, "key long, size long, gram long, start long, window long")
    again = stage(
        windows.groupBy("gram", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram", "window"), "common-windows")
    found = windows.join(again, ["gram", "window"], "left_semi").select("key", "size", "start")
    return found.repartition("key", "size").sortWithinPartitions("key", "size", "start").mapInArrow(
        merged, "key long, size long, start long, end long")


def _release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps: it does so when their plans are collected."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Spans (``key``, ``size``, ``start``, ``end``) of all windows of ``length`` bytes that occur again.

    ``texts`` has ``key`` and ``size`` (together naming a text) and ``data``.
    Spans may overlap. A text of many copies is one class from the second
    digit on, and only one member of a class is compared further.
    """
    spark = texts.sparkSession
    runs = stage(_runs(texts, length), "window-runs")
    grams = stage(
        runs.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
        .where("n > 1").select("gram", "alike"), "shared-grams")
    shared = stage(runs.join(grams, "gram"), "shared-runs")
    _release_shuffles(spark)
    mixed = shared.where("not alike")
    classes = stage(
        mixed.groupBy("gram", "whole").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "size", "low", "count")).alias("one")),
        "run-classes")
    whole = shared.where("alike").select("key", "size", "low", "count").unionByName(
        mixed.join(classes.where("n > 1").select("gram", "whole"), ["gram", "whole"]).select("key", "size", "low", "count"))
    whole = whole.select("key", "size", F.col("low").alias("start"), (F.col("low") + F.col("count") + length - 1).alias("end"))

    sizes = classes.groupBy("gram").agg((F.count(F.lit(1)) > HOT_RUNS).alias("hot"))
    single = classes.join(stage(sizes, "gram-sizes"), "gram").select("gram", "hot", "one.*")
    wanted = single.groupBy("key", "size").agg(F.collect_list(F.struct("gram", "hot", "low", "count")).alias("runs"))
    slices = stage(
        texts.join(wanted, ["key", "size"]).select("key", "size", "data", F.explode("runs").alias("r"))
        .select("key", "size", "r.gram", "r.hot", "r.low", F.substring(
            "data", (F.col("r.low") + 1).cast("int"), (F.col("r.count") - 1 + length).cast("int")).alias("data")), "run-slices")
    again = stage(
        _repeated_windows(slices.where("not hot"), length).unionByName(_counted_windows(slices.where("hot"), length)),
        "repeated-windows")
    _release_shuffles(spark)
    return whole.unionByName(again)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Cut from every text each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8, whole; strings do not cross texts but may
    repeat within one. All copies go, the first included. Returns one row per
    row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    stretches) and ``kept`` (the remaining bytes, joined). A null text is
    empty. Repeated rows count as copies of each other. Null ids keep a row
    each; other columns are not read. ``length`` must exceed ``GRAM``.
    """
    if length <= GRAM:
        raise ValueError(f"length must exceed {GRAM} bytes")
    prepare(docs.sparkSession)
    data = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), data).alias("key"),
        F.octet_length(data).cast("long").alias("size"), data.cast("binary").alias("data"))
    spans = stage(
        find_repeats(texts.drop("id"), length).groupBy("key", "size")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    _release_shuffles(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, text, spans_ in zip(*(batch[c].to_pylist() for c in ("size", "data", "spans"))):
                kept, upto, stretches = [], 0, 0
                for span in spans_ or ():
                    if span["start"] > upto or not stretches:
                        kept.append(text[upto : span["start"]])
                        stretches += 1
                    upto = max(upto, span["end"])
                left = b"".join([*kept, text[upto:]])
                rows.append((size, size - len(left), stretches, left))
            columns = [pa.array([r[i] for r in rows], pa.binary() if i == 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    cut_texts = texts.join(spans, ["key", "size"], "left").select("id", "size", "data", "spans")
    return cut_texts.mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
