"""Find benchmark passages in training texts with a stored positional inverted index.

The index is cut into segments of whole documents. A segment lists, for each
of its words, the places where the word stands. A phrase is looked up from
its rarest words: their lists, shifted by the words' offsets in the phrase,
leave a few places where the others are then checked. Documents never leave
their segment, so frequent words cost no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, stage

#: ASCII letters and digits, and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words after which a segment is closed; a longer document has one of its own.
SEGMENT_WORDS = 500_000
#: Characters of test items that are searched for at once.
BLOCK_CHARS = 4_000_000
#: The longest words of a phrase, mostly its rarest: a proximity match has each within SLACK words of its place.
NEAR_WORDS, SLACK = 4, 3

_INDEX = pa.schema([
    ("segment", pa.string()),
    ("terms", pa.binary()),
    ("term_ends", pa.binary()),
    ("places", pa.binary()),
    ("doc_starts", pa.binary()),
    ("doc_words", pa.list_(pa.int64())),
])


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` in UTF-8, A-Z in lower case; none for null."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def _segment(name: str, words: list[bytes], sizes: list[int], gap: int) -> dict:
    """Word places by word; ``gap`` empty places part the documents, so no phrase crosses them."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    sizes_ = np.array(sizes, np.int64)
    places = np.arange(len(words)) + np.repeat(np.arange(len(sizes)) * gap, sizes_)
    starts = np.cumsum(sizes_) - sizes_ + np.arange(len(sizes)) * gap
    return {
        "segment": name,
        "terms": b"\n".join(coded.dictionary.to_pylist()),
        "term_ends": np.bincount(codes, minlength=len(coded.dictionary)).cumsum().astype("<i8").tobytes(),
        "places": places[np.argsort(codes, kind="stable")].astype("<i4").tobytes(),
        "doc_starts": starts.astype("<i8").tobytes(),
        "doc_words": sizes,
    }


def build_index(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Store the postings of all words of ``docs``: one row per segment, with its documents' ids."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    gap = window + 2 * SLACK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, done = TaskContext.get().partitionId(), 0
        ids, words, sizes = [], [], []

        def close() -> pa.RecordBatch:
            row = _segment(f"{task}-{done}", words, sizes, gap)
            columns = [pa.array([row[f.name]], f.type) for f in _INDEX]
            columns.append(pa.array([ids], pa.list_(id_type)))
            return pa.RecordBatch.from_arrays(columns, [*_INDEX.names, "doc_ids"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for key, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = words_of(text.as_py())
                ids.append(key)
                sizes.append(len(own))
                words += own
                if len(words) >= SEGMENT_WORDS:
                    yield close()
                    done += 1
                    ids, words, sizes = [], [], []
        if ids:
            yield close()

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run,
        "segment string, terms binary, term_ends binary, places binary, doc_starts binary, "
        f"doc_words array<bigint>, doc_ids array<{kind}>",
    )


class Phrases:
    """Distinct phrases of a block of test items, as numbers into its sorted vocabulary."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[tuple, set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(item)
        self.vocabulary = sorted({w for phrase in owners for w in phrase})
        number = {w: i for i, w in enumerate(self.vocabulary)}
        self.words = [np.array([number[w] for w in phrase], np.int32) for phrase in owners]
        self.items = [sorted(x) for x in owners.values()]
        self.near = [sorted(range(len(p)), key=lambda i: (-len(p[i]), p[i], i))[:NEAR_WORDS] for p in owners]
        near = [np.resize(w[n], NEAR_WORDS) for w, n in zip(self.words, self.near)]
        self.near_words = np.array(near, np.int32).reshape(-1, NEAR_WORDS)


def _nearest(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Distance from each wanted place to the closest of the sorted ``places``."""
    at = np.searchsorted(places, wanted)
    after = places[np.minimum(at, len(places) - 1)]
    before = places[np.maximum(at - 1, 0)]
    return np.minimum(np.abs(after - wanted), np.abs(before - wanted))


def find_phrases(row: dict, phrases: Phrases) -> Iterator[tuple[int, int, int, list[str], bool]]:
    """Matches in one segment: document, first word, end, items, and whether the match is exact."""
    terms = pa.array(row["terms"].split(b"\n"), pa.binary())
    known = pc.index_in(pa.array(phrases.vocabulary, pa.binary()), value_set=terms)
    known = known.fill_null(-1).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.frombuffer(row["term_ends"], "<i8"), [0]])
    places = np.frombuffer(row["places"], "<i4")
    starts = np.frombuffer(row["doc_starts"], "<i8")
    first, last = ends[known], ends[known + 1]
    counts = np.where(known < 0, 0, last - first)
    def places_of(word: int) -> np.ndarray:
        return places[first[word] : last[word]]

    for k in np.flatnonzero(counts[phrases.near_words].min(axis=1, initial=1) > 0):
        own = phrases.words[k]
        near = sorted(phrases.near[k], key=lambda o: counts[own[o]])
        found = places_of(own[near[0]]) - near[0]
        for o in near[1:]:
            found = found[_nearest(places_of(own[o]), found + o) <= SLACK]
            if not len(found):
                break
        if not len(found):
            continue
        exact = np.full(len(found), counts[own].min() > 0)
        for o in np.argsort(counts[own], kind="stable"):
            if not exact.any():
                break
            exact[exact] = _nearest(places_of(own[o]), found[exact] + o) == 0
        docs = np.searchsorted(starts, found + near[0], side="right") - 1
        for d, at, whole in zip(docs.tolist(), (found - starts[docs]).tolist(), exact.tolist()):
            yield d, at, at + len(own), phrases.items[k], whole


def _search(index: DataFrame, phrases: Phrases) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hits: dict[int, tuple[set, set, set]] = {}
                for doc, start, end, items, exact in find_phrases(row, phrases):
                    spans, whole, near = hits.setdefault(doc, (set(), set(), set()))
                    near.update(items)
                    if exact:
                        spans.add((start, end))
                        whole.update(items)
                if hits:
                    merged = [_merge(sorted(h[0])) for h in hits.values()]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["segment"]] * len(hits)),
                            pa.array(list(hits), pa.int32()),
                            pa.array([[{"start": a, "end": b} for a, b in m] for m in merged], _SPANS),
                            pa.array([sorted(h[1]) for h in hits.values()], pa.list_(pa.string())),
                            pa.array([sorted(h[2]) for h in hits.values()], pa.list_(pa.string())),
                        ],
                        ["segment", "doc", "spans", "items", "near_items"],
                    )

    return index.select("segment", "terms", "term_ends", "places", "doc_starts").mapInArrow(
        run,
        "segment string, doc int, spans array<struct<start: bigint, end: bigint>>, "
        "items array<string>, near_items array<string>",
    )


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in spans:
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
) -> DataFrame:
    """Match every text with every run of ``window`` words of the test items.

    An item of fewer words is one phrase; an item without words matches
    nothing. Returns one row per row of ``docs``: its id, ``n_words``,
    ``spans`` (word ranges covered by exact matches, merged and in order),
    ``items`` (ids of items with an exact match, as sorted text) and
    ``near_items`` (ids of items with a proximity match: the longest words of
    a phrase each within a few words of their place; exact matches included).

    Null texts have no words. Repeated rows and null ids keep a row each.
    Items with a null id are left out, as no result could name them. Other
    columns are not read. Test items are searched for in blocks of bounded
    size, so a large benchmark only takes more passes over the index.
    """
    spark = prepare(docs.sparkSession)
    index = stage(build_index(docs, id_col, text_col, window), "word-index")
    tests = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text")
    ).where("item is not null")
    chars = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    found = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        found.append(stage(_search(index, Phrases([tuple(r) for r in own], window)), "phrase-matches"))
    matches = reduce(DataFrame.unionByName, found).groupBy("segment", "doc").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"),
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "own"))
    none = F.array().cast("array<string>")
    return rows.join(matches, ["segment", "doc"], "left").select(
        F.col("own.doc_ids").alias(id_col),
        F.col("own.doc_words").alias("n_words"),
        F.coalesce("spans", F.array().cast("array<struct<start: bigint, end: bigint>>")).alias("spans"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )


def words_covered(spans: str = "spans") -> F.Column:
    """Number of words inside any of the ranges in column ``spans``, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda seen, s: F.struct(
            F.greatest(seen["upto"], s["end"]).alias("upto"),
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["upto"], s["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
