"""Find phrases whose words keep company, from one count of the longest windows.

Every word starts a window of itself and the words that follow it in its piece
of text, padded at the end. Only these windows are counted. ROLLUP then sums them
over ever shorter beginnings, which gives the count of every shorter phrase,
every word and every language without cutting the text again for each length.

Before that, neighbouring words, groups of three and groups of four are counted by hash.
Where all groups of a slot together are too rare, so is each of them, and a
window can end there: no phrase that holds the group can reach the least count.
This keeps most one-off windows out of the shuffle and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gridcast.llm.staging import prepare, stage

#: Words of the longest phrase.
WORDS = 4
#: Slots that short groups of words are counted in; one bit each goes to every worker, 64 MB in all.
SLOTS = 1 << 29
#: Slots that are counted together.
PART = 1 << 15
#: What ends a piece of text, and what parts words.
ENDS, BLANKS = ".,;:!?\n\x0b\x0c\r", " \t"

_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS.encode())] = 1
_KIND[list(ENDS.encode())] = 2


def words_of(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, A-Z in lower case, and whether each has its successor in the same piece."""
    data = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass").lower(), np.uint8)
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    letters = data[kind == 0].tobytes()
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(letters))
    piece = np.cumsum(kind == 2)[starts]
    return words.dictionary_encode(), np.append(piece[1:] == piece[:-1], False)[: len(starts)]


def _groups(words: pa.DictionaryArray, followed: np.ndarray, language: str, often: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For groups of 2, 3 and 4 words from each word on: their slots, and which may be frequent by their parts and by their slot."""
    seed, slots = xxh3_64_intdigest(language), np.uint64(8 * len(often))
    hashes = np.array([xxh3_64_intdigest(w, seed) for w in words.dictionary.to_pylist()], np.uint64)
    each = hashes[words.indices.to_numpy()]
    mixed, possible = each, followed
    for size in range(2, WORDS + 1):
        mixed = (mixed * np.uint64(0x9E3779B97F4A7C15)) ^ np.roll(each, 1 - size)
        mixed ^= mixed >> np.uint64(32)
        slot = mixed % slots
        bit = (often[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
        frequent = possible & (bit == 1)
        yield slot.astype(np.int64), possible, frequent
        possible = frequent & np.append(frequent[1:], False)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.DictionaryArray, np.ndarray]]:
    languages = batch["lang"].dictionary_encode()
    for code, language in enumerate(languages.dictionary.to_pylist()):
        words, followed = words_of(batch["text"].filter(pa.array(languages.indices.to_numpy() == code)).to_pylist())
        if len(words):
            yield language, words, followed


def _slot_counts(slots: np.ndarray) -> pa.RecordBatch:
    """How often each slot occurs: a row per part of ``PART`` slots, with places in it and their counts side by side.

    Packed like this, a count takes a few bytes in the shuffle.
    """
    found, counts = np.unique(slots, return_counts=True)
    parts, first = np.unique(found // PART, return_index=True)
    ends = np.append(first, len(found)).astype(np.int64)

    def packed(values: np.ndarray) -> pa.Array:
        offsets = (ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])

    return pa.RecordBatch.from_arrays(
        [pa.array(parts.astype(np.int32)), packed((found % PART).astype(np.uint16)), packed(counts.astype(np.uint32))],
        ["part", "places", "counts"])


def frequent_groups(texts: DataFrame, least: int, slots: int) -> np.ndarray:
    """A bit per slot: whether the groups of two to four words in it occur ``least`` times or more, all together."""
    often = np.zeros(-(-slots // PART) * PART // 8, np.uint8)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for part, same in groupby(rows, itemgetter(0)):
            total = np.zeros(PART, np.int64)
            for _, places, counts in same:
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint32)
            if total.max() >= least:
                bits = np.packbits(total >= least, bitorder="little").tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bits])], ["part", "bits"])

    for size in range(2, WORDS + 1):
        shorter = texts.sparkSession.sparkContext.broadcast(often)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = [np.empty(0, np.int64)]
                for language, words, followed in _by_language(batch):
                    slot, possible, _ = next(islice(_groups(words, followed, language, shorter.value), size - 2, None))
                    seen.append(slot[possible])
                yield _slot_counts(np.concatenate(seen))

        counts = texts.mapInArrow(count, "part int, places binary, counts binary")
        often = often.copy()
        # A bit per slot, so its size is fixed whatever the corpus holds.
        for row in counts.repartition("part").sortWithinPartitions("part").mapInArrow(add_up, "part int, bits binary").collect():
            often[row["part"] * PART // 8 :][: PART // 8] |= np.frombuffer(row["bits"], np.uint8)
        shorter.destroy()
    return often


def longest_windows(texts: DataFrame, often: np.ndarray) -> DataFrame:
    """Counted windows: ``lang``, ``w1`` to ``w4`` (padded with empty strings) and ``n``; a window may have several rows."""
    bits = texts.sparkSession.sparkContext.broadcast(often)
    columns = [f"w{i + 1}" for i in range(WORDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, words, followed in _by_language(batch):
                first, padding = words.indices.to_numpy().astype(np.int32), len(words.dictionary)
                lead = [first]
                for _, _, frequent in _groups(words, followed, language, bits.value):
                    lead.append(np.where(frequent, np.roll(first, -len(lead)), padding).astype(np.int32))
                yield from _counted(language, lead, pa.concat_arrays([words.dictionary, pa.array([""], pa.large_string())]), columns)

    return texts.mapInArrow(run, f"lang string, {', '.join(c + ' string' for c in columns)}, n long")


def _counted(language: str, lead: list[np.ndarray], words: pa.Array, columns: list[str]) -> Iterator[pa.RecordBatch]:
    counted = pa.table(lead, columns).group_by(columns).aggregate([([], "count_all")]).combine_chunks()
    for part in counted.to_batches(max_chunksize=100_000):
        texts = [words.take(part[c]).cast(pa.string()) for c in columns]
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(part)), *texts, part["count_all"].cast(pa.int64())], ["lang", *columns, "n"])


def count_phrases(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of one to four words that occur ``least`` times or more.

    The row with an empty phrase holds the number of all words of the language.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    windows = longest_windows(texts, frequent_groups(texts, least, slots))
    columns = [f"w{i + 1}" for i in range(WORDS)]
    whole = reduce(lambda a, b: a & b, [F.col(c).isNull() | (F.col(c) != "") for c in columns])
    sums = windows.rollup("lang", *columns).agg(F.sum("n").alias("n")).where(whole & F.col("lang").isNotNull())
    return sums.where(F.col("n") >= least).select("lang", F.concat_ws(" ", *columns).alias("phrase"), "n")


def _part(words: str, first: str, size: str) -> F.Column:
    return F.expr(f"array_join(slice({words}, {first}, {size}), ' ')")


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang",
                      text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of each language by how often their parts stand together.

    Candidates are phrases of two to four words that occur ``least`` times or
    more (a). A cut leaves two parts that occur l and r times and scores
    floor(2,000,000 a / (l + r)); a phrase is worth its lowest-scoring cut,
    ties to the shortest first part. Candidates that stand in a longer
    candidate with ``covered`` percent of their count or more are left out.
    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``, by score, count and phrase.

    Texts are cut at punctuation and line ends, and phrases don't cross a cut.
    A null language is ``und``, a null text is empty, repeated rows count
    each. Other columns are not read. ``slots`` bounds the memory of the
    filter for rare groups and doesn't change results.
    """
    prepare(docs.sparkSession)
    phrases = stage(count_phrases(docs, least, lang_col, text_col, slots), "phrases")
    candidates = phrases.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("n", "a")

    def counts(part: str, name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part("words", "1", "k").alias("head"), _part("words", "k + 1", "size(words)").alias("rest"))
    scored = cuts.join(counts("head", "l"), ["lang", "head"]).join(counts("rest", "r"), ["lang", "rest"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))"))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    sizes = F.explode(F.sequence(F.lit(2), F.size("words") - 1))
    inner = candidates.where(F.size("words") > 2).withColumn("size", sizes).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    longer = inner.groupBy("lang", _part("words", "first", "size").alias("phrase")).agg(F.max("a").alias("longest"))
    kept = worst.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("a")))

    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each share first, so that no task sorts all phrases of a language.
    for keys in (["lang", "share"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = phrases.where("phrase = ''").select("lang", "n")
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
