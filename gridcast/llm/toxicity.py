"""Toxicity scores from subword-bag embeddings.

A word is the mean of the vectors of its character n-grams and of itself, a
text is the mean of its words, and a linear softmax turns that into a
probability. Vectors and softmax are trained together. A misspelt insult that
no label ever held shares most n-grams with the right spelling, so it lands
near it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare

WORD = re.compile(r"\w+")
#: Lengths of character n-grams; words are taken with a mark on both ends.
GRAMS = (3, 4, 5)
#: Hashed vectors, and their length.
BUCKETS, DIMENSIONS = 1 << 17, 4
#: Most labelled texts of each class that a model is trained on.
SAMPLE_PER_CLASS = 2000
#: Share of the largest gradient below which a vector moves in proportion to its gradient.
STEADY = 0.02
#: A text of so many words counts half as much as a very long one: few words say little about each.
EVEN_WORDS = 200
#: Neutral words added to every text, so that one unknown word does not decide a short one.
NEUTRAL_WORDS = 10
#: Texts that must hold a word for it to take part in the training.
MIN_TEXTS = 3
#: Words kept with their score in a Python worker.
CACHED_WORDS = 400_000


def features(word: str) -> list[int]:
    """Buckets of the marked word and its n-grams."""
    marked = f"<{word}>"
    grams = [marked] + [marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)]
    return [crc32(g.encode("utf-8", "surrogatepass")) % BUCKETS for g in grams]


@dataclass
class ToxicityModel:
    """Per bucket, the vector's part in the log-odds of the toxic class; and the bias."""

    weights: np.ndarray
    bias: float

    def word_score(self, word: str) -> float:
        return float(self.weights[features(word)].mean())

    def score(self, text: str | None, cache: dict[str, float] | None = None) -> float:
        """Probability between 0 and 1; a text without words gets the bias alone."""
        cache = {} if cache is None else cache
        words = WORD.findall((text or "").lower())
        total = 0.0
        for word in words:
            value = cache.get(word)
            if value is None:
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                value = cache[word] = self.word_score(word)
            total += value
        logit = self.bias + total / (len(words) + NEUTRAL_WORDS)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


class _Sums:
    """Weighted sums over groups of a matrix's columns."""

    def __init__(self, groups: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_groups: int):
        order = np.argsort(groups, kind="stable")
        self.rows, self.weights = rows[order].astype(np.int32), weights[order].astype(np.float32)
        self.filled, self.starts = np.unique(groups[order], return_index=True)
        self.n_groups = n_groups

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        out = np.zeros((len(matrix), self.n_groups), np.float32)
        for row, sums in zip(matrix, out):
            sums[self.filled] = np.add.reduceat(row[self.rows] * self.weights, self.starts)
        return out


def _means(groups: np.ndarray, members: np.ndarray, counts: np.ndarray, n_groups: int, n_members: int, padding: int = 0):
    """Means of members by group, and the way back for their gradient; ``padding`` adds neutral members."""
    weights = counts / (np.bincount(groups, counts, n_groups)[groups] + padding)
    return _Sums(groups, members, weights, n_groups), _Sums(members, groups, weights, n_members)


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.steps, self.mean, self.square = rate, 0, 0.0, 0.0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        mean, square = self.mean / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        return self.rate * mean / (np.sqrt(square) + STEADY * np.sqrt(square.max()) + 1e-12)


def train(texts: list[str], toxic: list[int], toxic_share: float, epochs: int = 60) -> ToxicityModel:
    """Fit vectors and softmax on labelled texts.

    ``toxic_share`` is the share of toxic texts where the model will be used;
    the sample may hold more. Words of fewer than ``MIN_TEXTS`` texts are left out of the fit.
    With one class only, the model returns that share for every text.
    """
    labels = np.array(toxic, np.int64)
    prior = float(np.log(max(toxic_share, 1e-6) / max(1 - toxic_share, 1e-6)))
    bags = [Counter(WORD.findall((t or "").lower())) for t in texts]
    shared = Counter(w for bag in bags for w in bag)
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in shared.items() if n >= MIN_TEXTS))}
    if len(set(toxic)) < 2 or not vocabulary:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    parts = [np.array(features(w), np.int32) for w in vocabulary]
    buckets, members = np.unique(np.concatenate(parts), return_inverse=True)
    owners = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    words, words_back = _means(owners, members, np.ones(len(owners)), len(parts), len(buckets))
    known = np.array([(d, vocabulary[w], n) for d, bag in enumerate(bags) for w, n in bag.items() if w in vocabulary])
    docs, docs_back = _means(known[:, 0], known[:, 1], known[:, 2], len(bags), len(parts), NEUTRAL_WORDS)

    random = np.random.default_rng(11)
    vectors = random.normal(0, 0.01, (DIMENSIONS, len(buckets))).astype(np.float32)
    softmax, bias = random.normal(0, 1, (2, DIMENSIONS)).astype(np.float32), np.zeros((2, 1), np.float32)
    sizes = np.bincount(known[:, 0], known[:, 2], len(bags))
    weight = sizes / (sizes + EVEN_WORDS)
    weight /= np.bincount(labels, weight)[labels] + 1e-9
    steps = _Adam(1.0), _Adam(0.3), _Adam(0.1)
    for _ in range(epochs):
        means = docs(words(vectors))
        logits = softmax @ means + bias
        odds = np.exp(logits - logits.max(axis=0))
        error = odds / odds.sum(axis=0)
        error[labels, np.arange(len(labels))] -= 1
        error = (error * weight).astype(np.float32)
        vectors -= steps[0].step(words_back(docs_back(softmax.T @ error)))
        softmax -= steps[1].step(error @ means.T)
        bias -= steps[2].step(error.sum(axis=1, keepdims=True))
    weights = np.zeros(BUCKETS, np.float32)
    weights[buckets] = (softmax[1] - softmax[0]) @ vectors
    return ToxicityModel(weights, float(bias[1, 0] - bias[0, 0]) + prior)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most about ``per_class`` labelled texts of each class.

    Rows without an id, text or 0/1 label teach nothing. The sample's ids are
    few enough to be broadcast, so no text is shuffled.
    """
    known = (
        labels.where(F.col(label_col).isin(0, 1))
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    )
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    sample = known.sampleBy("_label", {k: min(1.0, per_class / n) for k, n in sizes.items()}, seed=11)
    rows = (
        docs.join(F.broadcast(sample), docs[id_col] == sample["_id"])
        .select(docs[text_col].alias("text"), "_label").where("text is not null").collect()
    )
    rows.sort(key=lambda r: (r["_label"], r["text"]))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return train([r["text"] for r in rows], [r["_label"] for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: one row (id, ``score``) per row of ``docs``.

    ``score`` lies between 0 and 1, higher for texts that are likelier toxic.
    Null texts count as empty and get the model's base rate. Repeated rows
    and null ids keep a row each; other columns are not read.
    """
    prepare(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for batch in batches:
            scores = pa.array([model.score(t.as_py(), cache) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["id"], scores], ["id", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score below ``limit``; rows and columns that stay are unchanged."""
    prepare(docs.sparkSession)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, float] = {}
        for texts in batches:
            yield texts.map(lambda t: model.score(t, cache)).astype("float64")

    return docs.where(score(F.col(text_col).cast("string")) < limit)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the ids, by hash, that no model is trained on."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))
