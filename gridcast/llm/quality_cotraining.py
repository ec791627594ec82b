"""Document quality by co-training on two views: the text itself, and what is known about the document.

Each view has its own linear classifier. In every round each classifier scores
all documents and labels those it is surest of for the other one, so a few
labels go further than either view alone would take them.

A classifier needs only sums over documents: the covariance of its features,
which stays the same, and the mean of each class. Spark adds these up, so
every document takes part at any size of the corpus. Only the labelled
documents are sampled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare, stage

#: Hashed byte pairs of the content view, and hashed values of the metadata view.
PAIRS, VALUES = 512, 64
#: Features are stored as bytes: this many steps make up 1.
STEPS = 400
#: Labelled documents of each class that the models learn from, at most.
LABELLED = 4000
#: Rounds of exchange, and the share of all documents that a view labels in the first; each round adds as many.
ROUNDS, SHARE = 4, 0.05
#: Part of the labelled sample that only calibrates the views.
CALIBRATION = 0.25
#: Added to the variance of every feature, as a multiple of the mean variance.
RIDGE = 2.0
#: Tasks that add up the sums of all others.
ADDERS = 8

VIEWS = ("content", "metadata")


def content_view(text: str) -> np.ndarray:
    """Square roots of the shares of byte pairs in the text, hashed."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    pairs = (raw[:-1] * 0x9E5 + raw[1:] * 0x3D) % PAIRS
    return np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs)))


def metadata_view(text: str, values: list[str | None]) -> np.ndarray:
    """Size and line layout, and each metadata value, hashed with its column."""
    lines = text.count("\n") + 1
    out = np.zeros(VALUES + 3)
    out[:3] = np.log1p(len(text)) / 30, np.log1p(lines) / 30, np.log1p(len(text) / lines) / 30
    for column, value in enumerate(values):
        out[3 + crc32(f"{column}={value}".encode("utf-8", "surrogatepass")) % VALUES] = 0.5
    return out


def _stored(features: np.ndarray) -> bytes:
    return np.minimum(255, np.rint(features * STEPS)).astype(np.uint8).tobytes()


def _matrix(column: pa.Array) -> np.ndarray:
    """Stored features of a batch, a row per document."""
    return np.stack([np.frombuffer(b, np.uint8) for b in column.to_pylist()]).astype(np.float32) / STEPS


@dataclass
class Linear:
    """A linear score of one view, with the slope and offset that make it log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return self.slope * (rows @ self.weights).astype(np.float64) + self.offset


def _calibrated(model: Linear, rows: np.ndarray, labels: np.ndarray) -> Linear:
    """Fit slope and offset by logistic regression on the score alone."""
    scores = model.logit(rows)
    middle, spread = scores.mean(), max(float(scores.std()), 1e-9)
    x = np.column_stack([(scores - middle) / spread, np.ones(len(scores))])
    w, ridge = np.zeros(2), np.array([1e-2, 1e-6])
    for _ in range(20):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * w)
    return Linear(model.weights, float(w[0] / spread), float(w[1] - w[0] * middle / spread))


def _summed(parts: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Add up vectors with the same key.

    There are at most as many keys as features, so a task holds the sums of
    all keys, and a few tasks are enough, however many partitions the session
    shuffles to. Their sums come back in one job.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _added((row["key"], row["n"], row["total"]) for batch in batches for row in batch.to_pylist())
        if found:
            yield _part([(key, n, total) for key, (n, total) in found.items()])

    return _added(parts.repartition(ADDERS).mapInArrow(add, _PART).collect())


def _added(sums: Iterable[tuple[int, int, bytes]]) -> dict[int, tuple[int, np.ndarray]]:
    found: dict[int, tuple[int, np.ndarray]] = {}
    for key, n, total in sums:
        count, so_far = found.get(key, (0, 0.0))
        found[key] = count + n, so_far + np.frombuffer(total)
    return found


_PART = "key long, n long, total binary"


def _part(sums: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    keys, counts, totals = zip(*sums)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.array(counts, pa.int64()), pa.array([t.astype(np.float64).tobytes() for t in totals])],
        ["key", "n", "total"])


def _covariance(rows: DataFrame, view: str) -> np.ndarray:
    """Covariance of a view's features over all documents, with ``RIDGE`` on the diagonal."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = 0, 0
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([_matrix(batch[view]), np.ones(batch.num_rows, np.float32)])
                total, count = total + (x.T @ x).astype(np.float64), count + len(x)
        if count:
            yield _part([(i, count, line) for i, line in enumerate(total)])

    sums = _summed(rows.select(view).mapInArrow(products, _PART))
    second = np.stack([total / n for _, (n, total) in sorted(sums.items())])
    covariance = second[:-1, :-1] - np.outer(second[-1, :-1], second[-1, :-1])
    return covariance + np.eye(len(covariance)) * (RIDGE * np.trace(covariance) / len(covariance) + 1e-9)


def _taught_means(rows: DataFrame, models: dict[str, Linear], share: float, good: float) -> tuple[dict[str, list[np.ndarray]], dict]:
    """Mean features of the documents that the other view calls poor and good, for each view, and the bounds it calls them by.

    The other view labels the ``share`` of all documents that it is surest of, ``good`` of them as good.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(models[v].logit(_matrix(batch[v]))) for v in VIEWS], list(VIEWS))

    bounds = rows.select(*VIEWS).mapInArrow(score, "content double, metadata double").agg(*[
        F.percentile_approx(v, [share * (1 - good), 1 - share * good], 10_000).alias(v) for v in VIEWS]).first()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            features = [_matrix(batch[v]) for v in VIEWS]
            for taught, teacher in ((0, 1), (1, 0)):
                scores, (low, high) = models[VIEWS[teacher]].logit(features[teacher]), bounds[teacher]
                for label, sure in enumerate((scores <= low, scores >= high)):
                    n, total = found.get(2 * taught + label, (0, 0.0))
                    found[2 * taught + label] = n + int(sure.sum()), total + features[taught][sure].sum(axis=0, dtype=np.float64)
        if found:
            yield _part([(key, n, total) for key, (n, total) in found.items()])

    total = _summed(rows.select(*VIEWS).mapInArrow(sums, _PART))
    means = {view: [total[2 * i + label][1] / max(1, total[2 * i + label][0]) for label in (0, 1)] for i, view in enumerate(VIEWS)}
    return means, {VIEWS[1 - i]: bounds[i] for i in range(2)}


def _trust(scores: np.ndarray, labels: np.ndarray, bounds: tuple[float, float]) -> float:
    """How much better than chance a view labels the documents it is sure of: 0 to 1."""
    poor, good = labels[scores <= bounds[0]], labels[scores >= bounds[1]]
    return max(0.0, good.mean() - poor.mean()) ** 2 if len(poor) and len(good) else 0.0


def co_train(rows: DataFrame, known: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, Linear]:
    """One calibrated model per view, from stored features of all documents and those of the labelled sample."""
    order = np.random.default_rng(3).permutation(len(labels))
    # A part of each class is kept for calibration, but never all of it.
    aside = np.concatenate([(of := order[labels[order] == label])[: int(CALIBRATION * len(of))] for label in (0, 1)])
    learn = np.setdiff1d(order, aside)
    if len(set(labels[aside].tolist())) < 2:
        aside = learn
    covariance = {v: _covariance(rows, v) for v in VIEWS}
    own = {v: [known[v][learn][labels[learn] == label].mean(axis=0) for label in (0, 1)] for v in VIEWS}
    fitted = lambda means: {v: Linear(np.linalg.solve(covariance[v], means[v][1] - means[v][0]).astype(np.float32)) for v in VIEWS}
    models, good = fitted(own), float(np.clip(labels.mean(), 0.1, 0.9))
    for i in range(ROUNDS):
        taught, bounds = _taught_means(rows, models, SHARE * (i + 1), good)
        # What the other view says counts as much as the given labels if it is always right, and not at all if it guesses.
        trust = {v: _trust(models[t].logit(known[t][aside]), labels[aside], bounds[v]) for v, t in zip(VIEWS, reversed(VIEWS))}
        models = fitted({v: [(a + trust[v] * b) / (1 + trust[v]) for a, b in zip(own[v], taught[v])] for v in VIEWS})
    return {v: _calibrated(models[v], known[v][aside], labels[aside]) for v in VIEWS}


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Score every document: one row (id, ``score``, ``content_score``, ``metadata_score``) per row of ``docs``.

    Scores lie between 0 and 1, higher for likelier good documents; ``score``
    combines the calibrated views by the sum of their log-odds about the
    share of good labels. The views exchange labels over all documents. At
    most ``LABELLED`` labelled documents of each class are used. Null texts
    count as empty, null metadata is a value of its own. Labels other than 0
    and 1 are ignored. If all labelled documents are of one class, every score
    is that class; without any it is 0.5. Repeated rows and null ids keep a
    row each.
    """
    prepare(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        F.array(*[F.col(c).cast("string") for c in metadata]).cast("array<string>").alias("values"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip([t or "" for t in batch["text"].to_pylist()], batch["values"].to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([_stored(content_view(t)) for t, _ in pairs], pa.binary()),
                 pa.array([_stored(metadata_view(t, v)) for t, v in pairs], pa.binary())], ["id", *VIEWS])

    rows = stage(source.mapInArrow(look, f"id {kind}, content binary, metadata binary"), "quality-features")
    given = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in given.groupBy("label").count().collect()}
    sample = given.sampleBy("label", {label: min(1.0, LABELLED / n) for label, n in sizes.items()}, 3)
    # The sample's size is bounded, so it goes to the documents.
    known = rows.join(F.broadcast(sample), "id").select("label", *VIEWS).orderBy("label", *VIEWS).toArrow() if sizes else None
    found = np.array(known["label"].to_pylist() if known else [])
    if len(set(found.tolist())) < 2:
        same = F.lit(float(found[0]) if len(found) else 0.5)
        return rows.select(F.col("id").alias(id_col), *[same.alias(c) for c in ("score", "content_score", "metadata_score")])
    models = co_train(rows, {v: _matrix(known[v]) for v in VIEWS}, found)
    share = float(np.mean(found))
    score = partial(_scores, models=models, prior=float(np.log(share / (1 - share))))
    scored = rows.mapInArrow(score, f"id {kind}, score double, content_score double, metadata_score double")
    return scored.withColumnRenamed("id", id_col)


def _scores(batches: Iterator[pa.RecordBatch], models: dict[str, Linear], prior: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (models[v].logit(_matrix(batch[v])) for v in VIEWS)
            scores = [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for x in (a + b - prior, a, b)]
            yield pa.RecordBatch.from_arrays([batch["id"], *scores], ["id", "score", "content_score", "metadata_score"])
