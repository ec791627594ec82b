"""Quality scores with few, one-sided or no labels; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from gridcast.llm import quality_cotraining as quality

DOCS = "doc_id long, text string, lang string, source string, content string, label string, metadata string"


def _documents(spark, n: int):
    rng = random.Random(1)
    text = lambda poor: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) + "#$" * (poor and rng.random() < 0.7) for _ in range(40))
    rows = [(i, text(i % 3 == 0), "en", "spam" if i % 3 == 0 and i % 2 else "site", "x", "y", "z") for i in range(n)]
    return spark.createDataFrame(rows, DOCS)


def _labels(spark, labels: dict):
    return spark.createDataFrame(list(labels.items()), "doc_id long, quality int")


def test_three_poor_labels_among_many(spark):
    docs = _documents(spark, 900)
    labels = {i: 1 for i in range(600) if i % 3} | {0: 0, 3: 0, 6: 0} | {9: None, 12: 7}
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, _labels(spark, labels)).collect()}
    ranked = sorted((i for i in range(600, 900)), key=scores.get)
    assert sum(i % 3 == 0 for i in ranked[:100]) > 90


@pytest.mark.parametrize("labels, score", [({1: 1, 2: 1}, 1.0), ({3: 0}, 0.0), ({}, 0.5), ({99: 1}, 0.5)])
def test_labels_of_one_class_or_none(spark, labels, score):
    rows = quality.score_quality(_documents(spark, 10), _labels(spark, labels)).collect()
    assert len(rows) == 10 and {(r.score, r.content_score, r.metadata_score) for r in rows} == {(score,) * 3}


def test_empty_table(spark):
    got = quality.score_quality(_documents(spark, 3).limit(0), _labels(spark, {1: 1, 2: 0}))
    assert got.columns == ["doc_id", "score", "content_score", "metadata_score"] and got.count() == 0


def test_all_documents_take_part(spark, monkeypatch):
    """The sums that teach the views cover every document, not a sample."""
    seen, summed = [], quality._summed
    monkeypatch.setattr(quality, "_summed", lambda parts: seen.append(summed(parts)) or seen[-1])
    quality.score_quality(_documents(spark, 500), _labels(spark, {i: int(i % 3 > 0) for i in range(60)})).count()
    assert [n for n, _ in seen[0].values()] == [500] * (quality.PAIRS + 1)
    taught = seen[2 + quality.ROUNDS - 1]
    assert sum(n for n, _ in taught.values()) >= 2 * 500 * quality.SHARE * quality.ROUNDS * 0.8


def test_sums_take_one_job_at_any_number_of_partitions(spark):
    """A job per partition would take minutes where a session shuffles to hundreds."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    tracker = spark.sparkContext.statusTracker()
    jobs = lambda: set(tracker.getJobIdsForGroup(None))
    parts = spark.range(1000).selectExpr("id % 5 AS key", "2L AS n", "unhex('000000000000F03F') AS total")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        earlier = jobs()
        sums = quality._summed(parts)
        assert len(jobs() - earlier) <= 2
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {key: (n, total.tolist()) for key, (n, total) in sums.items()} == {key: (400, [200.0]) for key in range(5)}
