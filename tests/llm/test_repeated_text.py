"""Removed passages against a brute-force search; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gridcast.llm import repeated_text


def brute(texts: list[bytes], length: int) -> list[tuple[int, int, int, bytes]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def corpus() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 8))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = text(40), text(120)
    near = [base[:i] + "#" + base[i + 1 :] for i in (5, 150, 300, 420)]
    around = [text(rng.randint(0, 12)) + shared + text(rng.randint(0, 12)) for _ in range(30)]
    return [*around, *near, base, base, "ab" * 300, "x" * 450, "line one of many\n" * 40, shared[:70], shared[:69], "", None,
            "short", text(2000)]


@pytest.mark.parametrize("hot", [20_000, 4])
def test_matches_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_text, "HOT_RUNS", hot)
    texts = corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
            for r in repeated_text.remove_repeats(docs, length=70).collect()}
    expected = brute([(t or "").encode() for t in texts], 70)
    assert [rows[i] for i in range(len(texts))] == expected


def test_no_task_gathers_a_passage_with_many_contexts(spark, monkeypatch):
    gathered, compare = [], repeated_text._repeated_windows

    def watched(slices, length):
        place = [c for c in slices.columns if c in ("gram", "part")]
        gathered.append(max([r["count"] for r in slices.groupBy(*place).count().collect()], default=0))
        return compare(slices, length)

    monkeypatch.setattr(repeated_text, "HOT_RUNS", 10)
    monkeypatch.setattr(repeated_text, "_repeated_windows", watched)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared = text(90)
    texts = [text(60) + shared + text(60) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_text.remove_repeats(docs, length=70).collect()}
    assert [got[i] for i in range(200)] == brute([t.encode() for t in texts], 70)
    assert max(gathered) <= 10


def test_texts_longer_than_a_piece_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 500)
    texts = corpus()
    ids = [1, 1, None] + list(range(10, 10 + len(texts) - 3))
    docs = spark.createDataFrame([(i, t, "k") for i, t in zip(ids, texts)], "doc_id long, text string, key string")
    got = sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                 for r in repeated_text.remove_repeats(docs, length=70).collect())
    assert got == sorted(brute([(t or "").encode() for t in texts], 70))


def test_empty_table(spark):
    assert repeated_text.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
