"""Collocations against plain counting; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from gridcast.llm.collocations import mine_collocations


def plain(rows: list[tuple], least: int, top: int, covered: int) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = []
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(a, inner[p[i : i + size]])
        for p, a in candidates.items():
            if p in inner and 100 * inner[p] >= covered * a:
                continue
            score, _, left, right = min(
                (2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def corpus() -> list[tuple]:
    rng = random.Random(8)
    words = ["the", "of", "New", "York", "état", "中文", "x-ray", " ", "ÄB", "a'b", *"bcdefgh"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "en", "fr", None]), text + rng.choice(["", "new york city hall", " of the", "the of the of"])))
    return [*rows, ("en", None), ("en", ""), ("de", "only once"), ("und", "the of the of " * 20), *[("fr", "one line for all of us")] * 50]


@pytest.mark.parametrize(("least", "top", "slots"), [(3, 10_000, 1 << 16), (3, 10_000, 8), (12, 5, 1 << 12), (30, 2000, 1 << 20)])
def test_equals_plain_counting(spark, least, top, slots):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(7)
    got = mine_collocations(docs, least=least, top=top, slots=slots)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, least, top, 80)


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], "lang string, text string"), slots=1 << 16).count() == 0
