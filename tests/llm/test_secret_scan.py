"""Known credential forms against a plain search; all credentials are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from gridcast.llm import corpus_jobs, secret_scan

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _plain(text: str) -> list[tuple[int, int, int, str]]:
    """(start, place in the order of kinds, end, kind) of every known form."""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def _texts() -> list[str | None]:
    draw = random.Random(5)
    token = lambda: "".join(draw.choice("abcdef0123456789ABCXYZ") for _ in range(draw.randint(3, 45)))
    lead = ["password=", "Token : '", "api_key=", "AKIA", " ", "\n", "é𝄞 ", "-", "secret=" + "0a" * 14 + " "]
    texts = ["".join(draw.choice(lead) + token() for _ in range(n)) for n in (1, 2, 5, 255, 256, 257, 1500)]
    return [None, "", "no secrets here", *texts, texts[2]]


def test_known_forms_equal_a_plain_search(spark, scratch_dir):
    texts = _texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        os.path.join(scratch_dir, "documents.parquet"))
    got = {r.doc_id: r for r in corpus_jobs.secrets(spark, scratch_dir).collect()}
    assert len(got) == len(texts)
    for doc_id, text in enumerate(texts):
        spans = _plain(text or "")
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        row = got[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(listed) <= set(row.spans.split(",")) | {""}
        # Further tokens stand clear of the known forms.
        for kind, start, end in (s.split(":") for s in row.spans.split(",") if s):
            if kind == "random":
                assert all(int(end) <= s[0] or s[2] <= int(start) for s in spans)


def test_masked_texts_keep_the_rest(spark):
    texts = [t for t in _texts() if t]
    masked = secret_scan.mask_secrets(spark.createDataFrame(list(enumerate(texts)), "n long, text string"), mask="\x00")
    for n, text in masked.collect():
        covered = bytearray(len(texts[n]))
        for start, _, end, _ in _plain(texts[n]):
            covered[start:end] = b"\x01" * (end - start)
        # No character of a known form is left, and what is left stands in the text in order.
        clear = iter(c for c, hidden in zip(texts[n], covered) if not hidden)
        assert all(c in clear for c in text.replace("\x00", "")), n


def test_running_values_in_blocks(spark):
    values = [(i * 37) % 101 for i in range(3 * secret_scan.BLOCK + 5)]
    row = spark.createDataFrame([(values, [])], "long array<int>, none array<int>").select(
        secret_scan._running(F.col("long"), lambda a, b: a + b), secret_scan._running(F.col("long"), F.greatest),
        secret_scan._running(F.col("none"), F.greatest)).first()
    assert row[0] == [sum(values[: i + 1]) for i in range(len(values))]
    assert row[1] == [max(values[: i + 1]) for i in range(len(values))]
    assert row[2] == []
