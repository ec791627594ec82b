"""Reject texts that compress far better or worse than prose, and texts that plain counts give away."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.staging import prepare

#: Compressed share of a text by its length in bytes: from this length on, the least and the most that pass.
#: Shorter texts are not judged: the format's own bytes weigh too much.
BANDS = ((128, 0.30, 1.00), (512, 0.22, 0.80), (2048, 0.18, 0.70), (16_384, 0.12, 0.65))
#: Size of the fixed chunks in bytes (the last one ends with the text and may overlap the one before), the band they must keep, and the share that may leave it.
CHUNK, CHUNK_BAND, CHUNKS_OUT = 2048, (0.18, 0.70), 0.34
#: Words below which a text fails, and the percentage of words in repeated windows above which it fails.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_window_words(words: list[bytes], window: int = 3) -> int:
    """Words that stand in a window of ``window`` words found twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = codes[: len(codes) - window + 1]
    for i in range(1, window):
        _, keys = np.unique(keys, return_inverse=True)
        keys = keys * len(numbers) + codes[i : len(codes) - window + 1 + i]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for i in range(window):
        covered[i : len(covered) - window + 1 + i] |= counts[inverse] > 1
    return int(covered.sum())


def counts_of(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines with a word, and words in repeated windows."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, _SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def compression(text: str, coder: zstandard.ZstdCompressor) -> tuple[float | None, float | None, bool]:
    """Compressed share of the whole text, share of its chunks outside their band, and whether both pass."""
    raw = text.encode("utf-8", "surrogatepass")
    band = next((b for b in reversed(BANDS) if len(raw) >= b[0]), None)
    if band is None:
        return None, None, True
    whole = len(coder.compress(raw)) / len(raw)
    starts = list(range(0, len(raw) - CHUNK + 1, CHUNK))
    if starts and len(raw) % CHUNK:
        starts.append(len(raw) - CHUNK)
    chunks = [len(coder.compress(raw[i : i + CHUNK])) / CHUNK for i in starts]
    out = sum(not CHUNK_BAND[0] <= c <= CHUNK_BAND[1] for c in chunks) / len(chunks) if chunks else 0.0
    return whole, out, band[1] <= whole <= band[2] and out <= CHUNKS_OUT


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text: one row per row of ``docs``.

    Columns: the id, five counts (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), ``base_failed`` (too few words or
    too many in repeated windows), ``ratio`` (compressed share; null for
    texts too short to judge), ``chunks_out`` (share of chunks outside their
    band) and ``kept``. A null text is empty and fails for its length.
    Repeated rows and null ids keep a row each; other columns are not read.
    """
    prepare(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch["text"]]
            counts = np.array([counts_of(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            ratios = [compression(t, coder) for t in texts]
            columns = [pa.array([r[i] for r in ratios], kind) for i, kind in enumerate((pa.float64(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c) for c in counts.T), *columns],
                ["id", *COUNTS, "ratio", "chunks_out", "in_band"])

    kind = source.schema["id"].dataType.simpleString()
    judged = source.mapInArrow(
        run, f"id {kind}, {', '.join(f'{f} long' for f in COUNTS)}, ratio double, chunks_out double, in_band boolean")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return judged.select(
        F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), "ratio", "chunks_out",
        (~failed & F.col("in_band")).alias("kept"))
