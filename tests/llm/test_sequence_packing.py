"""Packed sequences against a plain best-fit decreasing packer; all texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from gridcast.llm import sequence_packing as packing
from gridcast.llm.corpus_jobs import training_sequences

FOLDER = os.environ["TOKENIZER_DIR"]


def sequences_needed(lengths: list[int], capacity: int) -> list[int]:
    """Room left in every sequence after placing one item at a time."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(capacity)
            fits = [len(rooms) - 1]
        best = min(fits, key=rooms.__getitem__)
        rooms[best] -= length
    return sorted(rooms)


def fill(places: list[tuple[int, int, int]], capacity: int) -> list[int]:
    """Room left in every sequence; fails on a gap or an overlap."""
    inside = defaultdict(list)
    for sequence, offset, length in places:
        inside[sequence].append((offset, length))
    rooms = []
    for parts in inside.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
        rooms.append(capacity - end)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(30))
def test_plan_equals_one_at_a_time(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 32, 100])
    lengths = [min(capacity, 1 + int(rng.expovariate(1 / rng.choice([3, 20])))) for _ in range(rng.choice([0, 1, 50, 600]))]
    counts = {n: lengths.count(n) for n in set(lengths)}
    places = []
    for length, item, items, first, per, offset in packing.plan_places(counts, capacity):
        places += [(first + i // per, offset + i % per * length, length) for i in range(items)]
    assert sorted(p[2] for p in places) == sorted(lengths)
    assert fill(places, capacity) == sequences_needed(lengths, capacity)


def test_every_row_is_placed(spark):
    rng = random.Random(1)
    rows = [(i % 90, rng.choice([3, 5, 16, rng.randint(1, 16)]), "x") for i in range(700)] + [(None, None, "y"), (1, 0, None)]
    items = spark.createDataFrame(rows, "item long, length long, offset string").repartition(5)
    got = packing.pack(items, capacity=16)
    assert got.columns == ["item", "length", "sequence_id", "offset"]
    placed = [(r.sequence_id, r.offset, r.length) for r in got.where("length > 0").collect()]
    assert fill(placed, 16) == sequences_needed([n for _, n, _ in rows if n], 16)
    assert [tuple(r)[2:] for r in got.where("length is null or length = 0").collect()] == [(None, None)] * 2
    with pytest.raises(ValueError, match="longer than 15"):
        packing.pack(items, capacity=15)
    assert packing.pack(items.limit(0), capacity=16).count() == 0


def test_ids_equal_those_of_the_json_vocabulary():
    rng = random.Random(2)
    odd = "\x1c\x1f\x85\xa0 ᠎ ​ 　﻿ \t\n\r\x0b'sltdmré1٣२ß\U0001f600中"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["one<|endoftext|>two", "x" * 30000, "don't  stop\n\n now"]
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = packing.encoder(packing.read_vocabulary(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))).encode_to_numpy
    assert [encode(t, allowed_special="all").tolist() for t in texts] == [
        e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_documents_are_cut_and_packed_whole(spark, scratch_dir):
    texts = ["word " * 5000, "word " * 2047, "word " * 2048, "", None, "short one", "short one", "é" * 4095]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = training_sequences(spark, scratch_dir).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert [m[0] for m in mine] == list(range(-(-len(ids) // 2048)))
        assert all(m[2] == 2048 for m in mine[1:]) and sum(m[2] for m in mine) == len(ids)
        for _, start, length, digest in mine:
            assert digest == crc32(b"".join(t.to_bytes(4, "little") for t in ids[start : start + length]))
    fill([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
