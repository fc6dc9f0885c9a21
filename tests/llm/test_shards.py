"""Shards against a plain best fit, and the laws that they keep."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from newslens.llm import shards
from newslens.llm.shards import best_fit, document_shards, even_fit, shard_documents


def plain_best_fit(sizes, capacity):
    room, out = [], []
    for size in sizes:
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        i = min(fits)[1] if fits else len(room)
        if not fits:
            room.append(max(capacity, size))
        room[i] -= size
        out.append(i)
    return out


def test_best_fit_equals_plain_search():
    rng = random.Random(5)
    for _ in range(60):
        sizes = sorted((rng.randint(1, rng.choice([5, 40, 120])) for _ in range(rng.randint(0, 300))), reverse=True)
        assert best_fit(sizes, 100) == plain_best_fit(sizes, 100)


def test_even_shards():
    assert Counter(even_fit([5] * 16, 8)) == dict.fromkeys(range(8), 2)
    assert even_fit([100, 3, 3, 2, 2], 3) == [0, 1, 2, 1, 2]
    assert even_fit([], 4) == [] and even_fit([7], 4) == [0]


def check(rows, docs):
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    together = defaultdict(set)
    for r in rows:
        together[r.text_crc32, r.size].add(r.shard)
    assert all(len(s) == 1 for s in together.values())


@pytest.mark.parametrize("pieces", [1000, 20])
def test_documents_with_copies_and_odd_rows(table, pieces, monkeypatch):
    """Made-up texts: a third are one text, some have no id, no text or both."""
    monkeypatch.setattr(shards, "PIECES", pieces)
    monkeypatch.setattr(shards, "NUMBERED_TOGETHER", 50)
    rng = random.Random(2)
    docs = [(i, "ü" * rng.randint(0, 90) + str(rng.randint(0, 200))) for i in range(400)] + [(i, "copy " * 9) for i in range(400, 600)]
    docs += [(None, None), (None, None), (3, ""), (3, None), (None, "x" * 500)]
    frame = table([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, shard int, slot int")
    rows = shard_documents(frame, 4).collect()
    check(rows, docs)
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) <= 1.05 * min(size.values()) + max(r.size for r in rows)
    few = shard_documents(frame, capacity=10_000).collect()
    check(few, docs)
    assert len({r.shard for r in few}) <= 1.23 * sum(r.size for r in few) / 10_000 + 1


def test_empty_table_and_wrong_arguments(table):
    empty = table([], "doc_id long, text string")
    assert shard_documents(empty, 8).count() == 0
    for wrong in ({}, {"shards": 2, "capacity": 3}, {"shards": 0}):
        with pytest.raises(ValueError):
            shard_documents(empty, **wrong)


def test_eight_even_shards(spark, data_001):
    rows = document_shards(spark, data_001).collect()
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert sorted(size) == list(range(8)) and max(size.values()) < 1.01 * min(size.values())
