"""Near duplicates against the similarity of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from newslens.llm import jaccard_join
from newslens.llm.groups import connected_groups
from newslens.llm.jaccard_join import near_duplicates, one_of_each, runs_needed

SCHEMA = "doc_id long, text string, class_id string"


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(docs):
    sets = {i: shingles(t) for i, t in docs.items()}
    root = {i: i for i in docs}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    links = {i: set() for i in docs}
    for i in docs:
        for j in docs:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
                if sets[i] != sets[j]:
                    links[i].add(frozenset(sets[j]))
                    links[j].add(frozenset(sets[i]))
    return {i: (top(i), len(links[i])) for i in docs}


def texts():
    """Made-up texts: some alone, some changed in a few words, many times."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(900)]
    docs = {}
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 5, 40, 150, 400]))
        for _ in range(rng.choice([1, 1, 2, 3, 12])):
            changed = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 60))):
                changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs[len(docs)] = rng.choice([" ", ", "]).join(changed)
    return docs | {1000: None, 1001: "", 1002: " .!", 1003: docs[3].upper()}


@pytest.mark.parametrize("together", [1024, 3])
def test_equals_all_pairs(table, together, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED_TOGETHER", together)
    docs = texts()
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(table([(i, t, "") for i, t in docs.items()], SCHEMA)).collect()}
    assert got == plain(docs)


def test_one_of_each_class_stays(table):
    docs = texts()
    kept = one_of_each(table([(i, t, "x") for i, t in docs.items()], SCHEMA))
    assert kept.columns == ["doc_id", "text", "class_id"]
    assert {r.doc_id for r in kept.collect()} == {c for c, _ in plain(docs).values()}


def test_odd_rows(table):
    text = "one two three four five six seven"
    got = near_duplicates(table([(None, text, None), (4, text, None), (4, text, None), (2, text, None)], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [(0, 2, 0), (2, 2, 0), (4, 2, 0), (4, 2, 0)]
    assert near_duplicates(table([], SCHEMA)).count() == 0


def test_runs_grow_with_recall():
    assert runs_needed(0.5) < runs_needed(0.9) < runs_needed(0.999) < 40


def test_connected_groups(table):
    rng = random.Random(1)
    ids = [rng.getrandbits(62) for _ in range(120)]
    chain = [(ids[i], ids[i + 1]) for i in range(59)] + [(ids[60], x) for x in ids[61:100]] + [(ids[100], ids[100]), (None, ids[3])]
    got = {r.node: r.group for r in connected_groups(table(chain, "a long, b long")).collect()}
    assert got == {x: min(part) for part in (ids[:60], ids[60:100]) for x in part}


def test_one_of_each_without_unique_ids(table):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    docs = table([(None, a), (None, a + " end"), (7, b), (3, b), (None, b), (3, c)], "doc_id long, text string")
    left = [(r.doc_id, r.text[0]) for r in one_of_each(docs).collect()]
    assert sorted(left, key=str) == [(3, "b"), (3, "c"), (None, "a")]


def test_rows_are_judged_on_their_own_text(table):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (1, b), (2, a + " end"), (None, b + " end"), (None, b + " end")]
    got = near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in got) == [(0, 1, 1), (0, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1)]


def test_links_of_a_bucket_are_fewer_than_its_sets():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 255, jaccard_join.SIGNATURE, dtype=np.uint8)
    signs = [np.where(rng.random(len(base)) < 0.2, rng.integers(0, 255, len(base), dtype=np.uint8), base).tobytes() for _ in range(400)]
    rows = {"path": pa.array([5] * 400), "turn": pa.array(range(400)), "content": pa.array(range(400)), "signature": pa.array(signs)}
    links = pa.Table.from_batches(jaccard_join._link_buckets(iter([pa.record_batch(rows)])))
    assert 300 < links.num_rows < 400
