"""Spelling variants against a comparison of all words."""

import random
import re
import zlib
from collections import Counter

import pytest

from newslens.llm.spelling import document_spelling_variants, near_words, spelling_variants
from newslens.sources.tables import read_table


def edits(word, letters):
    """All strings with one letter deleted, replaced or inserted."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}
    return out - {word}


def plain(docs, one_in=97):
    count = Counter()
    for i, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            at = h % len(run)
            count[run if h % one_in else run[:at] + run[at + 1 :]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    letters = sorted({c for w in count for c in w})
    form, out = {}, {}
    for w, n in count.items():
        near = edits(w, letters) & count.keys()
        best = min(near, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= 2 * n else None
        out[w] = len(near)
    result = set()
    for w, n in count.items():
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, n, out[w], count[form[w]] if form[w] else None))
    return result


@pytest.mark.parametrize("parts", [3, 6])
def test_equals_all_pairs(table, parts):
    """Made-up words over few letters, so that many are near each other, in very uneven numbers."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeÀÿzß", k=rng.randint(4, 9))) for _ in range(150)]
    words += [rng.choice(sorted(edits(w, "abcdé"))) for w in words for _ in range(3)]
    text = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=800)) for _ in range(20)]
    docs = [*enumerate(text), (None, text[0]), (None, None), (7, ""), (7, text[3].upper()), (8, "x" * 3000 + " " + "x" * 2999)] * 2
    got = [tuple(r) for r in spelling_variants(table([(*d, "w") for d in docs], "doc_id long, text string, word string"), 5, parts).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, 5)


def test_near_words_are_one_letter_apart(table):
    words = ["apple", "apples", "applé", "paple", "appl", "aple", "applesx", "maple"]
    got = {tuple(r) for r in near_words(table([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if b in edits(a, "aelmpsxé")}


def test_empty_table(table):
    assert spelling_variants(table([], "doc_id long, text string")).count() == 0


def test_documents(spark, data_001):
    got = {tuple(r) for r in document_spelling_variants(spark, data_001).collect()}
    assert got == plain([tuple(r) for r in read_table(spark, data_001, "documents").select("doc_id", "text").collect()])
