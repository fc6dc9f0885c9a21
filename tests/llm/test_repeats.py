"""Repeated bytes and passages against plain rules that look at every window."""

import hashlib
import random
import re

import numpy as np
import pytest

from newslens.llm.lempel_ziv_dedup import greedy_factors, remove_repeated_passages
from newslens.llm.suffix_dedup import MOST_SYMBOLS, remove_repeated_bytes, repeated_windows, suffix_order

DOCS = "doc_id long, text string, found string"


def plain_rule(docs, size):
    """Which symbols go, when every window is looked up in a set."""
    seen, out = set(), {}
    for doc, symbols in sorted(docs.items()):
        gone = [False] * len(symbols)
        for i in range(len(symbols) - size + 1):
            window = tuple(symbols[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[doc] = gone
    return out


def texts():
    """Made-up texts that share passages of many lengths, with odd cases among them."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (15, 19, 20, 21, 40, 90)]
    docs = {i: " ".join(rng.choice([prose(rng.randint(1, 40)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))) for i in range(60)}
    docs |= {60: None, 61: "", 62: " \t\n", 63: docs[7], 64: docs[7], 65: "ab " * 700, 66: "x" * 900, 67: "ab " * 650, 68: "é" * 99, 69: docs[9] + " " + docs[9]}
    docs |= {i: f"{shared[4]} {prose(12)}" for i in range(70, 110)}
    # Short texts that repeat only themselves, and no other text.
    docs |= {110: "lonely words which repeat themselves " * 4, 111: "short phrases return again today " * 5, 112: "no " * 24, 113: "u" * 120}
    return docs


@pytest.mark.parametrize("together", [10_000, 5])
def test_bytes_match_a_look_at_every_window(table, together):
    docs = texts()
    gone = plain_rule({k: (v or "").encode() for k, v in docs.items()}, 100)
    got = {r.doc_id: r for r in remove_repeated_bytes(table([(k, v, "") for k, v in docs.items()], DOCS), together=together).collect()}
    assert len(got) == len(docs)
    for doc, text in docs.items():
        data = (text or "").encode()
        kept = bytes(b for b, g in zip(data, gone[doc], strict=True) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone[doc])))
        assert (got[doc].n_bytes, got[doc].n_removed, got[doc].n_spans, bytes(got[doc].kept)) == (len(data), sum(gone[doc]), runs, kept), doc


def test_passages_match_a_look_at_every_window(table):
    docs = texts()
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", v or "") for k, v in docs.items()}
    gone = plain_rule(words, 20)
    got = {r.doc_id: r for r in remove_repeated_passages(table([(k, v, "") for k, v in docs.items()], DOCS)).collect()}
    assert len(got) == len(docs)
    for doc in docs:
        kept = " ".join(w for w, g in zip(words[doc], gone[doc], strict=True) if not g)
        assert (got[doc].n_words, got[doc].n_removed, got[doc].kept) == (len(words[doc]), sum(gone[doc]), kept), doc
        assert (got[doc].n_factors > 0) == (sum(gone[doc]) > 0)


def greedy_parse(docs, size):
    """Which words go by a plain parse: from the left, take the longest stretch that also begins earlier, if it is long enough.

    A factor may begin up to ``size - 1`` words before the end of the one before.
    """
    order = sorted(docs)
    places, gone = {}, {}
    for doc in order:
        words = docs[doc]
        own, gone[doc], i, parsed = [tuple(words[j : j + size]) for j in range(len(words) - size + 1)], [False] * len(words), 0, 0
        for j, window in enumerate(own):
            places.setdefault(window, []).append((doc, j))
        while i < len(own):
            length = 0
            for other, j in places[own[i]]:
                if (other, j) >= (doc, i):
                    break
                n = size
                while i + n < len(words) and j + n < len(docs[other]) and words[i + n] == docs[other][j + n]:
                    n += 1
                length = max(length, n)
            if length:
                gone[doc][i : i + length] = [True] * length
                parsed = i + length
            i = max(i + 1, parsed - size + 1)
    return gone


def test_passages_match_a_plain_greedy_parse(table):
    docs = texts()
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", v or "") for k, v in docs.items()}
    gone = greedy_parse(words, 20)
    for r in remove_repeated_passages(table([(k, v, "") for k, v in docs.items()], DOCS)).collect():
        assert r.kept == " ".join(w for w, g in zip(words[r.doc_id], gone[r.doc_id], strict=True) if not g), r.doc_id


def test_factors_share_no_word_and_long_ones_stay_whole():
    at = np.array([0, 50, 50, 120])
    runs = [  # document, first window, windows, reference
        (0, 0, 5, 7, 0), (0, 5, 6, 7, 5), (0, 12, 3, 8, 40), (2, 1, 1, 0, 3), (2, 30, 9, 0, 3), (2, 69, 4, 0, 3),
    ]
    row, start, n, ref_doc, ref_start = np.array(runs).T
    begin, end = greedy_factors(at, row, {"start": start, "n": n, "ref_doc": ref_doc, "ref_start": ref_start}, 10)
    assert list(zip(begin, end)) == [(0, 20), (20, 24), (51, 61), (80, 98)]


@pytest.mark.parametrize("window", [320, 1000])
def test_long_windows_that_differ_near_their_end(table, window):
    rng = random.Random(window)
    start = "".join(rng.choices("abcdefgh", k=window - 3))
    docs = {i: f"{start}{i % 7:03d}{'tail' * (i % 3)}" for i in range(30)}
    gone = plain_rule({k: v.encode() for k, v in docs.items()}, window)
    got = {r.doc_id: r.n_removed for r in remove_repeated_bytes(table([(k, v, "") for k, v in docs.items()], DOCS), window=window).collect()}
    assert got == {k: sum(v) for k, v in gone.items()}


def test_too_many_symbols_are_refused():
    with pytest.raises(ValueError, match="too many"):
        suffix_order(np.ones(MOST_SYMBOLS + 1, np.int64), 1)


def test_texts_of_one_id_that_differ_in_length(table):
    text = " ".join(f"made{i}" for i in range(90))
    rows = [(1, text, None), (2, text, None), (2, "short", None), (2, None, None)]
    assert sorted(r.n_words for r in remove_repeated_passages(table(rows, DOCS)).collect()) == [0, 1, 90, 90]
    assert remove_repeated_bytes(table(rows, DOCS)).count() == 4


def test_rows_without_an_id_and_rows_given_twice_keep_their_text(table):
    text = "made up for this test " * 1 + " ".join(map(str, range(200)))
    rows = [(None, text, None), (5, text, None), (5, text, None), (9, text, None)]
    got = sorted((r.doc_id or 0, r.n_removed == 0) for r in remove_repeated_bytes(table(rows, DOCS)).collect())
    assert got == [(0, True), (5, True), (5, True), (9, False)]
    got = sorted((r.doc_id or 0, r.n_removed == 0) for r in remove_repeated_passages(table(rows, DOCS)).collect())
    assert got == [(0, True), (5, True), (5, True), (9, False)]


def test_empty_table(table):
    assert remove_repeated_bytes(table([], DOCS)).count() == 0
    assert remove_repeated_passages(table([], DOCS)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 7, 50, 301, 1000])
def test_suffix_order_sorts_suffixes(n):
    for alphabet in (1, 2, 20):
        symbols = np.random.default_rng(n).integers(1, alphabet + 1, n)
        order = suffix_order(symbols, levels=9)
        assert list(order) == sorted(range(n), key=lambda i: tuple(symbols[i:]))


def test_repeated_windows_are_those_seen_before():
    data = np.frombuffer(hashlib.sha512(b"x").digest() * 3, np.uint8)
    assert list(repeated_windows(data, np.arange(29), 100)) == []
    assert list(repeated_windows(data, np.arange(len(data) - 63), 64)) == list(range(64, len(data) - 63))
