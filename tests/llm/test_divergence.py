"""Source distances and typical terms against a plain count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from newslens.llm import divergence
from newslens.llm.divergence import document_source_divergence, source_divergence
from newslens.sources.tables import read_table


def plain(docs, least, top):
    words, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        words[lang, source].update(terms)
        held[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        whole = Counter()
        for s in sources:
            whole.update(words[lang, s])

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        every, own = shares(whole), {s: shares(words[lang, s]) for s in sources}
        for s in sources:
            far = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(far, 1)}
            more = sorted((every[t] - own[s][t], t.encode()) for t in kept if words[lang, s][t] and own[s][t] > every[t])
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(more[:top], 1)}
    return out


@pytest.mark.parametrize("tile,bits", [(32, 16), (2, 3)])
def test_equals_plain_count(table, tile, bits, monkeypatch):
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "BLOCK_BITS", bits)
    rng = random.Random(4)
    docs = [(None, None, None), ("xx", "alone", "1 2 3"), ("de", "quiet", None), ("de", "quiet2", "!"), ("de", None, "Straße É")]
    for _ in range(300):
        words = rng.choices(["The", "the", "Über", "über", "É", "é", "don't", "日本", *(f"w{chr(97 + i)}" for i in range(26))], k=rng.randint(0, 60))
        docs.append((rng.choice(["de", "en", None]), f"s{min(rng.randint(0, 9), 6)}", rng.choice([" ", "\n", "-"]).join(words)))
    frame = table([(*d, "x", 1) for d in docs], "lang string, source string, text string, term string, n int")
    got = [tuple(r) for r in source_divergence(frame, 8, 5).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(docs, 8, 5)


def test_empty_table(table):
    assert source_divergence(table([], "lang string, source string, text string")).count() == 0


def test_documents(spark, data_001):
    got = {tuple(r) for r in document_source_divergence(spark, data_001).collect()}
    docs = read_table(spark, data_001, "documents").select("lang", "source", "text").collect()
    assert got == plain([tuple(r) for r in docs], 30, 50)
