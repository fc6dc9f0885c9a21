"""Benchmark passages in documents against a plain search for every window."""

import random
import re

from newslens.llm.decontaminate import clean_documents, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items):
    doc, hit, found = words(text), set(), set()
    for item, content in items:
        own = words(content)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_matches_a_plain_search(table):
    rng = random.Random(3)
    vocabulary = ["a", "B", "c9", "Été", "été", "ÄB", "d"] + [f"w{i}" for i in range(60)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.randint(5, 40))) for i in range(40)] + [(40, "Unique-pair"), (41, "w1"), (42, None), (43, ".,!"), (44, prose(13)), (10, prose(20)), (45, "a a a a a a a a a a a a a a a")]
    docs = []
    for i in range(150):
        parts = [prose(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            own = items[rng.randrange(len(items))][1] or ""
            cut = own.split(" ")[rng.randint(0, 3) :][: rng.randint(8, 60)]
            parts += [", ".join(cut).upper() if rng.random() < 0.2 else " ".join(cut), prose(rng.randint(0, 9))]
        docs.append((i, "\n".join(parts), None))
    docs += [(500, None, None), (501, "", None), (502, "unique, PAIR", None), (None, items[44][1], None), (3, "a " * 900, None)]
    got = find_contamination(table(docs, "doc_id long, text string, items string"), table(items, "item_id long, text string")).collect()
    expected = sorted((str(i), *plain(t, items)) for i, t, _ in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == expected


def test_each_copy_of_a_row_is_judged_from_its_known_places(table):
    """Made-up texts: the item whole, with a word in its midst, cut at both ends, and copies of a row."""
    item = [f"w{i}" for i in range(15)]
    texts = [" ".join(words) for words in (["x", *item, "y"], [*item[:7], "x", *item[7:]], item[1:14], item[:12], ["w3", "w4", "w5", "x", *item])]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0]), (0, texts[3]), (None, texts[2]), (None, texts[2]), (None, None)]
    found = find_contamination(table(rows, "doc_id long, text string"), table([(7, " ".join(item))], "item_id long, text string"))
    assert "regexp_extract_all" not in found._jdf.queryExecution().executedPlan().toString()  # texts stay where they were read
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == sorted((str(i), *plain(t, [(7, " ".join(item))])) for i, t in rows)


def test_empty_tables(table):
    docs, none = table([(1, "some words")], "doc_id long, text string"), table([], "item_id long, text string")
    assert [tuple(r) for r in find_contamination(docs, none).collect()] == [(1, 2, 0, [])]
    assert find_contamination(table([], "doc_id long, text string"), none).count() == 0


def test_cleaning_judges_every_row_on_its_own_text(table):
    item, clean = " ".join(f"w{i}" for i in range(20)), "nothing of that kind"
    docs = table([(None, item), (None, clean), (1, item), (1, clean), (2, None)], "doc_id long, text string")
    left = clean_documents(docs, table([(1, item)], "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in left) == [("1", clean), ("2", "None"), ("None", clean)]
