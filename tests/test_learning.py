"""Models on planted signals: unjudged texts help, corrected scores are honest, languages are named."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens.operators.calibration import calibrated, reliability
from newslens.operators import language
from newslens.operators.language import LanguageProfiles
from newslens.operators.unjudged import as_classifier, learn, share_right, word_features
from newslens.plans.languages import documents_language
from newslens.plans.models import judging_learning_curve, train_sentiment_classifier
from newslens.sources.feeds import ENGLISH
from newslens.sources.tables import read_table

LABELS = ("positive", "negative", "neutral")


def planted(rng, label):
    """A made-up text: 12 of the 60 words of its label, and 20 words that tell nothing."""
    return " ".join(rng.choices([f"{label[:3]}{i}" for i in range(60)], k=12) + rng.choices([f"w{i}" for i in range(300)], k=20))


def test_unjudged_texts_help_where_few_are_judged(spark):
    rng = random.Random(1)

    def rows(n, judged):
        return [(planted(rng, label), label if judged else None) for label in LABELS for _ in range(n)]

    few, many, test = (word_features(spark.createDataFrame(r, "text string, label string"), 128) for r in (rows(2, True), rows(150, False), rows(60, True)))
    alone, helped = share_right(learn(few), test), share_right(learn(few, many), test)
    assert helped > 0.9 and helped > alone + 0.05
    scored = as_classifier(learn(few, many), 128).score(spark.createDataFrame([(planted(rng, "negative"),), ("",)], "text string"), ENGLISH)
    assert [r.sentiment.result for r in scored.collect()] == ["Negative", None]


def test_learning_curve_has_the_examples_of_the_classifier(spark, sf001):
    curve = {(r.model, r.percent): r for r in judging_learning_curve(spark, sf001).collect()}
    whole = {r.model: (r.train_documents, r.test_documents) for r in train_sentiment_classifier(spark, sf001).collect()}
    assert {m: (curve[m, 100].train_documents, curve[m, 100].test_documents) for m in whole} == whole
    assert all(curve[m, 12].train_documents <= curve[m, 25].train_documents <= curve[m, 50].train_documents for m in whole)


def pooled(points):
    """Plain isotonic regression: merge neighbours as long as a later one is lower."""
    at = {}
    for x, hit in points:
        at.setdefault(x, []).append(hit)
    blocks = []
    for x in sorted(at):
        blocks.append(([x], at[x]))
        while len(blocks) > 1 and sum(blocks[-2][1]) / len(blocks[-2][1]) >= sum(blocks[-1][1]) / len(blocks[-1][1]):
            later = blocks.pop()
            blocks[-1] = (blocks[-1][0] + later[0], blocks[-1][1] + later[1])
    return {x: sum(hits) / len(hits) for xs, hits in blocks for x in xs}


def test_calibration_equals_plain_regression_and_closes_the_gap(spark):
    """Made-up scores that are right less often than they claim."""
    rng = random.Random(2)
    rows = []
    for _ in range(4000):
        confidence = round(rng.uniform(0.34, 1), 2)
        rows.append(("m", confidence, rng.random() < confidence**3, rng.random() < 0.4))
    rows += [("m", 0.1, True, True), ("only tested", 0.5, True, True)]
    examples = spark.createDataFrame(rows, "model string, confidence double, hit boolean, held_out boolean")
    found = calibrated(examples)
    steps = pooled([(c, h) for _, c, h, held in rows if not held])
    got = {(r.model, r.confidence): r.corrected for r in found.collect()}
    assert got.keys() == {("m", c) for m, c, _, held in rows if held and m == "m"}
    for (_, confidence), corrected in got.items():
        assert corrected == pytest.approx(steps[max((x for x in steps if x <= confidence), default=min(steps))])
    bins = sorted(reliability(found).collect(), key=lambda r: r.bin)
    assert sum(r.documents for r in bins) == sum(held for m, _, _, held in rows if m == "m")
    assert [r.corrected for r in bins] == sorted(r.corrected for r in bins)
    big = [r for r in bins if r.documents > 100]
    assert max(abs(r.corrected - r.observed) for r in big) < 0.1 < max(abs(r.confidence - r.observed) for r in big)


def test_calibration_without_examples(spark):
    none = spark.createDataFrame([], "model string, confidence double, hit boolean, held_out boolean")
    assert reliability(calibrated(none)).count() == 0


def test_languages_of_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    named = documents_language(spark, sf001).join(docs, "doc_id").where(F.char_length("text") >= 100)
    assert named.agg(F.avg((F.col("lang") == F.col("language")).cast("int"))).first()[0] >= 0.97


def test_language_depends_on_letters_only(spark, sf001):
    profiles = LanguageProfiles.learn(read_table(spark, sf001, "documents"))
    texts = ["Der Hund und die Katze gehen nicht über die Straße", "the dog and the cat are not in the street", None, "", " 12 + 3! ", "a"]
    german = "Die Regierung hat das Gesetz nicht beschlossen. " * 3
    mixed = german + "the cat"
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, mixed])], "i int, text string").coalesce(1)

    def names(text):
        return [r[0] for r in frame.orderBy("i").select(profiles.language(text)).collect()]

    got = names(F.col("text"))
    assert got[:2] == ["de", "en"] and got[2:5] == [None] * 3 and got[5] in ("de", "en", "es", "fr") and got[6] == "de"
    assert names(F.lower("text")) == got == names(F.concat(F.lit("\n\t  "), "text", F.lit("  ")))


def test_memory_for_languages_does_not_grow_with_the_batch():
    words = pa.array([" some made up words", None, ""] * 2000 + [" a longer text" * 200] * 4000)
    zeros = pa.array([0] * len(words), pa.int32())
    batch = pa.record_batch({"half": zeros, "lang": zeros, "words": words})
    tracemalloc.start()
    n = sum(sum(counted["n"].to_pylist()) for counted in language._count([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == sum(len(w) for w in words.to_pylist() if w)
    assert peak < 100e6
