"""Queries without exact SQL: approximate results within their bounds, model laws, brute-force checks."""

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens.functions.text import tokenize
from newslens.operators.changes import dedupe_events, has_document
from newslens.operators.classifier import TextClassifierModel
from newslens.operators.keywords import textrank
from newslens.operators.topics import topic_clusters
from newslens.operators.words import explode_clean_words
from newslens.plans import judgments, models, reports
from newslens.plans.common import changes_by_feed, stopwords
from newslens.sources.feeds import ENGLISH, FORUM, GERMAN


@pytest.fixture(params=["sf0.01", "odd"])
def scale_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def within_rank(values, returned, q, tol=0.01):
    """``returned`` is a value whose ascending rank is within tol*n of ceil(q*n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - returned) < 1e-9]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_document_length_quantiles(spark, scale_dir):
    lengths = {}
    docs = reports.current_documents(spark, scale_dir).select("feed", F.size(tokenize(F.col("text"))).alias("n"))
    for row in docs.collect():
        lengths.setdefault(row.feed, []).append(row.n)
    out = {r.feed: r for r in reports.document_length_quantiles(spark, scale_dir).collect()}
    assert set(out) == set(lengths)
    for feed, values in lengths.items():
        r = out[feed]
        assert r.documents == len(values) and r.max_tokens == max(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert within_rank(values, v, q)


def test_ingest_lag_quantiles(spark, scale_dir):
    lags = {}
    for feed, events in changes_by_feed(spark, scale_dir).items():
        rows = dedupe_events(events.select("event_id", "cluster_time", "received_at")).select(
            ((F.unix_micros("received_at") - F.unix_micros("cluster_time")) / 1e6).alias("lag")
        ).collect()
        lags[feed.name] = [r.lag for r in rows]
    for r in reports.ingest_lag_quantiles(spark, scale_dir).collect():
        values = lags[r.feed]
        assert r.events == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert within_rank(values, v, q)


def test_approx_distinct_words_within_five_percent(spark, scale_dir):
    stop = stopwords(spark, scale_dir)
    exact = {}
    for feed, events in changes_by_feed(spark, scale_dir).items():
        docs = dedupe_events(events.where(has_document()).select("event_id", "cluster_time", "full_document.text"))
        words = explode_clean_words(docs.select(F.to_date("cluster_time").alias("day"), "text"), stop, keep=["day"])
        for r in words.groupBy("day").agg(F.countDistinct("word").alias("d")).collect():
            exact[(feed.name, r.day)] = r.d
    got = reports.approx_distinct_words(spark, scale_dir).collect()
    assert got
    for r in got:
        want = exact.get((r.feed, r.day), 0)
        assert abs(r.distinct_words - want) <= 0.05 * want


def test_heavy_hitters_meet_their_bounds(spark, scale_dir):
    events = changes_by_feed(spark, scale_dir, (FORUM,))[FORUM]
    docs = dedupe_events(events.where(has_document()).select("event_id", "full_document.text"))
    counts = Counter(r.word for r in explode_clean_words(docs, stopwords(spark, scale_dir)).collect())
    n = sum(counts.values())
    got = {r.word: r for r in reports.approx_heavy_hitter_words(spark, scale_dir).collect()}
    assert all(r.total == n for r in got.values())
    for word, c in counts.items():
        if c >= 0.005 * n:
            assert word in got
        if c < 0.004 * n:
            assert word not in got
    for word, r in got.items():
        assert abs(r["count"] - counts[word]) <= 0.001 * n


@pytest.fixture(scope="module")
def feed_models(spark, sf001):
    return models.sentiment_models(spark, sf001)


def test_model_scores_are_probabilities_with_labels_of_the_feed(spark, sf001, feed_models):
    for query, labels in (
        (models.german_sentiment_stream, {"positive", "negative", "neutral"}),
        (models.forum_sentiment_stream, {"Positive", "Negative", "Neutral"}),
    ):
        rows = query(spark, sf001).collect()
        assert rows
        for r in rows:
            blank = r.text is None or r.text.strip(" \t\n\x0b\f\r") == ""
            if blank:
                assert r.result is None and r.positive is None
                continue
            total = r.positive + r.negative + r.neutral
            assert abs(total - 1.0) <= 1e-6
            assert all(0.0 <= x <= 1.0 for x in (r.positive, r.negative, r.neutral))
            assert r.result in labels


def test_model_ignores_tokens_after_its_limit(spark, feed_models):
    head = " ".join(f"w{i}" for i in range(GERMAN.token_limit))
    df = spark.createDataFrame([(head + " Krise Krieg",), (head + " Erfolg Freude",)], "text string")
    rows = feed_models.score(df, GERMAN).select("sentiment.*").collect()
    assert rows[0] == rows[1]


def test_model_accuracy_totals_match_lexicon_accuracy(spark, sf001, feed_models):
    def totals(df):
        out = Counter()
        unscored = Counter()
        for r in df.collect():
            out[(r.feed, r.consensus)] += r.documents
            if r.predicted == "unscored":
                unscored[(r.feed, r.consensus)] += r.documents
        return out, unscored

    assert totals(models.model_accuracy_vs_judgments(spark, sf001)) == totals(
        judgments.lexicon_accuracy_vs_judgments(spark, sf001)
    )


def test_model_daily_sentiment_counts_current_documents(spark, sf001, feed_models):
    got = models.model_daily_sentiment(spark, sf001).groupBy("feed").agg(F.sum("documents").alias("n")).collect()
    want = reports.current_documents(spark, sf001).groupBy("feed").count().collect()
    assert {r.feed: r.n for r in got} == {r.feed: r["count"] for r in want}


def test_classifier_learns_a_planted_signal(spark):
    # Made-up texts for the test: a few class words among shared filler words.
    pos, neg, neu = ["sunny", "bright", "happy"], ["storm", "grim", "broken"], ["table", "chair", "paper"]
    rows = []
    for i in range(300):
        cls, words = [("positive", pos), ("negative", neg), ("neutral", neu)][i % 3]
        rows.append((f"filler{i % 7} {words[i % 3]} filler{(i + 3) % 5} {words[(i + 1) % 3]}", cls))
    df = spark.createDataFrame(rows, "text string, label string")
    train, test = df.randomSplit([0.7, 0.3], seed=3)
    model = TextClassifierModel.fit(train, token_limit=128)
    scored = model.score(test, ENGLISH, labels=("positive", "negative", "neutral"))
    acc = scored.agg(F.avg((F.col("sentiment.result") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def dense_textrank(pairs, d=0.85, rounds=200):
    """Plain PageRank over a dict graph, for comparison."""
    w = Counter()
    for a, b in pairs:
        if a != b:
            w[tuple(sorted((a, b)))] += 1
    nodes = sorted({x for e in w for x in e})
    nbr = {v: {} for v in nodes}
    for (a, b), c in w.items():
        nbr[a][b] = c
        nbr[b][a] = c
    score = {v: 1.0 for v in nodes}
    for _ in range(rounds):
        score = {v: (1 - d) + d * sum(c / sum(nbr[u].values()) * score[u] for u, c in nbr[v].items()) for v in nodes}
    return score


def test_textrank_matches_plain_pagerank():
    # Made-up texts of several lengths, which settle after different numbers of steps.
    rng = random.Random(7)
    texts = ["alpha beta gamma alpha delta beta beta epsilon alpha gamma zeta".split(), [], ["one", "two"], ["same", "same"]]
    texts += [rng.choices([f"w{i}" for i in range(rng.randint(2, 40))], k=rng.randint(2, 200)) for _ in range(30)]
    got = textrank(pa.array(texts, pa.list_(pa.string())), k=6).to_pylist()
    for i, words in enumerate(texts):
        want = dense_textrank(list(zip(words, words[1:]))) or dict.fromkeys(words, 0.15)
        best = sorted(want, key=lambda w: (-round(want[w], 7), w))[:6]
        found = [r for r in got if r["text"] == i]
        assert [r["rank"] for r in found] == list(range(1, len(best) + 1))
        assert all(abs(r["score"] - want[w]) < 1e-6 and abs(want[r["word"]] - r["score"]) < 1e-6 for r, w in zip(found, best, strict=True))


def test_topic_clusters_separate_planted_topics(spark):
    # Made-up documents from two disjoint vocabularies.
    sport = ["goal", "match", "team", "league", "coach", "score"]
    money = ["bank", "market", "stock", "price", "trade", "bond"]
    rows = []
    for i in range(60):
        vocab = sport if i % 2 == 0 else money
        rows.append((str(i), " ".join(vocab[(i + j) % 6] for j in range(12))))
    docs = spark.createDataFrame(rows, "id string, text string")
    out = topic_clusters(docs, [], ["id"], k=2, max_iter=50).collect()
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, set()).add(int(r.id) % 2)
    assert len(out) == 60
    assert all(len(kinds) == 1 for kinds in by_topic.values())


def test_topics_do_not_depend_on_how_documents_are_dealt(spark):
    # Made-up documents; some come several times, one has no words.
    rows = [(i, " ".join(f"word{(i % 40) * j % 23}x" for j in range(1, 15))) for i in range(120)] + [(120, "")]
    docs = spark.createDataFrame(rows, "id int, text string")
    one, many = ({r.id: (r.topic, round(r.weight or 0, 4)) for r in topic_clusters(d, [], ["id"], k=3).collect()} for d in (docs.coalesce(1), docs.repartition(7)))
    assert one == many and one[120] == (None, 0)
    assert all(one[i] == one[i % 40] for i in range(120))


def test_train_sentiment_classifier_reports_held_out_accuracy(spark, sf001):
    rows = models.train_sentiment_classifier(spark, sf001).collect()
    assert {r.model for r in rows} == {"de", "en"}
    for r in rows:
        assert r.train_documents > 0 and r.test_documents > 0
        assert 0.0 <= r.accuracy <= 1.0


def test_topic_sentiment_counts_every_current_document(spark, sf0001):
    from newslens.plans import topics

    got = topics.topic_sentiment(spark, sf0001).groupBy("feed").agg(F.sum("documents").alias("n")).collect()
    want = reports.current_documents(spark, sf0001).groupBy("feed").count().collect()
    assert {r.feed: r.n for r in got} == {r.feed: r["count"] for r in want}


def test_classifier_handles_a_class_missing_from_training(spark):
    # Made-up texts for the test: no neutral examples at all.
    rows = [(f"sunny bright day {i}", "positive") for i in range(20)] + [(f"storm grim night {i}", "negative") for i in range(20)]
    model = TextClassifierModel.fit(spark.createDataFrame(rows, "text string, label string"), token_limit=128)
    got = model.score(spark.createDataFrame([("sunny bright",), ("storm grim",)], "text string"), ENGLISH, labels=("positive", "negative", "neutral"))
    results = [r.sentiment.result for r in got.collect()]
    assert results == ["positive", "negative"]
    assert all(abs(r.sentiment.positive + r.sentiment.negative + r.sentiment.neutral - 1) < 1e-6 for r in got.collect())


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, sf001, parts):
    from newslens.operators.sentiment import LexiconModel
    from newslens.operators.words import top_words
    from newslens.sources.tables import read_table

    archive = read_table(spark, sf001, "archive_articles")
    stop = stopwords(spark, sf001)
    base = [tuple(r) for r in top_words(explode_clean_words_counts(archive, stop)).collect()]
    moved = [tuple(r) for r in top_words(explode_clean_words_counts(archive.repartition(parts), stop)).collect()]
    assert base == moved
    model = LexiconModel.from_entries(read_table(spark, sf001, "sentiment_lexicon"))
    docs = archive.select("doc_oid", "text")
    one = {r.doc_oid: tuple(r.sentiment) for r in model.score(docs, GERMAN).collect()}
    many = {r.doc_oid: tuple(r.sentiment) for r in model.score(docs.repartition(parts), GERMAN).collect()}
    assert one == many and len(one) == archive.count()


def explode_clean_words_counts(df, stop):
    from newslens.operators.words import word_counts

    return word_counts(explode_clean_words(df, stop))


def test_word_counts_sum_to_the_cleaned_array_lengths(spark, scale_dir):
    from newslens.plans import words

    corpus = words.cleaned_corpus(spark, scale_dir)
    freqs = words.word_frequencies(spark, scale_dir)
    total_words = corpus.select(F.sum(F.size("features"))).first()[0]
    assert freqs.select(F.sum("count")).first()[0] == total_words
    per_word_docs = corpus.select("doc_oid", F.explode(F.array_distinct("features")).alias("word")).groupBy("word").count()
    got = {r.word: r.documents for r in freqs.collect()}
    assert got == {r.word: r["count"] for r in per_word_docs.collect()}
