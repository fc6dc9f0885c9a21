"""Operators on hand-made rows: conforming documents, annotation output, current versions, CLI jobs."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from newslens.functions.sentiment import annotation_sentiment
from newslens.jobs import main as run_job
from newslens.operators.changes import conform_documents, current_versions, document_lifecycle
from newslens.operators.judgments import consensus
from newslens.sources.feeds import FORUM, GERMAN


def test_conform_documents_casts_drops_and_fills(spark):
    df = spark.createDataFrame(
        [("s", "c", ["a", "b"], 3, "extra")],
        "source string, category string, comments array<string>, upvotes int, author string",
    )
    row = conform_documents(df, FORUM).first()
    assert list(row.asDict()) == list(FORUM.fields)
    assert row.comments == '["a","b"]' and row.url is None and row.source == "s"


def test_annotation_sentiment_never_fails(spark):
    schema = "class array<struct<result: string, metadata: map<string, string>>>"
    df = spark.createDataFrame(
        [([("positive", {"positive": "0.7", "negative": "0.2", "neutral": "0.1"})],), ([],), (None,), ([("Neutral", {"Neutral": "x"})],)],
        schema,
    )
    rows = df.select(annotation_sentiment(F.col("class"), ("positive", "negative", "neutral")).alias("s")).select("s.*").collect()
    assert rows[0].result == "positive" and abs(rows[0].positive - 0.7) < 1e-12
    assert rows[1].result is None and rows[1].positive is None
    assert rows[2].result is None
    assert rows[3].result == "Neutral" and rows[3].neutral is None


def events(spark, rows):
    schema = GERMAN.change_schema
    return spark.createDataFrame(rows, schema)


def doc(text):
    return ("src", "t", text, "c", "d", "u")


def test_current_version_rule(spark):
    def ts(hour):
        return datetime.datetime(2026, 1, 5, hour)

    rows = [
        # key a: insert, newer update, then a late older update arrives last
        (1, ts(1), ts(1), "insert", "a", doc("one")),
        (3, ts(3), ts(3), "update", "a", doc("three")),
        (2, ts(2), ts(9), "update", "a", doc("two")),
        (3, ts(3), ts(3), "update", "a", doc("three")),  # redelivery
        # key b: insert then delete
        (4, ts(1), ts(1), "insert", "b", doc("x")),
        (5, ts(2), ts(2), "delete", "b", None),
        # key c: only an update without a document
        (6, ts(1), ts(1), "update", "c", None),
        # key d: tie on time, larger event id wins
        (7, ts(4), ts(4), "update", "d", doc("small")),
        (8, ts(4), ts(4), "update", "d", doc("large")),
    ]
    df = events(spark, rows)
    cur = {r.document_key: r.text for r in current_versions(df, GERMAN).collect()}
    assert cur == {"a": "three", "d": "large"}
    life = {r.document_key: r for r in document_lifecycle(df).collect()}
    assert life["a"].events == 3 and life["a"].versions == 3
    assert life["b"].deleted and not life["c"].deleted and life["c"].versions == 0


def test_consensus_ties_and_cleaning(spark):
    df = spark.createDataFrame(
        [("german", "k", " Positive ", "x"), ("german", "k", "NEGATIVE", "y"), ("german", "k", "mixed", "z"),
         ("forum", "m", "neutral", "x"), ("forum", "m", "neutral", "x"), ("forum", "m", None, "y")],
        "feed string, document_key string, label string, annotator string",
    )
    rows = {r.document_key: r for r in consensus(df).collect()}
    assert rows["k"].judgments == 2 and rows["k"].consensus is None and rows["k"].agreement == 0.5
    assert rows["m"].consensus == "neutral" and rows["m"].agreement == 1.0


def test_word_count_job_end_to_end(spark):
    work = tempfile.mkdtemp(prefix="newslens-job-")
    src, stop, out = (os.path.join(work, x) for x in ("docs", "stop.txt", "out"))
    spark.createDataFrame([("The cat and the dog",), ("cat cat DOG",)], "text string").write.parquet(src)
    with open(stop, "w") as fh:
        fh.write("the\nAND\n")
    run_job(["word-count", "--source", src, "--stopwords", stop, "--output", out])
    rows = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert rows == {"cat": 3, "dog": 2}


def test_sentiment_job_with_lexicon(spark, sf001):
    work = tempfile.mkdtemp(prefix="newslens-job-")
    lexicon = os.path.join(sf001, "sentiment_lexicon.parquet")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    run_job([
        "sentiment", "--feed", "german", "--source", sf001, "--file-name", "german_news_changes.parquet",
        "--checkpoint", ckpt, "--sink", sink, "--lexicon", lexicon, "--available-now",
    ])
    got = spark.read.parquet(sink)
    want = spark.read.parquet(os.path.join(sf001, "german_news_changes.parquet")).where("full_document IS NOT NULL")
    assert got.count() == want.count()
    assert got.columns[-4:] == ["result", "positive", "negative", "neutral"]


def test_current_state_job_end_to_end(spark, sf001):
    from newslens.streaming.jobs import current_rows

    work = tempfile.mkdtemp(prefix="newslens-job-")
    table_path, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    run_job([
        "current-state", "--feed", "forum", "--source", sf001, "--file-name", "forum_post_changes.parquet",
        "--checkpoint", ckpt, "--table", table_path, "--available-now",
    ])
    from newslens.sources.tables import read_changes

    want = current_versions(read_changes(spark, sf001, FORUM), FORUM).count()
    assert current_rows(spark.read.parquet(table_path)).count() == want
