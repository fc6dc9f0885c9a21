"""Histories, publication dates, replies and batch scoring, on small rows made up for the tests."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from newslens.functions.dates import published_at
from newslens.functions.replies import replies
from newslens.operators.sentiment import LexiconModel
from newslens.operators.versions import live_at_day_ends, version_history
from newslens.plans import discussion, reports, scoring, timelines, words
from newslens.plans.common import stopwords
from newslens.sources.feeds import GERMAN
from newslens.sources.tables import read_changes
from newslens.streaming.jobs import backfill_documents, feed_stream, start_following

SCALES = ("sf0.001", "odd")


@pytest.fixture(params=SCALES)
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def at(day, hour=0):
    return datetime(2026, 1, day, hour)


def test_published_at_reads_four_forms_in_any_time_zone(spark):
    instant = int(datetime(2026, 2, 3, 8, 15, tzinfo=timezone.utc).timestamp())
    expected = {
        "03.02.2026, 08:15 Uhr": instant,
        "2026-02-03T08:15:00Z": instant,
        "\t2026-02-03T10:15:00+02:00 \n": instant,
        "Tue, 03 Feb 2026 08:15:00 GMT": instant,
        f"{instant}.0": instant,
        f"{instant}": instant,
        "31.02.2026, 08:15 Uhr": None,
        "2026-02-03T25:15:00Z": None,
        "Tue, 03 Foo 2026 08:15:00 GMT": None,
        "999999999999999999999999": None,
        "999999999999": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    dates = spark.createDataFrame([(d,) for d in expected], "date string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {r.date: r.s for r in dates.select("date", F.unix_seconds(published_at(F.col("date"))).alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == expected


def test_replies_of_both_layouts(spark):
    long_reply = "word\\n" * 50_000
    expected = {
        '["one", "tw\\u00f6\\n\\"quoted\\"", " ", "one"]': ["one", 'twö\n"quoted"', "one"],
        " [ ] ": [],
        f'["{long_reply}"]': ["word\n" * 50_000],
        "[" + ",".join(['"a"'] * 20_000) + "]": ["a"] * 20_000,
        '["one", 2]': ['["one", 2]'],
        '["one"] and more': ['["one"] and more'],
        "['one']": ["['one']"],
        "one\n---\n \n---\ntwo\n--- \nthree": ["one", "two\n--- \nthree"],
        "": [],
        None: [],
    }
    fields = spark.createDataFrame([(c,) for c in expected], "comments string")
    assert {r.comments: r.found for r in fields.select("comments", replies(F.col("comments")).alias("found")).collect()} == expected


def test_history_of_a_document_across_days(spark):
    events = [
        ("a", 1, at(1, 5), False, "positive"),
        ("a", 2, at(1, 5), False, "negative"),
        ("a", 3, at(3), True, None),
        ("a", 4, at(5, 1), False, None),
        ("b", 5, at(2), True, None),
    ]
    frame = spark.createDataFrame([("forum", *e) for e in events], "feed string, document_key string, event_id long, cluster_time timestamp, deleted boolean, result string")
    history = version_history(frame)
    found = sorted((r.document_key, r.version, r.event_id, r.valid_from, r.valid_to, r.result) for r in history.collect())
    assert found == [
        ("a", 1, 1, at(1, 5), at(1, 5), "positive"),
        ("a", 2, 2, at(1, 5), at(3), "negative"),
        ("a", 3, 4, at(5, 1), None, None),
    ]
    # Deleted at the midnight that ends the second: still live at the end of that day.
    last_day = (date(2026, 1, 6) - date(1970, 1, 1)).days
    live = sorted((r.day.day, r.result, r.documents) for r in live_at_day_ends(history, last_day, ["result"]).collect())
    assert live == [(1, "negative", 1), (2, "negative", 1), (5, None, 1), (6, None, 1)]


def test_open_versions_are_the_current_documents(spark, data_dir):
    current = reports.current_document_sentiment(spark, data_dir)
    history = timelines.document_sentiment_history(spark, data_dir)
    columns = ["feed", "document_key", "result"]
    assert sorted(map(str, history.where("valid_to is null").select(columns).collect())) == sorted(map(str, current.select(columns).collect()))

    live = timelines.daily_live_sentiment(spark, data_dir)
    last = live.agg(F.max("day")).first()[0]
    at_end = {(r.feed, r.result): r.documents for r in live.where(F.col("day") == last).collect()}
    assert at_end == {(r.feed, r.result): r["count"] for r in current.groupBy("feed", "result").count().collect()}


def test_word_tone_counts_every_scored_document_once(spark, data_dir):
    tone = timelines.weekly_word_tone(spark, data_dir).groupBy("word").agg(F.sum("documents").alias("n"))
    docs = reports.scored_current_documents(spark, data_dir).where("result is not null")
    features = docs.select(F.monotonically_increasing_id().alias("id"), "text")
    used = words.explode_clean_words(features, stopwords(spark, data_dir), keep=["id"]).distinct().groupBy("word").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, tone.collect())) == sorted(map(tuple, used.collect()))


def test_reply_labels_sum_to_replies(spark, data_dir):
    found = discussion.forum_reply_sentiment(spark, data_dir)
    posts = reports.scored_current_documents(spark, data_dir).where("feed = 'forum'")
    assert found.where("replies != positive + negative + neutral").count() == 0
    assert found.agg(F.sum("replies")).first()[0] > 0
    assert sorted(map(str, found.select("document_key", F.col("post_result").alias("result")).collect())) == sorted(
        map(str, posts.select("document_key", "result").collect())
    )


def test_results_files_give_the_same_words_as_the_feed(spark, data_dir):
    direct = words.most_common_words(read_changes(spark, data_dir, GERMAN).select("full_document.text"), stopwords(spark, data_dir))
    assert scoring.results_table_top_words(spark, data_dir).collect() == direct.collect()


def test_each_article_takes_the_model_of_its_language(spark, tmp_path):
    entries = [("de", "gut", 2, 0, 0), ("en", "gut", 0, 2, 0)]
    model = LexiconModel.from_entries(spark.createDataFrame(entries, "lang string, term string, positive int, negative int, neutral int"))
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(1, "gut", "en"), (2, "gut", "de"), (3, "gut", None), (4, None, "en"), (5, " ", "fr"), (2, "gut", "de")]
    spark.createDataFrame(rows, "id int, text string, lang string").write.parquet(source)
    scoring.score_collection(
        spark, source, sink, {"de": model, "en": model}, F.col("lang") == "en", sink_format="json", sink_options={"ignoreNullFields": "false"}
    )
    found = sorted((r.id, r.model, r.result) for r in spark.read.json(sink).collect())
    assert found == [(1, "en", "Negative"), (2, "de", "positive"), (2, "de", "positive"), (3, "de", "positive"), (4, "en", None), (5, "de", None)]


def test_backfill_and_stream_share_a_table_and_survive_restarts(spark, tmp_path):
    model = LexiconModel.from_entries(spark.createDataFrame([("de", "gut", 2, 0, 0)], "lang string, term string, positive int, negative int, neutral int"), ("de",))
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))

    def arrive(*events):
        rows = [(e, t, t, op, key, {"text": "gut"} if op != "delete" else None) for e, t, op, key in events]
        spark.createDataFrame(rows, GERMAN.change_schema).coalesce(1).write.mode("append").parquet(source)

    def follow():
        start_following(feed_stream(spark, source, GERMAN), GERMAN, model, at(10), table, checkpoint, {"availableNow": True}, 2).awaitTermination()

    arrive((1, at(1), "insert", "a"), (2, at(10), "update", "a"), (3, at(2), "insert", "b"), (4, at(3), "delete", "b"), (5, at(11), "update", "a"))
    for _ in range(2):
        backfill_documents(read_all(spark, source), GERMAN, model, at(10), table)
    follow()
    arrive((5, at(11), "update", "a"), (6, at(12), "insert", "c"), (7, at(13), "delete", "c"))
    follow()
    follow()
    found = sorted((r.event_id, r.origin) for r in spark.read.parquet(table).collect())
    assert found == [(2, "backfill"), (5, "stream"), (6, "stream")]


def read_all(spark, source):
    return spark.read.schema(GERMAN.change_schema).parquet(source)
