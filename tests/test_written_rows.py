"""Queries over small tables made up for the tests, with every expected row written out by hand."""

from datetime import datetime, timedelta

import pytest

from newslens.plans import feeds, reports, streams
from newslens.sources.feeds import ENGLISH, FORUM, GERMAN

NOON = datetime(2026, 3, 20, 12)
DAY = timedelta(days=1)


def event(number, operation, key, doc=None, time=NOON, received=None):
    return (number, time, received or time, operation, key, doc)


@pytest.fixture
def folder(spark, tmp_path):
    """Writes the given events of each feed, with a few stop words and a small lexicon, as a folder of tables."""
    def write(german=(), english=(), forum=()):
        for feed, events in ((GERMAN, german), (ENGLISH, english), (FORUM, forum)):
            names = feed.change_schema.fieldNames()
            rows = [dict(zip(("event_id", "cluster_time", "received_at", "operation_type", "document_key", "full_document"), e)) for e in events]
            spark.createDataFrame([tuple(r[n] for n in names) for r in rows], feed.change_schema).write.parquet(f"{tmp_path}/{feed.table}.parquet")
        entries = [(1, "de", "gut", 2.0, 0.0, 0.0), (2, "de", "schlecht", 0.0, 2.0, 0.0), (3, "en", "good", 2.0, 0.0, 0.0), (4, "en", "bad", 0.0, 2.0, 0.0)]
        spark.createDataFrame(entries, "entry_id long, lang string, term string, positive double, negative double, neutral double").write.parquet(f"{tmp_path}/sentiment_lexicon.parquet")
        spark.createDataFrame([(1, "the"), (2, "Und")], "line_no long, line string").write.parquet(f"{tmp_path}/stopword_lines.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_rule_of_change_events_and_their_order(spark, folder):
    good = {"text": "gut", "url": "u"}
    missing = event(3, "replace", "c")
    german = [
        event(1, "insert", "a", good), event(2, "Insert", "b"), missing, missing, event(4, "delete", "d", {}), event(5, "update", "e", {"text": " \t\n"}),
        event(6, "insert", "f", {"text": "gut", "url": "  "}, received=NOON - DAY), event(7, "insert", "g", good, received=NOON - DAY), event(8, "update", "h"),
        event(9, "delete", "i"),
    ]
    forum = [event(5, "insert", "link post", {"url": "u"}), event(6, "insert", "no link", {"text": "good"})]
    assert rows(feeds.validate_change_events(spark, folder(german=german, forum=forum))) == [
        ("forum", 6, "no link", "no_url"), ("german", 2, "b", "bad_operation"), ("german", 3, "c", "missing_document"), ("german", 4, "d", "document_on_delete"),
        ("german", 5, "e", "no_text"), ("german", 6, "f", "no_url"), ("german", 7, "g", "arrived_early"),
    ]


def test_discussion_of_linked_articles(spark, folder):
    german = [event(1, "insert", "a1", {"text": "gut", "url": "u1"}), event(2, "insert", "a2", {"url": "u1"}), event(3, "insert", "a3", {"text": "gut"})]
    english = [event(1, "insert", "unlinked", {"text": "good", "url": "u2"}), event(2, "insert", "gone", {"text": "bad", "url": "u1"}), event(3, "delete", "gone")]
    forum = [
        event(1, "insert", "p1", {"text": "good", "url": "u1"}), event(1, "insert", "p1", {"text": "good", "url": "u1"}), event(2, "insert", "p2", {"url": "u1"}),
        event(3, "insert", "p3", {"text": "bad", "url": "u1"}), event(4, "delete", "p3"), event(5, "insert", "p4", {"text": "bad", "url": "u1 "}),
        event(6, "insert", "p5", {"text": "bad", "url": "u2"}), event(7, "update", "p5", {"text": "bad", "url": "u3"}), event(8, "insert", "p6", {"text": "word", "url": "u1"}),
        event(9, "insert", "p7", {"text": "bad"}),
    ]
    assert rows(reports.linked_discussion_sentiment(spark, folder(german, english, forum))) == [
        ("german", "a1", "u1", "positive", 3, 1, 0, 1), ("german", "a2", "u1", None, 3, 1, 0, 1),
    ]


def test_trending_words_at_the_edges_of_their_weeks(spark, folder):
    latest = event(1, "insert", "a", {"text": "storm " * 20 + "calm " * 19 + "the und THE " * 30 + "Wind-y " * 20})
    german = [
        latest, latest, event(2, "update", "a", {"text": "storm " * 50}, NOON + DAY), event(3, "delete", "a", time=NOON + 9 * DAY),
        event(4, "insert", "b", {"text": "storm, storm"}, NOON - 7 * DAY), event(5, "insert", "c", {"text": "storm " * 9}, NOON - 14 * DAY),
    ]
    english = [event(1, "insert", "a", {"text": "rain " * 41}, NOON - 6 * DAY), event(2, "insert", "b", {"text": "Rain."}, NOON - 13 * DAY)]
    assert [tuple(r) for r in reports.trending_words(spark, folder(german, english)).orderBy("rank").collect()] == [
        (1, "rain", 41, 1, 21.0), (2, "windy", 20, 0, 21.0), (3, "storm", 20, 2, 7.0),
    ]


def test_life_of_documents(spark, folder):
    doc = {"text": "gut"}
    german = [
        event(2, "insert", "a", doc), event(2, "insert", "a", doc), event(3, "update", "a", time=NOON + DAY), event(1, "update", "a", doc, NOON - DAY),
        event(4, "insert", "b", doc), event(5, "delete", "b"), event(7, "insert", "c", doc), event(6, "delete", "c"), event(8, "update", "d"),
        event(9, "delete", "e", time=NOON - DAY), event(10, "update", "e"),
    ]
    english = [event(2, "delete", "a")]
    assert rows(feeds.document_lifecycle(spark, folder(german, english))) == [
        ("english", "a", 1, 0, NOON, NOON, True), ("german", "a", 3, 2, NOON - DAY, NOON + DAY, False), ("german", "b", 2, 1, NOON, NOON, True),
        ("german", "c", 2, 1, NOON, NOON, False), ("german", "d", 1, 0, NOON, NOON, False), ("german", "e", 2, 0, NOON - DAY, NOON, True),
    ]


def test_labels_that_flip_between_first_and_latest_version(spark, folder):
    good, bad, plain, silent = ({"text": t} for t in ("good", "bad", "word", None))
    forum = [
        event(1, "insert", "turned", good), event(2, "update", "turned", plain), event(3, "update", "turned", bad), event(4, "delete", "turned"),
        event(5, "insert", "back again", good), event(6, "update", "back again", bad), event(7, "update", "back again", good),
        event(8, "insert", "fell silent", good), event(9, "update", "fell silent", silent), event(10, "update", "fell silent", time=NOON + DAY),
        event(11, "insert", "once", good), event(11, "insert", "once", good), event(12, "insert", "late", bad), event(13, "update", "late", good, NOON - DAY),
    ]
    assert rows(reports.sentiment_flips_on_update(spark, folder(forum=forum))) == [
        ("forum", "fell silent", 2, "positive", None), ("forum", "late", 2, "positive", "negative"), ("forum", "turned", 3, "positive", "negative"),
    ]


def test_late_events_by_day(spark, folder):
    hour = timedelta(hours=1)
    late = event(2, "update", "a", received=NOON + hour + timedelta(microseconds=1))
    german = [event(1, "insert", "a", received=NOON + hour), late, late, event(3, "delete", "a", time=NOON + DAY / 2), event(4, "delete", "b", time=NOON - DAY, received=NOON - DAY - hour)]
    assert rows(feeds.late_events_report(spark, folder(german))) == [
        ("german", (NOON - DAY).date(), 1, 0, -3600.0), ("german", NOON.date(), 2, 1, 3600.000001), ("german", (NOON + DAY).date(), 1, 0, 0.0),
    ]


def test_documents_that_change_most(spark, folder):
    german = [event(i, "update", "live") for i in (1, 2, 3, 3, 3)] + [event(4, "delete", "b")]
    english = [event(i, "update", key) for i, key in enumerate(["z", "z", "a", "a"])]
    forum = [event(i, "insert", f"{i:02d}") for i in range(9)]
    hot = feeds.hot_documents(spark, folder(german, english, forum)).orderBy("rank").collect()
    assert [tuple(r) for r in hot[:5]] == [
        (1, "german", "live", 3, 0.75), (2, "english", "a", 2, 0.5), (3, "english", "z", 2, 0.5), (4, "forum", "00", 1, 1 / 9), (5, "forum", "01", 1, 1 / 9),
    ]
    assert [r.document_key for r in hot[5:]] == ["02", "03", "04", "05", "06"]


def test_first_sight_of_each_url(spark, folder):
    german = [event(9, "insert", "a", {"url": "u"}), event(8, "insert", "b", {"url": "U"}), event(1, "update", "c"), event(2, "insert", "d", {"text": "gut"})]
    english = [event(9, "insert", "late copy", {"url": "u"}), event(7, "insert", "e", {"url": "u"}), event(6, "insert", "f", {"url": ""})]
    forum = [event(3, "insert", "p", {"url": "U"}, NOON - DAY), event(4, "insert", "q", {"url": "u"}, NOON + DAY), event(5, "delete", "p", time=NOON + DAY)]
    assert rows(streams.first_seen_urls_stream(spark, folder(german, english, forum))) == [
        ("", "english", "f", 6, NOON), ("U", "forum", "p", 3, NOON - DAY), ("u", "english", "e", 7, NOON),
    ]


def test_labels_by_category(spark, folder):
    german = [
        event(1, "insert", "a", {"text": "gut", "category": " Inland\n"}), event(2, "insert", "b", {"text": "schlecht", "category": "inland"}),
        event(3, "insert", "c", {"text": "Gut", "category": "INLAND"}), event(4, "insert", "d", {"text": " ", "category": "inland"}),
        event(5, "insert", "e", {"category": "\t"}), event(6, "insert", "f", {"text": "gut", "category": "sport"}), event(7, "delete", "f"),
    ]
    forum = [event(1, "insert", "a", {"text": "good bad bad"})]
    assert rows(reports.category_sentiment_share(spark, folder(german, forum=forum))) == [
        ("forum", "unknown", 1, 1, 0, 1, 0, 1.0), ("german", "inland", 4, 3, 1, 1, 1, 1 / 3), ("german", "unknown", 1, 0, 0, 0, 0, None),
    ]
