"""Streams read tables of one or many files, and feeds that run apart or late lose nothing."""

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newslens import jobs
from newslens.functions.text import is_blank
from newslens.operators.keywords import textrank
from newslens.operators.sentiment import LexiconModel
from newslens.plans import reports, streams
from newslens.plans.models import backfill_archive
from newslens.session import work_root
from newslens.sources.feeds import FEEDS, FORUM, GERMAN
from newslens.streaming.jobs import feed_stream, hourly_change_counts, start_exactly_once_scores

START = datetime(2026, 1, 10)


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def as_folders(spark, sf0001, tmp_path_factory):
    """The feeds and word lists with every table a folder of three files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in [*(f.table for f in FEEDS), "stopword_lines", "sentiment_lexicon"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "query",
    [
        streams.german_lexicon_sentiment_stream, streams.exactly_once_forum_scores, streams.forum_current_posts, streams.hourly_change_counts_stream,
        streams.daily_word_counts_stream, streams.running_label_counts_stream, streams.first_seen_urls_stream, streams.forum_reactions_within_day,
    ],
)
def test_a_folder_of_files_is_the_same_table(spark, sf0001, as_folders, query):
    found = rows_of(query(spark, as_folders))
    assert found == rows_of(query(spark, sf0001))
    assert found


def write_events(spark, folder, feed, events):
    """Made-up events of one feed, one file for each list, in the order of their arrival."""
    for i, part in enumerate(events):
        rows = [(e, t, t, "insert", f"{e:024x}", {"text": "gut und schön"}) for e, t in part]
        schema = feed.change_schema
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            if name.startswith("part-") and not os.path.exists(f"{folder}/{i}-{name}") and "-part-" not in name:
                os.rename(f"{folder}/{name}", f"{folder}/{i}-{name}")
                os.utime(f"{folder}/{i}-{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    return feed_stream(spark, folder, feed, options={"maxFilesPerTrigger": "1"})


def test_a_feed_that_is_ahead_makes_no_other_late(spark, tmp_path):
    ahead = write_events(spark, str(tmp_path / "a"), GERMAN, [[(1, START + timedelta(days=40))], [(2, START + timedelta(days=41))]])
    behind = write_events(spark, str(tmp_path / "b"), FORUM, [[(i, START + timedelta(days=i))] for i in range(10, 16)])
    counts = hourly_change_counts({"german": ahead, "forum": behind})
    name = "counted_apart"
    counts.writeStream.format("memory").queryName(name).outputMode("update").trigger(availableNow=True).start().awaitTermination()
    last = spark.table(name).groupBy("feed", "window_start").agg(F.max("events").alias("n"))
    assert {r.feed: r.n for r in last.groupBy("feed").agg(F.sum("n").alias("n")).collect()} == {"german": 2, "forum": 6}


def test_late_events_and_late_copies_count_once(spark, tmp_path):
    late = START - timedelta(days=5)
    events = write_events(spark, str(tmp_path / "e"), FORUM, [[(1, START)], [(3, START + timedelta(days=9))], [(2, late)], [(2, late), (1, START)]])
    model = LexiconModel.from_entries(
        spark.createDataFrame([(1, "en", "gut", 2, 0, 0)], "entry_id long, lang string, term string, positive int, negative int, neutral int"), ("en",)
    )
    start_exactly_once_scores(events, FORUM, model, str(tmp_path / "out"), str(tmp_path / "checkpoint"), trigger={"availableNow": True}).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3]


@pytest.mark.parametrize("query", [reports.top_words_per_feed, reports.daily_sentiment_by_feed])
def test_reports_read_only_the_fields_they_use(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "title" not in plan and "comments" not in plan


def test_blank_means_ascii_white_space_only(spark):
    texts = spark.createDataFrame([(1, "\u0085"), (2, " \t\n"), (3, None), (4, " "), (5, "a\n")], "id int, text string")
    assert {r.id for r in texts.where(is_blank("text")).collect()} == {2, 3}


def test_jobs_pass_options_to_source_and_sink(spark, tmp_path, sf0001):
    source, sink = str(tmp_path / "in.csv"), str(tmp_path / "out")
    with open(source, "w") as file:
        file.write("title;text\nEins;gut und schön\nZwei;schlecht\n")
    jobs.main([
        "score", "--feed", "german", "--source", source, "--format", "csv", "--source-option", "header=true", "--source-option", "sep=;",
        "--sink", sink, "--sink-format", "csv", "--sink-option", "header=true", "--sink-option", "sep=|", "--lexicon", f"{sf0001}/sentiment_lexicon.parquet",
    ])
    scored = spark.read.option("header", True).option("sep", "|").csv(sink)
    assert {"title", "result"} <= set(scored.columns) and scored.count() == 2
    jobs.main(["word-count", "--source", source, "--format", "csv", "--source-option", "header=true", "--source-option", "sep=;", "--output", str(tmp_path / "words")])
    assert {r.word for r in spark.read.parquet(str(tmp_path / "words")).collect()} == {"gut", "schn", "schlecht"}


def test_work_folder_is_the_one_that_the_session_names(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_feeds_without_events_keep_their_row(spark, sf0001, tmp_path):
    for name in [*(f.table for f in FEEDS), "stopword_lines", "archive_articles"]:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == FORUM.table else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query, count in ((reports.stopword_share_per_feed, "tokens"), (reports.vocabulary_size_per_feed, "documents"), (reports.ingest_lag_quantiles, "events")):
        assert {r.feed: r[count] for r in query(spark, str(tmp_path)).collect()}["forum"] == 0


def test_a_second_backfill_replaces_the_table(spark, sf0001, tmp_path):
    model = LexiconModel.from_entries(spark.read.parquet(f"{sf0001}/sentiment_lexicon.parquet"), ("de",))
    archive = spark.read.parquet(f"{sf0001}/archive_articles.parquet")
    once = rows_of(backfill_archive(spark, archive, model, str(tmp_path / "labels")))
    assert rows_of(backfill_archive(spark, archive, model, str(tmp_path / "labels"))) == once
    assert len(once) == archive.count()


def test_failing_events_go_to_quarantine_and_valid_ones_are_scored(spark, tmp_path):
    good, early, bare = (1, START, START, "insert", "a", {"text": "gut", "url": "u"}), (2, START, START - timedelta(hours=1), "insert", "b", {"text": "gut", "url": "u"}), (3, START, START, "insert", "c", None)
    spark.createDataFrame([good, early, bare], GERMAN.change_schema).write.parquet(str(tmp_path / "in"))
    spark.createDataFrame([("de", "gut", 1, 0, 0)], "lang string, term string, positive int, negative int, neutral int").write.parquet(str(tmp_path / "lexicon"))
    places = {name: str(tmp_path / name) for name in ("sink", "quarantine", "checkpoint", "lexicon")}
    jobs.main(["sentiment", "--feed", "german", "--source", str(tmp_path / "in"), "--available-now", *[a for name, path in places.items() for a in (f"--{name}", path)]])
    assert spark.read.parquet(places["sink"]).count() == 1
    assert {r.event_id: r.reason for r in spark.read.parquet(places["quarantine"]).collect()} == {2: "arrived_early", 3: "missing_document"}


def test_one_word_is_its_own_keyword():
    assert textrank(pa.array([["only", "only"]]), k=5).to_pylist() == [{"text": 0, "rank": 1, "word": "only", "score": pytest.approx(0.15)}]
