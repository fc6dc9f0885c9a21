"""Streaming jobs: multi-batch runs equal batch results, restarts resume, replays add nothing."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.operators.changes import current_versions, dedupe_events, full_documents, has_document
from newslens.plans.common import lexicon_model, stopwords
from newslens.sources.feeds import FORUM, GERMAN
from newslens.sources.tables import read_changes
from newslens.streaming.jobs import (
    current_rows,
    daily_word_counts,
    feed_stream,
    hourly_change_counts,
    sentiment_rows,
    start_batches,
    start_current_state,
    start_exactly_once_scores,
    start_sentiment_stream,
)
from newslens.streaming.batches import BATCH, DELETED, newest_rows, read_batches, write_batch
from tests.compare import assert_same, rows_of_spark

NOW = {"availableNow": True}
ONE_FILE = {"maxFilesPerTrigger": "1"}


def split_in_arrival_order(data_dir, table, parts, folder):
    """Write a change table as ``parts`` files in arrival (row) order: one file per delivery."""
    data = pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="newslens-stream-test-")


def lose_commit(ckpt, batch_id):
    """Remove a committed micro-batch from a checkpoint, as if the query died before committing it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        path = os.path.join(ckpt, "commits", name)
        if os.path.exists(path):
            os.remove(path)


def stage_files(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for path in paths[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def test_sentiment_stream_equals_batch_across_restart(spark, sf001, work):
    model = lexicon_model(spark, sf001)
    parts = split_in_arrival_order(sf001, GERMAN.table, 4, os.path.join(work, "all"))
    source, sink, ckpt = (os.path.join(work, x) for x in ("source", "sink", "ckpt"))
    stage_files(parts, source, 2)
    start_sentiment_stream(feed_stream(spark, source, GERMAN, options=ONE_FILE), GERMAN, model, sink, ckpt, trigger=NOW).awaitTermination()
    first = spark.read.parquet(sink).count()
    stage_files(parts, source, 4)
    start_sentiment_stream(feed_stream(spark, source, GERMAN, options=ONE_FILE), GERMAN, model, sink, ckpt, trigger=NOW).awaitTermination()
    batch = sentiment_rows(read_changes(spark, sf001, GERMAN), GERMAN, model)
    got = spark.read.parquet(sink)
    assert 0 < first < got.count()
    assert_same(rows_of_spark(got), rows_of_spark(batch))
    assert got.columns == ["source", "title", "text", "category", "date", "url", "result", "positive", "negative", "neutral"]


def test_replay_after_lost_commit_adds_no_rows(spark, sf001, work):
    model = lexicon_model(spark, sf001)
    parts = split_in_arrival_order(sf001, GERMAN.table, 3, os.path.join(work, "source"))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    def run():
        start_sentiment_stream(
            feed_stream(spark, os.path.join(work, "source"), GERMAN, options=ONE_FILE), GERMAN, model, sink, ckpt, trigger=NOW
        ).awaitTermination()

    run()
    before = spark.read.parquet(sink).count()
    # Simulate a crash after the sink wrote batch 2 but before the query committed it.
    lose_commit(ckpt, 2)
    run()
    assert spark.read.parquet(sink).count() == before
    assert before == full_documents(read_changes(spark, sf001, GERMAN), GERMAN).count()
    assert len(parts) == 3


def test_empty_micro_batch_writes_nothing(spark, sf001, work):
    model = lexicon_model(spark, sf001)
    source = os.path.join(work, "source")
    os.makedirs(source)
    empty = pq.read_table(os.path.join(sf001, f"{GERMAN.table}.parquet")).slice(0, 0)
    pq.write_table(empty, os.path.join(source, "empty.parquet"))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    start_sentiment_stream(feed_stream(spark, source, GERMAN), GERMAN, model, sink, ckpt, trigger=NOW).awaitTermination()
    schema = sentiment_rows(feed_stream(spark, source, GERMAN), GERMAN, model).schema
    assert spark.read.schema(schema).parquet(sink).count() == 0


def test_current_state_merges_batches_and_replays(spark, sf001, work):
    split_in_arrival_order(sf001, FORUM.table, 5, os.path.join(work, "source"))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    def run():
        start_current_state(
            feed_stream(spark, os.path.join(work, "source"), FORUM, options=ONE_FILE), FORUM, table, ckpt, trigger=NOW
        ).awaitTermination()

    run()
    cols = ["document_key", "event_id", "cluster_time", *FORUM.fields]
    want = rows_of_spark(current_versions(read_changes(spark, sf001, FORUM), FORUM))
    assert_same(rows_of_spark(current_rows(spark.read.parquet(table)).select(*cols)), want)
    # Lose the last commit and replay it: the table must not change.
    written = spark.read.parquet(table).groupBy(BATCH).count().collect()
    lose_commit(ckpt, 4)
    run()
    assert sorted(spark.read.parquet(table).groupBy(BATCH).count().collect()) == sorted(written) and len(written) == 5
    assert_same(rows_of_spark(current_rows(spark.read.parquet(table)).select(*cols)), want)


def test_late_older_event_never_overwrites_and_deletes_stick(spark, work):
    table = os.path.join(work, "t")
    schema = f"document_key string, cluster_time long, event_id long, {DELETED} boolean, v string"
    write_batch(spark.createDataFrame([("a", 5, 1, False, "new"), ("b", 5, 2, True, None)], schema), table, 0)
    write_batch(spark.createDataFrame([("a", 7, 9, False, "withdrawn")], schema), table, 1)
    write_batch(spark.createDataFrame([("a", 3, 9, False, "old"), ("b", 1, 3, False, "resurrected")], schema), table, 1)  # runs again
    assert {r.document_key: r.v for r in current_rows(spark.read.parquet(table)).collect()} == {"a": "new"}


def test_latest_batch_decides_without_an_order(spark, work):
    table = os.path.join(work, "t")
    assert read_batches(spark, table, T.StructType.fromDDL("k string, n long")).count() == 0
    for batch, rows in enumerate([[("a", 1), (None, 5)], [("a", 3)], [("b", 2), (None, 6)]]):
        write_batch(spark.createDataFrame(rows, "k string, n long"), table, batch)
    assert {tuple(r) for r in newest_rows(spark.read.parquet(table), ["k"]).collect()} == {("a", 3), ("b", 2), (None, 6)}


def test_exactly_once_scores_drop_redeliveries_across_batches(spark, sf001, work):
    model = lexicon_model(spark, sf001)
    split_in_arrival_order(sf001, FORUM.table, 4, os.path.join(work, "source"))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    start_exactly_once_scores(
        feed_stream(spark, os.path.join(work, "source"), FORUM, options=ONE_FILE), FORUM, model, sink, ckpt, trigger=NOW
    ).awaitTermination()
    got = spark.read.parquet(sink)
    events = read_changes(spark, sf001, FORUM)
    assert got.count() == got.select("event_id").distinct().count()
    assert got.count() == dedupe_events(events.where(has_document())).count()


def test_hourly_counts_across_batches_with_late_events(spark, sf001, work):
    split_in_arrival_order(sf001, GERMAN.table, 4, os.path.join(work, "source"))
    counts = hourly_change_counts({"german": feed_stream(spark, os.path.join(work, "source"), GERMAN, options=ONE_FILE)})
    table = os.path.join(work, "t")
    start_batches(counts, table, os.path.join(work, "ckpt"), mode="update", trigger=NOW).awaitTermination()
    events = dedupe_events(read_changes(spark, sf001, GERMAN).select("event_id", "cluster_time", "operation_type"))
    want = events.groupBy(F.lit("german").alias("feed"), F.window("cluster_time", "1 hour").start.alias("window_start"), "operation_type").count()
    assert_same(rows_of_spark(newest_rows(spark.read.parquet(table), ["feed", "window_start", "operation_type"])), rows_of_spark(want))


def test_daily_word_counts_across_batches(spark, sf001, work):
    split_in_arrival_order(sf001, FORUM.table, 3, os.path.join(work, "source"))
    stop = stopwords(spark, sf001)
    counts = daily_word_counts(feed_stream(spark, os.path.join(work, "source"), FORUM, options=ONE_FILE), stop)
    single = daily_word_counts(feed_stream(spark, os.path.join(work, "source"), FORUM), stop)
    found = []
    for name, stream in (("many", counts), ("one", single)):
        table = os.path.join(work, name)
        start_batches(stream, table, os.path.join(work, f"ckpt-{name}"), mode="update", trigger=NOW).awaitTermination()
        found.append(spark.read.parquet(table))
    assert_same(*[rows_of_spark(newest_rows(batches, ["day", "word"])) for batches in found])
    assert found[0].select(BATCH).distinct().count() >= 3


def test_reactions_join_across_batches(spark, sf001, work):
    from newslens.sources.feeds import ENGLISH
    from newslens.streaming.jobs import reactions_within

    for feed in (GERMAN, ENGLISH, FORUM):
        split_in_arrival_order(sf001, feed.table, 3, os.path.join(work, feed.name))

    def stream(feed):
        return feed_stream(spark, os.path.join(work, feed.name), feed, options=ONE_FILE)

    def article_side(events, name):
        inserted = (F.col("operation_type") == "insert") & has_document() & F.col("full_document.url").isNotNull()
        return events.where(inserted).select(
            F.lit(name).alias("article_feed"), F.col("document_key").alias("article_key"),
            F.col("full_document.url").alias("url"), F.col("cluster_time").alias("article_time"), "event_id",
        )

    def post_side(events):
        inserted = (F.col("operation_type") == "insert") & has_document() & F.col("full_document.url").isNotNull()
        return events.where(inserted).select(
            F.col("document_key").alias("post_key"), F.col("full_document.url").alias("post_url"),
            F.col("cluster_time").alias("post_time"), "event_id",
        )

    pairs = reactions_within(
        [article_side(stream(GERMAN), "german"), article_side(stream(ENGLISH), "english")],
        post_side(stream(FORUM)),
    )
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    pairs.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink).awaitTermination()
    got = spark.read.schema(pairs.schema).parquet(sink)
    from newslens.plans.streams import forum_reactions_within_day

    want = forum_reactions_within_day(spark, sf001)
    assert got.count() > 0
    assert_same(rows_of_spark(got), rows_of_spark(want))


def test_first_seen_urls_across_batches_keep_the_earliest(spark, sf001, work):
    from newslens.plans.streams import first_seen_urls_stream
    from newslens.sources.feeds import ENGLISH
    from newslens.streaming.jobs import first_seen, first_seen_updates

    parts = []
    for feed in (GERMAN, ENGLISH, FORUM):
        split_in_arrival_order(sf001, feed.table, 4, os.path.join(work, feed.name))
        parts.append(
            feed_stream(spark, os.path.join(work, feed.name), feed, options=ONE_FILE).where(has_document()).select(
                F.lit(feed.name).alias("feed"), "document_key", "event_id", "cluster_time", F.col("full_document.url").alias("url")
            )
        )
    events = parts[0].unionByName(parts[1]).unionByName(parts[2])
    table = os.path.join(work, "t")
    start_batches(events, table, os.path.join(work, "ckpt"), first_seen_updates, trigger=NOW).awaitTermination()
    cols = ["url", "feed", "document_key", "event_id", "cluster_time"]
    assert spark.read.parquet(table).select(BATCH).distinct().count() >= 4
    assert_same(rows_of_spark(first_seen(spark.read.parquet(table)).select(*cols)), rows_of_spark(first_seen_urls_stream(spark, sf001)))
