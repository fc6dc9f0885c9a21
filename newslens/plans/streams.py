"""The streaming jobs run as bounded queries over the change tables.

Each query starts its job with ``availableNow`` on the table file, in a fresh
folder under the work root (sink, checkpoint, state table), waits for it to
finish, and returns the table the job maintains.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.text import clean_label
from newslens.operators.changes import has_document, is_delete
from newslens.operators.sentiment import SentimentModel
from newslens.plans.common import lexicon_model, stopwords, union_all
from newslens.session import new_work_dir
from newslens.sources.feeds import ENGLISH, FEEDS, FORUM, GERMAN, FeedSpec
from newslens.sources.tables import read_changes
from newslens.streaming.batches import DELETED, newest_rows, read_batches
from newslens.streaming.jobs import (
    current_rows,
    daily_word_counts,
    feed_stream,
    first_seen,
    first_seen_updates,
    hourly_change_counts,
    reactions_within,
    running_label_counts,
    sentiment_rows,
    start_batches,
    start_current_state,
    start_exactly_once_scores,
    start_appending,
    start_sentiment_stream,
)
from newslens.streaming.purge import purge_deleted, purgeable_rows, start_purgeable
from newslens.streaming.shifts import level_shifts
from newslens.streaming.state import state_size

AVAILABLE_NOW = {"availableNow": True}


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a bounded run: one per core the session has."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # no SparkContext (Spark Connect): keep the session's setting
        return 0


def table_stream(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """Follow ``<data_dir>/<feed table>.parquet`` as a file stream."""
    # A pattern that only the table's own name matches: file streams take folders and patterns, and
    # a table may be one file or a folder of files.
    return feed_stream(spark, posixpath.join(data_dir.rstrip("/"), f"{feed.table}.parque[t]"), feed)


def _paths(spark: SparkSession, name: str) -> tuple[str, str, str]:
    work = new_work_dir(spark, name)
    return work, posixpath.join(work, "output"), posixpath.join(work, "checkpoint")


def scored_stream(spark: SparkSession, data_dir: str, feed: FeedSpec, model: SentimentModel, name: str) -> DataFrame:
    """Run the sentiment stream of ``feed`` over its table and return the results table."""
    _, out, checkpoint = _paths(spark, name)
    events = table_stream(spark, data_dir, feed)
    schema = sentiment_rows(events, feed, model).schema
    start_sentiment_stream(events, feed, model, out, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    return spark.read.schema(schema).parquet(out)


def german_lexicon_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The German sentiment stream scored with the lexicon model (512 tokens, lower-case labels); returns the results table."""
    return scored_stream(spark, data_dir, GERMAN, lexicon_model(spark, data_dir), "german_lexicon_sentiment_stream")


def english_news_lexicon_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English news sentiment stream scored with the lexicon model (128 tokens, capitalised labels); returns the results table."""
    return scored_stream(spark, data_dir, ENGLISH, lexicon_model(spark, data_dir), "english_news_lexicon_sentiment_stream")


def forum_lexicon_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forum sentiment stream scored with the English lexicon model; comments pass through; returns the results table."""
    return scored_stream(spark, data_dir, FORUM, lexicon_model(spark, data_dir), "forum_lexicon_sentiment_stream")


def exactly_once_forum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum events scored once each despite redeliveries; returns the file sink's table."""
    return exactly_once_run(spark, data_dir, "exactly_once_forum_scores")[0]


def exactly_once_run(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """The table of exactly-once forum scores, and the checkpoint of the stream that wrote it."""
    _, out, checkpoint = _paths(spark, name)
    query = start_exactly_once_scores(
        table_stream(spark, data_dir, FORUM), FORUM, lexicon_model(spark, data_dir), out, checkpoint,
        trigger=AVAILABLE_NOW, state_partitions=state_partitions(spark),
    )
    query.awaitTermination()
    schema = "event_id bigint, cluster_time timestamp, operation_type string, document_key string, result string, positive double, negative double, neutral double"
    return spark.read.schema(schema).parquet(out), checkpoint


def stream_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that the exactly-once forum stream keeps, per operator and partition, after it has read its whole table."""
    return state_size(spark, exactly_once_run(spark, data_dir, "stream_state_size")[1])


def purge_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every version of every forum post with its lexicon label, then purge the table of posts deleted since; returns what it holds."""
    _, table, checkpoint = _paths(spark, "purge_deleted_posts")
    versions = table_stream(spark, data_dir, FORUM).where(has_document() & ~is_delete())
    docs = versions.select("event_id", "cluster_time", "document_key", "full_document.text")
    scored = lexicon_model(spark, data_dir).score(docs, FORUM).select(*docs.columns, F.col("sentiment.result").alias("result"))
    rows = scored.dropDuplicates(["event_id"])
    start_purgeable(rows, table, checkpoint, AVAILABLE_NOW, state_partitions(spark)).awaitTermination()
    purge_deleted(spark, table, rows.schema, read_changes(spark, data_dir, FORUM).where(is_delete()))
    return purgeable_rows(spark, table, rows.schema)


def toned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """New documents of all feeds as one stream, with tone 1, -1 or 0 by their lexicon label; redeliveries count once."""
    model = lexicon_model(spark, data_dir)
    parts = []
    for feed in FEEDS:
        inserts = table_stream(spark, data_dir, feed).where((F.col("operation_type") == "insert") & has_document())
        docs = inserts.select("event_id", "received_at", clean_label("full_document.category").alias("category"), "full_document.text")
        scored = model.score(docs, feed, labels=("positive", "negative", "neutral"))
        parts.append(scored.select(F.lit(feed.name).alias("feed"), "category", "event_id", "received_at", F.col("sentiment.result").alias("result")))
    # The tone is taken after the shuffle, as each use of the label before it would score the text once more.
    distinct = union_all(parts).dropDuplicates(["feed", "event_id"])
    tone = F.when(F.col("result") == "positive", 1.0).when(F.col("result") == "negative", -1.0).when(F.col("result") == "neutral", 0.0)
    return distinct.select("feed", "category", "event_id", "received_at", tone.alias("x")).where("x is not null")


def tone_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting turns of the tone of every news section and forum board, each reported once; returns the table of alerts."""
    _, out, checkpoint = _paths(spark, "tone_shift_alerts")
    shifts = level_shifts(toned_documents(spark, data_dir))
    start_appending(shifts, out, checkpoint, AVAILABLE_NOW, state_partitions(spark)).awaitTermination()
    return spark.read.schema(shifts.schema).parquet(out)


def current_state(spark: SparkSession, data_dir: str, feed: FeedSpec, name: str) -> DataFrame:
    """Maintain the current-state table of ``feed`` from its change stream and return what it holds."""
    _, out, checkpoint = _paths(spark, name)
    start_current_state(table_stream(spark, data_dir, feed), feed, out, checkpoint, trigger=AVAILABLE_NOW).awaitTermination()
    fields = ", ".join(f"{f} string" for f in feed.fields)
    return current_rows(_batches(spark, out, f"document_key string, event_id bigint, cluster_time timestamp, {DELETED} boolean, {fields}"))


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_batches(spark, path, T.StructType.fromDDL(schema))


def forum_current_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of forum posts kept from the change stream: upserts, deletes, late events never overwrite newer ones."""
    return current_state(spark, data_dir, FORUM, "forum_current_posts")


def german_current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of German articles kept from the change stream."""
    return current_state(spark, data_dir, GERMAN, "german_current_articles")


def english_news_current_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-state table of English news articles kept from the change stream."""
    return current_state(spark, data_dir, ENGLISH, "english_news_current_articles")


def current_sentiment_upsert_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lexicon-scored row per live forum post, replaced as posts change."""
    _, out, checkpoint = _paths(spark, "current_sentiment_upsert_forum")
    model = lexicon_model(spark, data_dir)

    def score(latest: DataFrame) -> DataFrame:
        return model.score(latest, FORUM).select("document_key", "event_id", "cluster_time", DELETED, "sentiment.*")

    start_current_state(
        table_stream(spark, data_dir, FORUM), FORUM, out, checkpoint, transform=score, trigger=AVAILABLE_NOW, fields=["text"]
    ).awaitTermination()
    scores = "result string, positive double, negative double, neutral double"
    return current_rows(_batches(spark, out, f"document_key string, event_id bigint, cluster_time timestamp, {DELETED} boolean, {scores}")).drop("cluster_time")


def counted_stream(spark: SparkSession, counts: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Run a streaming count to the end of its input and return the latest count of each key."""
    _, out, checkpoint = _paths(spark, name)
    start_batches(counts, out, checkpoint, mode="update", trigger=AVAILABLE_NOW, state_partitions=state_partitions(spark)).awaitTermination()
    return newest_rows(read_batches(spark, out, counts.schema), keys)


def hourly_change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct change events per feed, UTC hour and operation, counted as a stream."""
    counts = hourly_change_counts({feed.name: table_stream(spark, data_dir, feed) for feed in FEEDS})
    return counted_stream(spark, counts, "hourly_change_counts_stream", ["feed", "window_start", "operation_type"])


def daily_word_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned words of newly published forum posts per UTC day, counted as a stream."""
    counts = daily_word_counts(table_stream(spark, data_dir, FORUM), stopwords(spark, data_dir))
    return counted_stream(spark, counts, "daily_word_counts_stream", ["day", "word"])


def running_label_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of lexicon labels per feed over distinct full-document events."""
    model = lexicon_model(spark, data_dir)
    labelled = []
    for feed in FEEDS:
        # Score where read (copies score alike); redeliveries are dropped once, on narrow rows.
        docs = table_stream(spark, data_dir, feed).where(has_document()).select("event_id", "cluster_time", "full_document.text")
        labelled.append(model.score(docs, feed).select(F.lit(feed.name).alias("feed"), "event_id", F.col("sentiment.result").alias("result")))
    counts = running_label_counts(union_all(labelled).dropDuplicates(["feed", "event_id"]))
    return counted_stream(spark, counts, "running_label_counts_stream", ["feed", "result"])


def first_seen_urls_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every url in any feed, the earliest full-document event that carried it."""
    _, out, checkpoint = _paths(spark, "first_seen_urls_stream")
    parts = [
        table_stream(spark, data_dir, feed).where(has_document()).select(
            F.lit(feed.name).alias("feed"), "document_key", "event_id", "cluster_time", F.col("full_document.url").alias("url")
        )
        for feed in FEEDS
    ]
    start_batches(union_all(parts), out, checkpoint, first_seen_updates, trigger=AVAILABLE_NOW).awaitTermination()
    return first_seen(_batches(spark, out, "url string, feed string, document_key string, event_id bigint, cluster_time timestamp"))


def forum_reactions_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum posts linking a news article within 24 hours of its first publication (stream-stream join)."""
    _, out, checkpoint = _paths(spark, "forum_reactions_within_day")
    inserted = (F.col("operation_type") == "insert") & has_document()
    articles = []
    for feed in (GERMAN, ENGLISH):
        part = table_stream(spark, data_dir, feed).where(inserted & F.col("full_document.url").isNotNull()).select(
            F.lit(feed.name).alias("article_feed"),
            F.col("document_key").alias("article_key"),
            F.col("full_document.url").alias("url"),
            F.col("cluster_time").alias("article_time"),
            "event_id",
        )
        articles.append(part)
    posts = table_stream(spark, data_dir, FORUM).where(inserted & F.col("full_document.url").isNotNull()).select(
        F.col("document_key").alias("post_key"),
        F.col("full_document.url").alias("post_url"),
        F.col("cluster_time").alias("post_time"),
        "event_id",
    )
    pairs = reactions_within(articles, posts)
    start_appending(pairs, out, checkpoint, AVAILABLE_NOW, state_partitions(spark)).awaitTermination()
    return spark.read.schema(pairs.schema).parquet(out)
