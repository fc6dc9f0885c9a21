"""Streaming jobs over change feeds.

Every job takes its source, sink and checkpoint locations as arguments and
returns the started ``StreamingQuery``; pass ``trigger={"availableNow": True}``
for a bounded run that processes what is there and stops. Restarting with
the same checkpoint resumes after the last committed micro-batch.

* Sentiment streams score the stream directly (the model is a stateless
  transform) and append to Spark's file sink, whose commit log makes output
  exactly-once: a batch replayed after a crash between write and commit does
  not add rows for readers of the sink.
* Current-state tables and running counts write each micro-batch to its own partition (``newslens.streaming.batches``).
* Counts use event-time windows with a watermark so that events up to the
  allowed lateness still count in their window and old state is dropped;
  redeliveries are removed by ``dropDuplicatesWithinWatermark``. Every feed has its own watermark.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newslens.functions.sentiment import SENTIMENT_FIELDS
from newslens.functions.text import clean_words
from newslens.functions.time import utc_day
from newslens.operators.changes import current_versions, document_fields, full_documents, has_document, is_delete
from newslens.operators.sentiment import LexiconModel, SentimentModel, project_scored
from newslens.session import work_root
from newslens.settings import Settings
from newslens.sources.feeds import FEEDS, FeedSpec
from newslens.sources.tables import read_change_stream, read_collection
from newslens.streaming.batches import DELETED, newest_rows, write_batch
from newslens.streaming.sinks import append_once

# Events may reach the reader up to this long after they happened.
DEFAULT_LATENESS = "48 hours"


def _start(
    writer,
    checkpoint: str,
    trigger: dict | None,
    sink: str | None = None,
    session: SparkSession | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` sets the partitions of its stateful operators.

    A stream fixes the number of state partitions at its first start (and keeps
    it on restart, from the checkpoint). The query clones the session when it
    starts, so the setting is applied just for ``start()`` and then restored.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)

    def start() -> StreamingQuery:
        return writer.start(sink) if sink is not None else writer.start()

    if session is None or not state_partitions:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = session.conf.get(key)
    session.conf.set(key, str(state_partitions))
    try:
        return start()
    finally:
        session.conf.set(key, previous)


def feed_stream(spark: SparkSession, source: str, feed: FeedSpec, fmt: str = "parquet", file_name: str | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """The feed's change events as a stream, under the declared schema."""
    return read_change_stream(spark, source, feed, fmt=fmt, file_name=file_name, options=options)


def sentiment_rows(events: DataFrame, feed: FeedSpec, model: SentimentModel) -> DataFrame:
    """Full documents of a change stream scored and projected to the feed's output."""
    return project_scored(model.score(full_documents(events, feed), feed), feed)


def start_sentiment_stream(
    events: DataFrame,
    feed: FeedSpec,
    model: SentimentModel,
    sink: str,
    checkpoint: str,
    sink_format: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append scored documents of a change stream to the feed's results table."""
    rows = sentiment_rows(events, feed, model)
    writer = rows.writeStream.format(sink_format).outputMode("append")
    return _start(writer, checkpoint, trigger, sink)


def start_sentiment_jobs(spark: SparkSession, settings: Settings, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the sentiment jobs of all feeds as a settings file says, each with its own results table and checkpoint.

    Every change with a full document gives a row, also when it was delivered again; a micro-batch that is repeated adds none.
    """
    # Spark writes the options of sources and sinks into its logs, except those that this pattern names.
    spark.conf.set("spark.sql.redaction.options.regex", "(?i)url|uri|user|password")
    work_root(spark)
    model = LexiconModel.from_entries(read_collection(spark, settings.lexicon))
    queries = []
    for feed in FEEDS:
        places = settings.feeds[feed.name]
        events = feed_stream(spark, places["source"], feed, settings.format, options=settings.options)
        docs = events.where(has_document()).select("event_id", *document_fields(feed))
        rows = model.score(docs, feed).select("event_id", *feed.output_fields, "sentiment.*")

        def write(batch: DataFrame, batch_id: int, table: str = places["results"]) -> None:
            append_once(batch, batch_id, table, settings.format, settings.options)

        queries.append(_start(rows.writeStream.foreachBatch(write), places["checkpoint"], trigger))
    return queries


def watermarked(feeds: Sequence[DataFrame], time: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The union of several feeds, each with its own watermark.

    Feeds advance at their own pace. With one watermark over the union, the feed that is
    ahead would make the events of the others late; this way the slowest feed decides.
    """
    return reduce(DataFrame.unionByName, [feed.withWatermark(time, lateness) for feed in feeds])


def deduplicated(feeds: Sequence[DataFrame], keys: Sequence[str] = ("event_id",), lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Drop redelivered events across micro-batches, keeping dedup state for ``lateness``."""
    return watermarked(feeds, "cluster_time", lateness).dropDuplicatesWithinWatermark(list(keys))


def start_exactly_once_scores(
    events: DataFrame,
    feed: FeedSpec,
    model: SentimentModel,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """One scored row per distinct full-document event, written exactly once to files.

    However late an event or a copy of it arrives, it counts once: the ids of all events stay in
    the state store, which keeps them on disk.

    Copies of an event are identical, so each row is scored where it is read
    and the deduplication shuffles ids, times and scores instead of texts.
    """
    docs = events.where(has_document()).select("event_id", "cluster_time", "operation_type", "document_key", "full_document.text")
    scored = model.score(docs, feed).select(
        "event_id", "cluster_time", "operation_type", "document_key",
        *[F.col(f"sentiment.{c}").alias(c) for c in ("result", "positive", "negative", "neutral")],
    )
    rows = scored.dropDuplicates(["event_id"])
    return _start(
        rows.writeStream.format("parquet").outputMode("append"), checkpoint, trigger, sink,
        rows.sparkSession, state_partitions,
    )


def backfill_documents(events: DataFrame, feed: FeedSpec, model: SentimentModel, until: datetime, table: str) -> None:
    """Score every document that exists at ``until`` and write it to the results table.

    Run again after a failure, it replaces its own part of the table.
    """
    existing = current_versions(events.where(F.col("cluster_time") <= F.lit(until)), feed, ["text"])
    _write_part(_with_scores(existing, feed, model), table, "backfill", 0)


def start_following(
    events: DataFrame,
    feed: FeedSpec,
    model: SentimentModel,
    after: datetime,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Score every document version later than ``after`` into the results table that a backfill began.

    Each micro-batch has its own part of the table and replaces it when replayed after a failure.
    The ids of all events stay in the state store, so redelivered ones count once.
    """
    later = events.where((F.col("cluster_time") > F.lit(after)) & has_document() & ~is_delete())
    docs = later.select("event_id", "cluster_time", "document_key", "full_document.text")
    rows = _with_scores(docs, feed, model).dropDuplicates(["event_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, table, "stream", batch_id)

    return _start(rows.writeStream.foreachBatch(write), checkpoint, trigger, None, rows.sparkSession, state_partitions)


def _with_scores(docs: DataFrame, feed: FeedSpec, model: SentimentModel) -> DataFrame:
    return model.score(docs, feed).select("event_id", "cluster_time", "document_key", *[f"sentiment.{c}" for c in SENTIMENT_FIELDS])


def _write_part(rows: DataFrame, table: str, origin: str, part: int) -> None:
    rows.write.mode("overwrite").parquet(posixpath.join(table, f"origin={origin}", f"part={part}"))


def latest_changes(batch: DataFrame, feed: FeedSpec, fields: Sequence[str] | None = None) -> DataFrame:
    """Per key, the batch's deciding event by the current version rule, deletes as tombstones."""
    wanted = list(fields) if fields is not None else list(feed.fields)
    version = F.struct("event_id", "cluster_time", is_delete().alias(DELETED), *document_fields(feed, wanted))
    latest = (
        batch.where(is_delete() | has_document())
        .groupBy("document_key")
        .agg(F.max_by(version, F.struct("cluster_time", "event_id")).alias("v"))
    )
    return latest.select("document_key", *[F.col(f"v.{c}").alias(c) for c in ("event_id", "cluster_time", DELETED, *wanted)])


def start_batches(
    rows: DataFrame,
    table: str,
    checkpoint: str,
    updates: Callable[[DataFrame], DataFrame] | None = None,
    mode: str = "append",
    trigger: dict | None = None,
    state_partitions: int | None = None,
    within: Sequence[str] = (),
) -> StreamingQuery:
    """Write each micro-batch to its own partition of ``table``, reduced with ``updates`` where given.

    With ``mode="update"`` a streaming aggregate writes the rows that a batch changed. The columns ``within``
    part each batch further.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(updates(batch) if updates else batch, table, batch_id, within)

    return _start(rows.writeStream.outputMode(mode).foreachBatch(write), checkpoint, trigger, None, rows.sparkSession, state_partitions)


def start_current_state(
    events: DataFrame,
    feed: FeedSpec,
    table: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    fields: Sequence[str] | None = None,
) -> StreamingQuery:
    """Write each micro-batch's latest version or delete of every document to ``table``.

    ``current_rows`` gives what holds now. ``transform`` may enrich the batch's winners before they are
    written (scoring, say), so each winning version is processed once. ``fields`` names the
    document fields to carry; all of them where it is unset.
    """
    def updates(batch: DataFrame) -> DataFrame:
        latest = latest_changes(batch, feed, fields)
        return transform(latest) if transform is not None else latest

    return start_batches(events, table, checkpoint, updates, trigger=trigger)


def current_rows(batches: DataFrame) -> DataFrame:
    """One row per document that exists, from the batches of ``start_current_state``: late older events never win."""
    return newest_rows(batches, ["document_key"], ["cluster_time", "event_id"])


def hourly_change_counts(events_by_feed: dict[str, DataFrame], lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming count of distinct events per feed, UTC hour window and operation."""
    parts = [
        events.select(F.lit(name).alias("feed"), "event_id", "cluster_time", "operation_type")
        for name, events in events_by_feed.items()
    ]
    distinct = deduplicated(parts, ["feed", "event_id"], lateness)
    counts = distinct.groupBy("feed", F.window("cluster_time", "1 hour"), "operation_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.select("feed", F.col("window.start").alias("window_start"), "operation_type", "events")


def daily_word_counts(events: DataFrame, stopwords: Sequence[str], lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming count of cleaned words of newly published documents per UTC day."""
    inserts = events.where((F.col("operation_type") == "insert") & has_document())
    distinct = deduplicated([inserts.select("event_id", "cluster_time", "full_document.text")], ["event_id"], lateness)
    words = distinct.select("cluster_time", F.explode(clean_words(F.col("text"), stopwords)).alias("word"))
    counts = words.groupBy(F.window("cluster_time", "1 day"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(utc_day(F.col("window.start")).alias("day"), "word", "count")


def running_label_counts(scored: DataFrame) -> DataFrame:
    """Streaming running count of events per feed and result (null result counted too).

    ``scored`` holds deduplicated, scored full-document events with ``feed``
    and ``result`` columns.
    """
    return scored.groupBy("feed", "result").agg(F.count(F.lit(1)).alias("events"))


def first_seen_updates(batch: DataFrame) -> DataFrame:
    """Per url, the batch's earliest event (by time, then feed, then event id)."""
    order = F.struct("cluster_time", "feed", "event_id")
    first = batch.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min_by(F.struct("feed", "document_key", "event_id", "cluster_time"), order).alias("e")
    )
    return first.select("url", "e.feed", "e.document_key", "e.event_id", "e.cluster_time")


def first_seen(batches: DataFrame) -> DataFrame:
    """Per url, the earliest event of all batches of ``first_seen_updates``."""
    return newest_rows(batches, ["url"], ["cluster_time", "feed", "event_id"], first=True)


def reactions_within(
    articles: Sequence[DataFrame],
    posts: DataFrame,
    hours: int = 24,
    lateness: str = DEFAULT_LATENESS,
    salts: int = 8,
) -> DataFrame:
    """Stream-stream join: posts linking an article's url within ``hours`` of its publication.

    ``articles``, one stream for each feed: ``article_feed, article_key, url, article_time, event_id``;
    ``posts``: ``post_key, post_url, post_time, event_id``. Both sides are
    deduplicated by event and watermarked, so join state is dropped once no
    event can still match. Streams get no adaptive skew handling, so the join
    key is salted: each post takes one of ``salts`` buckets from its event id
    (stable across replays) and each article is repeated in every bucket. A
    url linked by very many posts is then spread over ``salts`` tasks, and
    every matching pair still meets exactly once.
    """
    a = (
        watermarked(articles, "article_time", lateness)
        .dropDuplicatesWithinWatermark(["article_feed", "event_id"])
        .drop("event_id")
        .withColumn("article_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    p = (
        posts.withWatermark("post_time", lateness)
        .dropDuplicatesWithinWatermark(["event_id"])
        .withColumn("post_salt", F.pmod(F.xxhash64("event_id"), F.lit(salts)).cast("int"))
        .drop("event_id")
    )
    cond = (
        (F.col("post_url") == F.col("url"))
        & (F.col("post_salt") == F.col("article_salt"))
        & (F.col("post_time") >= F.col("article_time"))
        # Spark drops join state by this bound. It is two hours wider, as interval arithmetic follows
        # the session's clock changes; the next condition is exact.
        & (F.col("post_time") <= F.col("article_time") + F.expr(f"INTERVAL {hours + 2} HOURS"))
        & (F.unix_micros("post_time") - F.unix_micros("article_time") <= hours * 3_600_000_000)
    )
    joined = a.join(p, cond, "inner")
    return joined.select(
        "article_feed", "article_key", "post_key", "url", "article_time", "post_time",
        ((F.unix_micros("post_time") - F.unix_micros("article_time")) / F.lit(1e6)).alias("delay_seconds"),
    )


def start_appending(
    rows: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append the rows of a stateful stream to files, each exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger, sink, rows.sparkSession, state_partitions)
