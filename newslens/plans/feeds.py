"""Queries over the change feeds: documents, redeliveries, lifecycle and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.time import seconds_between, utc_day
from newslens.operators.changes import (
    dedupe_events,
    document_fields,
    document_lifecycle as lifecycle_of,
    event_copies,
    full_documents,
    has_document,
)
from newslens.operators.quality import field_completeness, fill_state, split_valid
from newslens.operators.undeclared import weekly_undeclared_fields
from newslens.operators.words import ranked, top_k
from newslens.plans.common import changes_by_feed, union_all, write_work_table
from newslens.sources.feeds import FEEDS, FORUM, NEWS_FEEDS, SHARED_FIELDS
from newslens.sources.tables import read_changes, read_table


def forum_full_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum change events turned into the declared forum documents (full documents only)."""
    return full_documents(read_changes(spark, data_dir, FORUM), FORUM)


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct document version of the three feeds in one schema with the feed named."""
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        versions = dedupe_events(events.where(has_document()))
        parts.append(
            versions.select(
                F.lit(feed.name).alias("feed"),
                "event_id",
                "cluster_time",
                "operation_type",
                "document_key",
                *document_fields(feed, SHARED_FIELDS),
            )
        )
    return union_all(parts)


def all_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared document-version table and return it."""
    return write_work_table(spark, feed_documents(spark, data_dir), "all_feed_documents")


def dedupe_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of each feed, with the number of copies delivered."""
    parts = [
        event_copies(events).select(F.lit(feed.name).alias("feed"), "*")
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    return union_all(parts)


def document_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and document: events, versions, first/last change time, whether it ends deleted."""
    parts = [
        lifecycle_of(events).select(F.lit(feed.name).alias("feed"), "*")
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    return union_all(parts)


def distinct_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named envelope columns of every distinct event of the three feeds, with ``feed``."""
    parts = [
        dedupe_events(events.select("event_id", *columns)).select(F.lit(feed.name).alias("feed"), "*")
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    return union_all(parts)


def hot_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequently changed documents and their share of their feed's events."""
    events = distinct_events(spark, data_dir, "document_key")
    per_doc = events.groupBy("feed", "document_key").agg(F.count(F.lit(1)).alias("events"))
    totals = per_doc.groupBy("feed").agg(F.sum("events").alias("feed_events"))
    order = [F.col("events").desc(), F.col("feed").asc(), F.col("document_key").asc()]
    top = ranked(top_k(per_doc, k, order), order)
    # One total per feed: a three-row side, broadcast by construction.
    out = top.join(F.broadcast(totals), "feed")
    return out.select(
        "rank", "feed", "document_key", "events", (F.col("events") / F.col("feed_events")).alias("share")
    )


def late_events_report(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per feed and UTC day: events, those more than an hour late, and the largest delay."""
    events = distinct_events(spark, data_dir, "cluster_time", "received_at")
    lag = seconds_between("cluster_time", "received_at")
    return events.groupBy("feed", utc_day("cluster_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(lag > late_after_seconds, F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_seconds"),
    )


def validate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct events that break the feed rules, with the first rule each breaks, to a quarantine table and return it.

    The scoring jobs take the other side of the same split (``--quarantine`` of ``newslens.jobs``).
    """
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        _, failing = split_valid(events, feed, text_required=feed in NEWS_FEEDS)
        # Events are judged where they are read, so no text is shuffled to drop redelivered copies.
        narrow = dedupe_events(failing.select("event_id", "document_key", "reason"))
        parts.append(narrow.select(F.lit(feed.name).alias("feed"), "event_id", "document_key", "reason"))
    return write_work_table(spark, union_all(parts), "quarantined_events")


def feed_schema_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and declared field: documents, nulls and blanks among distinct full-document events."""
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        states = [fill_state(F.col(f"full_document.{field}")).alias(field) for field in feed.fields]
        docs = dedupe_events(events.where(has_document()).select("event_id", *states))
        parts.append(field_completeness(docs, feed.fields).select(F.lit(feed.name).alias("feed"), "*"))
    return union_all(parts)


def undeclared_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and week, the fields that documents bring beyond the declared ones, with type and fill.

    The tables are read with the columns of all their files, so new fields show up by themselves.
    """
    return union_all(
        [
            weekly_undeclared_fields(read_table(spark, data_dir, feed.table), feed).select(F.lit(feed.name).alias("feed"), "*")
            for feed in FEEDS
        ]
    )
