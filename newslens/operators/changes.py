"""Change events: redeliveries, full documents and the current version rule.

Change events arrive with an ``event_id``; a redelivery repeats the event
identically. Document versions are the events carrying a ``full_document``.

**Current version rule.** Per ``document_key``, consider deletes and events
with a full document (updates without one are ignored, redeliveries count
once). The latest by ``cluster_time``, ties to the larger ``event_id``,
decides: a delete means the document does not exist, otherwise that event's
document is current. Arrival order does not matter.

The rule is a grouped ``max_by`` rather than a window: partial aggregation
reduces every key map-side, so a document updated millions of times (a live
thread) never lands in one task as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.sources.feeds import SHARED_FIELDS, FeedSpec

ENVELOPE = ("event_id", "cluster_time", "received_at", "operation_type", "document_key")
OPERATIONS = ("insert", "update", "replace", "delete")


def has_document() -> Column:
    return F.col("full_document").isNotNull()


def is_delete() -> Column:
    return F.coalesce(F.col("operation_type") == F.lit("delete"), F.lit(False))


def dedupe_events(events: DataFrame, keys: Iterable[str] = ("event_id",)) -> DataFrame:
    """One row per event: redelivered copies are identical, so any copy stands for all."""
    return events.dropDuplicates(list(keys))


def event_copies(events: DataFrame) -> DataFrame:
    """One row per event with the number of input rows that carried it.

    Grouping on the envelope columns (identical across copies) keeps the
    aggregate buffer a single long, so Spark uses a hash aggregate with a
    map-side partial count.
    """
    return events.groupBy(
        *ENVELOPE, has_document().alias("has_document")
    ).agg(F.count(F.lit(1)).alias("copies"))


def document_fields(feed: FeedSpec, fields: Iterable[str] | None = None) -> list[Column]:
    """Columns of the full document, in ``fields`` order (declared order by default).

    A field the feed does not declare becomes a null string.
    """
    wanted = list(fields) if fields is not None else list(feed.fields)
    return [
        (F.col(f"full_document.{f}") if f in feed.fields else F.lit(None).cast("string")).alias(f)
        for f in wanted
    ]


def conform_documents(docs: DataFrame, feed: FeedSpec) -> DataFrame:
    """Conform a flat table of documents to the feed's declared schema.

    Declared fields come out in declared order as strings: strings pass
    unchanged, nested values (an array of comments, say) become their JSON
    text, other scalars are cast; a missing declared field is null and
    undeclared fields are dropped.
    """
    types = {f.name: f.dataType for f in docs.schema.fields}
    cols = []
    for name in feed.fields:
        dtype = types.get(name)
        if dtype is None:
            cols.append(F.lit(None).cast("string").alias(name))
        elif isinstance(dtype, T.StringType):
            cols.append(F.col(name))
        elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return docs.select(*cols)


def full_documents(events: DataFrame, feed: FeedSpec, keep: Iterable[str] = ()) -> DataFrame:
    """The documents of a change feed: one row per event carrying a full document.

    Deletes and updates without a document give no row; repeated input rows
    give repeated output rows. ``keep`` adds envelope columns in front.
    Stateless, so it runs unchanged on streams.
    """
    return events.where(has_document()).select(*keep, *document_fields(feed))


def current_versions(
    events: DataFrame,
    feed: FeedSpec,
    fields: Iterable[str] | None = None,
    with_first_time: bool = False,
) -> DataFrame:
    """Current document per key by the current version rule.

    Returns ``document_key, event_id, cluster_time`` and the document fields
    (declared order unless ``fields`` is given), plus ``first_time`` - the
    smallest ``cluster_time`` of all the key's events - when asked. Deleted
    documents and keys with only document-less updates have no row.
    ``max_by`` skips rows whose ordering is null, so events outside the rule
    never decide but still count for ``first_time``.
    """
    wanted = list(fields) if fields is not None else list(feed.fields)
    version = F.struct(
        F.col("event_id"),
        F.col("cluster_time"),
        is_delete().alias("deleted"),
        *document_fields(feed, wanted),
    )
    considered = is_delete() | has_document()
    source = events if with_first_time else events.where(considered)
    aggs = [F.max_by(version, F.when(considered, F.struct("cluster_time", "event_id"))).alias("v")]
    if with_first_time:
        aggs.append(F.min("cluster_time").alias("first_time"))
    latest = source.groupBy("document_key").agg(*aggs)
    return latest.where(F.col("v").isNotNull() & ~F.col("v.deleted")).select(
        "document_key",
        F.col("v.event_id").alias("event_id"),
        F.col("v.cluster_time").alias("cluster_time"),
        *[F.col(f"v.{f}").alias(f) for f in wanted],
        *(["first_time"] if with_first_time else []),
    )


def feed_events(events_by_feed: dict[FeedSpec, DataFrame], fields: Iterable[str] = SHARED_FIELDS) -> DataFrame:
    """Change events of several feeds in one frame.

    ``feed``, the envelope, and ``full_document`` as a struct of ``fields``
    in one shared layout (null when the event carries no document; fields a
    feed does not declare are null).
    """
    wanted = list(fields)
    parts = [
        events.select(
            F.lit(feed.name).alias("feed"),
            *ENVELOPE,
            F.when(has_document(), F.struct(*document_fields(feed, wanted))).alias("full_document"),
        )
        for feed, events in events_by_feed.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_current_documents(
    events_by_feed: dict[FeedSpec, DataFrame],
    fields: Iterable[str] = SHARED_FIELDS,
    with_first_time: bool = False,
) -> DataFrame:
    """Current documents of several feeds in one shared schema with a ``feed`` column.

    The feeds' events are unioned first and the current version rule is one
    grouped ``max_by`` by ``feed, document_key``: one shuffle for all feeds.
    """
    wanted = list(fields)
    events = feed_events(events_by_feed, wanted)
    version = F.struct(
        F.col("event_id"),
        F.col("cluster_time"),
        is_delete().alias("deleted"),
        *[F.col(f"full_document.{f}").alias(f) for f in wanted],
    )
    considered = is_delete() | has_document()
    source = events if with_first_time else events.where(considered)
    aggs = [F.max_by(version, F.when(considered, F.struct("cluster_time", "event_id"))).alias("v")]
    if with_first_time:
        aggs.append(F.min("cluster_time").alias("first_time"))
    latest = source.groupBy("feed", "document_key").agg(*aggs)
    return latest.where(F.col("v").isNotNull() & ~F.col("v.deleted")).select(
        "feed",
        "document_key",
        F.col("v.event_id").alias("event_id"),
        F.col("v.cluster_time").alias("cluster_time"),
        *[F.col(f"v.{f}").alias(f) for f in wanted],
        *(["first_time"] if with_first_time else []),
    )


def document_lifecycle(events: DataFrame) -> DataFrame:
    """Per document: events, versions, first and last time, and whether it ends deleted.

    Deduplicates by event, then one grouped aggregate per document. ``deleted``
    applies the current version rule: ``max_by`` skips rows whose ordering is
    null, so ignored updates never decide.
    """
    distinct = dedupe_events(events.select(*ENVELOPE, has_document().alias("has_doc")))
    considered = is_delete() | F.col("has_doc")
    return distinct.groupBy("document_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("has_doc"), F.lit(1))).alias("versions"),
        F.min("cluster_time").alias("first_time"),
        F.max("cluster_time").alias("last_time"),
        F.coalesce(
            F.max_by(is_delete(), F.when(considered, F.struct("cluster_time", "event_id"))),
            F.lit(False),
        ).alias("deleted"),
    )
