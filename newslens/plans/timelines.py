"""How documents and their tone change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.dates import published_at
from newslens.functions.text import clean_words, is_blank
from newslens.functions.time import seconds_between, utc_day_number, utc_week_start
from newslens.operators.changes import all_current_documents, has_document, is_delete
from newslens.operators.versions import edits, live_at_day_ends, version_history
from newslens.plans.common import changes_by_feed, lexicon_model, stopwords, union_all, write_work_table
from newslens.plans.reports import scored_current_documents


def labelled_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct versions and deletes of all feeds with the lexicon label of their text.

    Texts are scored where they are read, so only labels are shuffled.
    """
    model = lexicon_model(spark, data_dir)
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        considered = events.where(is_delete() | has_document()).select(
            "document_key", "event_id", "cluster_time", is_delete().alias("deleted"), F.col("full_document.text").alias("text")
        )
        parts.append(
            model.score(considered, feed).select(
                F.lit(feed.name).alias("feed"), "document_key", "event_id", "cluster_time", "deleted", F.lower("sentiment.result").alias("result")
            )
        )
    return union_all(parts).dropDuplicates(["feed", "event_id"])


def document_sentiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every document with its label and the time it was valid, and return the table."""
    # Written first, as the history reads these rows twice.
    changes = write_work_table(spark, labelled_changes(spark, data_dir), "labelled_changes")
    history = version_history(changes).select("feed", "document_key", "version", "event_id", "valid_from", "valid_to", "result")
    return write_work_table(spark, history, "document_sentiment_history")


def article_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each new version of a document added, removed and renamed against the version before it."""
    parts = []
    for feed, events in changes_by_feed(spark, data_dir).items():
        considered = events.where(is_delete() | has_document())
        parts.append(
            considered.select(
                F.lit(feed.name).alias("feed"), "document_key", "event_id", "cluster_time", is_delete().alias("deleted"),
                "full_document.text", "full_document.title",
            ).dropDuplicates(["event_id"])
        )
    # Written first, as the history reads these rows twice.
    changes = write_work_table(spark, union_all(parts), "document_changes")
    return edits(version_history(changes)).select("feed", "document_key", "version", "event_id", "added", "removed", "title_changed")


def daily_live_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents online at the end of each UTC day per feed and label, as they read that day."""
    times = union_all([events.select("cluster_time") for events in changes_by_feed(spark, data_dir).values()])
    last_day = times.agg(F.max(utc_day_number("cluster_time"))).first()[0]
    live = live_at_day_ends(document_sentiment_history(spark, data_dir), last_day or 0, ["feed", "result"])
    return live.select("feed", "day", "result", "documents")


def publication_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each current document was published by its own date, and how long after that it was collected."""
    docs = all_current_documents(changes_by_feed(spark, data_dir), ["date"], with_first_time=True)
    dated = docs.withColumn("published_at", published_at(F.col("date")))
    return dated.select("feed", "document_key", "date", "published_at", seconds_between("published_at", "first_time").alias("delay_seconds"))


def weekly_word_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scores of the scored current documents that use a word, per feed and the week they first appeared."""
    # Texts that aren't blank are those with a result; asking for the result would score them twice.
    docs = scored_current_documents(spark, data_dir, with_first_time=True).where(~is_blank(F.col("text")))
    words = docs.select(
        "feed", utc_week_start("first_time").alias("week_start"), "positive", "negative",
        F.explode(F.array_distinct(clean_words(F.col("text"), stopwords(spark, data_dir)))).alias("word"),
    )
    return words.groupBy("feed", "week_start", "word").agg(
        F.count(F.lit(1)).alias("documents"), F.avg("positive").alias("positive"), F.avg("negative").alias("negative")
    )
