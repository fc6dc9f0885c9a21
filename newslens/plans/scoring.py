"""Scoring whole collections, and chaining the scoring job with others through its results table."""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.sentiment import SentimentModel, score_by_language
from newslens.plans.common import lexicon_model, stopwords
from newslens.plans.streams import AVAILABLE_NOW, state_partitions, table_stream
from newslens.plans.words import most_common_words
from newslens.session import new_work_dir
from newslens.sources.feeds import ENGLISH, GERMAN, FeedSpec
from newslens.sources.tables import read_changes, read_collection, table_path
from newslens.streaming.jobs import backfill_documents, sentiment_rows, start_following
from newslens.streaming.sinks import append_rows, append_stream

LANGUAGES: dict[str, FeedSpec] = {"de": GERMAN, "en": ENGLISH}

#: Writes text files that keep quotes, separators and line breaks inside a field, and reads them again.
DELIMITED = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

TAKEOVER = datetime(2026, 2, 16, tzinfo=timezone.utc)


def score_collection(
    spark: SparkSession,
    source: str,
    sink: str,
    models: dict[str, SentimentModel],
    english: Column | None = None,
    source_format: str = "parquet",
    source_options: dict[str, str] | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
    columns: list[str] | None = None,
) -> None:
    """Score the column ``text`` of any table and append the rows to ``sink``.

    Rows for which ``english`` holds take the model ``en``, all others ``de``. ``columns`` names
    those to carry over; all of them where it is unset.
    """
    docs = read_collection(spark, source, source_format, source_options)
    language = F.lit("de") if english is None else F.when(english, "en").otherwise("de")
    scored = score_by_language(docs, models, LANGUAGES, language)
    added = scored.columns[len(docs.columns):]
    append_rows(scored.select(*(columns or docs.columns), *added), sink, sink_format, sink_options)


def batch_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archive article with the lexicon of its language and return the written table."""
    sink = new_work_dir(spark, "batch_score_table")
    model = lexicon_model(spark, data_dir)
    columns = ["doc_oid", "source", "title", "text", "category", "date", "url"]
    source = table_path(data_dir, "archive_articles")
    score_collection(spark, source, sink, {"de": model, "en": model}, F.col("crawl.lang") == "en", columns=columns)
    return spark.read.parquet(sink)


def german_backfill_then_follow(spark: SparkSession, data_dir: str, takeover: datetime = TAKEOVER) -> DataFrame:
    """Score the German articles that exist at ``takeover`` in one run, then later versions as a stream; returns the one results table."""
    work = new_work_dir(spark, "german_backfill_then_follow")
    table = posixpath.join(work, "results")
    model = lexicon_model(spark, data_dir)
    backfill_documents(read_changes(spark, data_dir, GERMAN), GERMAN, model, takeover, table)
    start_following(
        table_stream(spark, data_dir, GERMAN), GERMAN, model, takeover, table, posixpath.join(work, "checkpoint"),
        AVAILABLE_NOW, state_partitions(spark),
    ).awaitTermination()
    return spark.read.parquet(table).select("event_id", "cluster_time", "document_key", "origin", "result", "positive", "negative", "neutral")


def results_table_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append German sentiment results to delimited text files, then count the most common words of those files."""
    work = new_work_dir(spark, "results_table_top_words")
    table = posixpath.join(work, "results")
    rows = sentiment_rows(table_stream(spark, data_dir, GERMAN), GERMAN, lexicon_model(spark, data_dir))
    append_stream(rows, table, posixpath.join(work, "checkpoint"), "csv", DELIMITED | {"quoteAll": "true"}, AVAILABLE_NOW).awaitTermination()
    results = spark.read.schema(rows.schema).format("csv").options(**DELIMITED, multiLine="true").load(table)
    return most_common_words(results, stopwords(spark, data_dir))
