"""Keyword and topic queries over the current documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.keywords import textrank_keywords as rank_keywords
from newslens.operators.topics import topic_clusters as cluster_topics
from newslens.plans.common import stopwords
from newslens.plans.reports import current_documents, label_counts, scored_current_documents
from newslens.sources.feeds import NEWS_FEEDS


def textrank_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` TextRank keywords of every current German and English news article."""
    docs = current_documents(spark, data_dir, NEWS_FEEDS).select("feed", "document_key", "text")
    return rank_keywords(docs, stopwords(spark, data_dir), ["feed", "document_key"], k)


def topic_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The topic of every current article and post, with the topic's leading words.

    Join the result with ``current_document_sentiment`` on ``feed, document_key``
    to report sentiment per topic.
    """
    docs = current_documents(spark, data_dir).select("feed", "document_key", "text")
    return cluster_topics(docs, stopwords(spark, data_dir), ["feed", "document_key"], k)


def topic_sentiment(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Sentiment per topic: current documents of each topic split by lexicon label.

    One row per feed and topic (null topic: no words in the vocabulary):
    documents, scored, positive, negative and neutral counts, and the topic's
    leading words.
    """
    clusters = topic_clusters(spark, data_dir, k)
    scored = scored_current_documents(spark, data_dir).select("feed", "document_key", "result")
    joined = clusters.join(scored, ["feed", "document_key"])
    return joined.groupBy("feed", "topic").agg(
        F.count(F.lit(1)).alias("documents"),
        *label_counts(),
        F.first("topic_words", ignorenulls=True).alias("topic_words"),
    )
