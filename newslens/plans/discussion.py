"""The tone of the replies under forum posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.replies import replies
from newslens.operators.changes import current_versions
from newslens.operators.sentiment import SentimentModel
from newslens.plans.common import lexicon_model
from newslens.plans.reports import label_counts
from newslens.sources.feeds import FORUM
from newslens.sources.tables import read_changes


def reply_sentiment(posts: DataFrame, model: SentimentModel) -> DataFrame:
    """Per post (``document_key, text, comments``) its own label and how many replies have each label."""
    scored = model.score(posts, FORUM).select(
        "document_key", F.lower("sentiment.result").alias("post_result"), F.explode_outer(replies(F.col("comments"))).alias("reply")
    )
    labelled = model.score(scored, FORUM, text="reply").withColumn("result", F.lower("sentiment.result"))
    _, *by_label = label_counts()
    return labelled.groupBy("document_key", "post_result").agg(F.count("reply").alias("replies"), *by_label)


def forum_reply_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current forum post with its label and the labels of its replies, counted."""
    posts = current_versions(read_changes(spark, data_dir, FORUM), FORUM, ["text", "comments"])
    return reply_sentiment(posts, lexicon_model(spark, data_dir))
