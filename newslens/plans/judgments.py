"""Ground truth from human judgments, and model quality against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.judgments import consensus, split_judgments, with_clean_label
from newslens.plans.common import changes_by_feed, union_all, write_work_table
from newslens.plans.reports import scored_current_documents
from newslens.sources.tables import read_table


def known_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``feed, document_key`` of every document with at least one event in its change table."""
    parts = [
        events.select("document_key").distinct().select(F.lit(feed.name).alias("feed"), "document_key")
        for feed, events in changes_by_feed(spark, data_dir).items()
    ]
    return union_all(parts)


def judged_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus per judged document, with ``in_feed`` telling whether the feed knows it."""
    votes = consensus(read_table(spark, data_dir, "sentiment_judgments"))
    known = known_documents(spark, data_dir).withColumn("in_feed", F.lit(True))
    out = votes.join(known, ["feed", "document_key"], "left")
    return out.select(
        "feed", "document_key", "judgments", "positive", "negative", "neutral", "consensus", "agreement",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
    )


def judgment_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """One consensus label per judged document: label counts, consensus (strict majority, null on a tie), agreement, and whether the feed knows the document.

    Judgments with an invalid label or of an unknown document are written to a quarantine table.
    """
    write_work_table(spark, judgment_quarantine(spark, data_dir), "quarantined_judgments")
    return judged_consensus(spark, data_dir)


def judgment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments set aside before consensus, with the reason: invalid label or unknown document."""
    _, quarantine = split_judgments(read_table(spark, data_dir, "sentiment_judgments"), known_documents(spark, data_dir))
    return quarantine.select("judgment_id", "feed", "document_key", "annotator", "label", "judged_at", "reason")


def annotator_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: valid judgments, those on a document with a consensus, and agreements."""
    judgments = read_table(spark, data_dir, "sentiment_judgments")
    valid = with_clean_label(judgments).where(F.col("clean_label").isNotNull())
    votes = consensus(judgments).select("feed", "document_key", "consensus")
    joined = valid.join(votes, ["feed", "document_key"], "left")
    out = joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("judgments"),
        F.count("consensus").alias("compared"),
        F.count(F.when(F.col("clean_label") == F.col("consensus"), F.lit(1))).alias("agreed"),
    )
    return out.withColumn("rate", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")))


def confusion(truth: DataFrame, predicted: DataFrame) -> DataFrame:
    """Counts per ``feed, consensus, predicted`` over documents present on both sides."""
    labelled = truth.where(F.col("consensus").isNotNull()).select("feed", "document_key", "consensus")
    joined = labelled.join(predicted, ["feed", "document_key"])
    return joined.groupBy("feed", "consensus", F.coalesce(F.col("result"), F.lit("unscored")).alias("predicted")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def lexicon_accuracy_vs_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the lexicon model against the human consensus, per feed."""
    truth = consensus(read_table(spark, data_dir, "sentiment_judgments"))
    predicted = scored_current_documents(spark, data_dir).select("feed", "document_key", F.lower("result").alias("result"))
    return confusion(truth, predicted)
