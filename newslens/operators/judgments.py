"""Human sentiment judgments: cleaning, quarantine and consensus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import trim_ascii

VALID_LABELS = ("positive", "negative", "neutral")


def with_clean_label(judgments: DataFrame) -> DataFrame:
    """Add ``clean_label``: the label trimmed of ASCII white space and lower-cased, null if not a valid class."""
    label = F.lower(trim_ascii(F.col("label")))
    return judgments.withColumn("clean_label", F.when(label.isin(*VALID_LABELS), label))


def split_judgments(judgments: DataFrame, known_documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: quarantine holds judgments with an invalid label or an unknown document.

    ``known_documents`` has one row per ``feed, document_key`` that exists in
    the feed's change table. The quarantine names the first problem as ``reason``.
    """
    known = known_documents.select("feed", "document_key", F.lit(True).alias("known"))
    tagged = with_clean_label(judgments).join(known, ["feed", "document_key"], "left")
    reason = F.when(F.col("clean_label").isNull(), F.lit("invalid_label")).when(
        F.col("known").isNull(), F.lit("unknown_document")
    )
    tagged = tagged.withColumn("reason", reason).drop("known")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def consensus(judgments: DataFrame) -> DataFrame:
    """One row per judged ``feed, document_key`` with label counts and the consensus.

    ``consensus`` is the label with the strictly highest count (null on a tie);
    ``agreement`` is that count over all valid judgments of the document.
    """
    valid = with_clean_label(judgments).where(F.col("clean_label").isNotNull())
    counts = valid.groupBy("feed", "document_key").agg(
        F.count(F.lit(1)).alias("judgments"),
        *[F.count(F.when(F.col("clean_label") == label, F.lit(1))).alias(label) for label in VALID_LABELS],
    )
    p, n, u = F.col("positive"), F.col("negative"), F.col("neutral")
    top = F.greatest(p, n, u)
    winner = (
        F.when((p == top) & (n < top) & (u < top), F.lit("positive"))
        .when((n == top) & (p < top) & (u < top), F.lit("negative"))
        .when((u == top) & (p < top) & (n < top), F.lit("neutral"))
    )
    return counts.withColumn("consensus", winner).withColumn("agreement", top / F.col("judgments"))
