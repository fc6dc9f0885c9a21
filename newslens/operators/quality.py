"""Data-quality checks on change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import is_blank
from newslens.operators.changes import OPERATIONS, has_document
from newslens.sources.feeds import FeedSpec

# Rule names in the order they are checked; an event is reported under the first it breaks.
RULES = ("bad_operation", "missing_document", "document_on_delete", "no_text", "no_url", "arrived_early")


def violation(feed: FeedSpec, text_required: bool) -> Column:
    """Name of the first feed rule the event breaks, or null when it is valid.

    Updates without a document are valid. Forum link posts may have no text,
    so ``no_text`` applies only where ``text_required``.
    """
    op = F.col("operation_type")
    doc = has_document()
    no_text = doc & is_blank(F.col("full_document.text")) if text_required else F.lit(False)
    return (
        F.when(op.isNull() | ~op.isin(*OPERATIONS), F.lit("bad_operation"))
        .when(op.isin("insert", "replace") & ~doc, F.lit("missing_document"))
        .when((op == "delete") & doc, F.lit("document_on_delete"))
        .when(no_text, F.lit("no_text"))
        .when(doc & is_blank(F.col("full_document.url")), F.lit("no_url"))
        .when(F.col("received_at") < F.col("cluster_time"), F.lit("arrived_early"))
    )


def split_valid(events: DataFrame, feed: FeedSpec, text_required: bool) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: valid events unchanged, and failing ones with a ``reason``.

    Both sides derive from one tagged frame; cache or write it when both are
    consumed so the input is read once.
    """
    tagged = events.withColumn("reason", violation(feed, text_required))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def fill_state(field: Column) -> Column:
    """``null``, ``blank`` (empty after ASCII trim) or ``filled``: all that completeness needs of a text."""
    return F.when(field.isNull(), "null").when(is_blank(field), "blank").otherwise("filled")


def field_completeness(states: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per field: documents, nulls and blanks, from a column of fill states for each field.

    One wide aggregate over the documents, then the small result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("documents")]
    for f in fields:
        aggs.append(F.count_if(F.col(f) == "null").alias(f"{f}__nulls"))
        aggs.append(F.count_if(F.col(f) == "blank").alias(f"{f}__blanks"))
    wide = states.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("field"), F.col(f"{f}__nulls").alias("nulls"), F.col(f"{f}__blanks").alias("blanks"))
                for f in fields
            ]
        )
    ).alias("r")
    return wide.select("documents", rows).select("r.field", "documents", "r.nulls", "r.blanks")
