"""Document fields that a feed delivers beyond those it declares.

The fields are kept as a ``VARIANT``, which holds any value with its own type. So a field that
appears tomorrow is carried and reported like the others, without a change to the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.functions.time import utc_week_start
from newslens.operators.changes import has_document
from newslens.sources.feeds import FeedSpec


def undeclared(events: DataFrame, feed: FeedSpec) -> Column:
    """The undeclared fields of ``full_document`` as one variant object, empty where there are none.

    A document that came as a variant itself (from ``parse_json``, say) keeps all its fields there.
    """
    kind = events.schema["full_document"].dataType
    if isinstance(kind, T.VariantType):
        return F.col("full_document")
    extra = [F.col("full_document")[f.name].alias(f.name) for f in kind.fields if f.name not in feed.fields]
    return F.call_function("to_variant_object", F.struct(*extra)) if extra else F.parse_json(F.lit("{}"))


def documents_with_undeclared(events: DataFrame, feed: FeedSpec, keep: tuple[str, ...] = ("event_id",)) -> DataFrame:
    """The conformed documents of a change feed, with all other fields and their values in ``undeclared``.

    Declared fields are strings, and null where the documents lack them.
    """
    docs = events.where(has_document())
    if isinstance(events.schema["full_document"].dataType, T.VariantType):
        declared = [F.try_variant_get("full_document", f"$.{f}", "string").alias(f) for f in feed.fields]
        return docs.select(*keep, *declared, F.col("full_document").alias("undeclared"))
    names = docs.select("full_document.*").columns
    declared = [F.col("full_document")[f].cast("string").alias(f) if f in names else F.lit(None).cast("string").alias(f) for f in feed.fields]
    return docs.select(*keep, *declared, undeclared(events, feed).alias("undeclared"))


def value_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``array`` or ``object``, by the variant value itself; null for no value."""
    name = F.schema_of_variant(value)
    return (
        F.when(name == "VOID", None)
        .when(name.startswith("ARRAY"), "array")
        .when(name.startswith("OBJECT"), "object")
        .when(name == "BOOLEAN", "boolean")
        .when(name.rlike("^(BIGINT|INT|SMALLINT|TINYINT|FLOAT|DOUBLE|DECIMAL)"), "number")
        .otherwise("string")
    )


def weekly_undeclared_fields(events: DataFrame, feed: FeedSpec) -> DataFrame:
    """``week_start, field, type, documents, share`` of the undeclared fields that distinct events fill."""
    fields = F.map_entries(undeclared(events, feed).cast("map<string,variant>"))
    filled = F.transform(fields, lambda e: F.struct(e["key"].alias("field"), value_type(e["value"]).alias("type")))
    filled = F.filter(filled, lambda e: e["type"].isNotNull() & ~e["field"].isin(list(feed.fields)))
    # Only names and types are shuffled to drop redelivered events.
    docs = events.where(has_document()).select("event_id", utc_week_start("cluster_time").alias("week_start"), filled.alias("filled"))
    docs = docs.dropDuplicates(["event_id"])
    # One shuffle for both counts: the row without a field counts the week's documents.
    none = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("type")))
    counts = docs.select("week_start", F.explode(F.concat(none, "filled")).alias("f")).groupBy("week_start", "f.field", "f.type").agg(
        F.count(F.lit(1)).alias("documents")
    )
    weeks = counts.where("field is null").select("week_start", F.col("documents").alias("all"))
    return counts.where("field is not null").join(weeks, "week_start").select(
        "week_start", "field", "type", "documents", (F.col("documents") / F.col("all")).alias("share")
    )
