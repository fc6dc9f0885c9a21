"""Take the rows of deleted documents out of a results table.

A results table keeps every version of a document for good, also after the document was deleted at its
source. A purge rewrites only the batches that hold such rows. What is left of a batch is written
as its next *edition*, and then the editions before are emptied. Readers take the newest edition of every batch.
Wherever a purge stops, every other row therefore stays readable, and the next purge empties what this one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from newslens.streaming.batches import BATCH, read_batches
from newslens.streaming.jobs import start_batches

EDITION = "edition"
#: Marks the one row without content in every rewritten edition. Without it, an edition that loses all its rows would have no
#: partition to write, and the old one would stay.
PLACEHOLDER = "placeholder"


def start_purgeable(rows: DataFrame, table: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a table that ``purge_deleted`` can purge and ``purgeable_rows`` reads."""
    first = rows.withColumns({PLACEHOLDER: F.lit(False), EDITION: F.lit(0)})
    return start_batches(first, table, checkpoint, trigger=trigger, state_partitions=state_partitions, within=[EDITION])


def _stored(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All editions, each row with the ``newest`` edition of its batch."""
    stored = read_batches(spark, table, T.StructType([*schema.fields, T.StructField(PLACEHOLDER, T.BooleanType()), T.StructField(EDITION, T.IntegerType())]))
    # One short row for every micro-batch, worked out from the folder names and row counts alone.
    newest = stored.groupBy(BATCH).agg(F.max(EDITION).alias("newest"))
    return stored.join(F.broadcast(newest), BATCH)


def _newest(stored: DataFrame) -> DataFrame:
    return stored.where((F.col(EDITION) == F.col("newest")) & ~F.col(PLACEHOLDER))


def purgeable_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows that the table holds now."""
    return _newest(_stored(spark, table, schema)).select(*schema.names)


def _placeholders(parts: DataFrame, schema: T.StructType) -> DataFrame:
    """One row without content for each batch and edition."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return parts.select(*empty, F.lit(True).alias(PLACEHOLDER), BATCH, EDITION)


def _replace(rows: DataFrame, table: str) -> None:
    rows.write.partitionBy(BATCH, EDITION).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def write_remaining(spark: SparkSession, table: str, schema: T.StructType, deletes: DataFrame) -> None:
    """Write a next edition, without the rows of deleted documents, of every batch that holds any."""
    order = F.struct("cluster_time", "event_id")
    last = deletes.groupBy("document_key").agg(F.max(order).alias("deleted_at"))
    stored = _stored(spark, table, schema)
    held = _newest(stored)
    # The search reads three narrow columns; texts are read from the batches to rewrite only.
    found = held.select("document_key", "cluster_time", "event_id", BATCH, "newest").join(last, "document_key").where(order < F.col("deleted_at"))
    touched = found.select(BATCH, (F.col("newest") + 1).alias("next")).distinct().checkpoint()
    rows = held.join(F.broadcast(touched), BATCH).join(last, "document_key", "left")
    rest = rows.where(F.col("deleted_at").isNull() | (order >= F.col("deleted_at"))).withColumn(EDITION, F.col("next"))
    parts = touched.withColumnRenamed("next", EDITION)
    _replace(rest.select(*schema.names, PLACEHOLDER, BATCH, EDITION).unionByName(_placeholders(parts, schema)).hint("rebalance", F.col(BATCH)), table)


def empty_old_editions(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Replace every edition that has a newer one by a placeholder."""
    old = _stored(spark, table, schema).where((F.col(EDITION) < F.col("newest")) & ~F.col(PLACEHOLDER))
    _replace(_placeholders(old.select(BATCH, EDITION).distinct().checkpoint(), schema), table)


def purge_deleted(spark: SparkSession, table: str, schema: T.StructType, deletes: DataFrame) -> None:
    """Remove each row whose document was deleted later, in the order of ``cluster_time``, then ``event_id``.

    ``schema`` is that of the table's rows, with ``document_key`` and the two columns of the order, which ``deletes`` has too.
    Versions after the last delete stay, whatever order rows and deletes arrived in. A row without a
    key belongs to no deleted document. Run it while no micro-batch is being written.
    """
    write_remaining(spark, table, schema, deletes)
    empty_old_editions(spark, table, schema)
