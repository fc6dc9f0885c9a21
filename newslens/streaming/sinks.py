"""Append sinks for scored rows, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch"


def append_rows(df: DataFrame, location: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append a batch of rows to a results table (any Spark format or connector)."""
    writer = df.write.format(fmt).mode("append")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(location)


def append_stream(
    df: DataFrame,
    location: str,
    checkpoint: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream to a results table.

    File formats use Spark's file sink, which is exactly-once for readers.
    Other formats that only offer batch writes go through ``foreachBatch``;
    they are at-least-once, so such a table needs a key to deduplicate on.
    """
    file_formats = {"parquet", "json", "orc", "csv", "text"}
    if fmt in file_formats:
        writer = df.writeStream.format(fmt).outputMode("append")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer = writer.option("checkpointLocation", checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(location)

    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, location, fmt, options)

    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def append_once(batch: DataFrame, batch_id: int, location: str, fmt: str, options: dict[str, str] | None = None, key: str = "event_id") -> None:
    """Append a micro-batch to a table of any connector, without the rows that an earlier attempt already wrote.

    Rows carry the number of their batch. ``key`` tells the rows of a batch apart; those with an equal key are copies,
    of which as many are added as are missing.
    """
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
    append_rows(rows.limit(0), location, fmt, options)  # makes the table, if it isn't there
    table = rows.sparkSession.read.format(fmt).options(**(options or {}))
    if fmt != "jdbc":  # takes its columns from the database
        table = table.schema(rows.schema)
    held = table.load(location).where(F.col(BATCH) == batch_id).select(key)
    if not held.isEmpty():
        nth = F.row_number().over(Window.partitionBy(key).orderBy(key))
        # Kept apart from the table, which is read and written here.
        known = held.select(F.col(key).alias("__key"), nth.alias("__nth")).checkpoint()
        numbered = rows.withColumn("__n", nth)
        rows = numbered.join(known, numbered[key].eqNullSafe(known["__key"]) & (numbered["__n"] == known["__nth"]), "left_anti").drop("__n")
    append_rows(rows, location, fmt, options)
