"""Batch and stream readers.

Tables are addressed as ``<data_dir>/<name>.parquet``; any other format Spark
reads (JSON, ORC, a connector such as ``mongodb``) can be passed as ``fmt``
with its options. The files of a folder may differ in columns: a table has the columns of all of them,
null where a file lacks one. Change feeds are read under the feed's declared schema so
that only declared fields reach the plan.
"""

from __future__ import annotations

import posixpath
import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.sources.feeds import FeedSpec


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with the columns that any of its files has."""
    return read_collection(spark, table_path(data_dir, name))


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Batch scan of a whole collection in any format Spark reads, inferring its schema.

    JSON and connector sources infer (sample) the schema; Parquet and ORC carry it in every file, and columns that
    only some files have are kept. Only the columns a query uses are read.
    """
    reader = spark.read.format(fmt)
    if fmt in ("parquet", "orc"):
        reader = reader.option("mergeSchema", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def folder_parts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder`` that hold data."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return sorted(row.part for row in files.select(part_of(folder).alias("part")).distinct().collect())


def part_of(folder: str) -> Column:
    """The name directly below ``folder`` (an absolute path or address) on the way to a row's file."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, f"^(?:[A-Za-z0-9+.-]+:)?(?://[^/]*)?{re.escape(urlparse(folder).path.rstrip('/'))}/([^/]+)", 1)


def fields_by_part(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of a Parquet folder brings which column, and how many of its rows fill it.

    A part is a file, or a folder of files written together, such as a day's delivery. Returns ``part, field,
    in_part, rows, filled`` for every part and every column that any part has. The footers of the parts are read
    in parallel, the rows once.
    """
    parts = folder_parts(spark, folder)
    with ThreadPoolExecutor(16) as pool:
        schemas = list(pool.map(lambda part: read_collection(spark, posixpath.join(folder, part)).columns, parts))
    merged = read_collection(spark, folder, options={"recursiveFileLookup": "true"})
    fields = merged.columns
    counts = merged.groupBy(part_of(folder).alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.array(*[F.count(F.col(f"`{f}`")) for f in fields]).alias("filled")
    )
    known = spark.createDataFrame(
        [(part, i, field, field in own) for part, own in zip(parts, schemas, strict=True) for i, field in enumerate(fields)],
        "part string, nth int, field string, in_part boolean",
    )
    filled = F.coalesce(F.get("filled", F.col("nth")), F.lit(0).cast("long")).alias("filled")
    return known.join(counts, "part", "left").select("part", "field", "in_part", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), filled)


def read_changes(spark: SparkSession, data_dir: str, feed: FeedSpec) -> DataFrame:
    """Read a feed's change table in batch, under the declared change schema."""
    return spark.read.schema(feed.change_schema).parquet(table_path(data_dir, feed.table))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy text work at least one partition per core.

    A scan of a few large row groups yields only as many tasks as row groups,
    which leaves cores idle while text is tokenized. Such an input is spread
    round-robin over the default parallelism. Inputs that already have that
    many partitions (every large input) and streams are returned unchanged,
    so at scale this adds no shuffle. Apply it to a scan only: counting the
    partitions of a plan with a shuffle would run that shuffle.
    """
    if df.isStreaming:
        return df
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect): leave the scan as it is
        return df
    return df.repartition(target) if splits < target else df


def read_archive(spark: SparkSession, data_dir: str, name: str = "archive_articles") -> DataFrame:
    """Batch scan of a whole collection with the schema its files carry.

    Parquet stores the schema, so nothing is sampled; only the columns a
    query uses are read (column pruning reaches the scan). The scan is spread
    over the cores when it has fewer splits than cores.
    """
    return spread(read_table(spark, data_dir, name))


def read_change_stream(
    spark: SparkSession,
    source: str,
    feed: FeedSpec,
    fmt: str = "parquet",
    file_name: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow a change feed as a stream under its declared schema.

    ``source`` is a folder that receives new files (or a connector location).
    ``file_name`` restricts a folder holding several tables to one of them.
    Rate limits such as ``maxFilesPerTrigger`` go in ``options``.
    """
    reader = spark.readStream.format(fmt).schema(feed.change_schema)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(source)
