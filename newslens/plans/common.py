"""Inputs shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators.sentiment import LexiconModel
from newslens.session import new_work_dir
from newslens.sources.feeds import FEEDS, FeedSpec
from newslens.sources.stopwords import load_stopwords
from newslens.sources.tables import read_changes, read_table


def stopwords(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop words of ``stopword_lines``, lower-cased, as matched."""
    return load_stopwords(read_table(spark, data_dir, "stopword_lines"))


def lexicon_model(spark: SparkSession, data_dir: str) -> LexiconModel:
    return LexiconModel.from_entries(read_table(spark, data_dir, "sentiment_lexicon"))


def changes_by_feed(spark: SparkSession, data_dir: str, feeds: tuple[FeedSpec, ...] = FEEDS) -> dict[FeedSpec, DataFrame]:
    return {feed: read_changes(spark, data_dir, feed) for feed in feeds}


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a table as Parquet and return it read back (this also cuts the lineage)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_work_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work root and return the written table."""
    return write_table(df, new_work_dir(spark, name))
