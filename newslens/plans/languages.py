"""The language of texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.language import LanguageProfiles
from newslens.sources.tables import read_table, spread


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from other documents."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", LanguageProfiles.learn(docs).language(F.col("text")).alias("language"))
