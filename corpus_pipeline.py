"""Turn raw documents into a training corpus, one stage after the other.

Every stage takes the session, the documents that the stage before kept, and the folder of the
input tables, and returns documents. ``run`` writes each stage's result to the shared work folder
and reads it again, so a lost executor or a failed stage never repeats the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.llm.decontaminate import clean_documents
from newslens.llm.jaccard_join import one_of_each
from newslens.llm.mix import mix_sources
from newslens.llm.quality import good_documents
from newslens.llm.secrets import redact_secrets
from newslens.plans.common import write_work_table
from newslens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds poor."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its positions in the training order."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("secrets", remove_secrets),
    ("mixture", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_work_table(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
