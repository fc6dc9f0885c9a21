"""Folders whose files differ in columns."""

import os
import tempfile

import pytest

from newslens.operators.sentiment import LexiconModel
from newslens.plans.models import backfill_archive
from newslens.plans.words import most_common_words
from newslens.sources.lexicon import Lexicon
from newslens.sources.tables import fields_by_part, read_archive, read_collection, read_table


@pytest.fixture()
def folder(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="newslens-folder-"), "my articles.parquet")
    spark.createDataFrame([("a", "one two"), ("b", None)], "id string, text string").write.parquet(f"{root}/2026 01")
    spark.createDataFrame([("c", "two", "x", 1)], "id string, text string, section string, `read.count` int").write.parquet(f"{root}/2026 02")
    spark.createDataFrame([], "id string, author string").write.parquet(f"{root}/2026 03")
    return root


def test_a_table_has_the_columns_of_all_files(spark, folder):
    deep = {"recursiveFileLookup": "true"}
    rows = {r.id: r.section for r in read_collection(spark, folder, options=deep).collect()}
    assert rows == {"a": None, "b": None, "c": "x"}
    flat = os.path.join(os.path.dirname(folder), "flat.parquet")
    for i, (name, kind) in enumerate([("a", "int"), ("b", "string"), ("a", "int")]):
        spark.createDataFrame([(None,)], f"{name} {kind}").coalesce(1).write.mode("append").parquet(flat)
    assert sorted(read_table(spark, os.path.dirname(flat), "flat").columns) == ["a", "b"]
    assert read_archive(spark, os.path.dirname(flat), "flat").count() == 3


def test_the_word_count_reads_all_files(spark, folder):
    docs = read_collection(spark, folder, options={"recursiveFileLookup": "true"})
    assert {tuple(r) for r in most_common_words(docs, []).collect()} == {("two", 2), ("one", 1)}


def test_fields_by_part(spark, folder):
    got = {(r.part, r.field): (r.in_part, r.rows, r.filled) for r in fields_by_part(spark, folder).collect()}
    assert len(got) == 15
    assert got["2026 01", "text"] == (True, 2, 1) and got["2026 01", "section"] == (False, 2, 0)
    assert got["2026 02", "read.count"] == (True, 1, 1) and got["2026 03", "author"] == (True, 0, 0)
    assert got["2026 03", "text"] == (False, 0, 0)


def test_a_backfill_keeps_the_run_before_readable(spark, folder):
    articles = spark.createDataFrame([("a", "gut"), ("b", None)], "doc_oid string, text string")
    model = LexiconModel({"de": Lexicon("de", {"gut": (5, 0, 0)})})
    path = os.path.join(os.path.dirname(folder), "labels")
    first = backfill_archive(spark, articles, model, path)
    again = backfill_archive(spark, articles.where("doc_oid = 'a'"), model, path)
    assert {(r.doc_oid, r.result) for r in first.collect()} == {("a", "positive"), ("b", None)}
    assert [(r.doc_oid, r.result) for r in again.collect()] == [("a", "positive")]
