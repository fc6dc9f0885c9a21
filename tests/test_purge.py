"""Purging deleted documents from a results table, also when a purge stops half-way."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.session import new_work_dir
from newslens.streaming.batches import write_batch
from newslens.streaming.purge import EDITION, PLACEHOLDER, empty_old_editions, purge_deleted, purgeable_rows, write_remaining

SCHEMA = T.StructType().add("event_id", T.LongType()).add("cluster_time", T.TimestampType()).add("document_key", T.StringType()).add("text", T.StringType())


def at(hour):
    return datetime(2026, 1, 1) + timedelta(hours=hour)


@pytest.fixture
def table(spark):
    """Made-up versions in three batches; every row of the last one belongs to a post that is deleted."""
    path = new_work_dir(spark, "purge-test")
    batches = [
        [(1, at(1), "gone", "gone one"), (2, at(1), "stays", "stays one"), (3, at(9), "back", "back again"), (4, None, None, None)],
        [(5, at(2), "stays", "stays two")],
        [(6, at(2), "gone", "gone late"), (7, at(3), "back", "back before"), (8, at(5), "tie", "tie before")],
    ]
    for i, rows in enumerate(batches):
        write_batch(spark.createDataFrame(rows, SCHEMA).withColumns({PLACEHOLDER: F.lit(False), EDITION: F.lit(0)}), path, i, [EDITION])
    return path


@pytest.fixture
def deletes(spark):
    rows = [(20, at(4), "gone"), (21, at(4), "back"), (22, at(3), "back"), (9, at(5), "tie"), (23, at(4), "never stored"), (24, at(99), None)]
    return spark.createDataFrame(rows, "event_id long, cluster_time timestamp, document_key string")


def ids(spark, path):
    return sorted(r.event_id for r in purgeable_rows(spark, path, SCHEMA).collect())


def stored_texts(path):
    """What the files themselves hold, whether readers see it or not."""
    files = [os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return {f: {t for t in pq.ParquetFile(f).read(columns=["text"]).column(0).to_pylist() if t} for f in files}


def test_no_file_keeps_a_purged_text(spark, table, deletes):
    assert ids(spark, table) == [1, 2, 3, 4, 5, 6, 7, 8]
    untouched = [f for f, texts in stored_texts(table).items() if texts == {"stays two"}]
    purge_deleted(spark, table, SCHEMA, deletes)
    assert ids(spark, table) == [2, 3, 4, 5]
    texts = stored_texts(table)
    assert set.union(*texts.values()) == {"stays one", "back again", "stays two"}
    assert untouched and set(untouched) <= set(texts)


def test_purging_again_rewrites_nothing(spark, table, deletes):
    purge_deleted(spark, table, SCHEMA, deletes)
    before = set(stored_texts(table))
    purge_deleted(spark, table, SCHEMA, deletes)
    assert set(stored_texts(table)) == before
    assert ids(spark, table) == [2, 3, 4, 5]


def test_a_purge_that_stopped_loses_nothing_and_is_finished_by_the_next(spark, table, deletes):
    write_remaining(spark, table, SCHEMA, deletes)  # and stops before the old editions are emptied
    assert ids(spark, table) == [2, 3, 4, 5]
    assert "gone one" in set.union(*stored_texts(table).values())
    purge_deleted(spark, table, SCHEMA, deletes)
    assert ids(spark, table) == [2, 3, 4, 5]
    assert "gone one" not in set.union(*stored_texts(table).values())


def test_later_deletes_purge_a_purged_batch_once_more(spark, table, deletes):
    purge_deleted(spark, table, SCHEMA, deletes)
    later = spark.createDataFrame([(30, at(50), "back")], deletes.schema)
    purge_deleted(spark, table, SCHEMA, later)
    assert ids(spark, table) == [2, 4, 5]
    assert set.union(*stored_texts(table).values()) == {"stays one", "stays two"}


def test_a_table_without_rows(spark, deletes):
    path = new_work_dir(spark, "purge-test")
    purge_deleted(spark, path, SCHEMA, deletes)
    empty_old_editions(spark, path, SCHEMA)
    assert ids(spark, path) == []
