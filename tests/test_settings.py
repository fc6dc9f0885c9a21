"""Settings from a file, tables of any connector, edits of versions and whole texts."""

import glob
import json
import os
import random
import tempfile
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from newslens.operators.versions import edits, more_often, version_history
from newslens.plans.reports import whole_text_sentiment
from newslens.settings import MissingSetting, read_settings
from newslens.streaming.sinks import append_once

#: A made-up login.
SETTINGS = """
[connection]
format = "mongodb"
host = "db.example.org"
port = 27017
database = "news"
user = "reader"
password = "a/b@c"
[connection.options]
"connection.uri" = "mongodb://{user}:{password}@{host}:{port}"
login = "{password}"
[model]
lexicon = "/lexicon"
[feeds.german]
source = "a"
results = "b"
checkpoint = "c"
[feeds.english]
source = "a"
results = "b"
checkpoint = "c"
[feeds.forum]
source = "a"
results = "b"
checkpoint = "c"
"""


def write(text):
    path = os.path.join(tempfile.mkdtemp(prefix="newslens-settings-"), "jobs.toml")
    with open(path, "w") as file:
        file.write(text)
    return path


def test_settings_fill_the_options_and_hide_the_login():
    found = read_settings(write(SETTINGS))
    assert found.options == {"connection.uri": "mongodb://reader:a%2Fb%40c@db.example.org:27017", "login": "a/b@c"}
    assert found.feeds["forum"] == {"source": "a", "results": "b", "checkpoint": "c"}
    assert "a/b@c" not in repr(found) and "a%2Fb" not in repr(found)


@pytest.mark.parametrize("line,name", [('host = "db.example.org"\n', "connection.host"), ('lexicon = "/lexicon"\n', "model.lexicon"), ('[model]\n', "model")])
def test_a_missing_setting_is_named(line, name):
    with pytest.raises(MissingSetting, match=f"'{name}'"):
        read_settings(write(SETTINGS.replace(line, "")))


@pytest.fixture()
def connector(spark):
    """A connector of its own, which Spark knows nothing about but its name: it keeps rows as JSON lines."""
    class Reader(DataSourceReader):
        def __init__(self, schema, options):
            self.names, self.path = schema.names, options["path"]

        def partitions(self):
            return [InputPartition(path) for path in glob.glob(f"{self.path}/*")]

        def read(self, partition):
            if partition.value:
                with open(partition.value) as file:
                    for line in file:
                        yield tuple(json.loads(line)[name] for name in self.names)

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.path = options["path"]

        def write(self, rows):
            os.makedirs(self.path, exist_ok=True)
            with open(f"{self.path}/{uuid.uuid4().hex}", "w") as file:
                for row in rows:
                    file.write(json.dumps(row.asDict()) + "\n")
            return WriterCommitMessage()

    class Lines(DataSource):
        @classmethod
        def name(cls):
            return "kept_lines"

        def reader(self, schema):
            return Reader(schema, self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Lines)
    return "kept_lines"


@pytest.mark.parametrize("fmt", ["parquet", "json", None])
def test_a_repeated_batch_adds_only_what_is_missing(spark, connector, fmt):
    table = os.path.join(tempfile.mkdtemp(prefix="newslens-sink-"), "results")
    fmt = fmt or connector
    rows = [(1, "a"), (2, "b"), (2, "b"), (None, "c"), (3, "d")]

    def batch(some):
        return spark.createDataFrame(some, "event_id long, result string")

    append_once(batch(rows[:2]), 0, table, fmt)  # as if the first attempt broke off
    append_once(batch(rows), 0, table, fmt)
    append_once(batch(rows), 0, table, fmt)
    append_once(batch(rows[:1]), 1, table, fmt)
    kept = spark.read.format(fmt).schema("event_id long, result string, batch long").load(table).collect()
    assert Counter((r.event_id, r.result, r.batch) for r in kept) == Counter([(*r, 0) for r in rows] + [(1, "a", 1)])


def test_edits_between_versions(spark):
    """Made-up versions: a delete lies between the second and the third, and the fourth only moves words."""
    start = datetime(2026, 1, 1)
    texts = [("a b, b", "T", False), ("b b b ,", "t", False), (None, None, True), (None, None, False), ("B a", None, False), ("a\n B", None, False)]
    rows = [("f", "k", i, start + timedelta(days=i // 2, hours=i), deleted, text, title) for i, (text, title, deleted) in enumerate(texts)]
    events = spark.createDataFrame(rows, "feed string, document_key string, event_id long, cluster_time timestamp, deleted boolean, text string, title string")
    got = {r.version: (r.event_id, r.added, r.removed, r.title_changed) for r in edits(version_history(events)).collect()}
    assert got == {
        2: (1, ["b"], ["a"], True), 3: (3, [], [",", "b", "b", "b"], True), 4: (4, ["B", "a"], [], False), 5: (5, [], [], False),
    }


def test_tokens_of_all_texts_are_counted_at_once():
    """Random texts against plain counters, with empty ones and letters that sort differently by language."""
    rng = random.Random(5)
    lists = [[rng.choices(["a", "B", "é", "z", "\U0001f600", "\uffee", "-", ""], k=rng.choice([0, 1, 9])) for _ in range(1201)] for _ in range(2)]
    for new, old in (lists, lists[::-1], ([[], []], [[], []]), ([["a", "a"]], [[]])):
        expected = [sorted((Counter(a) - Counter(b)).elements()) for a, b in zip(new, old, strict=True)]
        tokens, others = (pa.array([["unused"], *side], pa.list_(pa.string())).slice(1) for side in (new, old))
        assert more_often.func(tokens, others).to_pylist() == expected


def test_edits_of_many_versions_read_each_text_once(spark, tmp_path):
    """Made-up versions: a live thread, a document that never changed, and events without a time or a key."""
    start = datetime(2026, 1, 1)
    rows = [("f", "thread", i, start + timedelta(hours=i), False, f"w{i}", None) for i in range(100)]
    rows += [("f", "still", 200, start, False, "a", None), ("f", "untimed", 201, None, False, "a", None), ("f", None, 202, start, False, "a", None)]
    rows += [("f", "untimed", 203 + i, start + timedelta(days=i), False, "b" * i, None) for i in range(2)] + [("f", None, 205, start, False, "b", None)]
    events = spark.createDataFrame(rows, "feed string, document_key string, event_id long, cluster_time timestamp, deleted boolean, text string, title string")
    version_history(events).write.parquet(str(tmp_path / "versions"))
    found = edits(spark.read.parquet(str(tmp_path / "versions")))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = sorted((r.document_key, r.version, r.event_id, r.added, r.removed, r.title_changed) for r in found.collect())
    assert got == [("thread", i + 1, i, [f"w{i}"], [f"w{i - 1}"], False) for i in range(1, 100)] + [("untimed", 3, 204, ["b"], [], False)]


def test_whole_text_scores_are_probabilities_and_agree_on_short_texts(spark, sf0001):
    rows = whole_text_sentiment(spark, sf0001).collect()
    assert rows and all(abs(r.positive + r.negative + r.neutral - 1) < 1e-9 for r in rows)
    assert all(r.result == r.cut_result for r in rows if r.passages == 1) and any(r.passages > 1 for r in rows)
