"""Watching feeds: undeclared fields, daily vocabularies, tone shifts and stream state."""

import os
import random
import tempfile
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from newslens.operators.undeclared import documents_with_undeclared, weekly_undeclared_fields
from newslens.operators.vocabulary import distinct_words, write_daily_words
from newslens.plans.streams import stream_state_size
from newslens.sources.feeds import FORUM, GERMAN
from newslens.sources.tables import read_changes
from newslens.streaming.shifts import level_shifts

DOCUMENT = "full_document struct<text: string, title: string, Text: string, tags: array<string>, `a.b`: struct<x: int>, votes: double, seen: boolean>"


def test_undeclared_fields_by_week(spark):
    """Made-up events: one is delivered twice, and one comes a week later."""
    monday = datetime(2026, 1, 5)
    docs = [("a", "t", "12", [], None, 1.5, None), ("b", "t", None, None, (None,), None, False), ("c", None, "", ["x"], None, None, None)]
    rows = [(1, monday, docs[0]), (1, monday, docs[0]), (2, monday + timedelta(days=6), docs[1]), (3, monday + timedelta(days=7), docs[2]), (4, monday, None)]
    events = spark.createDataFrame(rows, f"event_id long, cluster_time timestamp, {DOCUMENT}")
    first, second = date(2026, 1, 5), date(2026, 1, 12)
    want = {
        (first, "Text", "string", 1, 0.5), (first, "tags", "array", 1, 0.5), (first, "a.b", "object", 1, 0.5), (first, "votes", "number", 1, 0.5),
        (first, "seen", "boolean", 1, 0.5), (second, "Text", "string", 1, 1.0), (second, "tags", "array", 1, 1.0),
    }
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        assert {tuple(r) for r in weekly_undeclared_fields(events, GERMAN).collect()} == want
    finally:
        spark.conf.unset("spark.sql.caseSensitive")


def test_undeclared_fields_keep_their_values(spark):
    text = '{"text": "hello", "rank": 7, "tags": ["a"]}'
    struct = "full_document struct<text: string, rank: int, tags: array<string>>"
    events = spark.createDataFrame([(1, text)], "event_id long, json string").withColumn("full_document", F.from_json("json", struct.split(" ", 1)[1]))
    row = documents_with_undeclared(events, GERMAN).select("text", F.to_json("undeclared").alias("rest")).first()
    assert row.text == "hello" and row.rest == '{"rank":7,"tags":["a"]}'


def test_daily_words_of_any_span(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="newslens-words-"), "words")
    rng = random.Random(4)
    used = {}
    days = [d for d in range(40) if d not in (5, 6, *range(10, 20))]
    for day in days:
        used[day] = {f"w{rng.randint(0, 3000)}" for _ in range(800)} if day != 25 else set()
    start = date(2026, 1, 1)

    def write(chosen):
        rows = [("f", start + timedelta(days=d), " ".join(sorted(used[d]) * 2) + " the") for d in chosen]
        write_daily_words(spark.createDataFrame(rows, "feed string, day date, text string"), path, ["the"])

    write(days[:-1])
    before = {f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")}
    write(days[-1:])
    assert before < {f for _, _, files in os.walk(path) for f in files if f.endswith(".parquet")}
    got = {(r.day - start).days: r for r in distinct_words(spark.read.parquet(path), (7, 28)).collect()}
    assert sorted(got) == list(range(40))
    for day, row in got.items():
        for span, found in ((7, row.words_7), (28, row.words_28)):
            exact = len(set().union(*[used.get(d, set()) for d in range(day - span + 1, day + 1)]))
            assert abs(found - exact) <= 0.05 * exact


def plain_shifts(values):
    """The rule step by step for one series of (event_id, x)."""
    out, n, total, rise, fall = [], 0, 0.0, 0.0, 0.0
    for event, x in values:
        n, total = n + 1, total + x
        m = total / n
        rise, fall = max(0, rise + x - m - 0.1), max(0, fall + m - x - 0.1)
        if n >= 30 and (rise > 10 or fall > 10):
            out.append((event, "up" if rise > 10 else "down", n, m))
            n, total, rise, fall = 0, 0.0, 0.0, 0.0
    return out


def test_a_planted_shift_is_reported_once_across_restarts(spark):
    """Made-up tones: board x turns better and later worse, board y never turns."""
    work = tempfile.mkdtemp(prefix="newslens-shift-")
    rng = random.Random(6)
    tones = {"x": [-1.0] * 60 + [1.0] * 80 + [-1.0] * 90, "y": [rng.choice([1.0, 0.0, -1.0, 0.0]) for _ in range(230)]}
    rows = [("forum", b, 2 * i + (b == "y"), datetime(2026, 1, 1) + timedelta(minutes=i), x) for b, xs in tones.items() for i, x in enumerate(xs)]
    schema = "feed string, category string, event_id long, received_at timestamp, x double"
    source, sink, checkpoint = (os.path.join(work, name) for name in ("source", "sink", "checkpoint"))
    for part in range(0, 230, 46):
        own = [r for r in rows if part <= r[2] // 2 < part + 46]
        rng.shuffle(own)
        spark.createDataFrame(own, schema).coalesce(1).write.mode("append").parquet(source)
        # Stops after each part and starts again from the checkpoint.
        shifts = level_shifts(spark.readStream.schema(schema).parquet(source))
        shifts.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink).awaitTermination()
    got = sorted((r.event_id, r.direction, r.documents, r.mean_tone) for r in spark.read.parquet(sink).collect())
    assert got == sorted(s for b, xs in tones.items() for s in plain_shifts([(2 * i + (b == "y"), x) for i, x in enumerate(xs)]))
    assert [g[1] for g in got] == ["up", "down"]


def test_state_size_counts_every_event_once(spark, sf001):
    events = read_changes(spark, sf001, FORUM).where("full_document is not null").select("event_id").distinct().count()
    assert sum(r["keys"] for r in stream_state_size(spark, sf001).collect()) == events
