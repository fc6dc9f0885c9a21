"""Find documents that share most of their word shingles, by a chosen-path join.

A document is the set of its runs of five words. Every run of the join starts all sets on one
path; at each step a set goes on along those of its shingles that a hash of path and shingle
picks, one or two of them. Two similar sets pick the same shingle at most steps, others part soon.
Sets that end on one path form a small bucket and are compared there by short signatures. Runs
repeat until a pair at the threshold is missed no more often than the target recall allows.

Buckets give candidates. A bucket only says which of its sets belong together, with one link less
than it has sets. Buckets are joined into groups, and within each group all sets are compared exactly, in blocks. Equal sets are one node throughout, so copies cost nothing, and no
pairs are written: each task returns how many links a set has, and which sets they connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.groups import connected_groups
from newslens.llm.passages import whole_groups
from newslens.llm.sequences import SPOKEN, hash_at, joined, mix, spans_of, text_chunks, word_sequence
from newslens.plans.common import write_work_table
from newslens.session import work_root
from newslens.sources.tables import read_table

SHINGLE, THRESHOLD, RECALL = 5, 0.8, 0.999
#: Steps of a path, and how many shingles a set follows at each on average.
STEPS, BRANCHES = 3, 1.25
#: Bytes of a signature. Each is equal for two sets with the probability of their similarity.
SIGNATURE = 32
#: Estimated similarities from which a set follows another in its bucket, and from which two that lead are linked.
FOLLOWS, TOUCHES = 0.7, 0.55
#: Sets that are compared exactly in one task at a time.
COMPARED_TOGETHER = 1024

_U = np.uint64
_SALTS = mix(np.arange(1, SIGNATURE + 1, dtype=_U) * _U(0x9E3779B97F4A7C15))


def runs_needed(recall: float, threshold: float = THRESHOLD) -> int:
    """Runs after which a pair at the threshold has shared a bucket with probability ``recall``."""
    shared = 1.0
    for _ in range(STEPS):
        shared = 1 - exp(-BRANCHES * threshold * shared)
    return ceil(log(1 - recall) / log(1 - shared))


def shingle_sets(column: pa.Array, shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and distinct shingles of every text that has words; a shorter text is one shingle."""
    for row, data, at in text_chunks(column):
        words = word_sequence(data, at, SPOKEN)
        count = np.diff(words.at)
        spans = spans_of(words.symbols, shingle)
        usable = len(words.symbols) - shingle + 1
        hashes = hash_at(spans, np.arange(usable), shingle) if usable > 0 else None
        for i in np.flatnonzero(count):
            start = words.at[i]
            if count[i] >= shingle:
                yield row + int(i), np.unique(hashes[start : start + count[i] - shingle + 1])
            else:
                yield row + int(i), hash_at({1: words.symbols}, np.array([start]), int(count[i]))


def _content(shingles: np.ndarray) -> np.int64:
    """A hash of the whole set."""
    return mix(np.array([mix(shingles.copy()).sum(dtype=_U) + _U(len(shingles))])).view(np.int64)[0]


def _contents(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = np.zeros(len(batch), np.int64)
        some = np.zeros(len(batch), bool)
        for row, shingles in shingle_sets(batch.column(1), shingle):
            content[row], some[row] = _content(shingles), True
        yield pa.record_batch({"doc_id": batch.column(0), "text_hash": batch.column(2), "content": pa.array(content, mask=~some)})


def chosen_paths(shingles: np.ndarray, runs: int) -> np.ndarray:
    """Ends of all paths that a set follows."""
    paths = mix(np.arange(1, runs + 1, dtype=_U))
    chance = _U(min(BRANCHES / len(shingles), 1) * (2.0**64 - 2**12))
    for _ in range(STEPS):
        steps = mix(paths[:, None] ^ shingles * _U(0xC2B2AE3D27D4EB4F))
        path, shingle = np.nonzero(steps < chance)
        paths = joined(paths[path], shingles[shingle])
    return paths


def _paths(batches: Iterator[pa.RecordBatch], shingle: int, runs: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: set[int] = set()
        out: list[tuple[np.ndarray, np.ndarray, bytes]] = []
        for _, shingles in shingle_sets(batch.column(0), shingle):
            content = _content(shingles)
            if content in seen:
                continue
            seen.add(content)
            paths = chosen_paths(shingles, runs)
            if len(paths):
                least = np.concatenate([mix(shingles ^ salt).min(keepdims=True) for salt in _SALTS])
                out.append((paths, np.full(len(paths), content), (least >> _U(24)).astype(np.uint8).tobytes()))
        if out:
            path = np.concatenate([p for p, _, _ in out])
            content = np.concatenate([c for _, c, _ in out])
            signature = pa.array([s for _, _, s in out]).take(pa.array(np.repeat(np.arange(len(out)), [len(p) for p, _, _ in out])))
            # Sets take turns in leading their buckets.
            turn = joined(path, content.view(_U)).view(np.int64)
            yield pa.record_batch({"path": pa.array(path.view(np.int64)), "turn": pa.array(turn), "content": pa.array(content), "signature": signature})


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each set of a bucket to the first that it resembles, from rows sorted by path.

    That one leads. Leaders that resemble each other are linked only where no other links connect them yet.
    """
    leaders: tuple[list[int], list[np.ndarray], np.ndarray, int] | None = None  # of a bucket that comes in several pieces
    for rows, continues in whole_groups(batches, 10_000):
        path, content = rows.column(0).to_numpy(), rows.column(2).to_numpy()
        signature = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        bounds = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [len(path)]))
        links: list[tuple[np.ndarray, np.ndarray]] = []
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - start < 2 and not continues:
                continue
            ids, signs = content[start:end], signature[start:end]
            held = leaders if continues and leaders is not None and leaders[3] == path[start] else None
            lead_ids, lead_signs, part = held[:3] if held else ([], [], np.zeros(0, np.int64))
            for known_id, known in zip(list(lead_ids), list(lead_signs), strict=True):
                follows = (signs == known).mean(axis=1) >= FOLLOWS
                links.append((ids[follows], np.full(follows.sum(), known_id)))
                ids, signs = ids[~follows], signs[~follows]
            while len(ids):
                if lead_ids:
                    touches = (np.array(lead_signs) == signs[0]).mean(axis=1) >= TOUCHES
                    parts, one = np.unique(part[touches], return_index=True)
                    links.append((np.full(len(parts), ids[0]), np.array(lead_ids)[touches][one]))
                    part[np.isin(part, parts)] = len(lead_ids)
                part = np.append(part, len(lead_ids))
                lead_ids.append(ids[0])
                lead_signs.append(signs[0])
                follows = (signs == signs[0]).mean(axis=1) >= FOLLOWS
                links.append((ids[follows], np.full(follows.sum(), ids[0])))
                ids, signs = ids[~follows], signs[~follows]
            leaders = (lead_ids, lead_signs, part, path[start]) if continues else None
        if links:
            a, b = (np.concatenate(x).astype(np.int64) for x in zip(*links, strict=True))
            pair = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b)))[:, a != b], axis=1)
            yield pa.record_batch({"a": pa.array(pair[0]), "b": pa.array(pair[1])})


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column(1), shingle))
        rows = batch.take(pa.array([i for i, _ in found], pa.int64()))
        yield pa.record_batch({
            "group": rows.column(2), "content": rows.column(3), "parts": rows.column(4), "shingles": pa.array([s.tobytes() for _, s in found], pa.binary())
        })


def similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of the sets have at least that Jaccard similarity."""
    size = np.array([len(s) for s in sets])
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), size)
    shared = uses[place] > 1
    column, row = (np.cumsum(uses > 1) - 1)[place[shared]], row[shared]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, (first, first + 4096))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[row[start:end], column[start:end] - first] = 1
        both += holds @ holds.T
    alike = both >= threshold * (size[:, None] + size - both) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """For sets of one or two parts of a group: links of each, and the smallest content that they connect it to."""
    # Rows that are equal in id and text come several times.
    table = table.take(np.unique(table["content"].to_numpy(), return_index=True)[1])
    content, part, other = (table[c].to_numpy() for c in ("content", "part", "other"))
    sets = [np.frombuffer(s, _U) for s in table["shingles"].to_pylist()]
    alike = similar(sets, threshold)
    if (part != other).any():
        alike &= part[:, None] != part
    label = content.copy()
    while True:
        least = np.minimum(label, np.where(alike, label, np.iinfo(np.int64).max).min(axis=1))
        if (least == label).all():
            break
        label = least
    return pa.table({"content": content, "links": alike.sum(axis=1).astype(np.int64), "label": label})


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, shingle: int = SHINGLE, recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of word shingles have at least the given Jaccard similarity.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased.
    Returns for every row of ``docs``: doc_id, class_id and n_links. Documents that links connect, directly or
    through others, have the smallest ``doc_id`` among them as class_id; n_links counts the different texts (as
    sets) that a document is linked to. Copies share both. Every row is judged on its own text, also where ids
    are null or repeat. A text without words is its own class; other columns are ignored.
    """
    work_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    contents = texts.mapInArrow(partial(_contents, shingle=shingle), "doc_id long, text_hash long, content long").checkpoint()
    paths = texts.select("text").mapInArrow(
        partial(_paths, shingle=shingle, runs=runs_needed(recall, threshold)), "path long, turn long, content long, signature binary"
    )
    buckets = paths.repartition("path").sortWithinPartitions("path", "turn").mapInArrow(_link_buckets, "a long, b long")
    groups = connected_groups(buckets)

    parts = groups.groupBy("group").count().select("group", F.ceil(F.col("count") / COMPARED_TOGETHER).cast("int").alias("parts"))
    one_each = contents.groupBy("content").agg(F.min(F.struct("text_hash", "doc_id")).alias("one"))
    chosen = groups.join(parts, "group").join(one_each, groups.node == one_each.content)
    chosen = chosen.select(F.col("one.text_hash").alias("_hash"), F.col("one.doc_id").alias("_id"), "group", "content", "parts")
    own_text = (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    sets = texts.join(chosen, own_text).select("doc_id", "text", "group", "content", "parts").mapInArrow(partial(_sets, shingle=shingle), "group long, content long, parts int, shingles binary")
    own = F.pmod("content", "parts").cast("int")
    pairs = sets.select("group", "content", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    pairs = pairs.select("group", "content", "shingles", F.col("own").alias("part"), F.least("own", "with").alias("one"), F.greatest("own", "with").alias("two"))
    pairs = pairs.withColumn("other", F.when(F.col("part") == F.col("one"), F.col("two")).otherwise(F.col("one")))

    def compare(part: pa.Table) -> pa.Table:
        return _compare(part, threshold)

    links = pairs.groupBy("group", "one", "two").applyInArrow(compare, "content long, links long, label long").checkpoint()

    connected = connected_groups(links.select(F.col("content").alias("a"), F.col("label").alias("b")))
    counted = links.groupBy("content").agg(F.sum("links").alias("n_links"))
    member = contents.join(counted, "content", "left").join(connected.withColumnRenamed("node", "content"), "content", "left")
    member = member.select("doc_id", F.coalesce("group", "content").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    first = member.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return member.join(first, "group", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links")


def one_of_each(docs: DataFrame, **how: float) -> DataFrame:
    """``docs`` without near duplicates: of every class the document with the smallest ``doc_id`` stays.

    One without an id stays only where no other has one. Rows with equal or null ``doc_id`` are judged each on its own text.
    """
    # Written, so that every later read finds the same numbers.
    rows = write_work_table(docs.sparkSession, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), **how).select(F.col("doc_id").alias("_row"), "class_id")
    # Only classes of several rows are looked at again.
    several = classes.where("_row <> class_id")
    several = several.union(several.select(F.col("class_id").alias("_row"), "class_id").distinct()).join(rows.select("_row", "doc_id"), "_row").checkpoint()
    stays = several.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_stays"))
    dropped = several.join(stays, "class_id").where("_row <> _stays").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
