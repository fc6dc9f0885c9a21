"""Score texts for quality with a factorisation machine.

The model adds to a linear score an interaction for every pair of features, given by the
product of two short factor vectors. Summed over all pairs that is half of (square of the sum
minus sum of the squares), so scoring takes time linear in the features.

Features are hashed words, statistics of the text's structure, and its recorded length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.sequences import PRINTED, text_chunks, word_sequence
from newslens.sources.tables import read_table

WORD_BUCKETS = 2048
#: Every statistic falls into one of so many bins, each half as wide as the one before.
BINS = 10
FACTORS = 8
#: Labelled documents that a model is fitted on at most; those with the smallest hash of their id are taken.
FITTED_ON = 10_000
#: Documents with at least this score count as good.
GOOD = 0.3

_CLASSES = {"upper": range(65, 91), "digit": range(48, 58), "white": (32, *range(9, 14)), "line": (10,), "mark": (33, 35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 92, 94, 95, 96, 123, 124, 125, 126),
            "stop": (44, 46, 58, 59, 63), "beyond": range(128, 256)}
_STATISTICS = len(_CLASSES) + 5
FEATURES = WORD_BUCKETS + _STATISTICS * BINS


class Machine(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x**2) @ (self.factors**2)
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2


def _bins(ratio: np.ndarray) -> np.ndarray:
    return np.clip(-np.log2(np.maximum(ratio, 2.0**-BINS)), 0, BINS - 1).astype(np.int64)


def features(data: np.ndarray, at: np.ndarray, recorded: np.ndarray) -> np.ndarray:
    """One row of features for each text; ``recorded`` is its length as stored beside it, or not a number."""
    n, size = len(at) - 1, np.maximum(np.diff(at), 1)
    words = word_sequence(data, at, PRINTED)
    count = np.diff(words.at)
    row = np.repeat(np.arange(n), count)
    bucket = (words.symbols % np.uint64(WORD_BUCKETS)).astype(np.int64)
    x = np.zeros((n, FEATURES), np.float32)
    x[:, :WORD_BUCKETS] = np.bincount(row * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS).reshape(n, -1)
    ratios = []
    for members in _CLASSES.values():
        member = np.zeros(256, bool)
        member[list(members)] = True
        ratios.append(np.diff(np.concatenate(([0], np.cumsum(member[data])))[at]) / size)
    again = np.concatenate(([False], words.symbols[1:] == words.symbols[:-1]))[: len(row)]
    ratios += [
        np.bincount(row, again, minlength=n) / np.maximum(count, 1),
        (x[:, :WORD_BUCKETS] > 0).sum(axis=1) / np.clip(count, 1, WORD_BUCKETS),
        count / size,
        1 / (1 + np.log2(size)),
        np.where(np.isfinite(recorded), 1 / (1 + np.maximum(recorded, 0) / 256), 0),
    ]
    x[:, :WORD_BUCKETS] = np.sqrt(x[:, :WORD_BUCKETS] / np.maximum(count, 1)[:, None])
    for i, ratio in enumerate(ratios):
        x[np.arange(n), WORD_BUCKETS + i * BINS + _bins(ratio)] = 1
    return x


def fit(x: np.ndarray, y: np.ndarray, factors: int = FACTORS, epochs: int = 12, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> Machine:
    """Fit by logistic loss with Adam."""
    rng = np.random.default_rng(0)
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], factors))]
    mean, square, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            part = x[order[start : start + batch]].astype(np.float64)
            error = (1 / (1 + np.exp(-Machine(values[0][0], values[1], values[2]).margin(part))) - y[order[start : start + batch]]) / len(part)
            pull = part.T @ (error[:, None] * (part @ values[2])) - values[2] * ((part**2).T @ error)[:, None]
            step += 1
            for i, slope in enumerate((np.array([error.sum()]), part.T @ error + decay * values[1], pull + decay * values[2])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                values[i] = values[i] - rate * mean[i] / (1 - 0.9**step) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Machine(float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32))


def _recorded(batch: pa.RecordBatch, row: int, n: int) -> np.ndarray:
    return batch.column(2).slice(row, n).to_numpy(zero_copy_only=False).astype(np.float64)


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    x, y = [np.zeros((0, FEATURES), np.float32)], [np.zeros(0)]
    for batch in batches:
        for row, data, at in text_chunks(batch.column(1)):
            x.append(features(data, at, _recorded(batch, row, len(at) - 1)))
            y.append(batch.column(3).slice(row, len(at) - 1).to_numpy(zero_copy_only=False).astype(np.float64))
    machine = fit(np.concatenate(x), np.concatenate(y))
    yield pa.record_batch({"bias": [machine.bias], "weights": [machine.weights.tobytes()], "factors": [machine.factors.tobytes()]})


def _score_rows(batches: Iterator[pa.RecordBatch], machine: Machine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, at in text_chunks(batch.column(1)):
            margin = machine.margin(features(data, at, _recorded(batch, row, len(at) - 1)))
            score = 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -500, 500)))
            yield pa.record_batch({"doc_id": batch.column(0).slice(row, len(score)), "score": pa.array(score)})


def held_out() -> Column:
    """The fifth of all documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _inputs(docs: DataFrame) -> list[Column]:
    length = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return [F.col("doc_id"), F.col("text"), length.alias("n_chars")]


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = FITTED_ON) -> Machine:
    """Fit on at most ``most`` documents with a label in ``quality`` (0 or 1) that aren't held out.

    Without any such document the model gives every text 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("_quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(most)
    rows = docs.select(*_inputs(docs)).join(known, "doc_id").repartition(1).sortWithinPartitions("doc_id", "text")
    row = rows.mapInArrow(_fit_rows, "bias double, weights binary, factors binary").first()
    if row is None:
        return Machine(0.0, np.zeros(FEATURES, np.float32), np.zeros((FEATURES, FACTORS), np.float32))
    weights, factors = (np.frombuffer(x, np.float32) for x in (row.weights, row.factors))
    return Machine(row.bias, weights, factors.reshape(FEATURES, -1))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs``; a null text scores as an empty one."""
    return docs.select(*_inputs(docs)).mapInArrow(partial(_score_rows, machine=machine), "doc_id long, score double")


def _keep_good(batches: Iterator[pa.RecordBatch], machine: Machine) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length = batch.column("n_chars").cast(pa.float64()) if "n_chars" in batch.schema.names else pa.nulls(len(batch), pa.float64())
        texts = pa.record_batch({"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_chars": length})
        score = [s.column(1).to_numpy() for s in _score_rows(iter([texts]), machine)]
        if score:
            yield batch.filter(pa.array(np.concatenate(score) >= GOOD))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model fitted on ``labels`` scores at least ``GOOD``, with all their columns."""
    return docs.mapInArrow(partial(_keep_good, machine=fit_quality(docs, labels)), docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
