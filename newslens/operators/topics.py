"""Topic clusters of documents from their cleaned words (latent Dirichlet allocation).

Documents become counts of hashed words, so no vocabulary is held anywhere and no word is
left out. The model is fitted by expectation maximisation, and every pass reads all documents.
Only the model, a table of ``num_features`` slots and ``k`` topics, goes from pass to pass: a document's
own mixture of topics is worked out anew from the models so far, so memory doesn't grow with the
corpus. Each document is assigned its most probable topic, and every topic is described by the
words its documents use most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import clean_words
from newslens.operators.words import top_words_per_group, word_counts
from newslens.session import work_root

#: Uses that every topic has beforehand: in a document, dealt over the topics, and of every slot.
DOCUMENT_PRIOR, WORD_PRIOR = 50.0, 0.1
#: Rounds after which a document's mixture hardly changes under one model.
SETTLED = 50
#: Words that are worked on at once.
TOGETHER = 1 << 17


def _pieces(slots: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of successive documents with about ``TOGETHER`` words; a longer one has a piece of its own."""
    ends = slots.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + TOGETHER, side="right")), start + 1)
        yield start, end
        start = end


def _start(doc: np.ndarray, word: np.ndarray, n: np.ndarray, first: np.ndarray, k: int, seed: int) -> np.ndarray:
    """A random weight of every topic for each word of a document, the same wherever a document has the same words."""
    mixed = (word.astype(np.uint64) + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    own = np.add.reduceat((mixed ^ mixed >> np.uint64(29)) * n.astype(np.uint64), first)
    mixed = (mixed ^ own[doc]) + np.arange(1, k + 1, dtype=np.uint64)[:, None] * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed >> np.uint64(40)).astype(np.float32) + 1


def _mixtures(slots: pa.Array, models: Sequence[np.ndarray], k: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of each document's distinct words, their uses by topic, and each document's mixture. Every document needs a word."""
    lengths = slots.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    place, n = np.unique(np.repeat(np.arange(len(lengths)) << 32, lengths) + slots.flatten().to_numpy(), return_counts=True)
    doc, word = place >> 32, place & 0xFFFFFFFF
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    uses = _start(doc, word, n, first, k, seed)
    for model in (None, *models):
        if model is not None:
            uses = model[:, word] * mixture[:, doc]
        uses *= (n / uses.sum(axis=0)).astype(np.float32)
        mixture = np.add.reduceat(uses, first, axis=1) + np.float32(DOCUMENT_PRIOR / k)
        mixture /= mixture.sum(axis=0)
    return word, uses, mixture


def _count_topics(batches: Iterator[pa.RecordBatch], models: Sequence[np.ndarray], num_features: int, k: int, seed: int) -> Iterator[pa.RecordBatch]:
    """How often each slot's words belong to each topic, summed over all documents of a task."""
    total = np.zeros((k, num_features))
    for batch in batches:
        for start, end in _pieces(batch.column(0)):
            word, uses, _ = _mixtures(batch.column(0)[start:end], models, k, seed)
            for topic in range(k):
                total[topic] += np.bincount(word, uses[topic], num_features)
    place = np.flatnonzero(total)
    yield pa.record_batch({"place": pa.array(place), "n": pa.array(total.ravel()[place])})


def _fit(slots: DataFrame, k: int, num_features: int, max_iter: int, seed: int) -> list[np.ndarray]:
    """The model after the random start and after each pass: every topic's share of uses by slot. What is gathered has a fixed size."""
    models: list[np.ndarray] = []
    for _ in range(max_iter + 1):
        count = partial(_count_topics, models=models, num_features=num_features, k=k, seed=seed)
        found = slots.mapInArrow(count, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full(k * num_features, WORD_PRIOR)
        counts[found["place"].to_numpy()] += found["n"].to_numpy()
        counts = counts.reshape(k, num_features)
        models.append((counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))
    return models


def topic_clusters(
    docs: DataFrame,
    stopwords: Sequence[str],
    keys: Sequence[str],
    k: int = 8,
    num_features: int = 1 << 16,
    max_iter: int = 10,
    seed: int = 17,
    top_words: int = 10,
    text: str = "text",
) -> DataFrame:
    """``keys..., topic, weight, topic_words``: each document's most probable topic.

    Every word counts, by its hash, and every pass of the model reads all documents. The
    ``topic_words`` are the ones most used in the topic's documents. Documents without cleaned
    words get a null topic.
    """
    # Every pass reads the corpus: write the cleaned word arrays once to the checkpoint
    # folder instead of re-deriving the documents each time.
    work_root(docs.sparkSession)
    words = docs.select(*keys, clean_words(F.col(text), stopwords).alias("__words")).checkpoint()
    hashed = F.transform("__words", lambda word: F.pmod(F.hash(word), F.lit(num_features)))
    counted = words.where(F.size("__words") > 0).withColumn("__slots", hashed)
    dist = F.col("__dist")
    none = words.where(F.size("__words") == 0).select(*keys, F.lit(None).cast("int").alias("topic"), F.lit(None).cast("double").alias("weight"))
    if counted.isEmpty():
        return none.withColumn("topic_words", F.lit(None).cast("array<string>"))
    # A document's mixture settles under the finished model, whatever it was during the fit.
    last = _fit(counted.select("__slots"), k, num_features, max_iter, seed)[-1:] * SETTLED

    @F.arrow_udf("array<double>")
    def mixture(slots: pa.Array) -> pa.Array:
        found = [_mixtures(slots[start:end], last, k, seed)[2].T.astype(float) for start, end in _pieces(slots)]
        flat = np.concatenate([np.zeros((0, k)), *found]).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, k, dtype=np.int32)), pa.array(flat))

    assigned = counted.withColumn("__dist", mixture("__slots")).select(
        *keys, "__words", (F.array_position(dist, F.array_max(dist)) - 1).cast("int").alias("topic"), F.array_max(dist).alias("weight")
    ).checkpoint()
    uses = word_counts(assigned.select("topic", F.explode("__words").alias("word")), ["topic"])
    leading = top_words_per_group(uses, ["topic"], top_words).groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("rank", "word"))).alias("leading"))
    topic_words = leading.select("topic", F.col("leading.word").alias("topic_words"))
    # k rows of topic descriptions: a bounded broadcast side.
    return assigned.select(*keys, "topic", "weight").union(none).join(F.broadcast(topic_words), "topic", "left").select(*keys, "topic", "weight", "topic_words")
