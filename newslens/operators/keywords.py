"""TextRank keywords: word centrality in a per-document co-occurrence graph.

The graph of a document has its distinct cleaned words as nodes; two words
are linked with weight equal to the number of times they stand next to each
other (self-pairs ignored). A word's score is its weighted PageRank:

    score(v) = (1 - d) + d * sum_u  w(u, v) / W(u) * score(u)

with damping ``d = 0.85``, iterated until no score moves more than ``tol``
(at most ``max_iter`` rounds). Words are ranked by score, ties by word.

Spark cleans the text with native functions. Each task then ranks the documents of its own partition,
with no shuffle: the graphs of many documents are laid side by side in arrays, so one step of the iteration
serves them all. A document whose scores have settled takes no part in further steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import clean_words

DAMPING = 0.85
#: Words that are ranked together, which bounds the memory of a task unless one document is longer.
RANKED_TOGETHER = 1 << 18


def textrank(texts: pa.ListArray, k: int, damping: float = DAMPING, max_iter: int = 300, tol: float = 1e-8) -> pa.RecordBatch:
    """The ``k`` best words of each list of words: text (its number), rank, word and score."""
    length = texts.value_lengths().to_numpy(zero_copy_only=False)
    encoded = texts.flatten().dictionary_encode()
    vocabulary, by_name = encoded.dictionary, pc.sort_indices(encoded.dictionary).to_numpy()
    place = np.empty(len(by_name), np.int64)
    place[by_name] = np.arange(len(by_name))
    text = np.repeat(np.arange(len(texts)), length)
    # A node is a word of one text. Nodes stand in order of text, then word.
    node, at = np.unique(text * len(place) + place[encoded.indices.to_numpy(zero_copy_only=False)], return_inverse=True)
    n, owner = len(node), node // max(len(place), 1)
    first = np.flatnonzero(np.concatenate(([True], np.diff(owner) != 0))[:n])
    size = np.diff(np.append(first, n))

    linked = (text[1:] == text[:-1]) & (at[1:] != at[:-1])
    low, high = np.minimum(at[1:], at[:-1])[linked], np.maximum(at[1:], at[:-1])[linked]
    edge, weight = np.unique(low * n + high, return_counts=True)
    source, target = np.concatenate((edge // max(n, 1), edge % max(n, 1))), np.concatenate((edge % max(n, 1), edge // max(n, 1)))
    weight = np.tile(weight, 2).astype(float)
    share = weight / np.bincount(source, weight, n)[source]

    score, unsettled = np.ones(n), np.ones(n, bool)
    for _ in range(max_iter if n else 0):
        new = np.where(unsettled, 1 - damping + damping * np.bincount(target, share * score[source], n), score)
        moves = np.maximum.reduceat(np.abs(new - score), first) >= tol
        score = new
        if not moves.any():
            break
        still = np.repeat(moves, size)
        if (still != unsettled).any():
            unsettled, kept = still, still[source]
            source, target, share = source[kept], target[kept], share[kept]

    order = np.lexsort((node, -np.round(score, 12), owner))
    rank = np.arange(n) - np.repeat(first, size) + 1
    order, rank = order[rank <= k], rank[rank <= k]
    words = vocabulary.take(pa.array(by_name[node[order] % max(len(place), 1)]))
    return pa.record_batch({"text": pa.array(owner[order]), "rank": pa.array(rank, pa.int32()), "word": words, "score": pa.array(score[order])})


def _rank_batches(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Ranked words beside the keys, from batches whose last column holds the words."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        ends = np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False))
        start = 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + RANKED_TOGETHER, side="right")))
            ranked = textrank(texts.slice(start, end - start), k)
            keys = batch.slice(start, end - start).take(ranked.column("text"))
            yield pa.record_batch([*keys.columns[:-1], *ranked.columns[1:]], names=[*batch.schema.names[:-1], *ranked.schema.names[1:]])
            start = end


def textrank_keywords(docs: DataFrame, stopwords: Sequence[str], keys: Sequence[str], k: int = 10, text: str = "text") -> DataFrame:
    """Top ``k`` TextRank keywords of every document: ``keys..., rank, word, score``."""
    words = docs.select(*keys, clean_words(F.col(text), stopwords).alias("words")).where(F.size("words") > 0)
    key_fields = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keys)
    return words.mapInArrow(partial(_rank_batches, k=k), f"{key_fields}, rank int, word string, score double")
