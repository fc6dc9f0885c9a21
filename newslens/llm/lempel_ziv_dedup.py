"""Remove passages that a text collection already holds, by parsing texts relative to what came before.

A relative Lempel-Ziv parse writes a document as factors: stretches copied from a reference,
and words of its own. The reference of a document is all text before it, indexed in blocks
(``passages``). Whole blocks are looked up first. Where a factor begins or ends inside a
block, that block's windows are looked up one by one.

The parse goes from left to right. A factor goes on as long as the next window continues the same
place of the reference. Where it ends, the windows across the boundary are checked as well: if one
is copied from elsewhere, the next factor begins right there. The words of all factors are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.passages import PASSAGE, beside_passages, by_document, combined, compared, found_rows
from newslens.llm.sequences import hash_at, spans_of, text_chunks, word_sequence
from newslens.sources.tables import read_table

WINDOW = 20
#: Words whose hash picks a window's block. Longer grams leave fewer chance meetings, shorter ones fewer blocks.
GRAM = 8

_PARSED = "doc_id long, n_words long, n_removed long, n_factors long, kept string"


def _window_hashes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each window of the found blocks."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, at in text_chunks(batch.column(1)):
            words = word_sequence(data, at)
            where, found = found_rows([batch.column(2)], row, row + len(at) - 1)
            n = found["n"]
            fits = (found["ref_start"] < 0) & (words.at[where] + found["start"] + n + window - 1 <= words.at[where + 1])
            where, start, n = where[fits], found["start"][fits], n[fits]
            if not len(n):
                continue
            start = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            where = np.repeat(where, n)
            content = hash_at(spans_of(words.symbols, window), words.at[where] + start, window)
            order = np.lexsort((start, ids[row + where]))
            yield combined(content[order], content[order], ids[row + where][order], start[order], np.ones_like(start))


def greedy_factors(at: np.ndarray, row: np.ndarray, found: dict[str, np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each factor, in order, for documents with words from at[i] to at[i + 1].

    ``found`` holds runs of ``n`` copied windows in the documents ``row``. Every word is in one factor at most: one that begins
    with windows across the end of the factor before takes only the words after it.
    """
    begin, n, end_of_text = at[row] + found["start"], found["n"], at[row + 1]
    order = np.argsort(begin, kind="stable")
    order = order[begin[order] + window <= end_of_text[order]]
    begin, end = begin[order], np.minimum(begin + n + window - 1, end_of_text)[order]
    place = np.stack([x[order] for x in (row, found["ref_doc"], found["start"] - found["ref_start"])])
    goes_on = (place[:, 1:] == place[:, :-1]).all(axis=0) & (begin[1:] + window - 1 <= end[:-1])
    first = np.flatnonzero(np.concatenate(([True], ~goes_on))[: len(order)])
    if not len(first):
        return begin, end
    begin, end = begin[first], np.maximum.reduceat(end, first)
    reached = np.concatenate(([0], np.maximum.accumulate(end)[:-1]))
    begin = np.maximum(begin, reached)
    return begin[begin < end], end[begin < end]


def _parse(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Factors and remaining words of each document."""
    for batch in batches:
        for row, data, at in text_chunks(batch.column(1)):
            words = word_sequence(data, at)
            where, found = found_rows(batch.columns[2:], row, row + len(at) - 1)
            copy = found["ref_start"] >= 0
            begin, end = greedy_factors(words.at, where[copy], {k: v[copy] for k, v in found.items()}, window)
            factors = np.diff(np.searchsorted(begin, words.at))
            change = np.zeros(int(words.at[-1]) + 1, np.int64)
            change[begin] += 1
            np.add.at(change, end, -1)
            removed = np.cumsum(change[:-1]) > 0
            n_removed = np.diff(np.concatenate(([0], np.cumsum(removed)))[words.at])
            kept = np.flatnonzero(~removed)
            text, ends = _joined_words(data, words.start[kept], words.end[kept], np.searchsorted(kept, words.at))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(row, len(at) - 1), "n_words": pa.array(np.diff(words.at)),
                "n_removed": pa.array(n_removed), "n_factors": pa.array(factors.astype(np.int64)),
                "kept": pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text)]),
            })


def _joined_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each document with one space between them, and the offsets of the documents."""
    last = np.zeros(len(start), bool)
    last[at[1:][np.diff(at) > 0] - 1] = True
    change = np.zeros(len(data) + 1, np.int8)
    change[start] = 1
    np.add.at(change, end, -1)
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    text = data.copy()
    space = end[~last]  # a separator stands there, as another word of the document follows
    text[space], taken[space] = 0x20, True
    length = np.concatenate(([0], np.cumsum(end - start + ~last)))
    return text[taken], length[at]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove each word that a run of ``window`` words covers which also starts earlier.

    Words are what stands between ASCII white space, compared as they are. Earlier means in a
    document of smaller ``doc_id``, or before in the same document; windows are judged on the
    texts as given. Returns one row per row of ``docs``: doc_id, n_words, n_removed, n_factors
    (copied stretches) and the kept words, one space between them. Null, empty and short texts
    lose nothing; of equal texts the one with the smallest ``doc_id`` stays; a row without
    ``doc_id`` stays whole; other columns are ignored.
    """
    texts = beside_passages(docs, word_sequence, window, gram)
    found = compared(texts.mapInArrow(partial(_window_hashes, window=window), PASSAGE))
    return texts.join(by_document(found, "more"), "doc_id", "left").mapInArrow(partial(_parse, window=window), _PARSED)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after runs of 20 words that occurred before are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "n_factors")
