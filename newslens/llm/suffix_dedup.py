"""Remove long byte strings that a text collection already holds, by sorting its suffixes.

Suffixes are sorted with a difference cover: the suffixes at two of every three places are
sorted by their first three symbols and named by rank; while names tie, the same is done
to the sequence of names; the remaining third follows from its first symbol and the rank of
the suffix behind it, and is merged in. Equal strings then begin neighbouring suffixes, so
comparing neighbours finds every repeat and the place where it occurs first.

Sorting every suffix of a large collection would write many times its size. Only suffixes
that can take part in a repeat are sorted (see ``passages``), each key's in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.passages import PASSAGE, beside_passages, by_document, compared, covered, emit, found_rows, own_key, whole_groups
from newslens.llm.sequences import byte_sequence, hash_at, spans_of, text_chunks
from newslens.sources.tables import read_table

WINDOW = 100
#: Bytes whose hash picks a window's key. Longer grams leave fewer chance meetings, shorter ones fewer passages.
GRAM = 32
#: Passages that are sorted together in one task, or fewer where windows are long. A key with more is split by the content of its windows.
SORTED_TOGETHER = 10_000

_BITS = 21  # three names fit a 64-bit sort key
#: Symbols that can be sorted together, as each may need a name of its own.
MOST_SYMBOLS = (1 << _BITS) - 2
_CUT = "key long, doc long, start int, bytes binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def suffix_order(symbols: np.ndarray, levels: int) -> np.ndarray:
    """Starts of all suffixes in sorted order.

    Symbols are whole numbers from 1 to below 2**21, and no more than ``MOST_SYMBOLS`` of them. Suffixes
    equal in their first 3**levels symbols may stand in any order.
    """
    n = len(symbols)
    if n > MOST_SYMBOLS:
        raise ValueError(f"{n} symbols are too many to sort together")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: tuple(symbols[i:])), np.int64)
    s = np.concatenate((symbols, np.zeros(3, np.int64))).astype(np.int64)
    # With n % 3 == 1 an empty suffix ends the first half, so that comparisons stop there.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triple = s[sample] << 2 * _BITS | s[sample + 1] << _BITS | s[sample + 2]
    order = np.argsort(triple, kind="stable")
    name = np.empty(len(order), np.int64)
    name[order] = np.cumsum(np.concatenate(([1], np.diff(triple[order]) != 0)))
    if levels > 1 and name.max() < len(name):
        order = suffix_order(name, levels - 1)
        name[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = name
    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(s[rest] << _BITS | rank[rest + 1], kind="stable")]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(s[one] << _BITS | rank[one + 1], s[rest] << _BITS | rank[rest + 1])
    before += np.searchsorted(
        s[two] << 2 * _BITS | s[two + 1] << _BITS | rank[two + 2], s[rest] << 2 * _BITS | s[rest + 1] << _BITS | rank[rest + 2]
    )
    return np.insert(sampled, before, rest)


def repeated_windows(data: np.ndarray, window_starts: np.ndarray, window: int) -> np.ndarray:
    """Those of the given places whose ``window`` bytes also begin at an earlier given place."""
    is_start = np.zeros(len(data), bool)
    is_start[window_starts] = True
    levels = next(i for i in count(1) if 3**i >= window)
    order = suffix_order(data.astype(np.int64) + 1, levels)
    order = order[is_start[order]]
    step = min(8, window)
    parts = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, step))
    parts = parts.view(np.uint64).ravel() if step == 8 else parts
    equal = np.ones(max(len(order) - 1, 0), bool)
    for offset in {*range(0, window - step + 1, step), window - step}:
        same = parts[order[1:] + offset] == parts[order[:-1] + offset]
        equal &= same if same.ndim == 1 else same.all(axis=1)
    group = np.flatnonzero(np.concatenate(([True], ~equal)))
    first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, len(order))))
    return np.sort(order[order != first])


def _cut_out(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each found passage."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, at in text_chunks(batch.column(1)):
            where, found = found_rows([batch.column(2)], row, row + len(at) - 1)
            begin, length = at[where] + found["start"], found["n"] + window - 1
            fits = (found["ref_start"] < 0) & (begin + length <= at[where + 1])
            where, begin, length = where[fits], begin[fits], length[fits]
            ends = np.concatenate(([0], np.cumsum(length)))
            taken = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], length)]
            yield pa.record_batch({
                "key": pa.array(found["key"][fits]), "doc": pa.array(ids[row + where]), "start": pa.array(found["start"][fits], pa.int32()),
                "bytes": pa.Array.from_buffers(pa.binary(), len(where), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(taken)]),
            })


def _sort_passages(batches: Iterator[pa.RecordBatch], window: int, together: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows, marked as copies; the windows of too large a key go on to a key each."""
    for group, too_large in whole_groups(batches, together):
        key, doc, start = (group.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1])))
        doc, start = doc[new], start[new]
        column = group.column(3).filter(pa.array(new)).cast(pa.large_binary())
        at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        data, at = np.frombuffer(column.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]
        n = np.diff(at) - window + 1
        places = np.arange(n.sum()) + np.repeat(at[:-1] - np.cumsum(n) + n, n)
        if not too_large:
            places = repeated_windows(data, places, window)
        row = np.searchsorted(at, places, side="right") - 1
        doc, start = doc[row], start[row] + places - at[row]
        if too_large:
            content = hash_at(spans_of(byte_sequence(data, at).symbols, window), places, window)
            yield emit(key=content, whole=content, doc=doc, start=start, n=np.ones_like(doc), ref_doc=doc, ref_start=np.full_like(doc, -1))
            continue
        head = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 1) | (np.diff(row) != 0)))[: len(places)])
        n, doc, start = np.diff(np.append(head, len(places))), doc[head], start[head]
        yield emit(key=own_key(doc, start), whole=n, doc=doc, start=start, n=n, ref_doc=doc, ref_start=np.zeros_like(doc))


def _keep_rest(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text, and how much went."""
    for batch in batches:
        for row, data, at in text_chunks(batch.column(1)):
            where, found = found_rows(batch.columns[2:], row, row + len(at) - 1)
            copy = found["ref_start"] >= 0
            removed = covered(at, where[copy], found["start"][copy], found["n"][copy], window)
            begins = removed & np.concatenate(([True], ~removed[:-1])) if len(removed) else removed
            begins[at[:-1][np.diff(at) > 0]] = removed[at[:-1][np.diff(at) > 0]]
            n_removed, n_spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[at]) for x in (removed, begins))
            ends = at - np.concatenate(([0], np.cumsum(n_removed)))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(row, len(n_spans)), "n_bytes": pa.array(np.diff(at)),
                "n_removed": pa.array(n_removed), "n_spans": pa.array(n_spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(n_spans), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[~removed])]),
            })


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, gram: int = GRAM, together: int = SORTED_TOGETHER) -> DataFrame:
    """Remove each byte that a ``window``-byte string covers which also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before in the same document.
    Strings are judged on the texts as given and never cross documents. Returns one row per
    row of ``docs``: doc_id, n_bytes, n_removed, n_spans (removed runs) and the kept bytes,
    which may end inside a character. Null and short texts lose nothing; of equal texts the
    one with the smallest ``doc_id`` stays; a row without ``doc_id`` stays whole; other
    columns are ignored.
    """
    together = min(together, MOST_SYMBOLS // (2 * window))  # a passage is shorter than two windows
    if not together:
        raise ValueError(f"a window of {window} bytes is too long")
    texts = beside_passages(docs, byte_sequence, window, gram)
    mixed = texts.mapInArrow(partial(_cut_out, window=window), _CUT).repartition("key").sortWithinPartitions("key", "doc", "start")
    found = compared(mixed.mapInArrow(partial(_sort_passages, window=window, together=together), PASSAGE))
    return texts.join(by_document(found, "more"), "doc_id", "left").mapInArrow(partial(_keep_rest, window=window), _KEPT)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after strings of 100 bytes that occurred before are removed."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
