"""Find the windows of a text collection that occur earlier in it, without comparing all windows.

A window is a fixed number of neighbouring symbols (bytes or words) of one document.
Windows are far too many to shuffle, so neighbouring ones travel together:

1. The key of a window is the smallest hash among the short grams inside it. It depends on
   the window's content alone, and neighbouring windows mostly share it. A run of windows
   with one key is a *passage*; equal windows always lie in passages of the same key.
2. Passages meet by key. One equal in full to an earlier passage is a copy, all its windows
   included. Only where different passages share a key, as at the ends of a shared stretch,
   or where a passage may repeat windows of its own, as in "ha ha ha", must the windows
   themselves be compared, which the caller does by its own method.

Every task first keeps one of the equal passages in each batch, so a text that fills a third
of the collection sends few rows to its key, and keys are read as a sorted stream.

``doc_id`` identifies a document and sets the order of documents. A null text is empty. A
document without ``doc_id`` has no place in the order, so it neither repeats others nor is
repeated; a row that is there twice in full counts as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.sequences import Sequence, Words, hash_at, joined, mix, smallest_in, spans_of, text_chunks

Sequencer = Callable[[np.ndarray, np.ndarray], Sequence | Words]

PASSAGE = "key long, whole long, doc long, start int, n int, ref_doc long, ref_start int"
_FOUND = "key long, doc long, start int, n int, ref_doc long, ref_start int"

#: Values of ``ref_start`` for passages that aren't known to be copies.
_DISTINCT, _REPETITIVE = -1, -2


def passages(sequence: Sequence | Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Key, document, first window, number of windows, content hash of each passage, and whether it may repeat its own windows."""
    symbols, at = sequence.symbols, sequence.at
    count = len(symbols) - window + 1
    if count <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64, bool))
    spans = spans_of(symbols, window)
    grams = mix(spans[gram] + np.uint64(1))
    key = smallest_in(grams, window - gram + 1)
    last = at[1:] - window
    long_enough = last >= at[:-1]
    cut = np.concatenate(([0, count], np.flatnonzero(key[1:] != key[:-1]) + 1, at[:-1][long_enough], last[long_enough] + 1))
    cut = np.unique(cut)
    start, n = cut[:-1], np.diff(cut)
    doc = np.searchsorted(at, start, side="right") - 1
    inside = start <= last[doc]
    start, n, doc = start[inside], n[inside], doc[inside]
    # Repetitive text keeps one key for long; pieces of bounded length stay comparable.
    most = window - gram + 1
    pieces = -(-n // most)
    if (pieces > 1).any():
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, n, doc = np.repeat(start, pieces) + piece * most, np.repeat(n, pieces) - piece * most, np.repeat(doc, pieces)
        n = np.minimum(n, most)
    whole = joined(joined(hash_at(spans, start, window), hash_at(spans, start + n - 1, window)), n.astype(np.uint64))
    # Equal windows of one passage hold its smallest gram at two places, so a window that begins with it is followed by another of that key.
    again = np.flatnonzero((grams[: count - 1] == key[:-1]) & (key[1:] == key[:-1]))
    repetitive = np.searchsorted(again, start + n - 1) > np.searchsorted(again, start)
    return key[start], doc, start - at[doc], n, whole, repetitive


def emit(**columns: np.ndarray) -> pa.RecordBatch:
    types = {"start": pa.int32(), "n": pa.int32(), "ref_start": pa.int32()}
    return pa.record_batch(
        {k: pa.array(v.view(np.int64) if v.dtype == np.uint64 else v).cast(types.get(k, pa.int64())) for k, v in columns.items()}
    )


def _split(batches: Iterator[pa.RecordBatch], sequencer: Sequencer, window: int, gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        if (np.diff(ids) < 0).any():
            order = np.argsort(ids, kind="stable")
            batch, ids = batch.take(pa.array(order)), ids[order]
        found = []
        for row, data, at in text_chunks(batch.column(1)):
            key, doc, start, n, whole, repetitive = passages(sequencer(data, at), window, gram)
            found.append((key, ids[row + doc], start, n, whole, repetitive))
        if not found:
            continue
        key, doc, start, n, whole, repetitive = (np.concatenate(x) for x in zip(*found, strict=True))
        if not len(key):
            continue
        yield combined(key, whole, doc, start, n, repetitive)


def combined(
    key: np.ndarray, whole: np.ndarray, doc: np.ndarray, start: np.ndarray, n: np.ndarray, repetitive: np.ndarray | bool = False
) -> pa.RecordBatch:
    """Rows for ``compared``, given in order of their place.

    Of equal contents only the first travels to its key. The others are known to be copies;
    they get keys of their own, which spreads them over all tasks.
    """
    same = joined(key, whole)
    order = np.argsort(same, kind="stable")
    new = np.concatenate(([True], same[order[1:]] != same[order[:-1]]))[: len(order)]
    lead = np.empty(len(order), np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = lead != np.arange(len(lead))
    again = known & (doc == doc[lead]) & (start == start[lead])  # a row that is there twice
    key = np.where(known, own_key(doc, start), key)
    return emit(
        key=key[~again], whole=whole[~again], doc=doc[~again], start=start[~again], n=n[~again],
        ref_doc=np.where(known, doc[lead], 0)[~again], ref_start=np.where(known, start[lead], np.where(repetitive, _REPETITIVE, _DISTINCT))[~again],
    )


def own_key(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A key that no other place has."""
    return joined(mix(doc.astype(np.uint64)), start.astype(np.uint64))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies, and the passages whose windows must be compared, from rows sorted by key, content and place."""
    held: list[np.ndarray] | None = None  # the latest first passage of its content
    mixed_before = False

    def rows(c: list[np.ndarray], pick: np.ndarray) -> pa.RecordBatch:
        key, _, doc, start, n, ref_doc, ref_start = (x[pick] for x in c)
        return emit(key=key, doc=doc, start=start, n=n, ref_doc=ref_doc, ref_start=ref_start)

    for batch in batches:
        if not len(batch):
            continue
        c = [x.to_numpy(zero_copy_only=False).copy() for x in batch.columns]
        if held is not None:
            c = [np.concatenate((h, x)) for h, x in zip(held, c, strict=True)]
        key, whole, doc, start, _, ref_doc, ref_start = c
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])))
        lead = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        copy = ~new & ((doc != doc[lead]) | (start != start[lead]))
        ref_doc[copy], ref_start[copy] = doc[lead][copy], start[lead][copy]
        first = np.flatnonzero(new)
        alike = key[first[1:]] == key[first[:-1]]
        mixed = np.concatenate((alike, [False])) | np.concatenate(([mixed_before], alike))
        wanted = mixed | (ref_start[first] != _DISTINCT)
        yield rows(c, np.sort(np.concatenate((np.flatnonzero(copy), first[:-1][wanted[:-1]]))))
        held, mixed_before = [x[first[-1:]] for x in c], bool(mixed[-1])
    if held is not None and (mixed_before or held[-1][0] != _DISTINCT):
        yield rows(held, np.array([0]))


def whole_groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Rows sorted by their first column, in pieces of about ``most`` rows that keep equal keys together.

    The flag is True for pieces of a key that has more rows than that.
    """
    held: list[pa.RecordBatch] = []
    opened = None
    for batch in batches:
        if not len(batch):
            continue
        batch = pa.Table.from_batches([*held, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        start = 0
        while start < len(keys):
            full = keys[start] == opened
            after = int(np.searchsorted(bounds, start, side="right"))
            end = bounds[after] if full else bounds[max(after, int(np.searchsorted(bounds, start + most, side="right")) - 1)]
            if end == len(keys) and not full:
                end = bounds[-2] if bounds[-2] > start else end
                if end == len(keys) and end - start <= most:
                    break
            full = full or end - start > most
            opened = keys[start] if full else None
            yield batch.slice(start, end - start), bool(full)
            start = int(end)
        held = [batch.slice(start)] if start < len(keys) else []
    yield from ((x, False) for x in held)


def compared(rows: DataFrame) -> DataFrame:
    """Passages that may repeat, from rows of the schema ``PASSAGE``.

    Rows with ``ref_start`` of 0 or more are copies of an earlier passage at ``ref_doc``,
    ``ref_start``. The others are the first of their content, and share windows with other contents or within themselves.
    """
    return rows.repartition("key").sortWithinPartitions("key", "whole", "doc", "start").mapInArrow(_compare, _FOUND)


def beside_passages(docs: DataFrame, sequencer: Sequencer, window: int, gram: int) -> DataFrame:
    """doc_id and text of every row of ``docs``, and ``found``: its passages that may repeat.

    Used twice in one query, its exchanges run once.
    """
    split = partial(_split, sequencer=sequencer, window=window, gram=gram)
    rows = compared(docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(split, PASSAGE))
    return docs.select("doc_id", "text").join(by_document(rows, "found"), "doc_id", "left")


def by_document(rows: DataFrame, name: str) -> DataFrame:
    """The rows of each document in one array of structs."""
    return rows.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list(F.struct("key", "start", "n", "ref_doc", "ref_start")).alias(name))


def found_rows(columns: list[pa.Array], first: int, last: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row number and fields of all structs that the rows from first up to last hold."""
    rows, fields = [], []
    for column in columns:
        part = column.slice(first, last - first)
        rows.append(np.repeat(np.arange(len(part)), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        items = part.flatten()
        fields.append({f.name: items.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(items.type)})
    return np.concatenate(rows), {k: np.concatenate([f[k] for f in fields]).astype(np.int64) for k in fields[0]}


def covered(at: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray, window: int) -> np.ndarray:
    """Which symbols lie in a found window, for documents with symbols from at[i] to at[i + 1]."""
    change = np.zeros(int(at[-1]) + 1, np.int64)
    begin, end = at[row] + start, np.minimum(at[row] + start + n + window - 1, at[row + 1])
    inside = begin < end  # rows of one doc_id may differ in length
    np.add.at(change, begin[inside], 1)
    np.add.at(change, end[inside], -1)
    return np.cumsum(change[:-1]) > 0
