"""Hashes of bytes, words and windows over Arrow text columns, computed on whole arrays.

All hashes are 64 bits wide and depend only on content, so equal passages get equal
hashes in every task. Documents are handled in chunks of about a megabyte, which keeps
the arrays in the processor's cache and the memory of a task small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_U = np.uint64
_ODD = (_U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F), _U(0xD6E8FEB86659FD93))


class Sequence(NamedTuple):
    """Symbols of several documents in a row; document i has symbols at[i] to at[i + 1]."""

    symbols: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Word hashes of several documents in a row, with each word's place in the bytes."""

    symbols: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values in place, so that every input bit moves all output bits."""
    h ^= h >> _U(32)
    h *= _ODD[2]
    h ^= h >> _U(29)
    return h


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring parts from the hashes of each."""
    h = left * _ODD[0]
    h += right
    return mix(h)


_BYTE_HASH = mix(np.arange(1, 257, dtype=_U) * _ODD[1])


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of consecutive rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    n = len(column)
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def byte_sequence(data: np.ndarray, at: np.ndarray) -> Sequence:
    return Sequence(_BYTE_HASH[data], at)


def _table(separators: set[int], lower: bool) -> np.ndarray:
    """For each byte its hash within a word, or 0 for a separator."""
    table = _BYTE_HASH.copy()
    if lower:
        table[65:91] = table[97:123]
    table[sorted(separators)] = 0
    return table


#: Words as runs of anything but ASCII white space, and unchanged.
PRINTED = _table({0x20, *range(0x09, 0x0E)}, lower=False)
#: Words as runs of ASCII letters and digits and all other characters beyond ASCII, A-Z lower-cased.
SPOKEN = _table({*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)}, lower=True)


def word_sequence(data: np.ndarray, at: np.ndarray, table: np.ndarray = PRINTED) -> Words:
    """The words of each document, hashed; a word never crosses documents."""
    value = table[data]
    inside = np.concatenate(([False], value != 0, [False]))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    edge = edge[inside[edge] & inside[edge + 1]]
    first[edge] = True
    last[edge - 1] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(start):
        return Words(np.zeros(0, _U), np.zeros(len(at), np.int64), start, end)
    # A polynomial over the bytes: position i of a word weighs the i-th power of an odd number.
    place = np.zeros(len(data), np.int64)
    place[start] = start
    place = np.arange(len(data)) - np.maximum.accumulate(place)
    power = np.cumprod(np.full(int((end - start).max()) + 1, _ODD[0]), dtype=_U)
    value *= power[np.minimum(place, len(power) - 1)]
    return Words(mix(np.add.reduceat(value, start)), np.searchsorted(start, at), start, end)


def spans_of(symbols: np.ndarray, longest: int) -> dict[int, np.ndarray]:
    """Hashes of the 1, 2, 4, ... symbols that begin at every position."""
    out, size = {1: symbols}, 1
    while size * 2 <= longest and len(symbols) >= size * 2:
        h = out[size]
        out[size * 2] = joined(h[:-size], h[size:])
        size *= 2
    return out


def hash_at(spans: dict[int, np.ndarray], start: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` symbols from each start, put together from the spans."""
    out, done = None, 0
    for size in sorted(spans, reverse=True):
        while done + size <= length:
            part = spans[size][start + done]
            out = part if out is None else joined(out, part)
            done += size
    return out


def smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value among ``width`` neighbours from every position."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values
