"""Words and lines of whole text columns as flat numpy arrays.

A word is a maximal run of bytes other than the space and the five ASCII control
characters tab to carriage return. One Arrow column is scanned as a single byte
buffer, so the cost per word is a few array operations, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
"""Bytes hashed at a time; working memory is about 30 times this."""

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; a bijection, so distinct values stay distinct."""
    v = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        v ^= v >> np.uint64(shift)
        v *= np.uint64(factor)
    return v ^ (v >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Spans:
    """Pieces of the rows of a column: ``row`` of each piece, byte ``start`` and ``end`` in the buffer, 64-bit ``code``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows; a null row is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 16 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` together; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _blocks(breaks: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut ``size`` bytes into blocks that end at a break, so that no piece is split."""
    at = 0
    while at < size:
        want = at + BLOCK_BYTES
        if want >= size:
            yield at, size
            return
        inside = np.flatnonzero(breaks[at:want])
        if len(inside):
            end = at + int(inside[-1]) + 1
        else:
            step, end = want, size
            while step < size:
                beyond = np.flatnonzero(breaks[step : step + BLOCK_BYTES])
                if len(beyond):
                    end = step + int(beyond[0]) + 1
                    break
                step += BLOCK_BYTES
        yield at, end
        at = end


def _span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, breaks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of ``data``, from running sums over blocks."""
    out = np.zeros(len(start), dtype=np.uint64)
    if not len(start):
        return out
    blocks = list(_blocks(breaks, len(data)))
    longest = max(b - a for a, b in blocks) + 1
    power, inverse = _powers(_MULTIPLIER, longest), _powers(pow(_MULTIPLIER, -1, 1 << 64), longest)
    for a, b in blocks:
        lo, hi = np.searchsorted(start, (a, b))
        if lo == hi:
            continue
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum(codes[data[a:b]] * power[: b - a], out=sums[1:])
        s = start[lo:hi] - a
        out[lo:hi] = (sums[end[lo:hi] - a] - sums[s]) * inverse[s]
    return mix(out + (end - start).astype(np.uint64) * np.uint64(_MULTIPLIER))


def words(column: pa.Array, lower: bool = False) -> Spans:
    """All words of all rows, in order. ``lower`` makes A-Z and a-z alike in the codes."""
    data, offsets = flat(column)
    white = _WHITE[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(white, out=inside[:-1])
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    before[offsets] = False  # a word never runs on into the next row
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    breaks = white
    breaks[offsets[1:-1][offsets[1:-1] > 0] - 1] = True
    return Spans(row, start, end, _span_codes(data, start, end, breaks, _LOWER_CODES if lower else _BYTE_CODES))


def lines(column: pa.Array) -> Spans:
    """All ``\\n``-separated lines of all rows, in order; every row has at least one, which may be empty."""
    data, offsets = flat(column)
    breaks = data == 10
    cuts = np.flatnonzero(breaks)
    start = np.sort(np.concatenate([offsets[:-1], cuts + 1]), kind="stable")
    end = np.sort(np.concatenate([cuts, offsets[1:]]), kind="stable")
    row = np.repeat(np.arange(len(offsets) - 1), 1 + np.diff(np.searchsorted(cuts, offsets)))
    breaks[offsets[1:-1][offsets[1:-1] > 0] - 1] = True
    full = end > start
    code = np.zeros(len(start), dtype=np.uint64)
    code[full] = _span_codes(data, start[full], end[full], breaks, _BYTE_CODES)
    return Spans(row, start, end, code)


def windows(codes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``size`` neighbouring pieces of one row, and the position of each run's first piece."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(rows[:count] == rows[size - 1 :])
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_MULTIPLIER) + codes[at + k])
    return out, at
