"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as UTF-8 bytes in numpy, so no Python string is built per word.
Words are known by well-mixed 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_PIECE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}

#: Bytes of words that are separated by ASCII white space.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and of any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Words:
    """The words of some texts: their hashes in order, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        """Text i has the words bounds[i] to bounds[i + 1]."""
        return np.concatenate(([0], np.cumsum(self.counts)))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def runs(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k consecutive words (over text borders too)."""
    if len(h) < k:
        return np.zeros(0, np.uint64)
    out = h[: len(h) - k + 1].copy()
    for j in range(1, k):
        out *= _STEP
        out += h[j : len(h) - k + 1 + j]
    return mix(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset at which each begins; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _power(base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, _PIECE_BYTES), base)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum over the buffer."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_STEP, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_STEP_INVERSE, len(data) + 1)[starts])


def split(column: pa.Array, keep: np.ndarray, lower: bool = False) -> Words:
    """Words are the longest stretches of ``keep`` bytes; ``lower`` folds A-Z first."""
    values = _BYTE_VALUES
    if lower:
        values = values.copy()
        values[0x41:0x5B] = values[0x61:0x7B]
    data, bounds = text_buffer(column)
    hashes, counts = [], np.zeros(len(column), np.int64)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _PIECE_BYTES, "right")) - 1)
        piece, at = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        inside = keep[piece]
        edge = at[:-1][at[:-1] < at[1:]]  # where non-empty texts begin
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edge] = inside[edge]
        ends[:-1] &= ~inside[1:]
        close = at[1:][at[:-1] < at[1:]] - 1
        ends[close] = inside[close]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        counts[first:last] = np.diff(np.searchsorted(starts, at))
        hashes.append(hash_spans(piece, starts, ends, values))
        first = last
    return Words(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), counts)


def pieces(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Batches regrouped so that each holds about ``max_bytes`` of data, or one row."""
    waiting, size = [], 0
    for batch in batches:
        per_row = max(1, batch.nbytes // max(1, batch.num_rows))
        for at in range(0, batch.num_rows, step := max(1, max_bytes // per_row)):
            part = batch.slice(at, step)
            waiting.append(part)
            size += part.num_rows * per_row
            if size >= max_bytes:
                yield pa.concat_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)
