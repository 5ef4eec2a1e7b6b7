"""Word and window hashes of whole Arrow text columns, computed with numpy instead of word by word.

A column is seen as one run of UTF-8 bytes with document offsets. Every function works on slices of bounded size, so
that a very long document costs no more temporary memory than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER_ASCII = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@dataclass
class Words:
    """Words of a text column in order: byte positions, hash, and the row each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and its n + 1 row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string() if pa.types.is_string(column.type) else pa.large_binary()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def portions(table: pa.RecordBatch, text: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about `size` bytes of text.

    What Arrow has freed goes back to the system before each slice. Otherwise a Python worker that serves many tasks would
    hold on to several times the memory it needs.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(table[text]), 0).to_numpy())
    at = 0
    while at < len(table):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        pa.default_memory_pool().release_unused()
        yield table.slice(at, upto - at)
        at = upto


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash multiplier, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, SLICE), _MULTIPLIER)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    return _powers[:n]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes that are not ASCII white space; lower folds A-Z to a-z."""
    inside = ~WHITE_SPACE[data]
    bounds = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    begins[bounds] = inside[bounds]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    del begins, stops, inside
    hashes = spans(data, starts, ends, BYTE_CODES[LOWER_ASCII] if lower else BYTE_CODES)
    return Words(starts, ends, hashes, np.searchsorted(offsets, starts, "right") - 1)


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hashes of the byte ranges [start, end), where starts and ends both ascend."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE, "right")))
        base, size = starts[at], ends[upto - 1] - starts[at]
        # A byte counts by its place in the slice; dividing by the range's own place makes ranges comparable.
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base : base + size]] * powers(size), out=sums[1:])
        raw = sums[ends[at:upto] - base] - sums[starts[at:upto] - base]
        hashes[at:upto] = raw * _inverse_powers(size)[starts[at:upto] - base]
        at = upto
    return mixed(hashes + (ends - starts).astype(np.uint64))


_inverses = np.ones(1, np.uint64)


def _inverse_powers(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        steps = np.full(max(n, SLICE), np.uint64(pow(int(_MULTIPLIER), -1, 2**64)))
        steps[0] = 1
        _inverses = np.multiply.accumulate(steps)
    return _inverses[:n]


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of `size` words within one row, and the index of each run's first word."""
    count = max(0, len(found.hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total *= _MULTIPLIER
        total += found.hashes[k : k + count]
    whole = np.flatnonzero(found.rows[:count] == found.rows[size - 1 : size - 1 + count])
    return mixed(total[whole]), whole


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A flag for each of `size` places: whether any [start, end) holds it."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(change[:size]) > 0
