"""Words of whole texts as flat numpy arrays, for use inside Spark tasks.

A text column arrives as one byte buffer with offsets (its Arrow form). Words are
runs of characters other than the space and the controls 9 to 13; no Python object
is made for a word. Equal words, and equal sequences of words, get equal 64-bit
hashes in every task, so hashes name them across the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 12

# An odd multiplier; its powers place a value in a sequence.
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit of the result depends on every bit given."""
    x = x.astype(np.uint64, copy=False)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
# The same codes with A-Z read as a-z.
LOWER = EXACT.copy()
LOWER[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base & _MASK, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_of(max(2 * BLOCK_BYTES, 1 << max(size, 1).bit_length()))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each slice; equal contents give equal hashes."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def blocks(column: pa.Array, size: int = BLOCK_BYTES,
           rows: int = BLOCK_ROWS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a text column into (first row, end row, bytes, offsets) of about ``size`` bytes.

    A text is never cut; one longer than ``size`` makes a block of its own. Null reads as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, ends, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        stop = min(max(stop, row + 1), row + rows, len(column))
        yield row, stop, raw[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    inside = ~IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1], offsets[1:]
    heads, tails = heads[heads < tails], tails[heads < tails] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the group it lies in, given the groups' first items (one more than groups)."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of every slice, one slice after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if total else 0
    return np.arange(total) + shift
