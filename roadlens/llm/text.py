"""Whole-column text work on Arrow buffers: words, lines and their hashes as numpy arrays.

A batch of texts is handled as one byte buffer, so the cost per byte is a few vector
instructions and no Python object exists per word. Words are maximal runs of bytes other than
the six ASCII white-space characters, which is exact for UTF-8: no multi-byte character
contains such a byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer single text forms a piece of its own.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so it has an inverse modulo 2**64
_OTHER_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection), so that any of their bits can serve as a key."""
    with np.errstate(over="ignore"):
        out = values ^ (values >> np.uint64(33))
        out = out * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(33)
        out = out * np.uint64(0xC4CEB9FE1A85EC53)
        return out ^ (out >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, by doubling."""
    out = np.ones(size, dtype=np.uint64)
    filled, step = 1, base
    while filled < size:
        n = min(filled, size - filled)
        out[filled:filled + n] = out[:n] * np.uint64(step)
        filled, step = filled * 2, step * step % 2**64
    return out


def _power_tables(length: int, base: np.uint64 = _BASE) -> tuple[np.ndarray, np.ndarray]:
    size = max(PIECE_BYTES * 2, 1 << int(length).bit_length())
    return _powers(size, int(base)), _powers(size, pow(int(base), -1, 2**64))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lane: int = 0) -> np.ndarray:
    """64-bit hashes of ranges of 64-bit values; the two lanes make up 128 bits."""
    powers, inverse = _power_tables(len(values), (_BASE, _OTHER_BASE)[lane])
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum((values if lane == 0 else mix(values)) * powers[:len(values)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def pieces(batch: pa.RecordBatch, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` bytes of text (one row at least)."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Texts:
    """The texts of one piece, each followed by one blank, in a single byte buffer."""

    data: np.ndarray  # uint8
    bounds: np.ndarray  # int64; text i is data[bounds[i]:bounds[i + 1] - 1]

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> "Texts":
        """NULL counts as the empty text; ``lower`` lower-cases A-Z only."""
        filled = pc.fill_null(column.cast(pa.large_string()), "")
        empty, blank = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        padded = pc.binary_join_element_wise(filled, empty, blank).cast(pa.large_binary())
        if isinstance(padded, pa.ChunkedArray):
            padded = padded.combine_chunks()
        offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset:padded.offset + len(padded) + 1]
        raw = padded.buffers()[2]
        data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
        return cls(_LOWER[data] if lower else data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def spaces(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of every word, in order. No word crosses a text's end."""
        inside = np.empty(len(self.data) + 1, dtype=bool)
        inside[0] = False
        np.logical_not(self.spaces, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[0::2], edges[1::2]

    @cached_property
    def word_texts(self) -> np.ndarray:
        """Index of the text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.word_counts)

    @cached_property
    def word_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.words[0], self.bounds))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte ranges; equal bytes give equal hashes wherever they lie."""
        return range_hashes(_BYTE_VALUES[self.data], starts, ends)

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text the boolean array marks."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def windows(word_hashes: np.ndarray, word_texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside one text, and the index of each first word."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(word_texts[:n] == word_texts[width - 1:])
    with np.errstate(over="ignore"):
        value = np.zeros(len(first), dtype=np.uint64)
        for k in range(width):
            value = value * _BASE + word_hashes[first + k]
    return mix(value), first


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[starts[0]:starts[0]+lengths[0]], values[starts[1]:...], ... joined."""
    total = int(lengths.sum())
    if not total:
        return values[:0]
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return values[np.arange(total) + shift]
