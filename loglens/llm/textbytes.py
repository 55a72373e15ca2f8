"""Vectorised views of text columns inside Arrow batches: words, lines and their 64-bit hashes.

Texts are handled as UTF-8 bytes. Batches are cut into slices of half a megabyte, so the working
arrays stay small however many rows Spark puts in a batch; a single longer text is a slice of its
own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_SEED = np.random.default_rng(20240506)
#: One random 64-bit value per byte value.
BYTE_VALUES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 5
_STEP_INVERSE = pow(_STEP, -1, 2**64)
_powers: tuple[np.ndarray, np.ndarray] | None = None

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class TextSlice:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word starts and ends (bytes), and for each row the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into byte slices of whole rows; null texts are empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def _step_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        one = np.ones(1, dtype=np.uint64)
        _powers = tuple(
            np.cumprod(np.concatenate([one, np.full(size - 1, step, dtype=np.uint64)]))
            for step in (_STEP, _STEP_INVERSE)
        )
    return _powers


class RangeHasher:
    """Hashes of any byte ranges of one array, after a single pass over it."""

    def __init__(self, data: np.ndarray):
        self.powers, self.inverses = _step_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)], out=self.sums[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are not separators, never across rows."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    start_mask = inside[1:-1] & ~inside[:-2]
    end_mask = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    split = edges[inside[edges + 1]]
    start_mask[split] = True
    split = edges[inside[edges]]
    end_mask[split - 1] = True
    starts = np.flatnonzero(start_mask)
    return Words(starts, np.flatnonzero(end_mask) + 1, np.searchsorted(starts, offsets))


def find_lines(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Lines separated by a line feed; every row has at least one, possibly empty."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, offsets[1:]])
    row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, row))
    end_row = np.concatenate([np.searchsorted(offsets, breaks, side="right") - 1, np.arange(len(offsets) - 1)])
    end_order = np.lexsort((ends, end_row))
    return Words(starts[order], ends[end_order], np.searchsorted(row[order], np.arange(len(offsets))))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total *= np.uint64(_STEP)
        total += hashes[k : k + n]
    return mix(total)
