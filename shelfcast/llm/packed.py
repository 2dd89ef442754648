"""Vectorised words, hashes and n-grams of string columns inside Arrow tasks.

A column's texts are read as one byte array, so finding words and hashing them costs a few
numpy passes and no Python call per word. Words are runs of bytes other than the six ASCII
white-space characters, which never occur inside a multi-byte UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """`base ** 0 .. base ** (count - 1)` modulo 2**64; the longest table so far is kept."""
    table = _powers.get(base, np.ones(1, dtype=np.uint64))
    while len(table) < count:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
    _powers[base] = table
    return table[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of `codes[start:end]` for each range, from one running sum over the codes."""
    running = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=running[1:])
    shifted = (running[ends] - running[starts]) * powers(_INVERSE, len(codes) + 1)[starts]
    return mix(shifted + (ends - starts).astype(np.uint64))


@dataclass
class PackedTexts:
    """Some rows' texts as one byte array; row `i` is `data[offsets[i]:offsets[i + 1]]`."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and each row's first word (one entry more than rows)."""
        solid = ~WHITE[self.data]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        filled = self.offsets[1:] > self.offsets[:-1]
        begins, stops = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        first[begins], last[stops] = solid[begins], solid[stops]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hash of each byte range; `fold_case` reads A-Z as a-z."""
        return range_hashes((_FOLDED_CODES if fold_case else _BYTE_CODES)[self.data], starts, ends)


def packed(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[PackedTexts]:
    """The column in runs of whole rows of about `slice_bytes`; null texts are empty.

    Only a single text longer than `slice_bytes` makes a longer run, so memory is bounded by
    the longest text.
    """
    if not len(column):
        return
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        yield PackedTexts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def text_slices(batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of whole rows with about `slice_bytes` of `text`, to bound what is worked on at once."""
    for part in packed(batch["text"], slice_bytes):
        yield batch.slice(part.first_row, len(part))


def row_of(firsts: np.ndarray) -> np.ndarray:
    """The row of every item, given each row's first item and the number of items."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive word hashes, row borders ignored."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if size <= 4:
        total = words[:count].copy()
        for k in range(1, size):
            total = total * np.uint64(_BASE) + words[k : k + count]
        return mix(total)
    starts = np.arange(count)
    return range_hashes(words, starts, starts + size)
