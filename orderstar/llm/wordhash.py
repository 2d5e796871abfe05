"""Vectorised words, word hashes and n-gram hashes over Arrow string columns.

Text columns reach Python tasks as Arrow buffers. Instead of making a Python
string for every word, the functions here find word bounds and 64-bit word
hashes with a few numpy passes over the UTF-8 bytes, so a core handles tens of
megabytes of text a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document makes a block of its own.
BLOCK_BYTES = 2_000_000

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93 | 5)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)

#: True for the bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: True for every ASCII byte that is no letter, so words are runs of letters in any script.
NON_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: True for every ASCII byte that is neither letter nor digit.
NON_ALPHANUMERICS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Byte values with A-Z folded to a-z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = int(base)
        self.inverse = pow(self.base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 16)
            self.up, self.down = (self._table(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of rows, in order."""

    first_row: int  #: index of the block's first row in the column
    data: np.ndarray  #: UTF-8 bytes of the block
    row_start: np.ndarray  #: first byte of each row, and the end of the last
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    row: np.ndarray  #: row of each word, from 0 within the block
    bounds: np.ndarray  #: first word of each row, and the number of words

    @property
    def rows(self) -> int:
        return len(self.row_start) - 1

    def hashes(self, fold: np.ndarray | None = None, stem_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word; fold maps bytes first (LOWER for case-blind hashes).
        With stem_bytes, only so many bytes at a word's start count."""
        up, down = _byte_powers.get(len(self.data) + 1)
        values = _BYTE_VALUES if fold is None else _BYTE_VALUES[fold]
        total = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.multiply(values[self.data], up[:-1], out=total[1:])
        np.cumsum(total, out=total)
        end = self.end if stem_bytes is None else np.minimum(self.end, self.start + stem_bytes)
        return mix((total[end] - total[self.start]) * down[self.start])


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each n consecutive words, whether or not they share a row."""
    if len(word_hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    up, down = _word_powers.get(len(word_hashes) + 1)
    total = np.zeros(len(word_hashes) + 1, dtype=np.uint64)
    np.multiply(word_hashes, up[:-1], out=total[1:])
    np.cumsum(total, out=total)
    return mix((total[n:] - total[:-n]) * down[: len(total) - n])


def blocks(column: pa.Array, separators: np.ndarray = WHITE_SPACE, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """The column's words, in blocks of whole rows. A null row has no words."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        data = everything[offsets[first] : offsets[last]]
        yield _words(first, data, offsets[first : last + 1] - offsets[first], separators)
        first = last


def _words(first: int, data: np.ndarray, row_start: np.ndarray, separators: np.ndarray) -> Words:
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = row_start[(row_start > 0) & (row_start < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(start, row_start)
    row = np.repeat(np.arange(len(row_start) - 1), np.diff(bounds))
    return Words(first, data, row_start, start, end, row, bounds)
