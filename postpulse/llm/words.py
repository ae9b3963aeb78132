"""Whole-column word hashing with numpy, shared by the text operators.

Python workers receive texts as Arrow batches.  Instead of splitting each
text into Python strings, these helpers look at the UTF-8 bytes of a slice
of the batch at once: a prefix sum of a polynomial hash gives the hash of
any byte range, and so of every word, in a few array operations.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; larger slices only cost memory.
SLICE_BYTES = 1 << 20

# The polynomial's base is odd, so it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}

_random = np.random.Generator(np.random.PCG64(20240229))
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_BYTE_VALUES = BYTE_VALUES.copy()
FOLDED_BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
_POSITION_VALUES = _random.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Words are maximal runs of bytes other than space, tab, LF, VT, FF and CR.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# The same, with ASCII punctuation and control characters between words too.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Punctuation, symbols and spaces by code point; there are none above.
_SEPARATORS = np.array([unicodedata.category(chr(c))[0] in "PSZ" for c in range(0x20000)])


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets); row ``first + i`` is
    ``bytes[offsets[i]:offsets[i + 1]]``.  Nulls are empty texts.  A text
    longer than ``max_bytes`` comes alone, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """Hashes of byte ranges of one slice; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        table = FOLDED_BYTE_VALUES if fold_case else BYTE_VALUES
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(table[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_BASE_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of a slice: hash, byte range, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # words of text i are offsets[i]:offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the position of its text in the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, between: np.ndarray = WHITE_SPACE
) -> Words:
    """Hash every word of a slice; ASCII capitals count as small letters unless told otherwise."""
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(0, dtype=np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    space = between[data]
    after_space = np.empty_like(space)
    after_space[0], after_space[1:] = True, space[:-1]
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    before_space = np.empty_like(space)
    before_space[-1], before_space[:-1] = True, space[1:]
    before_space[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & after_space)
    ends = np.flatnonzero(~space & before_space) + 1
    return Words(RangeHash(data, fold_case).of(starts, ends), starts, ends, np.searchsorted(starts, offsets))


def hash_bare_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash the words of a slice without any punctuation, also that outside ASCII, such as quotes and dashes."""
    lead = np.flatnonzero(data >= 0xC2)
    if len(lead):
        width = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0x7F >> width)
        for i in range(1, 4):
            more = data[np.minimum(lead + i, len(data) - 1)] & 0x3F
            code = np.where(width > i, code << 6 | more, code)
        apart = _SEPARATORS[np.minimum(code, len(_SEPARATORS) - 1)]
        lead, width, data = lead[apart], width[apart], data.copy()
        for i in range(4):
            data[np.minimum(lead[width > i] + i, len(data) - 1)] = 0x20
    return hash_words(data, offsets, between=PUNCTUATION)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's shingles.

    A text of fewer words (but at least one) has a single shingle: all its words.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    out = np.zeros(offsets[-1], dtype=np.uint64)
    if not len(out):
        return out, offsets
    owner = np.repeat(np.arange(len(counts)), n)
    first = words.offsets[owner] + np.arange(len(out)) - offsets[owner]
    left = words.offsets[owner + 1] - first
    last = len(words.hashes) - 1
    for i in range(size):
        value = words.hashes[np.minimum(first + i, last)] * _POSITION_VALUES[i]
        out += value if i == 0 else np.where(left > i, value, np.uint64(0))
    return mix(out), offsets


def as_long(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers Spark stores."""
    return values.view(np.int64)
