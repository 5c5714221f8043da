"""Words of whole Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than ASCII white space (space, \\t to \\r); A-Z
count as a-z. Texts are read in slices of about a megabyte, so memory does not
grow with the number of rows in an Arrow batch; a longer text is a slice of its
own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

#: The words of a text as a regular expression, for Spark's own functions.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_powers_up = _powers(_BASE, 2 * SLICE_BYTES)
_powers_down = _powers(_BASE_INVERSE, 2 * SLICE_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Some texts, end to end: row ``i`` holds bytes ``offsets[i]`` to
    ``offsets[i + 1]`` and words ``first_word[i]`` to ``first_word[i + 1]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def word_counts(self) -> np.ndarray:
        return np.diff(self.first_word)

    def word_rows(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.word_counts())

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        global _powers_up, _powers_down
        size = len(self.data)
        if size > len(_powers_up):
            up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        else:
            up, down = _powers_up, _powers_down
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[LOWER[self.data]] * up[:size], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def byte_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of stretches of rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def texts(column: pa.Array | pa.ChunkedArray) -> Iterator[Texts]:
    for row, data, offsets in byte_slices(column):
        space = _SPACE[data]
        after_space = np.ones(len(data) + 1, bool)
        after_space[1:] = space
        after_space[offsets] = True
        word = ~space
        starts = np.flatnonzero(word & after_space[:-1])
        before_space = np.ones(len(data) + 1, bool)
        before_space[:-1] = space
        before_space[offsets] = True
        ends = np.flatnonzero(word & before_space[1:]) + 1
        yield Texts(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def word_count(text: Column) -> Column:
    """Words of a text with Spark's own functions; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
