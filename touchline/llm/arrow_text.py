"""Text columns as numpy byte arrays, for operators that run inside tasks.

A task receives Arrow batches from Spark. ``text_slices`` cuts them so that
the text held as arrays at one time stays small however long the documents
are (one document is never cut), and ``text_bytes`` views a text column as
one UTF-8 byte array with an offset per row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.session import new_work_dir

SLICE_BYTES = 2 << 20

#: Byte -> byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: True for the white-space bytes that separate words: space and 0x09-0x0D.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_MIX_A, _MIX_B = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts (one
    more offset closes the last row). A null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def text_slices(batches, column: str, most: int = SLICE_BYTES):
    """Pieces of the batches with about ``most`` bytes of text each (a longer
    document is a piece of its own)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def words_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-white-space bytes. Rows must
    be kept apart by the caller (see ``row_words``)."""
    solid = np.empty(len(data) + 2, dtype=np.int8)
    solid[0] = solid[-1] = 0
    np.logical_not(IS_SPACE[data], out=solid[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(solid))
    return edges[::2], edges[1::2]


def row_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row: start, end, and the number of words before each
    row. A word that touches the next row's first word is cut at the row."""
    starts, ends = words_of(data)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    if len(cuts):
        inside = cuts[~IS_SPACE[data[cuts]] & ~IS_SPACE[data[cuts - 1]]]
        if len(inside):
            starts = np.sort(np.concatenate([starts, inside]))
            ends = np.sort(np.concatenate([ends, inside]))
    return starts, ends, np.searchsorted(starts, offsets)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection, so unequal values stay unequal)."""
    x = x ^ (x >> _SHIFT)
    x = x * _MIX_A
    x ^= x >> _SHIFT
    x *= _MIX_B
    x ^= x >> _SHIFT
    return x


#: A scattered 64-bit value for every byte, to be summed by ``RangeHash``.
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))


class RangeHash:
    """64-bit hashes of many ranges of one array of 64-bit values, in time
    linear in the array: a polynomial prefix sum, brought to a common power
    with the inverse of the base, then mixed."""

    _BASE = 0x9E3779B97F4A7C15 | 1
    _INVERSE = pow(_BASE, -1, 1 << 64)
    _up = _down = np.ones(1, dtype=np.uint64)

    @classmethod
    def _powers(cls, n: int) -> None:
        while len(cls._up) < n:
            k = len(cls._up)
            up, down = np.uint64(pow(cls._BASE, k, 1 << 64)), np.uint64(pow(cls._INVERSE, k, 1 << 64))
            cls._up = np.concatenate([cls._up, cls._up * up])
            cls._down = np.concatenate([cls._down, cls._down * down])

    def __init__(self, values: np.ndarray):
        self._powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self._up[: len(values)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self.sums[ends] - self.sums[starts]) * self._down[starts]
        return mix64(raw + (ends - starts).astype(np.uint64))


def stored(df, purpose: str):
    """Write ``df`` to a new table in the cluster's shared folder and read it
    back: later steps neither repeat its work nor depend on the executors
    that did it."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
