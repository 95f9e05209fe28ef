"""Arrow string columns as flat byte arrays, with constant-time hashes of any substring.

The operators that work on bytes join the texts of a record batch into one
array. A prefix polynomial over random byte values (modulo 2^64) then gives the
hash of any slice by one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))  # a copy, which the next steps change in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each row starts (one more entry than rows). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()).cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most_bytes`` of ``column``, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class SubstringHashes:
    """Hashes of arbitrary slices of one byte array; equal slices have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray) -> None:
        self.inverse = _powers(BASE_INVERSE, len(data) + 1)
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=self.prefix[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = np.take(self.prefix, end)
        out -= np.take(self.prefix, start)
        out *= np.take(self.inverse, start)
        return mix(out)

    def fixed(self, length: int) -> np.ndarray:
        """The hash of every slice of ``length`` bytes, by start."""
        count = max(0, len(self.prefix) - length)
        return mix((self.prefix[length : length + count] - self.prefix[:count]) * self.inverse[:count])


_known: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base^0 .. base^(count-1), kept between calls."""
    have = _known.get(int(base))
    if have is None or len(have) < count:
        have = np.full(max(count, 1 << 16), base, np.uint64)
        have[0] = 1
        have = _known[int(base)] = np.cumprod(have, dtype=np.uint64)
    return have[:count]
