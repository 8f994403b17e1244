"""Helpers for vectorised text processing on Arrow columns as flat NumPy buffers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"
# The multipliers of the SplitMix64 finaliser.
_ODD_A = np.uint64(0xBF58476D1CE4E5B9)
_ODD_B = np.uint64(0x94D049BB133111EB)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already configures a limit.

    Spark's default suits short rows. With whole documents, the JVM and Python would each hold
    several off-heap copies of a large batch. The setting is not restored, as plans run lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`. An oversized row gets its own slice."""
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        byte_offset = ends[start - 1] if start else 0
        stop = max(
            start + 1, int(np.searchsorted(ends, byte_offset + max_bytes, "right"))
        )
        yield slice(start, stop)
        start = stop


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat `dtype` buffer and offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat buffer and offsets. Inverse of `flatten`."""
    buffers = [(offsets * items.itemsize).astype(np.int64), items.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


class OccurrenceCounter:
    """Running occurrence count per key, for a text that is processed in chunks."""

    def __init__(self):
        self.keys = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int32)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Add `counts` for the sorted, distinct `keys` and return their previous counts."""
        if not len(self.keys):
            self.keys, self.counts = keys, counts.astype(np.int32)
            return np.zeros(len(keys), np.int32)
        positions = np.searchsorted(self.keys, keys)
        is_new = self.keys.take(positions, mode="clip") != keys
        previous_counts = np.where(is_new, 0, self.counts.take(positions, mode="clip"))
        self.counts[positions[~is_new]] += counts[~is_new]
        self.keys = np.insert(self.keys, positions[is_new], keys[is_new])
        self.counts = np.insert(self.counts, positions[is_new], counts[is_new])
        return previous_counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _ODD_A
    mixed ^= mixed >> 27
    mixed *= _ODD_B
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of `length` bytes in `data`, indexed by position."""
    words = sliding_uint64(data).copy()
    hashes = np.zeros(max(0, len(data) - length + 1), np.uint64)
    for offset in range(0, length, 8):
        part = words[offset : offset + len(hashes)]
        hashes ^= part if offset + 8 <= length else part << 8 * (offset + 8 - length)
        hashes ^= hashes >> 32
        hashes *= _ODD_A
    return hashes
