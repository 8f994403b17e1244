"""Compact direct-mapped hash tables from short byte strings to fixed-size values.

A table is a single NumPy array, so it is cheap to broadcast and supports vectorised lookups.
Each slot stores its full key, so there are no false positives. A later insert evicts the existing
entry in its slot, and lookups of the evicted key then miss.
"""

import numpy as np
import pyarrow as pa

from tillwise.llm.batches import sliding_uint64, flatten, mix64

# A key occupies three 64-bit words, with the last byte reserved for its length.
MAX_KEY_BYTES = 23
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def create_hash_table(num_slots: int, value_type) -> np.ndarray:
    return np.zeros(num_slots, [("key", np.uint64, 3), ("value", value_type)])


def insert_parts(table: np.ndarray, parts: pa.Array, values: np.ndarray) -> None:
    """Insert non-empty `parts` of up to `MAX_KEY_BYTES`. If several collide, keep the first."""
    keys, slots = _compute_keys_and_slots(parts, len(table))
    eligible = np.flatnonzero(keys[:, 2] >> 56 <= MAX_KEY_BYTES)
    selected = eligible[np.unique(slots[eligible], return_index=True)[1]]
    table["key"][slots[selected]], table["value"][slots[selected]] = (
        keys[selected],
        values[selected],
    )


def lookup_parts(table: np.ndarray, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the value in each part's slot and the indices of misses, whose values are invalid."""
    keys, slots = _compute_keys_and_slots(parts, len(table))
    entries = table.take(slots)
    return entries["value"], np.flatnonzero((entries["key"] != keys).any(axis=1))


def _compute_keys_and_slots(
    parts: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(parts)
    words = sliding_uint64(data)
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)

    def read_word(byte_offset: int, max_bytes: int) -> np.ndarray:
        positions = np.minimum(offsets[:-1] + byte_offset, len(data))
        return (
            words[positions]
            & _LOW_BYTE_MASKS[np.clip(lengths - byte_offset, 0, max_bytes)]
        )

    head = read_word(0, 8)
    middle = read_word(8, 8)
    tail = read_word(16, 7) | lengths.astype(np.uint64) << 56
    hashes = mix64(mix64(mix64(head) + middle) + tail)
    return np.stack([head, middle, tail], axis=1), (hashes % num_slots).view(np.int64)
