"""Order MinHash fingerprints, which distinguish texts with the same content in a different order.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    OccurrenceCounter,
    flatten,
    ngram_hashes,
    limit_arrow_batch_size,
    concat_ranges,
    runs,
    mix64,
    slice_by_bytes,
)

_BATCH_BYTES = 1 << 18
_LOW_32_MASK = (1 << 32) - 1
_SELECTED_SENTINEL = np.iinfo(np.uint64).max
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF


def order_minhash(
    text: Column, k: int = 8, tuple_size: int = 2, num_slots: int = 128
) -> Column:
    """Compute a text's signature as an array of `num_slots` integers (a power of two).

    Each k-mer of UTF-8 bytes is tagged with its occurrence index, so repeats count. Each slot takes
    the first `tuple_size` k-mers of its own random permutation, sorts them by text position and
    hashes the tuple. A text shorter than `k` is a single k-mer, and null is treated as empty.
    The signature depends only on the text, so duplicate rows match and empty input yields empty
    output. Long texts are processed in chunks and need only a count per distinct k-mer.
    """
    return order_minhashes([text], k, tuple_size, num_slots)[0]


def order_minhashes(
    texts: Sequence[Column], k: int = 8, tuple_size: int = 2, num_slots: int = 128
) -> Column:
    """Compute `order_minhash` for each of `texts`, hashing each distinct text once per batch."""
    if (
        k < 1
        or tuple_size < 1
        or num_slots.bit_count() != 1
        or not 0 < num_slots <= 1 << 16
    ):
        raise ValueError(
            "k and tuple_size must be positive, and slots a power of two up to 65536"
        )

    @F.arrow_udf("array<array<int>>")
    def signatures(text_lists: pa.Array) -> pa.Array:
        encoded = text_lists.flatten().fill_null("").dictionary_encode()
        values = np.empty((len(encoded.dictionary), num_slots), np.int32)
        for rows in slice_by_bytes(encoded.dictionary, _BATCH_BYTES):
            values[rows] = _compute_signatures(
                encoded.dictionary[rows], k, tuple_size, num_slots
            )
        offsets = np.arange(len(encoded) + 1, dtype=np.int32)
        text_signatures = pa.ListArray.from_arrays(
            offsets * num_slots, values[encoded.indices.to_numpy()].ravel()
        )
        return pa.ListArray.from_arrays(
            offsets[:: len(encoded) // len(text_lists)], text_signatures
        )

    limit_arrow_batch_size(SparkSession.active())
    return signatures(F.array(*(text.cast("string") for text in texts)))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as eight lowercase hex digits per slot."""
    digits = F.transform(
        signature, lambda slot: F.right(F.hex(slot + F.lit(1 << 33)), F.lit(8))
    )
    return F.lower(F.array_join(digits, ""))


def hash_kmer_occurrences(
    texts: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each k-mer's row index, position (increasing within a text) and hash.

    The hash combines the k-mer with its occurrence index in the same text.
    """
    data, offsets = flatten(texts)
    counts = np.maximum(np.diff(offsets) - k + 1, 1)
    padded = np.insert(data, np.repeat(offsets[1:], k), _PAD_BYTE)
    hashes = ngram_hashes(padded, k)[
        concat_ranges(offsets[:-1] + k * np.arange(len(counts)), counts)
    ]
    kmer, position = _sort_kmers(hashes)
    row_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)[position]
    return (
        row_idx,
        position,
        _hash_with_occurrence(kmer, concat_ranges(0, np.diff(runs(kmer, row_idx)))),
    )


def _sort_kmers(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit k-mer hashes and their positions, sorted by (hash, position)."""
    keys = np.sort(hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64))
    return keys >> 32, (keys & _LOW_32_MASK).view(np.int64)


def _hash_with_occurrence(kmer: np.ndarray, occurrence: np.ndarray) -> np.ndarray:
    return mix64(occurrence.view(np.uint64) << 32 | kmer)


def _compute_signatures(
    texts: pa.Array, k: int, tuple_size: int, num_slots: int
) -> np.ndarray:
    data = flatten(texts)[0]
    is_long = len(data) >= _BATCH_BYTES + k
    kmers = (
        _select_candidate_kmers(data, k, tuple_size, num_slots)
        if is_long
        else hash_kmer_occurrences(texts, k)
    )
    slot_positions, slot_hashes = _select_min_kmers(
        *kmers, len(texts), tuple_size, num_slots
    )
    digest = np.zeros(len(slot_positions), np.uint64)
    for kmer_hash in np.take_along_axis(
        slot_hashes, np.argsort(slot_positions, axis=1), axis=1
    ).T:
        digest = mix64(digest ^ kmer_hash)
    return digest.astype(np.int32).reshape(-1, num_slots)


def _select_candidate_kmers(
    data: np.ndarray, k: int, tuple_size: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `hash_kmer_occurrences` for one long text, keeping only each chunk's selected k-mers.

    This is lossless: a k-mer selected for the whole text is also selected within its own chunk.
    """
    counter = OccurrenceCounter()
    positions = []
    hashes = []
    for offset in range(0, len(data) - k + 1, _BATCH_BYTES):
        kmer, position = _sort_kmers(
            ngram_hashes(data[offset : offset + _BATCH_BYTES + k - 1], k)
        )
        run_offsets = runs(kmer)
        previous_counts = counter.add(
            kmer[run_offsets[:-1]].astype(np.uint32), np.diff(run_offsets)
        )
        occurrence_hashes = _hash_with_occurrence(
            kmer, concat_ranges(previous_counts, np.diff(run_offsets))
        )
        slot_positions, slot_hashes = _select_min_kmers(
            np.zeros_like(position),
            position,
            occurrence_hashes,
            1,
            tuple_size,
            num_slots,
        )
        unique_positions, first_idx = np.unique(
            slot_positions[slot_positions > 0], return_index=True
        )
        positions.append(offset + unique_positions - 1)
        hashes.append(slot_hashes[slot_positions > 0][first_idx])
    position = np.concatenate(positions)
    return np.zeros_like(position), position, np.concatenate(hashes)


def _select_min_kmers(
    row_idx: np.ndarray,
    position: np.ndarray,
    hashes: np.ndarray,
    num_texts: int,
    tuple_size: int,
    num_slots: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions (1-based, 0 if empty) and hashes of the minimum k-mers per text and slot.

    All slots are filled at about the cost of one, as in Dahlgaard et al.'s fast similarity sketch.
    Each k-mer probes one slot per round, with a random start and a random odd stride. A slot ranks
    k-mers by round and then by hash, so a long text fills every slot in the first round.
    """
    num_cells = num_texts * num_slots
    slot_positions = np.zeros((num_cells, tuple_size), np.int64)
    slot_hashes = np.zeros((num_cells, tuple_size), np.uint64)
    fill_counts = np.zeros(num_cells, np.int64)
    for round_idx in range(num_slots):
        probe_hash = hashes.astype(np.uint32)
        cell_idx = row_idx * np.int64(num_slots) + (
            (probe_hash + round_idx * (probe_hash >> 16 | 1)) & (num_slots - 1)
        )
        rank_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for _ in range(tuple_size):
            min_keys = np.full(num_cells, _SELECTED_SENTINEL, np.uint64)
            np.minimum.at(min_keys, cell_idx, rank_keys)
            target_cells = np.flatnonzero(
                (min_keys != _SELECTED_SENTINEL) & (fill_counts < tuple_size)
            )
            selected_idx = (min_keys[target_cells] & _LOW_32_MASK).view(np.int64)
            slot_positions[target_cells, fill_counts[target_cells]] = (
                position[selected_idx] + 1
            )
            slot_hashes[target_cells, fill_counts[target_cells]] = hashes[selected_idx]
            fill_counts[target_cells] += 1
            rank_keys[selected_idx] = _SELECTED_SENTINEL
        pending = np.flatnonzero(
            (fill_counts.reshape(-1, num_slots).min(axis=1) < tuple_size)[row_idx]
        )
        if not len(pending):
            break
        row_idx = row_idx[pending]
        position = position[pending]
        hashes = hashes[pending]
    return slot_positions, slot_hashes
