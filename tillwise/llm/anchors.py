"""Anchor-based partitioning for suffix-array deduplication: co-locate candidate duplicates.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the minimum hash
of its substrings of about two thirds that length, so equal windows have equal anchors and adjacent
windows usually share one. A window whose anchor occurs in no other document cannot be a duplicate.
All other windows are partitioned by `home`, the lowest id of any text block containing the anchor,
so all copies of a passage reach the same partition intact. Only hot anchors are salted, which
spreads their occurrences over several partitions.

Hashes only affect routing: a collision shuffles some extra text but does not change the result.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.llm.batches import (
    to_binary_array,
    flatten,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
)
from tillwise.llm.parcels import pack_shuffle_blocks, unpack

WINDOWS_PER_BLOCK = 4096
MAX_ID = np.iinfo(np.int64).max
LOW_32_BITS_MASK = (1 << 32) - 1
_CACHED_WINDOWS = 1 << 15
_CHUNKS_PER_BUCKET = 2

# `meeting` is the hash bucket. `anchor` packs a hash tag (high 32 bits) and a block id (low 32).
# `count` is the anchor's occurrence count in a chunk's report, and its salt count in an assignment.
_ANCHOR_RECORD_DTYPE = np.dtype(
    [("chunk", "<u4"), ("meeting", "<u4"), ("anchor", "<u8"), ("count", "<u4")]
)


@dataclass
class Chunk:
    """A few megabytes of documents, concatenated in a deterministic order.

    A byte's *address* packs the chunk id (high 32 bits) and its offset in the chunk (low 32 bits).
    """

    ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Chunk":
        rows = rows.sort_by([("doc", "ascending"), ("body", "ascending")])
        return cls(rows["doc"], *flatten(rows["body"]))


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. `key` packs the bucket id (high bits) and hash tag."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    doc: np.ndarray
    block: np.ndarray


def find_candidate_passages(
    chunked_df: DataFrame, window: int, num_chunks: int, fan_out: int, lane_copies: int
) -> DataFrame:
    """Return passages that may occur in another document, as (home, doc, address, body) rows.

    `chunked_df` has the columns chunk, doc and body. Anchors are compared in hash buckets of about
    the size of a chunk. A chunk emits each anchor at most twice, regardless of frequency. An anchor
    gets about one salt per `lane_copies` occurrences; with several salts, `home` is negative.
    """
    num_buckets = 1 + num_chunks // _CHUNKS_PER_BUCKET

    def extract(rows: pa.Table, assignments: pa.Table) -> pa.Table:
        return _extract_passages(
            rows, unpack(assignments, _ANCHOR_RECORD_DTYPE), window, num_buckets
        )

    emit = partial(_emit_anchors, window=window, meetings=num_buckets)
    reports = pack_shuffle_blocks(
        chunked_df.groupBy("chunk"),
        emit,
        _ANCHOR_RECORD_DTYPE,
        "meeting",
        num_buckets,
        fan_out,
    )
    assign = partial(_assign_anchor_partitions, lane_copies=lane_copies)
    assignments = pack_shuffle_blocks(
        reports.groupBy("stop"),
        assign,
        _ANCHOR_RECORD_DTYPE,
        "chunk",
        num_chunks,
        fan_out,
    )
    return (
        chunked_df.groupBy("chunk")
        .cogroup(assignments.groupBy("stop"))
        .applyInArrow(extract, "home long, doc long, address long, body binary")
    )


def _emit_anchors(rows: pa.Table, window: int, meetings: int) -> np.ndarray:
    """Emit each anchor's tag and minimum block id, twice if it occurs in multiple documents."""
    anchor_runs = _compute_anchor_runs(Chunk.of(rows), window, meetings)
    order = np.argsort(anchor_runs.key)
    keys = anchor_runs.key[order]
    doc_ids = anchor_runs.doc[order]
    offsets = runs(keys)
    starts = offsets[:-1]
    records = np.empty(len(starts), _ANCHOR_RECORD_DTYPE)
    records["chunk"], records["meeting"] = rows["chunk"][0].as_py(), keys[starts] >> 32
    records["anchor"] = keys[starts] << 32 | np.minimum.reduceat(
        anchor_runs.block[order], starts
    )
    repeats = 1 + (
        np.minimum.reduceat(doc_ids, starts) != np.maximum.reduceat(doc_ids, starts)
    )
    records["count"] = np.diff(offsets) // repeats
    return np.repeat(records, repeats)


def _assign_anchor_partitions(reports: pa.Table, lane_copies: int) -> np.ndarray:
    """Return each chunk's partition assignments for anchors reported more than once."""
    records = unpack(reports, _ANCHOR_RECORD_DTYPE)
    sorted_anchors = np.sort(records["anchor"])
    group_offsets = runs(sorted_anchors >> 32)
    partitions = sorted_anchors[group_offsets[:-1][np.diff(group_offsets) > 1]]
    record_idx, partition_idx = _search_sorted(
        partitions >> 32, records["anchor"] >> 32
    )
    assignments = records[record_idx]
    # Round up to a power of two so a passage's anchors mostly share a salt count and stay together.
    num_salts = 2 ** np.ceil(
        np.log2(np.ceil(np.bincount(partition_idx, assignments["count"]) / lane_copies))
    )
    assignments["anchor"], assignments["count"] = (
        partitions[partition_idx],
        num_salts[partition_idx],
    )
    return assignments


def _extract_passages(
    rows: pa.Table, assignments: np.ndarray, window: int, meetings: int
) -> pa.Table:
    chunk = Chunk.of(rows)
    chunk_id = rows["chunk"][0].as_py()
    anchor_runs = _compute_anchor_runs(chunk, window, meetings)
    keys = assignments["meeting"].astype(np.uint64) << 32 | assignments["anchor"] >> 32
    order = np.argsort(keys, kind="stable")
    run_idx, assignment_idx = _search_sorted(keys[order], anchor_runs.key)
    assignments = assignments[order[assignment_idx]]
    partitions = (assignments["anchor"] & LOW_32_BITS_MASK).view(np.int64)
    num_salts = assignments["count"].astype(np.int64)
    salt = anchor_runs.block[run_idx].view(np.int64) % num_salts
    partitions = np.where(num_salts > 1, ~(salt << 32 | partitions), partitions)
    starts = anchor_runs.start[run_idx]
    window_offsets = lengths_to_offsets(anchor_runs.windows[run_idx])
    passage_bounds = runs(
        partitions,
        anchor_runs.doc[run_idx],
        anchor_runs.block[run_idx],
        starts - window_offsets[:-1],
    )
    first_idx = passage_bounds[:-1]
    lengths = np.diff(window_offsets[passage_bounds]) + window - 1
    return pa.table(
        {
            "home": partitions[first_idx],
            "doc": anchor_runs.doc[run_idx[first_idx]],
            "address": chunk_id << 32 | starts[first_idx],
            "body": to_binary_array(
                chunk.data[concat_ranges(starts[first_idx], lengths)],
                lengths_to_offsets(lengths),
            ),
        }
    )


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `queries` found in `sorted_values`, and their positions there."""
    positions = np.searchsorted(sorted_values, queries)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == queries[in_bounds]]
    return matched, positions[matched]


def _compute_anchor_runs(chunk: Chunk, window: int, meetings: int) -> _AnchorRuns:
    doc_starts = chunk.offsets[:-1]
    window_counts = np.maximum(np.diff(chunk.offsets) - window + 1, 0)
    block_counts = -(-window_counts // WINDOWS_PER_BLOCK)
    num_windows = max(0, len(chunk.data) - window + 1)
    is_run_start = np.zeros(len(chunk.data) + 1, bool)
    is_run_start[
        np.repeat(doc_starts, block_counts)
        + concat_ranges(0, block_counts) * WINDOWS_PER_BLOCK
    ] = True
    is_run_start[doc_starts + window_counts] = True
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, _CACHED_WINDOWS):
        min_hashes = _window_anchors(
            chunk.data[offset : offset + _CACHED_WINDOWS + window - 1], window
        )
        is_run_start[offset + runs(min_hashes)[:-1]] = True
        anchors.append(min_hashes[is_run_start[offset : offset + len(min_hashes)]])
    starts = np.flatnonzero(is_run_start[:num_windows])
    row_idx = np.repeat(
        np.arange(len(doc_starts)), np.diff(np.searchsorted(starts, chunk.offsets))
    )
    within_doc = starts < (doc_starts + window_counts)[row_idx]
    run_lengths = np.diff(starts, append=num_windows)[within_doc]
    starts = starts[within_doc]
    row_idx = row_idx[within_doc]
    hashes = mix64(np.concatenate(anchors)[within_doc])
    doc_ids = chunk.ids.fill_null(MAX_ID).to_numpy()
    block_idx = ((starts - doc_starts[row_idx]) // WINDOWS_PER_BLOCK).view(np.uint64)
    keys = (hashes >> 32) % meetings << 32 | hashes & LOW_32_BITS_MASK
    return _AnchorRuns(
        starts,
        run_lengths,
        keys,
        doc_ids[row_idx],
        mix64(mix64(doc_ids)[row_idx] + block_idx) >> 32,
    )


def _window_anchors(data: np.ndarray, window: int) -> np.ndarray:
    ngram_length = max(1, window * 16 // 25)
    min_hashes = ngram_hashes(data, ngram_length)
    covered = ngram_length
    while covered < window:
        step = min(covered - ngram_length + 1, window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes
