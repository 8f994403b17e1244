"""Exact substring deduplication across documents, using suffix arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.anchors import (
    WINDOWS_PER_BLOCK,
    MAX_ID,
    LOW_32_BITS_MASK,
    Chunk,
    find_candidate_passages,
)
from tillwise.llm.batches import (
    to_binary_array,
    flatten,
    ngram_hashes,
    runs,
    slice_by_bytes,
)
from tillwise.llm.columns import text_or_empty
from tillwise.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    build_lcp_array,
    compute_merge_order,
    build_suffix_array,
)

_ROW_BYTES = 32
_CHUNKS_PER_MERGE = 4

# A row holds either `repeats` consecutive duplicate windows starting at `address`, or a sorted run
# of `undecided` windows. Both go through the merge stage so that each shard is searched only once.
_SHARD_RESULT_SCHEMA = "merge long, address long, repeats long, undecided binary"
_RESULT_SCHEMA = (
    "doc long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 19,
    fan_out: int = 1024,
    lane_copies: int = 1024,
) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs in a document with a smaller id.

    Returns one row per input row: the id, the UTF-8 size `n_bytes`, the maximal `removed` spans
    (byte offsets, end exclusive) and the `kept` bytes, which may begin or end mid-character.
    Substrings are matched against the original input and never span documents. Null text is
    treated as empty. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Other columns are ignored, and empty input produces empty output.

    1. Hash-partition documents into chunks of about `chunk_bytes`, sort the candidate passages by
       their `home` key (see `anchors`), and split them into shards of at most `shard_bytes`.
    2. Group equal substrings within each shard using a suffix array and its LCP array. Occurrences
       outside a group's earliest document are duplicates.
    3. Resolve duplicates across shards. A shard's first and last `home`, and every lane, may span
       shards, so their remaining substrings are emitted in suffix order and merged by binary search.

    `chunk_bytes` and `shard_bytes` bound task memory, `fan_out` bounds the rows a chunk emits per
    routing step, and `lane_copies` bounds a task's share of a very frequent passage. None of them
    affects the result.
    """
    if (
        not 0 < min_bytes <= MAX_SHARD_BYTES - WINDOWS_PER_BLOCK
        or shard_bytes > MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"min_bytes and shard_bytes must fit a shard of {MAX_SHARD_BYTES} bytes"
        )
    if fan_out < 2 or lane_copies < 1:
        raise ValueError("fan_out must be at least 2, and lane_copies at least 1")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        text_or_empty(text_col).cast("binary").alias("body"),
    )
    num_chunks = (
        1
        + (rows.agg(F.sum(F.length("body") + _ROW_BYTES)).first()[0] or 0)
        // chunk_bytes
    )
    num_buckets = 1 + num_chunks // _CHUNKS_PER_MERGE
    # Three steps group these rows by chunk, and Spark reuses one shuffle for all three.
    chunked = rows.withColumn(
        "chunk", F.pmod(F.xxhash64("doc", "body"), F.lit(num_chunks))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in slice_by_bytes(batch["body"], shard_bytes):
                yield from _search_shard(batch[shard], min_bytes, num_buckets)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_shards(batches, min_bytes)

    duplicates = (
        find_candidate_passages(chunked, min_bytes, num_chunks, fan_out, lane_copies)
        .repartition("home")
        .sortWithinPartitions("home", "address")
        .mapInArrow(search_partition, _SHARD_RESULT_SCHEMA)
        .groupBy("merge")
        .applyInArrow(merge_bucket, "address long, repeats long")
        .withColumn("chunk", F.shiftright("address", 32))
    )
    return (
        chunked.groupBy("chunk")
        .cogroup(duplicates.groupBy("chunk"))
        .applyInArrow(
            lambda texts, matches: _remove_repeated_spans(texts, matches, min_bytes),
            _RESULT_SCHEMA,
        )
        .withColumnRenamed("doc", id_col)
    )


def _window_dtype(window: int) -> np.dtype:
    return np.dtype([("string", f"S{window}"), ("doc", "<i8"), ("address", "<i8")])


def _search_shard(
    passages: pa.RecordBatch, window: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten(passages["body"])
    lengths = np.diff(offsets)
    home_keys = passages["home"].to_numpy()
    suffix_array = build_suffix_array(data, window)
    group_offsets = np.flatnonzero(
        np.append(build_lcp_array(data, suffix_array, window) < window, True)
    )
    passage_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
        suffix_array
    ]
    in_bounds = suffix_array + window <= offsets[1:][passage_indices]
    doc_ids = np.where(in_bounds, passages["doc"].to_numpy()[passage_indices], MAX_ID)
    addresses = (passages["address"].to_numpy() - offsets[:-1])[
        passage_indices
    ] + suffix_array
    is_duplicate = _is_after_earliest_doc(doc_ids, group_offsets)

    duplicates = _run_length_encode(addresses[in_bounds & is_duplicate])
    buckets = pa.array((duplicates["address"].to_numpy() >> 32) % num_buckets)
    yield _build_shard_result(
        buckets,
        duplicates["address"],
        duplicates["repeats"],
        pa.nulls(len(duplicates), pa.binary()),
    )

    may_span_shards = (
        (home_keys == home_keys[0]) | (home_keys == home_keys[-1]) | (home_keys < 0)
    )
    undecided = np.flatnonzero(
        in_bounds & ~is_duplicate & may_span_shards[passage_indices]
    )
    substrings = np.lib.stride_tricks.sliding_window_view(data, window)[
        suffix_array[undecided]
    ]
    records = np.empty(len(undecided), _window_dtype(window))
    records["string"] = substrings.view(f"S{window}").ravel()
    records["doc"], records["address"] = doc_ids[undecided], addresses[undecided]
    buckets = (ngram_hashes(substrings.ravel(), window)[::window] >> 32).view(
        np.int64
    ) % num_buckets
    bucket_order = np.argsort(buckets, kind="stable")
    bucket_offsets = runs(buckets[bucket_order])
    nulls = pa.nulls(len(bucket_offsets) - 1, pa.int64())
    yield _build_shard_result(
        np.unique(buckets),
        nulls,
        nulls,
        to_binary_array(records[bucket_order], bucket_offsets),
    )


def _build_shard_result(*columns) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["merge", "address", "repeats", "undecided"]
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate windows, retaining only each substring's earliest document between batches."""
    earliest = np.empty(0, _window_dtype(window))
    for batch in batches:
        yield batch.select(["address", "repeats"]).drop_null()
        incoming, offsets = flatten(batch["undecided"].drop_null(), earliest.dtype)
        if len(incoming):
            incoming = incoming[
                compute_merge_order(incoming["string"], np.diff(offsets))
            ]
            merged = np.concatenate([earliest, incoming])
            merged = merged[
                compute_merge_order(
                    merged["string"], np.array([len(earliest), len(incoming)])
                )
            ]
            is_duplicate = _is_after_earliest_doc(merged["doc"], runs(merged["string"]))
            earliest = merged[~is_duplicate]
            yield _run_length_encode(merged["address"][is_duplicate])


def _is_after_earliest_doc(
    doc_ids: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray:
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_offsets[:-1]), np.diff(group_offsets)
    )


def _run_length_encode(addresses: np.ndarray) -> pa.RecordBatch:
    addresses = np.sort(addresses)
    run_offsets = runs(addresses - np.arange(len(addresses)))
    return pa.record_batch(
        {"address": addresses[run_offsets[:-1]], "repeats": np.diff(run_offsets)}
    )


def _remove_repeated_spans(
    rows: pa.Table, duplicates: pa.Table, window: int
) -> pa.Table:
    chunk = Chunk.of(rows)
    duplicates = duplicates.sort_by("address")
    starts = duplicates["address"].to_numpy() & LOW_32_BITS_MASK
    coverage_deltas = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(coverage_deltas, starts, 1)
    np.add.at(
        coverage_deltas, starts + duplicates["repeats"].to_numpy() + window - 1, -1
    )
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    boundaries = np.union1d(runs(is_removed), chunk.offsets)
    is_removed_span = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_span]
    ends = boundaries[1:][is_removed_span]
    span_offsets = np.searchsorted(starts, chunk.offsets)
    doc_starts = np.repeat(chunk.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    cumulative_removed = np.append(0, np.cumsum(ends - starts))[span_offsets]
    return pa.table(
        {
            "doc": chunk.ids,
            "n_bytes": np.diff(chunk.offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": to_binary_array(
                chunk.data[~is_removed], chunk.offsets - cumulative_removed
            ),
        }
    )
