"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Chunks of equal length are
interchangeable, so the whole corpus is planned from its length histogram, whose size depends only
on the sequence length. Spark then joins each chunk to its planned placement by rank.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import (
    to_binary_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from tillwise.llm.pretokens import (
    ID_TYPE,
    BATCH_BYTES,
    broadcast_tokenizer,
    get_worker_encoder,
)
from tillwise.operators.ranking import with_global_row_number
from tillwise.sources.scratch import materialize

_RANK_BUCKETS = 1 << 14


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each text, append `eos_id`, and split it into full chunks plus any remainder.

    Returns one row per chunk: the id, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids` (little-endian uint32). A null or empty text yields only `eos_id`.
    Each input row is a separate document, even if its id is null or duplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], BATCH_BYTES):
                ids, offsets = get_worker_encoder(tokenizer).encode(batch["text"][rows])
                ids = np.insert(ids, offsets[1:], eos_id)
                token_counts = np.diff(offsets) + 1
                chunk_counts = -(-token_counts // capacity)
                row_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
                starts = concat_ranges(0, chunk_counts) * capacity
                lengths = np.minimum(token_counts[row_idx] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][rows].take(row_idx),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": token_counts[row_idx],
                        "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                    }
                )

    return (
        docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
        .toDF("doc", "text")
        .mapInArrow(
            encode_and_chunk,
            "doc long, start long, length long, doc_tokens long, ids binary",
        )
        .withColumnRenamed("doc", id_col)
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = 4096,
    order_cols: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add each chunk's zero-based `sequence_id` and its `offset` in that sequence.

    The result matches a single global best-fit decreasing pass, regardless of row count or
    partitioning. Every `length` must be between 1 and `capacity`. Ties on length are broken by
    `order_cols`, and duplicate rows are placed separately. Other columns pass through, and empty
    input yields empty output.
    """
    indexed = chunks.select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id()
    )
    materialized = materialize(indexed.toDF("piece", "serial"), "pieces", bulky=True)
    keys = materialized.select(
        F.col("piece.length").alias("length"),
        F.struct(*(F.col("piece")[name] for name in order_cols)).alias("order"),
        "serial",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    columns = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(-1, 6).T
    plan = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    ranked = with_global_row_number(keys, [F.desc("length"), "order", "serial"], "rank")
    rank_offset = F.col("rank") - F.col("first_rank")
    # Bucket the range join by rank, so each chunk is compared with about one placement.
    bucket_width = 1 + sum(histogram.values()) // _RANK_BUCKETS
    last_rank = F.col("first_rank") + F.col("sequences") * F.col("each") - 1
    rank_bucket, first_bucket, last_bucket = (
        F.floor(r / bucket_width)
        for r in (F.col("rank"), F.col("first_rank"), last_rank)
    )
    bucketed_plan = plan.withColumn(
        "span", F.explode(F.sequence(first_bucket, last_bucket))
    )
    assignments = (
        ranked.withColumn("span", rank_bucket)
        .join(F.broadcast(bucketed_plan), ["length", "span"])
        .filter((rank_offset >= 0) & (rank_offset < F.col("sequences") * F.col("each")))
        .select(
            "serial",
            (
                F.col("first_sequence")
                + F.call_function("div", rank_offset, F.col("each"))
            ).alias("id"),
            (F.col("offset") + rank_offset % F.col("each") * F.col("length")).alias(
                "offset"
            ),
        )
    )
    output_row = F.col("piece").withField("sequence_id", F.col("id"))
    output_row = output_row.withField("offset", F.col("offset"))
    return (
        materialized.join(assignments, "serial")
        .select(output_row.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed chunks into rows of `sequence_id`, unpadded `length` and `ids`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    length = F.col("length")
    pad_length = (
        F.when(F.bit_count(length) == 1, 0).otherwise(capacity - length).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select("sequence_id", "length", F.concat(token_ids, padding).alias("ids"))
    )


class Placement(NamedTuple):
    """Assignment of equal-length chunks, starting at `first_rank`, to consecutive sequences.

    Every sequence receives `each` chunks, starting at `offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit decreasing placements from a histogram of chunk lengths. Ranks are 1-based.

    The best-fit sequence for a chunk remains the best fit until no more of that length fit, so a
    run of sequences with equal free space is filled in one step. A length adds at most three runs.
    """
    plan, rank, num_sequences = [], 1, 0
    open_sequences = _OpenSequences(capacity)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = open_sequences.take_tightest(length)
            free_space, first_sequence, available = best_fit or (
                capacity,
                num_sequences,
                remaining,
            )
            per_sequence = min(free_space // length, remaining)
            used = min(available, remaining // per_sequence)
            plan.append(
                Placement(
                    length,
                    rank,
                    first_sequence,
                    used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            open_sequences.add(free_space - per_sequence * length, first_sequence, used)
            if best_fit:
                open_sequences.add(free_space, first_sequence + used, available - used)
            else:
                num_sequences += used
            rank = rank + used * per_sequence
            remaining = remaining - used * per_sequence
    return plan


class _OpenSequences:
    """Runs of sequences keyed by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, free_space: int, first_sequence: int, count: int) -> None:
        if free_space and count:
            self._runs[free_space].append((first_sequence, count))
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Pop the best-fit run for `length` as (free space, first sequence, count), if any."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, *run

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
