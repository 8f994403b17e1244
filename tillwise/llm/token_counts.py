"""Exact token counting with a two-tier lookup, without shuffling the corpus or its pre-tokens."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import part_tables
from tillwise.llm.batches import (
    flatten,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_by_bytes,
)
from tillwise.llm.pretokens import BATCH_BYTES, broadcast_tokenizer, get_worker_encoder

_COUNTING_TASKS = 8
_SLOTS_PER_PART = 3


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    into: str = "n_tokens",
    table_size: int = 1 << 17,
    sample_size: int = 8192,
) -> DataFrame:
    """Add each text's token count as column `into`, replacing any existing column of that name.

    No special tokens are added; any that appear literally in the text count as one token each. Null
    text has 0 tokens, duplicate rows are each counted, and empty input gives an empty result.

    Token counts are looked up in a broadcast hash table of the `table_size` most frequent
    pre-tokens (78 bytes each), falling back to the worker's cache and tokenizer. Frequencies are
    estimated from about `sample_size` documents. Both sizes affect only speed; counts are exact.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    frequent = _find_frequent_parts(texts, tokenizer, table_size, sample_size)
    table = part_tables.create_hash_table(
        1 + _SLOTS_PER_PART * len(frequent), np.uint16
    )
    part_tables.insert_parts(
        table, frequent, get_worker_encoder(tokenizer).encode_parts(frequent)[2]
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            encoder = get_worker_encoder(tokenizer)
            totals = np.empty(len(batch), np.int64)
            for rows in slice_by_bytes(batch, BATCH_BYTES):
                split = encoder.split(batch[rows])
                lengths, misses = part_tables.lookup_parts(
                    broadcast_table.value, split.distinct
                )
                lengths = lengths.astype(np.int64)
                lengths[misses] = encoder.encode_parts(split.distinct.take(misses))[2]
                totals[rows] = np.diff(
                    lengths_to_offsets(lengths[split.parts])[split.offsets]
                )
            yield pa.array(totals)

    return docs.withColumn(into, count_tokens_udf(F.col(text_col).cast("string")))


def _find_frequent_parts(
    texts: DataFrame, tokenizer: Broadcast, limit: int, sample_size: int
) -> pa.Array:
    """Return up to `limit` short pre-tokens, most frequent first, using a fixed number of tasks."""

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_counts = []
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], BATCH_BYTES):
                split = get_worker_encoder(tokenizer).split(batch["text"][rows])
                counts = pa.table(
                    {"part": split.distinct, "seen": np.bincount(split.parts)}
                )
                is_short = (
                    np.diff(flatten(split.distinct)[1]) <= part_tables.MAX_KEY_BYTES
                )
                top_counts = [
                    _top_by_frequency(
                        pa.concat_tables([*top_counts, counts.filter(is_short)]), limit
                    )
                ]
        for table in top_counts:
            yield from table.to_batches()

    sample = texts.sample(min(1.0, sample_size / max(1, texts.count())), seed=0)
    partial_counts = sample.repartition(_COUNTING_TASKS).mapInArrow(
        count_parts, "part binary, seen long"
    )
    return _top_by_frequency(partial_counts.toArrow(), limit)["part"].combine_chunks()


def _top_by_frequency(counts: pa.Table, limit: int) -> pa.Table:
    totals = counts.group_by("part", use_threads=False).aggregate([("seen", "sum")])
    return totals.rename_columns({"seen_sum": "seen"}).sort_by(
        [("seen", "descending")]
    )[:limit]
