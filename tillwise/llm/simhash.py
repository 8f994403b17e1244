"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Manku et al.,
"Detecting Near-Duplicates for Web Crawling" (2007).
"""

import json
import string
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import limit_arrow_batch_size, runs
from tillwise.llm.columns import WORD_PATTERN, all_matches
from tillwise.operators.components import find_component_roots
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

# Blocks per join key. At distance 2 this gives 38 bits, so there are more keys than documents.
_KEY_BLOCKS = 3
# Mask of the lowest bit in each byte lane. A lane can count to 255 without overflowing.
_LANES = np.uint64(0x0101010101010101)
_LANE_LIMIT = 255
_HASH_BATCH_SIZE = 1 << 16


def simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and `fingerprint`, the strict bitwise majority of its shingle hashes.

    A shingle is `shingle_words` words with A-Z lowercased, joined by spaces and hashed with XXH64.
    Every occurrence is counted. A shorter text forms a single shingle. Text that is null or has no
    words gets fingerprint 0.
    """

    def hash_shingle(start: Column) -> Column:
        words = (F.get("words", start + n) for n in range(shingle_words))
        return F.xxhash64(F.concat_ws(" ", *words))

    limit_arrow_batch_size(docs.sparkSession)
    lowercased = F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle))
    return (
        docs.select(
            F.col(id_col).alias("id"),
            all_matches(lowercased, WORD_PATTERN).alias("words"),
        )
        .select("id", F.arrow_udf(_majority_bits, "long")(hashes))
        .toDF(id_col, "fingerprint")
    )


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its component.

    Connected components are built from fingerprint pairs within Hamming distance `max_distance`.
    Fingerprints are deduplicated before the search, so all texts without words share a component.
    Duplicate rows are preserved. Rows with a null id have no edges and get a null component. Empty
    input gives an empty result.
    """
    hashed = simhash_fingerprints(docs, shingle_words, id_col, text_col)
    simhashes = materialize(hashed.toDF("id", "fingerprint"), "fingerprints")
    nodes = (
        simhashes.dropna(subset="id")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    roots = find_component_roots(find_hamming_edges(nodes, max_distance)).toDF(
        "node", "lowest"
    )
    labelled = lookup(
        simhashes, nodes.join(roots, "node", "left"), "fingerprint", "left"
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("lowest", "node"))
    return labelled.select("id", "fingerprint", component).toDF(
        *hashed.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, and all rows with a null id, unchanged.

    Rows sharing an id are treated as one document. The row whose text sorts first is kept, with
    ties broken by the other columns cast to string.
    """
    components = simhash_components(docs, shingle_words, max_distance, id_col, text_col)
    # List only the ids that have rows to drop. Materializing gives Spark the list's actual size, so
    # it can broadcast a small one and filter the documents without shuffling them.
    duplicate_ids = materialize(
        components.toDF("id", "fingerprint", "component")
        .dropna(subset="id")
        .groupBy("id", (F.col("id") == F.col("component")).alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1))
        .drop("count"),
        "duplicates",
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    deduplicated = rows.join(duplicate_ids, "id", "left_anti")
    repeated_roots = duplicate_ids.filter("is_first")
    if not repeated_roots.isEmpty():
        first = F.min_by(
            "row", F.struct(F.col("row")[text_col], F.col("row").cast("string"))
        )
        roots = (
            rows.join(repeated_roots, "id", "left_semi")
            .groupBy("id")
            .agg(first.alias("row"))
        )
        deduplicated = deduplicated.unionByName(roots)
    return deduplicated.select("row.*")


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int = 256
) -> DataFrame:
    """Return each pair of nodes within Hamming distance `max_distance`, exactly once.

    `nodes` has one `node` per distinct `fingerprint`. The bits are split into blocks. A matching
    pair differs in at most `max_distance` blocks, so it is equal in all the others. Each choice of
    differing blocks defines a hash table that uses the remaining bits as its join key.

    Buckets with more than `bucket_limit` fingerprints, as produced by large near-duplicate
    clusters, are not self-joined. They are split recursively on their free bits until every bucket
    is within the limit.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must lie between 0 and 8")
    # Raise the limit so a bucket with at most one free bit per block is never split again.
    bucket_limit = max(bucket_limit, 1 << max_distance + _KEY_BLOCKS)
    tables, edges = [_Table(tuple(range(64)), ())], []
    pending = nodes.select("node", "fingerprint", F.lit(0).alias("table"))
    while True:
        parents, tables = tables, [
            child for table in tables for child in table.split(max_distance)
        ]
        entries = _build_table_entries(pending, tables, len(tables) // len(parents))
        bucket_sizes = (
            entries.groupBy("table", "key").count().filter(F.col("count") > 1)
        )
        entries = materialize(
            lookup(entries, bucket_sizes, ["table", "key"]), "buckets"
        )
        edges.append(
            _find_close_pairs(
                entries.filter(F.col("count") <= bucket_limit), max_distance
            )
        )
        pending = entries.filter(F.col("count") > bucket_limit)
        if pending.isEmpty():
            return reduce(DataFrame.union, edges)


class _Table(NamedTuple):
    """Bit layout of a hash table, where `free` lists the bits in which a pair may differ.

    A pair that matches several tables is assigned only to the first. This table is the first if
    the pair differs within every mask in `must_differ`.
    """

    free: tuple[int, ...]
    must_differ: tuple[int, ...]

    def split(self, distance: int) -> Iterator["_Table"]:
        num_blocks = distance + _KEY_BLOCKS
        blocks = [self.free[start::num_blocks] for start in range(num_blocks)]
        for free_blocks in combinations(range(num_blocks), distance):
            dedup_masks = [
                _bit_mask(blocks[n]) for i, n in enumerate(free_blocks) if n > i
            ]
            free = tuple(bit for n in free_blocks for bit in blocks[n])
            yield _Table(free, (*self.must_differ, *dedup_masks))


def _bit_mask(bits: tuple[int, ...]) -> int:
    return int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))


def _build_table_entries(df: DataFrame, tables: list[_Table], fanout: int) -> DataFrame:
    """Explode each fingerprint into one keyed entry per child of its current table."""
    masks = [
        {
            "table": table_id,
            "fixed": ~_bit_mask(table.free),
            "must_differ": table.must_differ,
        }
        for table_id, table in enumerate(tables)
    ]
    schema = "array<struct<table: int, fixed: long, must_differ: array<long>>>"
    layout = F.from_json(F.lit(json.dumps(masks)), schema)
    child_tables = F.inline(F.slice(layout, F.col("table") * fanout + 1, fanout))
    return df.select("node", "fingerprint", child_tables).selectExpr(
        "node", "fingerprint", "table", "fingerprint & fixed AS key", "must_differ"
    )


def _find_close_pairs(entries: DataFrame, max_distance: int) -> DataFrame:
    right_df = entries.select(
        "table", "key", F.struct("node", "fingerprint").alias("other")
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("other.fingerprint"))
    return (
        entries.join(right_df, ["table", "key"])
        .filter(F.col("fingerprint") < F.col("other.fingerprint"))
        .filter(F.bit_count(diff_bits) <= max_distance)
        .filter(F.forall("must_differ", lambda mask: diff_bits.bitwiseAND(mask) != 0))
        .select("node", F.col("other.node").alias("other"))
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return each row's bitwise majority. Byte lanes count eight bit positions per addition."""
    sizes = hashes.value_lengths().fill_null(0).to_numpy()
    values = hashes.flatten().to_numpy().view(np.uint64)
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    bit_counts = np.zeros((len(sizes), 8, 8), np.int32)
    for i in range(0, len(values), _HASH_BATCH_SIZE):
        batch_rows = rows[i : i + _HASH_BATCH_SIZE]
        batch_hashes = values[i : i + _HASH_BATCH_SIZE]
        starts = np.union1d(
            runs(batch_rows)[:-1], np.arange(0, len(batch_rows), _LANE_LIMIT)
        )
        for bit in range(8):
            sums = np.add.reduceat(batch_hashes >> bit & _LANES, starts).astype("<u8")
            np.add.at(
                bit_counts[:, :, bit],
                batch_rows[starts],
                sums.view(np.uint8).reshape(-1, 8),
            )
    majority = 2 * bit_counts.reshape(-1, 64) > sizes[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))
