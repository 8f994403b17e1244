"""Exact top-k inner product search using impact-ordered indexes.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006). Vector components
are indexed as postings and accumulated in descending order of magnitude. A query terminates early
once bounds on the residuals leave only a few top-k candidates, which are then rescored exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.llm.batches import concat_ranges, runs
from tillwise.operators.ranking import top_k_per_group
from tillwise.sources.scratch import materialize

_IMPACT_LEVELS = 64
_RESCORED_PER_RESULT = 32
_MAX_ACCUMULATORS = 1 << 20
_RESCORE_BATCH_SIZE = 1 << 14
# By Cauchy-Schwarz, an inner product fits in 64 bits if both squared norms are below this limit.
_MAX_SQUARED_NORM = 9e18
_RESULT_SCHEMA = "query_id long, id long, score long, overflow long"
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: float) -> Column:
    """Return `floor(scale * x)` per component as doubles, or null if any is null or non-finite."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    return F.when(
        F.forall(vector, lambda x: F.abs(x) < np.inf), F.transform(vector, quantize)
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 8192,
    block_rows: int = 32768,
) -> DataFrame:
    """Return each query's top `k` candidates as rows of `query_id`, `rank`, the id and `score`.

    Vectors are integer or double arrays holding whole numbers of any magnitude. Shorter vectors are
    zero-padded. Scores are exact, and the job fails if a top-k score overflows a long. Ties are
    broken by ascending id, and a query never matches its own id. Rows with a null id, vector or
    component are dropped. Duplicate ids keep the lexicographically smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.

    Candidates are hash-partitioned into shards of about `shard_rows` and queries into blocks of
    about `block_rows`. Each (shard, block) pair is searched separately, so neither side is
    broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_blocks = _partition_vectors(
        queries, id_col, vector_col, block_rows, "block"
    )
    candidates, num_shards = _partition_vectors(
        candidates, id_col, vector_col, shard_rows, "shard"
    )

    def group_by_tile(df: DataFrame, replica_col: str, count: int):
        replicated = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        )
        return replicated.groupBy("shard", "block")

    shard_results = (
        group_by_tile(queries, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k), _RESULT_SCHEMA
        )
    )
    order = [F.desc("overflow"), F.desc("score"), "id"]
    error = F.raise_error(
        F.format_string("A best score of query %d overflows", "query_id")
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(error)
    return top_k_per_group(shard_results, ["query_id"], k, order, "rank").select(
        "query_id", "rank", F.col("id").alias(id_col), score.alias("score")
    )


class ImpactIndex:
    """Inverted index of one shard, segmented by dimension and impact, largest magnitude first.

    An impact is a component's signed value, quantized in steps of about 1/64 of the largest
    magnitude. Oversized vectors, whose scores may overflow 64 bits, have no score bounds. Their
    pairs are never pruned and are rescored with arbitrary-precision integers.
    """

    def __init__(self, vectors: np.ndarray):
        self._given = vectors
        self._vectors, self._is_giant = _mask_oversized_vectors(vectors)
        vectors = self._vectors
        self._step = int(np.abs(vectors).max(initial=0)) // _IMPACT_LEVELS + 1
        impacts = np.rint(vectors / self._step).astype(np.int64)
        rows, dimensions = np.nonzero(impacts)
        impacts = impacts[rows, dimensions]
        order = np.lexsort((dimensions, impacts, -np.abs(impacts)))
        self._rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        self._segments = runs(dimensions, impacts)
        self._dimensions = dimensions[self._segments[:-1]]
        self._impacts = impacts[self._segments[:-1]] * self._step
        self._levels = runs(np.abs(self._impacts))

        # Record each vector's residual norm before the first impact level and after every level.
        residual_sq = (vectors**2).sum(axis=1)
        values = vectors[self._rows, dimensions]
        reductions = values**2 - (values - impacts * self._step) ** 2
        self._unread = [np.sqrt(residual_sq)]
        for start, end in zip(
            self._segments[self._levels], self._segments[self._levels[1:]]
        ):
            np.subtract.at(residual_sq, self._rows[start:end], reductions[start:end])
            self._unread.append(np.sqrt(residual_sq))
        self.postings = len(self._rows)
        self.postings_read = 0

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, row, score) arrays of each query's top `k`. Ties go to the earlier row."""
        masked, is_oversized = _mask_oversized_vectors(queries)
        query, row = self._possible_members(
            masked.astype(float), min(k, len(self._vectors))
        )
        score = np.empty(len(row), np.int64)
        for i in range(0, len(row), _RESCORE_BATCH_SIZE):
            batch = slice(i, i + _RESCORE_BATCH_SIZE)
            score[batch] = np.einsum(
                "ij,ij->i", masked[query[batch]], self._vectors[row[batch]]
            )
        if len(
            oversized_pairs := np.flatnonzero(is_oversized[query] | self._is_giant[row])
        ):
            score = score.astype(object)
            for i in oversized_pairs:
                factors = zip(queries[query[i]].tolist(), self._given[row[i]].tolist())
                score[i] = sum(int(x) * int(y) for x, y in factors)
        order = np.lexsort((row, -score, query))
        top_k = order[concat_ranges(0, np.diff(runs(query[order]))) < k]
        return query[top_k], row[top_k], score[top_k]

    def _possible_members(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return (query, row) pairs whose upper bound is at least the k-th highest lower bound."""
        active = np.arange(len(queries))
        weights = np.ascontiguousarray(queries.T)
        norms = np.linalg.norm(queries, axis=1)
        scores = np.zeros((len(self._vectors), len(queries)))
        pairs = []
        tolerance = 1e-9 * self._unread[0]
        last_residual = self._unread[0].mean() / 2
        for level, residuals in enumerate(self._unread):
            for segment in range(self._levels[max(level - 1, 0)], self._levels[level]):
                rows = self._rows[self._segments[segment] : self._segments[segment + 1]]
                scores[rows] += (
                    self._impacts[segment] * weights[self._dimensions[segment]]
                )
                self.postings_read += len(rows) * len(active)
            is_last_level = level == len(self._unread) - 1
            # Pruning scans all partial scores, so defer it until the bounds are a third tighter.
            if not is_last_level and residuals.mean() > last_residual * 2 / 3:
                continue
            last_residual = residuals.mean()
            margin = np.outer(norms[active], residuals + tolerance)
            margin[:, self._is_giant] = np.inf
            threshold = np.partition(scores.T - margin, -k, axis=1)[:, [-k]]
            is_candidate = scores.T + margin >= threshold
            is_done = is_last_level | (
                is_candidate.sum(axis=1) <= _RESCORED_PER_RESULT * k
            )
            query, row = np.nonzero(is_candidate[is_done])
            pairs.append(np.stack([active[is_done][query], row]))
            active = active[~is_done]
            scores = scores.compress(~is_done, axis=1)
            weights = weights.compress(~is_done, axis=1)
            if not len(active):
                break
        return np.concatenate(pairs, axis=1)


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, rows_per_partition: int, into: str
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with a partition id in `into`, and the partition count."""
    is_integral = isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
    vector = F.col(vector_col).cast("array<long>" if is_integral else "array<double>")
    valid_df = materialize(
        df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.min("vector").alias("vector")),
        "vectors",
    )
    num_partitions = 1 + valid_df.count() // rows_per_partition
    return (
        valid_df.withColumn(into, F.pmod(F.hash("id"), F.lit(num_partitions))),
        num_partitions,
    )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    ids = shard["id"].to_numpy()
    hits = [np.empty((4, 0), np.int64)]
    if len(block) and len(shard):
        arrays = [table["vector"].combine_chunks() for table in (block, shard)]
        width = max(array.value_lengths().to_numpy().max() for array in arrays)
        queries = _to_matrix(arrays[0], width)
        index = ImpactIndex(_to_matrix(arrays[1], width))
        batch_size = 1 + _MAX_ACCUMULATORS // len(shard)
        for start in range(0, len(block), batch_size):
            # Fetch one extra result, since a self-match may be filtered out below.
            query, row, exact_score = index.search(
                queries[start : start + batch_size], k + 1
            )
            score = exact_score.clip(_INT64_INFO.min, _INT64_INFO.max)
            columns = [
                query_ids[start + query],
                ids[row],
                score,
                np.sign(exact_score - score),
            ]
            hits.append(np.stack(columns).astype(np.int64))
    hits = np.concatenate(hits, axis=1)
    return pa.table(
        list(hits[:, hits[0] != hits[1]]), ["query_id", "id", "score", "overflow"]
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _mask_oversized_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as int64 with oversized rows zeroed, and a mask of those rows."""
    is_oversized = (
        np.square(vectors.clip(-(2.0**32), 2.0**32)).sum(axis=1) >= _MAX_SQUARED_NORM
    )
    return np.where(is_oversized[:, None], 0, vectors).astype(np.int64), is_oversized
