"""Item-based recommendations over a shortlist of best sellers.

Every shortlisted product is scored for every buyer, so the cost per customer grows with the
shortlist size. For the full catalogue, see `tillwise.recommend.neighbours`.
"""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day
from tillwise.functions.lists import id_array, is_in_list
from tillwise.functions.money import safe_divide
from tillwise.operators.pairing import find_large_groups, pairs_within_groups
from tillwise.operators.reshape import union_all
from tillwise.operators.sizing import task_count
from tillwise.operators.skew import lookup
from tillwise.recommend.baskets import PAIR_KEY
from tillwise.recommend.interactions import (
    SHORTLIST_SIZE,
    best_sellers,
    to_interactions,
    purchase_counts,
)
from tillwise.recommend.neighbours import top_k_per_customer
from tillwise.sources.scratch import materialize

# Approximate number of similarities, and likewise of scores, that a task keeps in memory at once.
_TILE_CELLS = 1 << 20


def item_cosine_similarity(
    interactions: DataFrame, longest_basket: int | None = None
) -> DataFrame:
    """Compute cosine similarity for all pairs of shortlisted products that share a customer.

    The result includes both directions of each pair, and self-pairs. Dot products are partially
    aggregated in each task before the shuffle. Passing an approximate `longest_basket` skips the
    scan that computes basket sizes.
    """
    entries = interactions.withColumn("quantity", F.col("quantity").cast("double"))
    squared_norms = entries.groupBy("product_id").agg(
        F.expr("sum(quantity * quantity) AS dot")
    )
    basket_size = F.lit(longest_basket)
    if longest_basket is None:
        basket_sizes = find_large_groups(entries, "customer_id", "basket_size")
        entries = lookup(entries, basket_sizes, "customer_id", "left")
        basket_size = F.col("basket_size")
    self_dot = F.max(
        F.when(F.col("product_id") == F.col("other_product_id"), F.col("dot"))
    )
    squared_norm, other_squared_norm = (
        self_dot.over(Window.partitionBy(key)) for key in PAIR_KEY
    )
    similarity = F.least(
        F.col("dot") / F.sqrt(squared_norm * other_squared_norm), F.lit(1.0)
    )
    return (
        pairs_within_groups(
            entries, "customer_id", ["product_id", "quantity"], basket_size
        )
        .groupBy(F.col("a.product_id"), F.col("b.product_id").alias("other_product_id"))
        .agg(F.expr("sum(a.quantity * b.quantity) AS dot"))
        .select(
            F.stack(F.lit(2), *PAIR_KEY, *reversed(PAIR_KEY)).alias(*PAIR_KEY), "dot"
        )
        .union(squared_norms.select("product_id", "product_id", "dot"))
        .select(*PAIR_KEY, similarity.alias("similarity"))
    )


def recommend_items(
    interactions: DataFrame,
    similarity: DataFrame,
    k: int = 3,
    customers: DataFrame | None = None,
    shortlist: Sequence[int] | None = None,
) -> DataFrame:
    """Recommend the top `k` unpurchased products per buyer, optionally limited to `customers`.

    A product's score is the quantity-weighted sum of its similarities to the buyer's purchases.
    Every product in `shortlist` (by default, those in `similarity`) is eligible, even at score 0.

    The similarity matrix stays distributed. Candidate products are hashed into blocks, which get
    narrower as the shortlist grows. Each block is replicated to every customer group and sorted
    ahead of that group's purchases, forming a tile. A worker therefore keeps only one block and
    one batch of purchases in memory, regardless of group size.
    """
    if customers is not None:
        interactions = interactions.join(customers, "customer_id", "left_semi")
    if shortlist is None:
        similarity = materialize(similarity, "similarities")
        shortlist_df = materialize(
            similarity.select("product_id").distinct(), "shortlist"
        )
        interactions = interactions.join(shortlist_df, "product_id", "left_semi")
        num_products = shortlist_df.count()
    else:
        one_row = interactions.sparkSession.range(1, numPartitions=1)
        shortlist_df = one_row.select(
            F.explode(id_array(shortlist)).alias("product_id")
        )
        similarity = similarity.filter(is_in_list("other_product_id", shortlist))
        interactions = interactions.filter(is_in_list("product_id", shortlist))
        num_products = len(shortlist)

    def assign_tiles(
        df: DataFrame, key: str, hash_dim: str, replica_dim: str
    ) -> DataFrame:
        replicas = F.expr(
            f"explode(sequence(0, {dim_sizes[replica_dim] - 1})) AS {replica_dim}"
        )
        return df.select(
            "*",
            F.expr(f"pmod(hash({key}), {dim_sizes[hash_dim]}) AS {hash_dim}"),
            replicas,
        )

    dim_sizes = {
        "group": task_count(interactions),
        "block": 1 + num_products * num_products // _TILE_CELLS,
    }
    zero_diagonal = shortlist_df.selectExpr("product_id", "product_id", "0D")
    matrix_entries = similarity.selectExpr(*PAIR_KEY, "similarity AS weight").union(
        zero_diagonal
    )
    purchases = interactions.selectExpr(
        "customer_id", "product_id", "double(quantity) AS weight"
    )
    tile = (F.col("block") * dim_sizes["group"] + F.col("group")).alias("tile")
    top_k_per_block = (
        assign_tiles(purchases.dropna(), "customer_id", "group", "block")
        .unionByName(
            assign_tiles(matrix_entries, "other_product_id", "block", "group"),
            allowMissingColumns=True,
        )
        .select(tile, "customer_id", *PAIR_KEY, "weight")
        .repartitionById(dim_sizes["group"], "tile")
        .sortWithinPartitions("tile", F.asc_nulls_first("customer_id"))
        .mapInArrow(
            _make_top_k_scorer(k),
            "customer_id bigint, pick int, product_id bigint, score double",
        )
    )
    return (
        top_k_per_block
        if dim_sizes["block"] == 1
        else top_k_per_customer(top_k_per_block.drop("pick"), k)
    )


def _make_top_k_scorer(k: int):
    """Build a `mapInArrow` function that yields each customer's top `k` products per tile.

    Input must be sorted by tile and customer, with similarities before purchases. An equivalent
    join would expand every purchase to one row per shortlisted product, at several times the cost.
    The function is self-contained, so executors do not need this package installed.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches so each slice has only one tile's similarities or only its purchases."""
        for batch in batches:
            is_purchase = batch["customer_id"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(
                np.diff(2 * batch["tile"].to_numpy() + is_purchase, prepend=-1)
            )
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    def rebatch_by_customer(
        purchases: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Carry each batch's last customer into the next, so no customer spans two batches."""
        pending = next(purchases)
        for batch in purchases:
            customer_ids = pending["customer_id"].to_numpy()
            last_customer_start = customer_ids.searchsorted(customer_ids[-1])
            yield pending[:last_customer_start]
            pending = pa.concat_batches([pending[last_customer_start:], batch])
        yield pending

    def to_dense_matrix(
        entries: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        product_ids, row_idx = np.unique(
            entries["product_id"].to_numpy(), return_inverse=True
        )
        candidate_ids, col_idx = np.unique(
            entries["other_product_id"].to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(product_ids), len(candidate_ids)))
        np.add.at(matrix, (row_idx, col_idx), entries["weight"].to_numpy())
        return product_ids, candidate_ids, matrix

    def score_batch(
        purchases: pa.RecordBatch, product_ids, candidate_ids, matrix
    ) -> Iterator[pa.RecordBatch]:
        customer_ids, customer_idx = np.unique(
            purchases["customer_id"].to_numpy(), return_inverse=True
        )
        purchased = purchases["product_id"].to_numpy()
        in_block = np.isin(purchased, product_ids)
        customer_idx = customer_idx[in_block]
        purchased = product_ids.searchsorted(purchased[in_block])
        quantities = purchases["weight"].to_numpy()[in_block]
        chunk_size = 1 + _TILE_CELLS // len(product_ids)
        for start in range(0, len(customer_ids), chunk_size):
            rows = slice(*customer_idx.searchsorted([start, start + chunk_size]))
            quantity_matrix = np.zeros(
                (min(chunk_size, len(customer_ids) - start), len(product_ids))
            )
            quantity_matrix[customer_idx[rows] - start, purchased[rows]] = quantities[
                rows
            ]
            is_purchased = (
                quantity_matrix[:, product_ids.searchsorted(candidate_ids)] > 0
            )
            scores = np.where(
                is_purchased, np.nan, np.einsum("cp,pq->cq", quantity_matrix, matrix)
            )
            top_idx = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :k]
            row_idx, rank_idx = np.nonzero(
                ~np.take_along_axis(is_purchased, top_idx, axis=1)
            )
            col_idx = top_idx[row_idx, rank_idx]
            ranks = (rank_idx + 1).astype(np.int32)
            columns = [
                customer_ids[start + row_idx],
                ranks,
                candidate_ids[col_idx],
                scores[row_idx, col_idx],
            ]
            yield pa.record_batch(
                columns, ["customer_id", "pick", "product_id", "score"]
            )

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, bool]:
        return batch["tile"][0].as_py(), batch["customer_id"][0].is_valid

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_tile, block = None, None
        for (tile, is_purchase), tile_batches in groupby(
            split_batches(batches), get_group_key
        ):
            if not is_purchase:
                block_tile = tile
                block = to_dense_matrix(pa.concat_batches(list(tile_batches)))
            elif tile == block_tile:
                for purchases in rebatch_by_customer(tile_batches):
                    yield from score_batch(purchases, *block)

    return score_partition


def _collect_product_ids(products: DataFrame) -> list[int]:
    return [row.product_id for row in products.collect()]


def _build_shortlist(sales: DataFrame, top_items: int) -> tuple[list[int], DataFrame]:
    """Return the best sellers' IDs, most popular first, and their interactions."""
    counts = materialize(purchase_counts(sales), "purchases")
    shortlist = _collect_product_ids(
        best_sellers(counts, top_items).orderBy("popularity_rank")
    )
    return shortlist, to_interactions(counts).filter(
        is_in_list("product_id", shortlist)
    )


def recommend_best_sellers(
    sales: DataFrame, top_items: int = SHORTLIST_SIZE, k: int = 3
) -> DataFrame:
    """Run `recommend_items` over the `top_items` products with the most `sales` lines."""
    shortlist, interactions = _build_shortlist(sales, top_items)
    return _recommend_from_shortlist(interactions, shortlist, k)


def recommend_from_counts(
    counts: DataFrame, top_items: int = SHORTLIST_SIZE, k: int = 3
) -> DataFrame:
    """Compute `recommend_best_sellers` from stored `purchase_counts`, which may be partial sums.

    Only the best sellers' counts are aggregated per customer.
    """
    shortlist = _collect_product_ids(
        best_sellers(counts, top_items).orderBy("popularity_rank")
    )
    shortlist_counts = to_interactions(counts).filter(
        is_in_list("product_id", shortlist)
    )
    interactions = shortlist_counts.groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("quantity")
    )
    return _recommend_from_shortlist(materialize(interactions, "owned"), shortlist, k)


def _recommend_from_shortlist(
    interactions: DataFrame, shortlist: Sequence[int], k: int
) -> DataFrame:
    similarity = item_cosine_similarity(interactions, longest_basket=len(shortlist))
    return recommend_items(interactions, similarity, k, shortlist=shortlist)


def recommendation_backtest(
    sales: DataFrame,
    cutoff: date = date(2024, 10, 1),
    top_items: int = SHORTLIST_SIZE,
    k: int = 3,
) -> DataFrame:
    """Compare hit rates of the `similarity` and `popular` methods on a time split at `cutoff`.

    Only customers who later bought a shortlisted product that was new to them are evaluated.
    """
    is_history = F.col("order_date") < start_of_day(cutoff)
    shortlist, interactions = _build_shortlist(sales.filter(is_history), top_items)
    frames = {
        "owned": interactions,
        "picked": _recommend_from_shortlist(interactions, shortlist, k),
        "later": sales.filter(~is_history & is_in_list("product_id", shortlist)),
    }
    recommendations_by_method = {
        "similarity": F.col("picked"),
        "popular": F.slice(F.array_except(id_array(shortlist), "owned"), 1, k),
    }
    metrics = [
        F.struct(
            F.lit(method).alias("method"),
            F.count("*").alias("evaluated_customers"),
            F.count_if(F.arrays_overlap(recommended, "later")).alias("hit_customers"),
        )
        for method, recommended in recommendations_by_method.items()
    ]
    return (
        _product_sets_by_customer(frames)
        .filter((F.size("picked") > 0) & (F.size(F.array_except("later", "owned")) > 0))
        .agg(F.array(*metrics).alias("results"))
        .select(F.inline("results"))
        .withColumn("hit_rate", safe_divide("hit_customers", "evaluated_customers"))
    )


def _product_sets_by_customer(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Collect each customer's distinct product IDs into one array column per entry in `frames`."""
    tagged = union_all(
        df.select("customer_id", "product_id", F.lit(name).alias("frame"))
        for name, df in frames.items()
    )
    products = (F.when(F.col("frame") == name, F.col("product_id")) for name in frames)
    return tagged.groupBy("customer_id").agg(
        *(F.collect_set(product).alias(name) for name, product in zip(frames, products))
    )
