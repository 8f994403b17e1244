"""Item-based nearest-neighbour recommendations over the full catalogue."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.lists import is_in_list
from tillwise.operators.narrowing import repartition_narrowed
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.sizing import task_count_for_workload
from tillwise.operators.skew import hot_keys, lookup
from tillwise.recommend.similarity import round_score
from tillwise.sources.scratch import materialize

_PURCHASES_PER_TASK = 200_000


def build_neighbour_lists(neighbours: DataFrame, *metric_cols: str) -> DataFrame:
    """Materialize each product's neighbour IDs as `offers`, with a parallel array per metric."""
    neighbour_lists = neighbours.groupBy("product_id").agg(
        F.collect_list(F.struct("other_product_id", *metric_cols)).alias("all")
    )
    array_exprs = [
        "all.other_product_id AS offers",
        *(f"all.{name} AS {name}" for name in metric_cols),
    ]
    return materialize(
        neighbour_lists.selectExpr("product_id", *array_exprs), "neighbours"
    )


def explode_neighbour_votes(candidate_lists: DataFrame, *metric_cols: str) -> DataFrame:
    """Explode `offers` and the parallel `metric_cols` arrays into one row (vote) per element.

    The source product is also emitted, flagged as `owned`, which avoids an anti join.
    """
    product_ids = F.concat(F.array("product_id"), F.coalesce("offers", F.array()))
    passthrough_cols = [
        name for name in candidate_lists.columns if name not in ("product_id", "offers")
    ]
    return (
        candidate_lists.select(
            *passthrough_cols, F.posexplode(product_ids).alias("place", "product_id")
        )
        .filter(F.isnotnull("product_id"))
        .withColumns({name: F.get(name, F.col("place") - 1) for name in metric_cols})
        .withColumn("owned", F.col("place") == 0)
    )


def transform_by_customer(
    candidate_lists: DataFrame,
    purchases: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a per-customer `transform_fn` to `candidate_lists` (about one row per purchase).

    A single shuffle, before the lists are exploded, serves the whole transform. Hot keys
    (customers with a large share of `purchases`) skip it and are distributed by the transform's
    own shuffles.
    """
    num_partitions = task_count_for_workload(
        purchases, purchases.count() // _PURCHASES_PER_TASK
    )
    narrow_types = {
        name: "int"
        for name, dtype in candidate_lists.dtypes
        if dtype == "array<bigint>"
    }
    hot_customers = [
        customer
        for customer in hot_keys(purchases, "customer_id")
        if customer is not None
    ]
    is_hot = is_in_list("customer_id", hot_customers).eqNullSafe(True)
    result = transform_fn(
        repartition_narrowed(
            candidate_lists.filter(~is_hot), num_partitions, "customer_id", narrow_types
        )
    )
    return (
        result.unionByName(transform_fn(candidate_lists.filter(is_hot)))
        if hot_customers
        else result
    )


def top_k_per_customer(scored: DataFrame, k: int) -> DataFrame:
    """Return each customer's top `k` products by score, with the rank in `pick`.

    Ties are broken by ascending product ID.
    """
    order_by = [round_score(F.col("score")).desc(), "product_id"]
    ranked = top_k_per_group(scored, ["customer_id"], k, order_by, "pick")
    return ranked.select("customer_id", "pick", "product_id", "score")


def recommend_from_neighbours(
    interactions: DataFrame, neighbours: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend each buyer's top `k` unpurchased neighbours by quantity-weighted similarity."""

    def rank_candidates(candidate_lists: DataFrame) -> DataFrame:
        score = F.sum(F.expr("similarity * quantity"))
        scored = (
            explode_neighbour_votes(candidate_lists, "similarity")
            .groupBy("customer_id", "product_id")
            .agg(score.alias("score"), F.max("owned").alias("owned"))
        )
        return top_k_per_customer(scored.filter("NOT owned"), k)

    neighbour_lists = build_neighbour_lists(neighbours, "similarity")
    return transform_by_customer(
        lookup(interactions, neighbour_lists, "product_id", "left"),
        interactions,
        rank_candidates,
    )
