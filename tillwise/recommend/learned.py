"""Two-stage recommender trained on the shop's history to predict first-time product purchases.

Candidate generation avoids scoring every customer against the full catalogue: candidates are the
neighbours of a customer's purchases, plus the most popular products they have not bought. A
logistic regression then ranks them. Training data comes from a historical replay: candidates are
generated as of some months before the cutoff and labelled by whether they were bought in those
months.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day, shift_months
from tillwise.functions.money import zero_if_null, total
from tillwise.operators.learning import fit_logistic_regression
from tillwise.operators.ranking import with_global_row_number
from tillwise.operators.sizing import task_count
from tillwise.operators.skew import lookup
from tillwise.recommend.neighbours import (
    top_k_per_customer,
    build_neighbour_lists,
    explode_neighbour_votes,
    transform_by_customer,
)
from tillwise.recommend.similarity import (
    round_score,
    nearest_neighbours_earlier_and_current,
)
from tillwise.sources.scratch import materialize

_INTERACTION_KEY = ["customer_id", "product_id"]
_BLOCK_SIZE = 1_000


def learned_recommendations(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date = date(2024, 10, 1),
    k: int = 10,
    replay_months: int = 3,
) -> DataFrame:
    """Recommend `k` new products to each known customer with a sale before `cutoff`.

    Only sales before `cutoff` are used. `score` is the predicted probability that the customer
    buys the product, given that they buy any new product within `replay_months`. If there is too
    little history to train on, it falls back to summed similarity with a popularity tie-breaker.
    """
    purchases = materialize(
        sales.filter(F.col("order_date") < start_of_day(cutoff))
        .groupBy(*_INTERACTION_KEY)
        .agg(F.min("order_date").alias("first_bought"))
        .join(products, "product_id", "left_semi")
        .join(customers, "customer_id", "left_semi"),
        "first-purchases",
    )
    is_recent = F.col("first_bought") >= start_of_day(
        shift_months(cutoff, -replay_months)
    )
    recent_purchases = purchases.filter(is_recent)
    interactions = purchases.select(
        *_INTERACTION_KEY, F.lit(1).alias("quantity"), (~is_recent).alias("earlier")
    )
    earlier_neighbours, current_neighbours = nearest_neighbours_earlier_and_current(
        interactions, k
    )
    replay_examples = _transform_candidates(
        interactions.filter("earlier"),
        earlier_neighbours,
        k,
        _to_training_examples,
        outcomes=recent_purchases,
    )
    examples = materialize(replay_examples, "ranking-examples", bulky=True)
    examples = examples.withColumn("closest", F.coalesce("closest", "affinity"))
    score = fit_logistic_regression(examples, _feature_columns(), F.col("bought"))
    if score is None:
        score = F.col("affinity") + 1e-3 * F.log1p("buyers")

    def rank_candidates(candidates: DataFrame) -> DataFrame:
        return top_k_per_customer(candidates.withColumn("score", round_score(score)), k)

    return _transform_candidates(interactions, current_neighbours, k, rank_candidates)


def _to_training_examples(candidates: DataFrame) -> DataFrame:
    """Select the training columns, setting `closest` to null where it equals `affinity`.

    Most candidates have a single vote, so this avoids storing the same similarity twice.
    """
    max_similarity = F.nullif(F.col("closest"), F.col("affinity")).alias("closest")
    return candidates.select("affinity", max_similarity, "votes", "buyers", "bought")


def _feature_columns() -> list[Column]:
    affinity = F.col("affinity")
    popularity = F.log("buyers")
    is_neighbour = (F.col("votes") > 0).cast("double")
    return [
        affinity,
        F.sqrt(affinity),
        F.col("closest"),
        F.log1p("votes"),
        is_neighbour,
        popularity,
        popularity * is_neighbour,
        popularity * affinity,
    ]


def _transform_candidates(
    interactions: DataFrame,
    neighbours: DataFrame,
    k: int,
    transform_fn: Callable[[DataFrame], DataFrame],
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Generate candidates with their features and apply `transform_fn` to them.

    Each buyer gets at least `k` unpurchased products, if that many exist. If later purchases are
    passed as `outcomes`, only those customers are included and `bought` labels each candidate.
    """
    buyer_counts = interactions.groupBy("product_id").agg(F.count("*").alias("buyers"))
    popularity = with_global_row_number(
        buyer_counts, [F.desc("buyers"), "product_id"], "rank"
    )
    neighbour_popularity = popularity.selectExpr(
        "product_id AS other_product_id", "buyers"
    )
    metric_cols = ("similarity", "buyers")
    neighbour_lists = build_neighbour_lists(
        lookup(neighbours, neighbour_popularity, "other_product_id"), *metric_cols
    )
    interactions = interactions.select(*_INTERACTION_KEY)
    if outcomes is not None:
        labelled_customers = outcomes.select("customer_id").distinct()
        interactions = materialize(
            lookup(interactions, labelled_customers, "customer_id"), "audience"
        )
    candidate_lists = (
        lookup(interactions, neighbour_lists, "product_id", "left")
        .unionByName(
            _popular_products(interactions, popularity, k), allowMissingColumns=True
        )
        .withColumn("bought", F.lit(False))
    )
    if outcomes is not None:
        labels = outcomes.select(*_INTERACTION_KEY, F.lit(True).alias("bought"))
        candidate_lists = candidate_lists.unionByName(labels, allowMissingColumns=True)

    def build_candidates(df: DataFrame) -> DataFrame:
        return (
            explode_neighbour_votes(df, *metric_cols)
            .groupBy(*_INTERACTION_KEY)
            .agg(
                total("similarity").alias("affinity"),
                zero_if_null(F.max("similarity")).alias("closest"),
                F.count("similarity").alias("votes"),
                F.expr("max(owned AND NOT bought) AS owned"),
                *(F.max(name).alias(name) for name in ("buyers", "bought")),
            )
            # Drop purchased products and label-only rows, which were never candidates.
            .filter("NOT owned AND buyers IS NOT NULL")
        )

    return transform_by_customer(
        candidate_lists, interactions, lambda df: transform_fn(build_candidates(df))
    )


def _popular_products(
    interactions: DataFrame, popularity: DataFrame, k: int
) -> DataFrame:
    """Return the n + `k` most popular products for each customer who has bought n products.

    This leaves at least `k` unpurchased candidates, if that many exist.
    """
    block_start = F.col("block")
    max_rank = F.col("count") + k
    basket_sizes = materialize(
        interactions.groupBy("customer_id").count(), "basket-sizes"
    )
    top_products = popularity.filter(
        F.col("rank") <= basket_sizes.agg(F.max(max_rank)).scalar()
    )
    return (
        basket_sizes
        # Split ranks into blocks to avoid skew from customers who bought most of the catalogue.
        .withColumn(
            "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_BLOCK_SIZE)))
        )
        .repartition(task_count(interactions), "customer_id", "block")
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _BLOCK_SIZE - 1, max_rank)
                )
            ),
        )
        .transform(lookup, materialize(top_products, "popular"), "rank")
        .selectExpr(
            "customer_id", "array(product_id) AS offers", "array(buyers) AS buyers"
        )
    )
