"""Build the customer-product interaction matrix from sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ranking import top_k
from tillwise.sources.scratch import materialize

SHORTLIST_SIZE = 80


def purchase_counts(sales: DataFrame) -> DataFrame:
    """Aggregate `quantity` and `line_count` by customer and product. Guests have a null ID."""
    return (
        sales.filter(F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum("quantity").alias("quantity"), F.count("*").alias("line_count"))
    )


def best_sellers(counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by total `line_count`, with their `popularity_rank`."""
    line_counts = counts.groupBy("product_id").agg(
        F.sum("line_count").alias("line_count")
    )
    return top_k(
        line_counts, k, [F.desc("line_count"), "product_id"], "popularity_rank"
    )


def top_items_by_lines(sales: DataFrame, k: int = SHORTLIST_SIZE) -> DataFrame:
    """Return the top `k` products by number of sales lines, regardless of quantity."""
    lines = sales.filter(F.col("product_id").isNotNull()).withColumn(
        "line_count", F.lit(1)
    )
    return best_sellers(lines, k)


def to_interactions(counts: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Convert `purchase_counts` to interactions, excluding guests.

    If `products` is given, only interactions with those products are returned.
    """
    if products is not None:
        counts = counts.join(products, "product_id", "left_semi")
    return counts.dropna(subset="customer_id").select(
        "customer_id", "product_id", "quantity"
    )


def interaction_matrix(
    sales: DataFrame, top_items: int | None = SHORTLIST_SIZE
) -> DataFrame:
    """Build the sparse customer-product matrix of purchased quantities.

    Covers the `top_items` best sellers, or all products if `top_items` is None. The result is
    backed by a materialized table, so repeated reads are cheap.
    """
    if top_items is None:
        return materialize(to_interactions(purchase_counts(sales)), "interactions")
    counts = materialize(purchase_counts(sales), "purchases")
    return to_interactions(counts, best_sellers(counts, top_items))
