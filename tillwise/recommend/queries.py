"""Similarity and recommendation queries over a directory of raw tables.

All queries use cleaned sales: lines are deduplicated, and returns do not cancel purchases.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.shop import CleanedShop
from tillwise.recommend import (
    interactions,
    learned,
    neighbours,
    rules,
    shortlist,
    similarity,
)


def _full_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.interaction_matrix(
        CleanedShop(spark, data_dir).sales, top_items=None
    )


def top_products_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 80 products by number of sales lines."""
    return interactions.top_items_by_lines(CleanedShop(spark, data_dir).sales)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity of each best seller purchased by each customer."""
    return interactions.interaction_matrix(CleanedShop(spark, data_dir).sales)


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between best sellers from customer purchases."""
    return shortlist.item_cosine_similarity(interaction_matrix(spark, data_dir))


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three best sellers per buyer by similarity to their past purchases."""
    return shortlist.recommend_best_sellers(CleanedShop(spark, data_dir).sales)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest similarity-based recommendations against a popularity baseline on Q4 2024."""
    return shortlist.recommendation_backtest(CleanedShop(spark, data_dir).sales)


def similar_products_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact ten nearest neighbours of every product."""
    return similarity.nearest_neighbours(_full_interaction_matrix(spark, data_dir))


def recommend_items_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three products per buyer from the nearest neighbours of all their purchases."""
    interactions_df = _full_interaction_matrix(spark, data_dir)
    return neighbours.recommend_from_neighbours(
        interactions_df, similarity.nearest_neighbours(interactions_df)
    )


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sketches to find nearly all product pairs with a similarity of at least 0.5."""
    return similarity.approx_similar_pairs(_full_interaction_matrix(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products bought by the same customers to identify bundle candidates."""
    return similarity.affinity_groups(_full_interaction_matrix(spark, data_dir))


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer with a model trained on sales before October 2024."""
    shop = CleanedShop(spark, data_dir)
    return learned.learned_recommendations(shop.sales, shop.customers, shop.products)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that suggest a product given one or two others in a basket."""
    shop = CleanedShop(spark, data_dir)
    return rules.basket_rules(shop.items, shop.orders)
