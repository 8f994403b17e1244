"""Entry points that replay a streaming job over a folder of raw tables and return its output.

Each job stores its inbox, checkpoint and table in its own `out_dir` (a scratch folder by default).
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.shop import CleanedShop
from tillwise.streaming.jobs import STREAMS


def stream_clean_order_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate incoming order items, including late-arriving duplicates."""
    return STREAMS["clean_order_items"].replay(CleanedShop(spark, data_dir), out_dir)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update daily line counts, returns, and gross and net revenue as order items arrive."""
    return STREAMS["daily_revenue"].replay(CleanedShop(spark, data_dir), out_dir)


def stream_weekly_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update weekly order and distinct customer counts, including late-arriving orders."""
    return STREAMS["weekly_active_customers"].replay(
        CleanedShop(spark, data_dir), out_dir
    )


def stream_rfm_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each customer's latest purchase, order count and spend as orders arrive."""
    return STREAMS["rfm_features"].replay(CleanedShop(spark, data_dir), out_dir)


def stream_product_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update product ratings as reviews arrive, and quarantine invalid reviews."""
    return STREAMS["product_ratings"].replay(CleanedShop(spark, data_dir), out_dir)


def stream_low_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the list of low-stock products from the supplier's latest files."""
    return STREAMS["low_stock"].replay(CleanedShop(spark, data_dir), out_dir)


def stream_session_conversion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the 24-hour session-to-order conversion rate per day and device."""
    return STREAMS["session_conversion"].replay(CleanedShop(spark, data_dir), out_dir)
