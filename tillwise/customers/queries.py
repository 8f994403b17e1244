"""Customer jobs that run on a directory of raw tables. Duplicate order lines count once.

Jobs that write tables accept an `out_dir`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.shop import CleanedShop
from tillwise.cleaning.tables import clean_customers
from tillwise.customers import (
    activity,
    clusters,
    loyalty,
    profile,
    repeat_purchase,
    repurchase,
    rfm,
    visits,
)
from tillwise.operators import quantiles
from tillwise.operators.tidy import cast_to_double
from tillwise.revenue.sales import order_sales
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder


def _build_rfm_features(shop: CleanedShop) -> DataFrame:
    return rfm.rfm_features(shop.customers, shop.orders, shop.order_sales)


def weekly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct ordering customers per week, including weeks with no orders."""
    return activity.weekly_active_customers(Shop(spark, data_dir).orders)


def approx_active_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and merge them to estimate active customers per period."""
    sketches = activity.daily_customer_sketches(Shop(spark, data_dir).orders)
    saved_sketches = OutputFolder(spark, out_dir).save(
        "daily_customer_sketches", sketches
    )
    return activity.active_customers_by_period(saved_sketches)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    shop = CleanedShop(spark, data_dir)
    return activity.cohort_retention(shop.order_sales, shop.customers)


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features for every customer."""
    return cast_to_double(_build_rfm_features(CleanedShop(spark, data_dir)), "monetary")


def rfm_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every customer, assign one of five marketing segments, and save the result."""
    segments = rfm.rfm_segments(_build_rfm_features(CleanedShop(spark, data_dir)))
    return OutputFolder(spark, out_dir).save(
        "rfm_segments", cast_to_double(segments, "monetary")
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign RFM segments using approximate quintile boundaries computed in a single pass."""
    segments = rfm.rfm_segments(
        _build_rfm_features(CleanedShop(spark, data_dir)), approximate=True
    )
    return cast_to_double(segments, "monetary").drop("rfm_score")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, customer count and age by segment."""
    shop = CleanedShop(spark, data_dir)
    return rfm.segment_summary(
        rfm.rfm_segments(_build_rfm_features(shop)), shop.customers
    )


def segment_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer count, revenue and mean age by segment and gender."""
    shop = CleanedShop(spark, data_dir)
    segments = rfm.rfm_segments(_build_rfm_features(shop))
    return rfm.segment_summary(segments, clean_customers(shop.customers), by=["gender"])


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's gross spend from 1 to 5 by quintile."""
    spend = _build_rfm_features(CleanedShop(spark, data_dir)).select(
        "customer_id", "monetary"
    )
    return cast_to_double(quantiles.quantile_score(spend, "monetary"), "monetary")


def frequency_bucket_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per frequency quintile to show the imbalance caused by ties."""
    counts = quantiles.quantile_bucket_counts(
        _build_rfm_features(CleanedShop(spark, data_dir)), "frequency"
    )
    return counts.withColumnRenamed("count", "customer_count")


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer segment transitions and additional spend since the end of 2023."""
    shop = CleanedShop(spark, data_dir)
    return rfm.segment_migration(shop.customers, shop.orders, shop.order_sales)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five k-means clusters based on their RFM features."""
    return clusters.customer_clusters(rfm_features(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their segment, spending, review and session metrics."""
    shop = CleanedShop(spark, data_dir)
    segments = rfm.rfm_segments(_build_rfm_features(shop))
    return profile.customer_profile(
        segments, shop.orders, shop.lines, shop.products, shop.reviews, shop.sessions
    )


def rating_repeat_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between customers' mean ratings and order counts."""
    shop = CleanedShop(spark, data_dir)
    return loyalty.rating_repeat_correlation(shop.order_sales, shop.reviews)


def rating_order_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by mean rating and order count."""
    shop = CleanedShop(spark, data_dir)
    return loyalty.rating_order_grid(shop.order_sales, shop.reviews)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing buyer's probability of purchasing in Q4 2024."""
    shop = CleanedShop(spark, data_dir)
    return repeat_purchase.repeat_purchase_model(
        shop.order_sales, shop.customers, shop.reviews, shop.sessions
    )


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions that belong to buyers, by country and device."""
    shop = Shop(spark, data_dir)
    # Skip deduplication, since duplicate lines cannot change who counts as a buyer.
    sales = order_sales(shop.items, shop.orders)
    return visits.session_conversion(shop.sessions, shop.customers, sales)


def conversion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot session conversion into a matrix of countries by the four standard device types."""
    return visits.conversion_matrix(session_conversion(spark, data_dir), visits.DEVICES)


def order_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order and its value to the customer's last session in the preceding week."""
    shop = CleanedShop(spark, data_dir)
    return visits.attribute_orders(shop.orders, shop.sessions, shop.lines)


def device_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per device using last-touch attribution."""
    return visits.device_revenue(order_session_attribution(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's first-time buyers who repurchase in it within N days."""
    shop = CleanedShop(spark, data_dir)
    intervals = repurchase.repurchase_intervals(shop.sales, shop.orders, shop.products)
    return repurchase.repurchase_curve(intervals)
