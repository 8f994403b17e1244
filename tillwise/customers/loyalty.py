"""Correlation between customer ratings and order frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.customers.rfm import purchase_history
from tillwise.functions.money import safe_divide, rounded_ratio
from tillwise.reports.standard import rating_summary

# Minimum absolute correlations for the "moderate" and "strong" labels.
MODERATE_CORRELATION_THRESHOLD = 0.3
STRONG_CORRELATION_THRESHOLD = 0.6


def customer_ratings(reviews: DataFrame) -> DataFrame:
    return rating_summary(reviews, "customer_id")


def rating_order_grid(order_sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count customers by mean rating (one decimal) and order count, for a binned scatter plot."""
    mean_rating = rounded_ratio("rating_total", "review_count", 1)
    return (
        purchase_history(order_sales)
        .join(customer_ratings(reviews), "customer_id")
        .groupBy(
            mean_rating.alias("mean_rating"), F.col("frequency").alias("order_count")
        )
        .agg(F.count("*").alias("customer_count"))
    )


def rating_repeat_correlation(order_sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the correlation and linear regression of order count on mean rating.

    Statistics that are undefined for a constant column are null. Constant columns are detected by
    min and max, because variance merged across partitions can be nonzero from floating-point error.
    """
    return correlation_from_purchase_history(
        purchase_history(order_sales), customer_ratings(reviews)
    )


def correlation_from_purchase_history(
    history: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute `rating_repeat_correlation` from `purchase_history` and `customer_ratings` output."""
    rating = safe_divide("rating_total", "review_count")
    frequency = F.col("frequency")
    rating_varies, frequency_varies = (
        F.min(col) < F.max(col) for col in (rating, frequency)
    )
    stddev_product = F.stddev_pop(rating) * F.stddev_pop(frequency)
    correlation = F.try_divide(F.covar_pop(rating, frequency), stddev_product)
    abs_correlation = F.abs("pearson_r")
    strength = (
        F.when(abs_correlation >= STRONG_CORRELATION_THRESHOLD, "strong")
        .when(abs_correlation >= MODERATE_CORRELATION_THRESHOLD, "moderate")
        .when(abs_correlation.isNotNull(), "weak")
    )
    return (
        history.join(ratings, "customer_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.when(rating_varies & frequency_varies, correlation).alias("pearson_r"),
            F.when(rating_varies, F.regr_slope(frequency, rating)).alias("slope"),
            F.when(rating_varies, F.regr_intercept(frequency, rating)).alias(
                "intercept"
            ),
        )
        .select(
            "customer_count",
            "pearson_r",
            strength.alias("strength"),
            "slope",
            "intercept",
        )
    )
