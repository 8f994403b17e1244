"""Denormalized customer profiles for marketing, with one row per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import (
    as_double,
    is_return,
    is_sale,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.skew import salted_join
from tillwise.reports.standard import rating_summary
from tillwise.revenue.sales import sales_lines


def customer_profile(
    segments: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Summarize spend, returns, top category, ratings and sessions per customer in `segments`."""
    return (
        segments.select("customer_id", "segment")
        .join(_aggregate_spending(orders, items, products), "customer_id", "left")
        .join(rating_summary(reviews, "customer_id"), "customer_id", "left")
        .join(_aggregate_sessions(sessions), "customer_id", "left")
        .select(
            "customer_id",
            "segment",
            as_double(zero_if_null("gross")).alias("gross_spend"),
            as_double(zero_if_null("net")).alias("net_spend"),
            zero_if_null("returns").alias("return_lines"),
            "top_category",
            zero_if_null("review_count").alias("review_count"),
            safe_divide("rating_total", "review_count").alias("avg_rating"),
            zero_if_null("visits").alias("session_count"),
            "top_device",
        )
    )


def _aggregate_spending(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    lines = sales_lines(items, orders, positive_only=False)
    return (
        salted_join(
            lines,
            products.select("product_id", "category"),
            "product_id",
            "left",
            items,
        )
        .groupBy("customer_id", "category")
        .agg(
            total("line_amount", is_sale()).alias("gross"),
            total("line_amount").alias("net"),
            F.count_if(is_return()).alias("returns"),
            F.count_if(is_sale()).alias("sales"),
        )
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("gross", "net", "returns")),
            _most_frequent("category", "sales").alias("top_category"),
        )
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.groupBy("customer_id", "device")
        .agg(F.count_distinct("session_id").alias("visits"))
        .groupBy("customer_id")
        .agg(
            F.sum("visits").alias("visits"),
            _most_frequent("device", "visits").alias("top_device"),
        )
    )


def _most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest positive count, or the smallest on ties."""
    is_candidate = F.col(value_col).isNotNull() & (F.col(count_col) > 0)
    return F.min(F.when(is_candidate, F.struct(-F.col(count_col), value_col)))[
        value_col
    ]
