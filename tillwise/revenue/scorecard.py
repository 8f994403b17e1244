"""Per-product metrics for assortment planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import (
    as_double,
    is_return,
    is_sale,
    margin,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.reports.standard import rating_summary
from tillwise.revenue.sales import sales_lines


def product_scorecard(
    products: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return sales, buyer, margin, return, rating and stock metrics for each product.

    `products` must include a `stock_units` column.
    """
    sales_metrics = (
        sales_lines(items, orders, positive_only=False)
        .groupBy("product_id")
        .agg(
            total("quantity", is_sale()).alias("units_sold"),
            total("quantity").alias("net_units"),
            F.count_distinct(F.when(is_sale(), F.col("customer_id"))).alias(
                "buyer_count"
            ),
            total("line_amount").alias("revenue"),
            safe_divide(F.count_if(is_return()), F.count("*")).alias("return_rate"),
        )
    )
    return (
        products.select("product_id", "category", "cost", "stock_units")
        .join(sales_metrics, "product_id", "left")
        .join(rating_summary(reviews, "product_id"), "product_id", "left")
        .select(
            "product_id",
            "category",
            zero_if_null("units_sold").alias("units_sold"),
            zero_if_null("buyer_count").alias("buyer_count"),
            as_double(zero_if_null("revenue")).alias("net_revenue"),
            margin("revenue", F.col("net_units") * F.col("cost")).alias("margin"),
            "return_rate",
            zero_if_null("review_count").alias("review_count"),
            safe_divide("rating_total", "review_count").alias("avg_rating"),
            "stock_units",
        )
    )
