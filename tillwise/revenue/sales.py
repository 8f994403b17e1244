"""Shared transformations for revenue metrics.

A *sale* is an order line with a positive quantity and a matching order. *Gross* revenue is the sum
of sales after discounts, and *net* revenue also subtracts returns. This module does not deduplicate
lines: pass raw or cleaned `items` as needed. Amounts are exact decimals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import is_sale, line_amount
from tillwise.operators.skew import hot_keys, salted_join

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "customer_id",
    "order_date",
    "quantity",
    "line_amount",
)


def find_skewed_order_ids(items: DataFrame) -> list[int]:
    """Return the non-null order IDs with too many lines for a single task."""
    return [
        order_id for order_id in hot_keys(items, "order_id") if order_id is not None
    ]


def can_cluster_by_order(items: DataFrame) -> bool:
    """Return whether all per-order operations after `drop_null_order_ids` can share one shuffle."""
    return not find_skewed_order_ids(items)


def drop_null_order_ids(items: DataFrame) -> DataFrame:
    return items.filter(F.col("order_id").isNotNull())


def drop_null_order_dates(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


def join_orders(df: DataFrame, orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner join to `orders`, adding the order's customer, date and any `extra_cols`."""
    return df.join(
        orders.select("order_id", "customer_id", "order_date", *extra_cols), "order_id"
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join to `products`, adding the product's category."""
    return df.join(products.select("product_id", "category"), "product_id")


def lines_with_category(
    lines: DataFrame, products: DataFrame, posted: DataFrame | None = None
) -> DataFrame:
    """Add the category like `with_category`, salting the join for lines skewed by best sellers.

    If `lines` is derived from raw lines, pass those as `posted` to estimate skewed keys from them.
    """
    return salted_join(
        lines, products.select("product_id", "category"), "product_id", like=posted
    )


def drop_null_categories(products: DataFrame) -> DataFrame:
    return products.filter(F.col("category").isNotNull())


def sales_lines(
    items: DataFrame, orders: DataFrame, positive_only: bool = True
) -> DataFrame:
    """Return order lines with their customer, date and amount; only sales if `positive_only`."""
    lines = items.filter(is_sale()) if positive_only else items
    return join_orders(lines, orders).withColumn("line_amount", line_amount())


def order_totals(items: DataFrame) -> DataFrame:
    """Sum `line_amount` over each order's positive-quantity lines; null if all amounts are null."""
    by_order = items.filter(is_sale()).groupBy("order_id")
    return by_order.agg(F.sum(line_amount()).alias("line_amount"))


def order_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `sales_lines` aggregated to one row per order, for queries that ignore the product.

    Lines are aggregated before the join, so the join is one-to-one however many lines an order
    has, and the row count equals the distinct order count.
    """
    return join_orders(order_totals(items), orders)
