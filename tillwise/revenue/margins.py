"""Net revenue and margins after duplicates, returns and the cost of goods sold."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.cleaning.tables import LINE_DEDUP_KEYS
from tillwise.functions.money import (
    as_double,
    is_return,
    is_sale,
    line_amount,
    margin,
    safe_divide,
    total,
)
from tillwise.operators.dedup import distinct_rows
from tillwise.operators.keys import with_membership
from tillwise.operators.sizing import cluster_by
from tillwise.operators.skew import salted_join
from tillwise.revenue.sales import (
    can_cluster_by_order,
    drop_null_categories,
    drop_null_order_dates,
    with_category,
    join_orders,
    drop_null_order_ids,
)

UNKNOWN = "Unknown"


def _net_metric_columns(margin_col: str) -> list[Column]:
    revenue = total("revenue")
    cost = total("goods_cost")
    return [
        as_double(revenue).alias("net_revenue"),
        as_double(cost).alias("net_cost"),
        margin(revenue, cost).alias(margin_col),
    ]


def category_margin(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return net revenue, net cost and margin (a fraction) per category, highest margin first."""
    return category_margin_from_amounts(
        join_orders(items, orders)
        .groupBy("product_id")
        .agg(F.sum(line_amount()).alias("revenue"), F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category", "cost"), "product_id")
        .withColumn("goods_cost", F.col("units") * F.col("cost"))
    )


def category_margin_from_amounts(amounts: DataFrame) -> DataFrame:
    """Compute `category_margin` from partial sums of `revenue` and `goods_cost`."""
    return (
        drop_null_categories(amounts)
        .groupBy("category")
        .agg(*_net_metric_columns("effective_margin_pct"))
        .orderBy(F.desc("effective_margin_pct"), "category")
    )


def gross_vs_net(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row with gross and net revenue, and their difference as a fraction of gross."""
    return gross_vs_net_from_amounts(
        join_orders(items, orders).withColumn("line_amount", line_amount())
    )


def gross_vs_net_from_amounts(amounts: DataFrame) -> DataFrame:
    """Compute `gross_vs_net` from `quantity` and `line_amount`, per line or summed by sign."""
    gross = total("line_amount", is_sale())
    net = total("line_amount")
    return amounts.agg(
        as_double(gross).alias("gross"),
        as_double(net).alias("net"),
        safe_divide(gross - net, gross).alias("overstatement"),
    )


def revenue_bridge(
    raw_items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile raw gross revenue to net revenue per category.

    Orphan lines (with no matching order) are deducted first, then duplicates, then returns.
    """
    keyed_items = drop_null_order_ids(raw_items)
    if can_cluster_by_order(raw_items):
        keyed_items = cluster_by(keyed_items, "order_id")
    lines = keyed_items.groupBy(*LINE_DEDUP_KEYS).agg(
        F.sum(line_amount()).alias("posted"), line_amount().alias("once")
    )
    null_key_items = raw_items.filter(F.isnull("order_id")).withColumn(
        "posted", line_amount()
    )
    has_order = F.col("order_known")
    product_totals = (
        with_membership(lines, orders, "order_id", "order_known")
        .unionByName(
            null_key_items.select("product_id", "quantity", "posted"),
            allowMissingColumns=True,
        )
        .groupBy("product_id")
        .agg(
            total("posted", is_sale()).alias("posted"),
            total("posted", is_sale() & has_order).alias("reported"),
            total("once", is_sale() & has_order).alias("clean"),
            total("once", is_return() & has_order).alias("returned"),
        )
    )
    posted, reported, clean, returned = map(
        F.sum, ("posted", "reported", "clean", "returned")
    )
    bridge_steps = {
        "posted_gross": posted,
        "orphan_amount": posted - reported,
        "reported_gross": reported,
        "repeat_amount": reported - clean,
        "clean_gross": clean,
        "return_amount": returned,
        "net_revenue": clean + returned,
    }
    return (
        with_category(product_totals, products)
        .groupBy("category")
        .agg(*(as_double(amount).alias(name) for name, amount in bridge_steps.items()))
    )


def _amounts_with_order_flags(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the `revenue` and `goods_cost` of deduplicated lines, with their order and category.

    `orders` is 1 on one row per order, and `parts` is 1 on one row per order and category.
    """
    category = F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    # Join products first so deduplication, flagging and the order join share one shuffle and sort.
    costs = products.select("product_id", category, "cost")
    items_with_cost = salted_join(drop_null_order_ids(raw_items), costs, "product_id")
    group_keys = ["order_id", "category"]
    can_cluster = can_cluster_by_order(raw_items)
    other_keys = [name for name in LINE_DEDUP_KEYS if name not in group_keys]
    measures = {
        "revenue": line_amount(),
        "goods_cost": F.col("quantity") * F.col("cost"),
    }
    amounts = distinct_rows(
        items_with_cost, [*group_keys, *other_keys, "cost"], can_cluster
    ).withColumns(measures)
    if not can_cluster:
        # Pre-aggregate so a skewed order has only one row per category in the window.
        amounts = amounts.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
    prev_category = F.lag("category").over(
        Window.partitionBy("order_id").orderBy("category")
    )
    return amounts.withColumn("previous", prev_category).select(
        *group_keys,
        *measures,
        F.isnull("previous").cast("int").alias("orders"),
        (~F.equal_null("previous", "category")).cast("int").alias("parts"),
    )


def margin_rollup(
    raw_items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Roll up order counts and margin by year, country and category; `depth` 0 is the grand total.

    An order has one year and one country but may span categories. Flagging one category per order
    makes the order count additive at the higher levels, so the rollup runs on pre-aggregated rows
    instead of making four copies of every line for a distinct count.
    """
    country = F.coalesce("country", F.lit(UNKNOWN)).alias("country")
    # Join countries first so each task holds one sum per output group instead of one per customer.
    order_headers = drop_null_order_dates(orders).select(
        "order_id", "customer_id", "order_date"
    )
    countries = customers.select("customer_id", "country")
    orders_with_country = salted_join(order_headers, countries, "customer_id", "left")
    base_totals = (
        join_orders(
            _amounts_with_order_flags(raw_items, products),
            orders_with_country,
            "country",
        )
        .groupBy(F.year("order_date").alias("order_year"), country, "category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("parts", "orders", "revenue", "goods_cost")
            )
        )
    )
    dimensions = ["order_year", "country", "category"]
    order_count = F.when(F.grouping("category") == 0, F.sum("parts")).otherwise(
        F.sum("orders")
    )
    return (
        base_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            order_count.alias("order_count"),
            *_net_metric_columns("margin"),
        )
        .filter(F.col("order_count") > 0)
        .select(
            "depth", *dimensions, "order_count", "net_revenue", "net_cost", "margin"
        )
    )
