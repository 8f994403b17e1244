"""The ten standard reports.

Reports run on the raw tables, so duplicate lines are counted. Facts are aggregated before they
are joined wherever the report allows it, which shrinks the shuffle and reduces skewed keys, such
as a best seller or a reseller, to a single row.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import (
    start_of_day,
    month_label,
    month_start,
    shift_months,
)
from tillwise.functions.money import (
    round_to_cents,
    is_return,
    is_sale,
    line_amount,
    rounded_ratio,
)
from tillwise.functions.ratings import has_valid_rating
from tillwise.operators.keys import distinct_keys
from tillwise.operators.ranking import with_group_rank, with_global_row_number
from tillwise.operators.sizing import cluster_by
from tillwise.revenue.sales import (
    can_cluster_by_order,
    drop_null_order_dates,
    lines_with_category,
    order_sales,
    with_category,
    drop_null_order_ids,
)

MIN_REVIEWS_TO_RANK = 15


def category_revenue(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return distinct orders, gross revenue and average order value per category, largest first."""
    sales = lines_with_category(drop_null_order_ids(items).filter(is_sale()), products)
    if can_cluster_by_order(items):
        sales = cluster_by(sales, "order_id")
    return category_revenue_from_sums(
        sales.groupBy("order_id", "category")
        .agg(F.sum(line_amount()).alias("revenue"))
        .join(orders, "order_id", "left_semi")
        .withColumn("order_count", F.lit(1))
    )


def category_revenue_from_sums(partial_sums: DataFrame) -> DataFrame:
    """Compute `category_revenue` from partial sums of `order_count` and exact `revenue`."""
    order_count = F.sum("order_count")
    revenue = F.sum("revenue")
    return (
        partial_sums.groupBy("category")
        .agg(
            order_count.alias("order_count"),
            round_to_cents(revenue).alias("total_revenue"),
            rounded_ratio(revenue, order_count, 2).alias("avg_order_value"),
        )
        .orderBy(F.desc("total_revenue"), "category")
    )


def _customer_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    sales = order_sales(items, orders)
    return sales.groupBy("customer_id").agg(F.sum("line_amount").alias("revenue"))


def top_customers(
    customers: DataFrame, orders: DataFrame, items: DataFrame, k: int = 20
) -> DataFrame:
    """Return the `k` customers with the highest lifetime gross spend."""
    return top_customers_from_revenue(customers, _customer_revenue(orders, items), k)


def top_customers_from_revenue(
    customers: DataFrame, spend: DataFrame, k: int = 20
) -> DataFrame:
    """Compute `top_customers` from each buyer's exact `revenue`."""
    return (
        spend.join(customers, "customer_id")
        .withColumn("lifetime_spend", round_to_cents("revenue"))
        .select("customer_id", "name", "city", "signup_date", "lifetime_spend")
        .orderBy(F.desc("lifetime_spend"), "customer_id")
        .limit(k)
    )


def monthly_revenue_trend(
    items: DataFrame, orders: DataFrame, last_n: int = 24
) -> DataFrame:
    """Return revenue for the last `last_n` months with sales.

    The month-over-month change and running total are computed over the full history.
    """
    month_window = Window.orderBy("month")
    prev_revenue = F.lag("gross").over(month_window)
    return (
        order_sales(items, drop_null_order_dates(orders))
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.sum("line_amount").alias("gross"))
        .select(
            month_label("month").alias("year_month"),
            round_to_cents("gross").alias("revenue"),
            round_to_cents(prev_revenue).alias("prev_month_revenue"),
            round_to_cents(F.col("gross") - prev_revenue).alias("mom_change"),
            round_to_cents(F.sum("gross").over(month_window)).alias("running_total"),
        )
        .orderBy(F.desc("year_month"))
        .limit(last_n)
    )


def return_rate(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the share of each category's lines (not units) that are returns, highest first."""
    product_counts = items.groupBy("product_id").agg(
        F.count("*").alias("total_line_items"),
        F.count_if(is_return()).alias("return_line_items"),
    )
    return return_rate_from_counts(with_category(product_counts, products))


def return_rate_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Compute `return_rate` from partial counts, such as the union of several such reports."""
    return (
        partial_counts.groupBy("category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_line_items", "return_line_items")
            )
        )
        .withColumn(
            "return_rate", rounded_ratio("return_line_items", "total_line_items", 4)
        )
        .orderBy(F.desc("return_rate"), "category")
    )


def active_every_quarter(
    orders: DataFrame, start: date = date(2024, 4, 1), n: int = 3
) -> DataFrame:
    """Return customers with an order in each of `n` consecutive calendar quarters.

    The range begins with the quarter containing `start`.
    """
    first_day = shift_months(start, -((start.month - 1) % 3))
    order_date = F.col("order_date")
    in_range = (order_date >= start_of_day(first_day)) & (
        order_date < start_of_day(shift_months(first_day, 3 * n))
    )
    return (
        orders.filter(in_range & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.trunc(order_date.cast("date"), "quarter")).alias(
                "quarters_active"
            )
        )
        .filter(F.col("quarters_active") == n)
        .orderBy("customer_id")
    )


def rating_summary(reviews: DataFrame, group_col: str) -> DataFrame:
    """Return the count and sum of valid ratings, grouped by `group_col`."""
    return (
        reviews.filter(has_valid_rating())
        .groupBy(group_col)
        .agg(F.count("*").alias("review_count"), F.sum("rating").alias("rating_total"))
    )


def top_rated_products(
    products: DataFrame,
    reviews: DataFrame,
    min_reviews: int = MIN_REVIEWS_TO_RANK,
    k: int = 10,
) -> DataFrame:
    """Return the top `k` products by rounded mean rating, then by number of valid reviews."""
    avg_rating = rounded_ratio("rating_total", "review_count", 2)
    return (
        rating_summary(reviews, "product_id")
        .filter(F.col("review_count") >= min_reviews)
        .join(products, "product_id")
        .select(
            "product_id",
            "name",
            "category",
            "review_count",
            avg_rating.alias("avg_rating"),
        )
        .orderBy(F.desc("avg_rating"), F.desc("review_count"), "product_id")
        .limit(k)
    )


def buyer_session_stats(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return mean session duration and page views per device, for customers with any order."""
    return (
        sessions.groupBy("customer_id", "device")
        .agg(
            F.count("*").alias("visits"),
            F.sum("duration_minutes").alias("minutes"),
            F.count("duration_minutes").alias("timed"),
            F.sum("pages_viewed").alias("pages"),
            F.count("pages_viewed").alias("paged"),
        )
        .join(distinct_keys(orders, "customer_id"), "customer_id", "left_semi")
        .groupBy("device")
        .agg(
            rounded_ratio(F.sum("minutes"), F.sum("timed"), 2).alias(
                "avg_duration_minutes"
            ),
            rounded_ratio(F.sum("pages"), F.sum("paged"), 2).alias("avg_pages_viewed"),
            F.sum("visits").alias("session_count"),
        )
        .orderBy(F.desc("avg_duration_minutes"), "device")
    )


def rank_products(items: DataFrame, products: DataFrame, limit: int = 60) -> DataFrame:
    """Rank every sold product by exact revenue within its category; ties share a rank.

    `in_report` flags the first `limit` rows by category and rank, which form the printed report.
    Category has low cardinality, so the ranks come from a distributed sort instead of a window.
    """
    revenue = (
        items.filter(is_sale())
        .groupBy("product_id")
        .agg(F.sum(line_amount()).alias("gross"))
    )
    enriched = revenue.join(
        products.select("product_id", "name", "category"), "product_id"
    )
    numbered = with_global_row_number(
        enriched, ["category", F.desc("gross"), "product_id"], "position"
    )
    return (
        with_group_rank(
            numbered, ["category"], "position", "revenue_rank", ties=["gross"]
        )
        .orderBy("position")
        .select(
            "category",
            "product_id",
            "name",
            round_to_cents("gross").alias("revenue"),
            "revenue_rank",
            (F.col("position") <= limit).alias("in_report"),
        )
    )


def payment_mix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each payment method's share of the orders in each country."""
    return payment_mix_from_counts(
        orders.groupBy("customer_id", "payment_method")
        .agg(F.count("*").alias("order_count"))
        .join(customers.select("customer_id", "country").dropna(), "customer_id")
    )


def payment_mix_from_counts(partial_counts: DataFrame) -> DataFrame:
    """Compute `payment_mix` from partial counts, such as the union of several such reports."""
    country_orders = F.sum("order_count").over(Window.partitionBy("country"))
    return (
        partial_counts.groupBy("country", "payment_method")
        .agg(F.sum("order_count").alias("order_count"))
        .withColumn(
            "share_of_country_orders", rounded_ratio("order_count", country_orders, 4)
        )
        .orderBy("country", F.desc("share_of_country_orders"), "payment_method")
    )


def city_revenue_per_customer(
    customers: DataFrame, orders: DataFrame, items: DataFrame, min_customers: int = 20
) -> DataFrame:
    """Return each city's gross revenue per registered customer, including non-buyers.

    Only cities with at least `min_customers` customers and one buyer are reported.
    """
    buyers = _customer_revenue(orders, items).withColumn("bought", F.lit(True))
    return (
        customers.select("customer_id", "city")
        .filter(F.trim("city") != "")
        .join(buyers, "customer_id", "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("bought").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .filter((F.col("n_customers") >= min_customers) & (F.col("buyers") > 0))
        .select(
            "city",
            "n_customers",
            round_to_cents("revenue").alias("total_revenue"),
            rounded_ratio("revenue", "n_customers", 2).alias("revenue_per_customer"),
        )
        .orderBy(F.desc("revenue_per_customer"), "city")
    )
