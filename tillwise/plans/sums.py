"""Order line, session and rating aggregates that feed a run's reports, models and findings.

All line aggregates share one join to products and orders. Each aggregate table holds partial sums:
a key may appear in several rows, which readers must re-aggregate. An incremental update therefore
only appends aggregates for its own rows and never rejoins the full history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.customers.loyalty import customer_ratings
from tillwise.customers.visits import visit_counts
from tillwise.functions.dates import as_date
from tillwise.functions.money import is_sale, line_amount, total
from tillwise.inventory.demand import daily_demand, demand_moments
from tillwise.operators.sizing import is_broadcastable
from tillwise.operators.skew import salted_join
from tillwise.recommend.interactions import purchase_counts
from tillwise.sources.scratch import materialize

_MOMENT_COLUMNS = ("sale_days", "sold", "squares")


def enrich_order_lines(
    items: DataFrame,
    duplicates: DataFrame | None,
    orders: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Add customer, date, category and amounts to order lines, dropping those with no known order.

    Lines and orders each have an `is_new` flag, and a joined row is new if either side is. Other
    rows are already aggregated and are included only to avoid double-counting their orders.
    """
    columns = ["order_id", "product_id", "quantity", "unit_price", "discount", "is_new"]
    lines = items.select(*columns, F.lit(False).alias("is_repeat"))
    if duplicates is not None:
        lines = lines.union(duplicates.select(*columns, F.lit(True)))
    product_dim = products.selectExpr(
        "product_id", "category", "cost", "true AS is_known_product"
    )
    headers = orders.selectExpr(
        "order_id", "customer_id", "order_date", "is_new AS is_new_order"
    )
    if is_broadcastable(product_dim):
        # Join broadcastable products last to keep their columns out of the shuffle on order_id.
        joined = salted_join(
            lines.join(headers, "order_id"), product_dim, "product_id", "left"
        )
    else:
        joined = salted_join(lines, product_dim, "product_id", "left").join(
            headers, "order_id"
        )
    derived = {
        "is_new": F.col("is_new") | F.col("is_new_order"),
        "line_amount": line_amount(),
    }
    return joined.withColumns(derived).drop("is_new_order", "unit_price", "discount")


def with_new_order_flags(lines: DataFrame) -> DataFrame:
    """Replace `order_id` in enriched lines with flags that count each new order once per group.

    The lines are still partitioned by order after `enrich_order_lines`, so this saves the
    aggregations two shuffles on `order_id`. Use it only when that key is not skewed.
    """

    def flag_new_order(*group_cols: str) -> Column:
        existing_first = Window.partitionBy("order_id", is_sale(), *group_cols).orderBy(
            "is_new"
        )
        return (F.row_number().over(existing_first) == 1) & F.col("is_new")

    frequency_flag = F.when(
        ~F.col("is_repeat"), flag_new_order("is_repeat", "customer_id", "order_date")
    )
    flags = {
        "order_count": flag_new_order("is_known_product", "category"),
        "frequency": frequency_flag,
    }
    return lines.withColumns({n: flag.cast("int") for n, flag in flags.items()}).drop(
        "order_id"
    )


def with_is_new_flag(df: DataFrame, is_new: bool = True) -> DataFrame:
    return df.withColumn("is_new", F.lit(is_new))


def _filter_new_unique_lines(lines: DataFrame) -> DataFrame:
    return lines.filter("is_new AND NOT is_repeat")


def _order_delta_aggs(
    condition: Column, count_col: str, revenue_col: str
) -> list[Column]:
    """Build per-order aggregates of lines matching `condition`: new-order flag and new revenue."""
    is_new = F.when(condition, F.col("is_new"))
    return [
        F.bool_and(is_new).cast("int").alias(count_col),
        F.sum(F.when(is_new, F.col("line_amount"))).alias(revenue_col),
    ]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _aggregate_by_day(lines: DataFrame) -> DataFrame:
    """Aggregate by day and category, keeping sales, returns and other lines in separate rows."""
    day = as_date("order_date").alias("order_date")
    sign = F.sign("quantity").alias("sign")
    goods_cost = F.sum(F.col("quantity") * F.col("cost")).alias("goods_cost")
    grouped = _filter_new_unique_lines(lines).groupBy(day, "category", sign)
    return grouped.agg(*_sum_columns("quantity", "line_amount"), goods_cost).drop(
        "sign"
    )


def _aggregate_by_category(lines: DataFrame) -> DataFrame:
    sales = lines.filter(is_sale() & F.col("is_known_product"))
    if "order_count" in lines.columns:
        deltas = sales.withColumn(
            "revenue", F.when(F.col("is_new"), F.col("line_amount"))
        )
    else:
        by_order = sales.groupBy("order_id", "category")
        deltas = by_order.agg(*_order_delta_aggs(F.lit(True), "order_count", "revenue"))
    return deltas.groupBy("category").agg(*_sum_columns("order_count", "revenue"))


def _aggregate_by_customer(lines: DataFrame) -> DataFrame:
    sales = lines.filter(is_sale() & F.isnotnull("customer_id"))
    is_original = ~F.col("is_repeat")
    new_amount = F.when(F.col("is_new"), F.col("line_amount"))
    if "frequency" in lines.columns:
        deltas = sales.withColumns(
            {"monetary": F.when(is_original, new_amount), "revenue": new_amount}
        )
    else:
        deltas = sales.groupBy("order_id", "customer_id", "order_date").agg(
            *_order_delta_aggs(is_original, "frequency", "monetary"),
            F.sum(new_amount).alias("revenue"),
        )
    return deltas.groupBy("customer_id").agg(
        F.max("order_date").alias("last_sale"),
        *_sum_columns("frequency", "monetary", "revenue"),
    )


# `revenue` includes duplicate lines to match the standard reports. All other metrics exclude them.
LINE_AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "by_day": _aggregate_by_day,
    "by_category": _aggregate_by_category,
    "by_customer": _aggregate_by_customer,
    "by_product_and_day": lambda lines: daily_demand(
        _filter_new_unique_lines(lines).filter(is_sale())
    ),
    "by_customer_and_product": lambda lines: purchase_counts(
        _filter_new_unique_lines(lines).filter(is_sale())
    ),
}
# An additional partial aggregate that stores the `demand_moments` of `by_product_and_day`.
DEMAND_AGGREGATE = "by_product"
# Partial aggregates that need no join, as name -> (cleaned source table, aggregation function).
COUNT_AGGREGATES: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "of_visits": ("clean_web_sessions", visit_counts),
    "of_ratings": ("clean_reviews", customer_ratings),
}


def tally(name: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """Compute one of the `COUNT_AGGREGATES`, loading its cleaned source table with `read`."""
    table, aggregate = COUNT_AGGREGATES[name]
    return aggregate(read(table))


def compute_demand_deltas(
    new_demand: DataFrame, existing_demand: DataFrame
) -> DataFrame:
    """Compute the change in demand moments from adding daily `new_demand` to `existing_demand`.

    Squared totals are not additive, so each affected product-day has its previous moments retracted
    and its updated moments added.
    """
    keys = ["product_id", "day"]
    previous = materialize(
        existing_demand.join(new_demand, keys, "left_semi"), "touched-days"
    )

    def compute_moments(partial_sums: DataFrame) -> DataFrame:
        return demand_moments(partial_sums.groupBy(*keys).agg(*_sum_columns("units")))

    retractions = compute_moments(previous).withColumns(
        {name: -F.col(name) for name in _MOMENT_COLUMNS}
    )
    return compute_moments(previous.unionByName(new_demand)).unionByName(retractions)


def aggregate_by_product(demand: DataFrame) -> DataFrame:
    return demand.groupBy("product_id").agg(*_sum_columns(*_MOMENT_COLUMNS))


def aggregate_by_reviewer(rating_sums: DataFrame) -> DataFrame:
    return rating_sums.groupBy("customer_id").agg(
        *_sum_columns("review_count", "rating_total")
    )


def aggregate_by_buyer(customer_sums: DataFrame) -> DataFrame:
    """Return one row per buyer with purchase history and `revenue` including duplicate lines."""
    return customer_sums.groupBy("customer_id").agg(
        F.max("last_sale").alias("last_sale"),
        *(total(name).alias(name) for name in ("frequency", "monetary")),
        *_sum_columns("revenue"),
    )
