"""Daily demand statistics and reorder points per product.

Demand statistics exclude days without sales. This overestimates demand for slow-moving products,
so the reorder points are conservative; `reorder_point_backtest` measures by how much.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date
from tillwise.functions.money import safe_divide, total
from tillwise.operators.ranking import top_k
from tillwise.revenue.sales import drop_null_order_dates
from tillwise.sources.scratch import materialize

LEAD_DAYS = 14
MIN_SALE_DAYS = 40


def daily_demand(sales: DataFrame) -> DataFrame:
    """Return the `units` sold per product and `day`, for days with a sale."""
    return (
        drop_null_order_dates(sales)
        .groupBy("product_id", as_date("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def demand_stats(
    sales: DataFrame, products: DataFrame, min_days: int = MIN_SALE_DAYS
) -> DataFrame:
    """Compute the mean and sample standard deviation of daily demand per product.

    Only includes products with at least `min_days` sale days and non-null `stock_units`.
    """
    return _stats_from_daily_demand(daily_demand(sales), products, min_days)


def demand_moments(daily_units: DataFrame) -> DataFrame:
    """Compute each product's `sale_days` and the sum and sum of squares of its daily units.

    Exact sums keep the derived statistics and rounded-up reorder points deterministic.
    """
    units = F.col("units").cast("decimal(18,0)")
    return daily_units.groupBy("product_id").agg(
        F.count("*").alias("sale_days"),
        F.sum(units).alias("sold"),
        F.sum(units * units).alias("squares"),
    )


def _stats_from_daily_demand(
    daily_units: DataFrame, products: DataFrame, min_days: int
) -> DataFrame:
    return stats_from_moments(demand_moments(daily_units), products, min_days)


def stats_from_moments(
    moments: DataFrame, products: DataFrame, min_days: int = MIN_SALE_DAYS
) -> DataFrame:
    """Compute `demand_stats` from the output of `demand_moments`."""
    days = F.col("sale_days")
    sum_units = F.col("sold")
    sum_squares = F.col("squares")
    variance = safe_divide(
        days * sum_squares - sum_units * sum_units, days * (days - 1)
    )
    return (
        moments.filter(days >= min_days)
        .join(products.select("product_id", "stock_units").dropna(), "product_id")
        .select(
            "product_id",
            "sale_days",
            safe_divide(sum_units, days).alias("mean_daily_demand"),
            F.sqrt(variance).alias("std_daily_demand"),
            "stock_units",
        )
    )


def reorder_point(
    stats: DataFrame, lead_days: int = LEAD_DAYS, z: float = 2
) -> DataFrame:
    """Add the reorder point: expected lead-time demand plus `z` standard deviations, rounded up."""
    safety_stock = z * F.col("std_daily_demand") * lead_days**0.5
    required_stock = lead_days * F.col("mean_daily_demand") + safety_stock
    reorder_level = F.when(required_stock < 0, 0).otherwise(F.ceil(required_stock))
    return stats.withColumn("recommended_reorder_point", reorder_level)


def tightest_stock_cover(
    stats: DataFrame, lead_days: int = LEAD_DAYS, k: int = 3
) -> DataFrame:
    """Return the `k` products with the lowest ratio of stock to expected lead-time demand."""
    cover_ratio = safe_divide("stock_units", lead_days * F.col("mean_daily_demand"))
    stock_cover = stats.withColumn("stock_to_demand_ratio", cover_ratio)
    # Round before sorting so that floating-point error does not break ties.
    sort_keys = [F.round("stock_to_demand_ratio", 12), "product_id"]
    return top_k(stock_cover, k, sort_keys, "cover_rank").select(
        "product_id",
        "cover_rank",
        "mean_daily_demand",
        "stock_units",
        "stock_to_demand_ratio",
    )


def reorder_point_backtest(
    sales: DataFrame,
    products: DataFrame,
    lead_days: int = LEAD_DAYS,
    min_days: int = MIN_SALE_DAYS,
) -> DataFrame:
    """Count the lead-time windows where actual demand exceeded a product's stock or reorder point.

    Windows slide by one day over the shop's history. A product's window demand only changes when
    a sale day enters or leaves the window, so windows are counted in runs of constant demand.
    This avoids a cross join of products and dates.
    """
    daily_units = materialize(daily_demand(sales), "daily-demand")
    first_day, last_day = daily_units.agg(
        F.min(F.unix_date("day")), F.max(F.unix_date("day"))
    ).first()
    window_count = (
        0 if first_day is None else max(last_day - first_day - lead_days + 2, 0)
    )
    offset = F.unix_date("day") - F.lit(first_day)
    units = F.col("units")
    demand_deltas = F.stack(
        F.lit(2),
        F.greatest(offset - lead_days + 1, F.lit(0)),
        units,
        offset + 1,
        -units,
    )
    product_window = Window.partitionBy("product_id").orderBy("start")
    run_end = F.least(F.lead("start").over(product_window), F.lit(window_count))
    demand_runs = (
        daily_units.select("product_id", demand_deltas.alias("start", "change"))
        .filter(F.col("start") < window_count)
        .select(
            "product_id",
            F.sum("change").over(product_window).alias("demand"),
            (run_end - F.col("start")).alias("windows"),
        )
    )

    def count_windows_exceeding(threshold_col: str) -> Column:
        # Zero-demand windows before a product's first sale also exceed a negative threshold.
        exceeded_count = total("windows", F.col("demand") > F.col(threshold_col))
        return F.when(F.col(threshold_col) < 0, window_count).otherwise(exceeded_count)

    return (
        reorder_point(
            _stats_from_daily_demand(daily_units, products, min_days), lead_days
        )
        .join(demand_runs, "product_id", "left")
        .groupBy("product_id", "stock_units", "recommended_reorder_point")
        .agg(
            F.lit(window_count).cast("bigint").alias("window_count"),
            F.max("demand").alias("peak_demand"),
            count_windows_exceeding("stock_units").alias("windows_over_stock"),
            count_windows_exceeding("recommended_reorder_point").alias(
                "windows_over_reorder_point"
            ),
        )
    )
