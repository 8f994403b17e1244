"""Outlier detection on daily revenue per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date
from tillwise.functions.money import as_double, as_decimal, zero_if_null, total
from tillwise.revenue.sales import (
    drop_null_categories,
    drop_null_order_dates,
    with_category,
)
from tillwise.sources.scratch import materialize


def unusual_sales_days(
    sales: DataFrame,
    products: DataFrame,
    lookback_days: int = 30,
    iqr_multiplier: float = 1.5,
) -> DataFrame:
    """Return days with revenue more than `iqr_multiplier` IQRs outside the trailing quartiles.

    Each category's series runs from its first sale to the last sale in any category, with missing
    days filled with 0. Days with less than `lookback_days` of history are skipped. The comparison
    uses exact decimals.
    """
    daily_revenue = materialize(
        drop_null_order_dates(sales)
        .groupBy("product_id", as_date("order_date").alias("sale_date"))
        .agg(total("line_amount").alias("revenue"))
        .transform(with_category, drop_null_categories(products))
        .groupBy("category", "sale_date")
        .agg(as_decimal(F.sum("revenue")).alias("revenue")),
        "category-days",
    )
    (last_day,) = daily_revenue.agg(F.max("sale_date")).first()
    date_range = F.sequence(F.min("sale_date"), F.lit(last_day).cast("date"))
    lookback_window = (
        Window.partitionBy("category")
        .orderBy("sale_date")
        .rowsBetween(-lookback_days, -1)
    )
    q1 = _quartile(1, lookback_days)
    q3 = _quartile(3, lookback_days)
    revenue = F.col("revenue")
    fence_offset = (q3 - q1) * F.expr(f"{iqr_multiplier}BD")
    direction = F.when(revenue < q1 - fence_offset, "low").when(
        revenue > q3 + fence_offset, "high"
    )
    return (
        daily_revenue.groupBy("category")
        .agg(F.explode(date_range).alias("sale_date"))
        .join(daily_revenue, ["category", "sale_date"], "left")
        .withColumn("revenue", zero_if_null("revenue"))
        .withColumn(
            "recent", F.sort_array(F.collect_list("revenue").over(lookback_window))
        )
        .filter((F.size("recent") == lookback_days) & direction.isNotNull())
        .select(
            "category",
            "sale_date",
            as_double(revenue).alias("revenue"),
            as_double(q1 - fence_offset).alias("lower_fence"),
            as_double(q3 + fence_offset).alias("upper_fence"),
            direction.alias("direction"),
        )
    )


def _quartile(quartile: int, window_size: int) -> Column:
    index, remainder = divmod(quartile * (window_size - 1), 4)
    low = F.get("recent", index)
    high = F.get("recent", min(index + 1, window_size - 1))
    return low + (high - low) * F.expr(f"{remainder / 4}BD")
