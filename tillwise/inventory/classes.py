"""ABC/XYZ inventory classification by revenue contribution and demand variability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import week_end
from tillwise.functions.money import as_double, zero_if_null, safe_divide, total
from tillwise.operators.ranking import with_exclusive_prefix_sum
from tillwise.revenue.sales import drop_null_order_dates
from tillwise.sources.scratch import materialize


def inventory_classes(
    sales: DataFrame,
    products: DataFrame,
    value_thresholds: tuple[float, float] = (0.8, 0.95),
    demand_thresholds: tuple[float, float] = (0.5, 1.0),
) -> DataFrame:
    """Return each product's `value_class` and `demand_class` with the underlying metrics.

    `share_before` is the cumulative revenue share of higher-ranked products. `variation` is the
    coefficient of variation of weekly units over all weeks from the shop's first sale to its last.
    Products with a null metric are assigned to the last class (C or Z).
    """
    units = F.col("units").cast("decimal(18,0)")
    sales_stats = (
        drop_null_order_dates(sales)
        .groupBy("product_id", week_end("order_date").alias("week"))
        .agg(F.sum("quantity").alias("units"), total("line_amount").alias("revenue"))
        .groupBy("product_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(units).alias("sold"),
            F.sum(units * units).alias("squares"),
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
        )
    )
    stats = products.select("product_id").join(sales_stats, "product_id", "left")
    stats = materialize(
        stats.withColumn("revenue", zero_if_null("revenue")), "product-trade"
    )
    (span_days,) = stats.agg(
        F.datediff(F.max("last_week"), F.min("first_week"))
    ).first()
    num_weeks = (span_days or 0) // 7 + 1
    squared_sum = F.col("sold") * F.col("sold")
    variation = F.sqrt(
        safe_divide(num_weeks * F.col("squares") - squared_sum, squared_sum)
    )
    cumulative_share = F.when(F.col("whole") > 0, safe_divide("before", "whole"))
    sort_keys = [F.desc("revenue"), "product_id"]
    return with_exclusive_prefix_sum(
        stats, sort_keys, "revenue", "before", "whole"
    ).select(
        "product_id",
        as_double("revenue").alias("revenue"),
        cumulative_share.alias("share_before"),
        _assign_class(cumulative_share, value_thresholds, "ABC").alias("value_class"),
        variation.alias("variation"),
        _assign_class(variation, demand_thresholds, "XYZ").alias("demand_class"),
    )


def _assign_class(
    metric: Column, thresholds: tuple[float, float], labels: str
) -> Column:
    cases = (
        F.when(F.round(metric, 9) < bound, label)
        for bound, label in zip(thresholds, labels)
    )
    return F.coalesce(*cases, F.lit(labels[-1]))
