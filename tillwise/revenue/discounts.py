"""The cost of discounts and their effect on units sold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.functions.money import as_double, safe_divide
from tillwise.operators.skew import lookup
from tillwise.revenue.sales import (
    drop_null_categories,
    drop_null_order_dates,
    with_category,
)
from tillwise.sources.scratch import materialize

_PERCENT = 100


def discount_effect(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's discount cost, `slope` of units on discount, and its standard error.

    The regression uses product-month fixed effects (one intercept per group) to control for
    product popularity and seasonality. The slope is null if the discount does not vary within
    any group.
    """
    moments = materialize(
        with_category(_group_moments(sales), drop_null_categories(products)), "groups"
    )
    line_count, xx, xy, yy = map(F.col, ("line_count", "xx", "xy", "yy"))
    pooled_sxx = F.sum(xx / line_count)
    slopes = moments.groupBy("category").agg(
        safe_divide(F.sum(xy / line_count), pooled_sxx).alias("slope")
    )
    # Sum each group's own squared residuals and those due to its deviation from the pooled slope.
    # This avoids catastrophic cancellation between two large totals, so a perfect fit gives 0.
    scaled_rss = (
        F.greatest(xx * yy - xy * xy, F.lit(0.0)) + (xy - F.col("slope") * xx) ** 2
    )
    rss = F.sum(F.coalesce(safe_divide(scaled_rss, xx), yy) / line_count)
    degrees_of_freedom = F.sum(line_count) - F.count("*") - 1
    return (
        lookup(moments, slopes, "category")
        .groupBy("category")
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "discounted_lines")),
            as_double(F.sum("discount_cost")).alias("discount_cost"),
            F.count("*").alias("group_count"),
            (_PERCENT * F.max("slope")).alias("slope"),
            (
                _PERCENT * F.sqrt(safe_divide(rss, degrees_of_freedom * pooled_sxx))
            ).alias("slope_error"),
        )
    )


def _group_moments(sales: DataFrame) -> DataFrame:
    """Compute centred sums of products of discount (x) and units (y) per product and month.

    The sums are scaled by the group's line count, which makes them exact integers, so a group
    with a constant discount has exactly zero variance.
    """
    x = F.col("discount") * _PERCENT
    y = F.col("quantity").cast("decimal(10,0)")

    def scaled_comoment(left: Column, right: Column) -> Column:
        return as_double(
            F.count("*") * F.sum(left * right) - F.sum(left) * F.sum(right)
        )

    return (
        drop_null_order_dates(sales)
        .dropna(subset=["unit_price", "discount"])
        .groupBy("product_id", month_start("order_date").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("discount") > 0).alias("discounted_lines"),
            F.expr("sum(quantity * unit_price * discount) AS discount_cost"),
            scaled_comoment(x, x).alias("xx"),
            scaled_comoment(x, y).alias("xy"),
            scaled_comoment(y, y).alias("yy"),
        )
    )
