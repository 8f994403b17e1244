"""Gross revenue time series.

`sales` is the output of `sales_lines` or the cheaper `order_sales`. It is aggregated by day or
month before any window function runs, so window size depends on the date range, not data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date, month_label, month_start
from tillwise.functions.money import (
    as_double,
    round_to_cents,
    is_return,
    line_amount,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.reshape import fill_periods
from tillwise.revenue.sales import (
    drop_null_categories,
    drop_null_order_dates,
    with_category,
    join_orders,
)
from tillwise.sources.schemas import quoted
from tillwise.sources.scratch import materialize


def monthly_totals(sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the exact `revenue` of every month with sales, grouped by `group_cols`."""
    return (
        drop_null_order_dates(sales)
        .groupBy(*group_cols, month_start("order_date").alias("month_start"))
        .agg(total("line_amount").alias("revenue"))
    )


def monthly_category_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return `monthly_totals` per category, aggregating by product and month before the join."""
    return (
        with_category(
            monthly_totals(sales, ["product_id"]), drop_null_categories(products)
        )
        .groupBy("category", "month_start")
        .agg(F.sum("revenue").alias("revenue"))
    )


def monthly_revenue(sales: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Return exact monthly revenue. `fill_gaps` adds missing months as 0 and an `observed` flag."""
    totals = monthly_totals(sales)
    if not fill_gaps:
        return totals
    return fill_periods(totals, "month_start", "1 month").withColumn(
        "revenue", zero_if_null("revenue")
    )


def rolling_revenue(sales: DataFrame, n: int = 30) -> DataFrame:
    """Return revenue per trading day and its rolling mean over the last `n` trading days.

    The mean is null until `n` days are available.
    """
    window = Window.orderBy("sale_date").rowsBetween(1 - n, Window.currentRow)
    rolling_mean = F.when(
        F.count("*").over(window) == n, as_double(F.sum("gross").over(window)) / n
    )
    return (
        drop_null_order_dates(sales)
        .groupBy(as_date("order_date").alias("sale_date"))
        .agg(total("line_amount").alias("gross"))
        .select(
            "sale_date",
            as_double("gross").alias("revenue"),
            rolling_mean.alias("rolling_mean"),
        )
    )


def seasonality_profile(sales: DataFrame) -> DataFrame:
    """Return mean revenue per calendar month and flag the peak. Months without sales count as 0."""
    rank_window = Window.orderBy(F.desc("mean_revenue"), "calendar_month")
    return (
        monthly_revenue(sales, fill_gaps=True)
        .groupBy(F.month("month_start").alias("calendar_month"))
        .agg(
            F.count("*").alias("year_count"),
            safe_divide(F.sum("revenue"), F.count("*")).alias("mean_revenue"),
        )
        .withColumn("is_peak", F.row_number().over(rank_window) == 1)
    )


def category_month_pivot(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot revenue to a row per category and a column per month.

    Returns and lines without an order date are excluded. The columns are `months`, formatted as
    `yyyy-MM`, or all months in the data by default. Missing values are filled with 0.
    """
    sales = (
        join_orders(items, orders)
        .filter(~is_return())
        .withColumn("line_amount", line_amount())
    )
    totals = monthly_category_totals(sales, products)
    # Inferring the pivot values takes an extra pass, so materialize to avoid rescanning the lines.
    return pivot_by_month(
        materialize(totals, "cells") if months is None else totals, months
    )


def pivot_by_month(totals: DataFrame, months: Sequence[str] | None = None) -> DataFrame:
    """Compute `category_month_pivot` from the `monthly_totals` of each category."""
    formatted = totals.select(
        "category",
        month_label("month_start").alias("month"),
        round_to_cents("revenue").alias("revenue"),
    )
    pivoted = (
        formatted.groupBy("category")
        .pivot("month", months and list(months))
        .sum("revenue")
    )
    return pivoted.fillna(0.0)


def unpivot_by_month(pivoted: DataFrame) -> DataFrame:
    """Unpivot a wide table to one row per category and month, including months without sales."""
    months = pivoted.columns[1:]
    revenue_by_month = F.map_from_arrays(
        F.lit(months).cast("array<string>"),
        F.array(*map(quoted, months)).cast("array<double>"),
    )
    return pivoted.select(
        "category", F.explode(revenue_by_month).alias("year_month", "revenue")
    )
