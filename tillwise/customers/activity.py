"""Active customer counts and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date, start_of_day, month_index, week_end
from tillwise.functions.money import as_double, zero_if_null, safe_divide
from tillwise.operators.reshape import fill_periods
from tillwise.revenue.sales import drop_null_order_dates
from tillwise.revenue.series import monthly_totals

GRAINS = ("week", "month", "quarter", "year")
# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def weekly_active_customers(orders: DataFrame) -> DataFrame:
    """Return the exact distinct count of ordering customers per week, with 0 for empty weeks."""
    return _fill_missing_weeks(
        _customer_weeks(orders).groupBy("week_end").agg(F.count_distinct("customer_id"))
    )


def update_weekly_counts(
    weekly: DataFrame, processed_orders: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Incrementally update the `weekly_active_customers` counts with `new_orders`.

    `processed_orders` holds the orders already counted in `weekly`. It is read only from the
    earliest affected week onward.
    """
    incoming = _customer_weeks(new_orders)
    (start_date,) = incoming.agg(F.date_sub(F.min("week_end"), 6)).first()
    recent = processed_orders.filter(
        F.col("order_date") >= start_of_day(start_date or date.max)
    )
    newly_active = incoming.distinct().subtract(_customer_weeks(recent).distinct())
    increments = newly_active.select(
        "week_end", F.isnotnull("customer_id").cast("long")
    )
    return _fill_missing_weeks(
        weekly.union(increments).groupBy("week_end").sum("active_customers")
    )


def _customer_weeks(orders: DataFrame) -> DataFrame:
    return drop_null_order_dates(orders).select(
        week_end("order_date").alias("week_end"), "customer_id"
    )


def _fill_missing_weeks(counts: DataFrame) -> DataFrame:
    filled = fill_periods(counts.toDF("week_end", "customers"), "week_end", "7 days")
    return filled.select(
        "week_end", zero_if_null("customers").alias("active_customers")
    )


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute daily order counts and HyperLogLog customer sketches, skipping null customer IDs."""
    return (
        orders.dropna(subset=["order_date", "customer_id"])
        .groupBy(as_date("order_date").alias("order_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def active_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates for every week, month, quarter and year."""
    period_starts = [F.trunc("order_day", grain).alias(grain) for grain in GRAINS]
    return (
        sketches.select("order_count", "customers", *period_starts)
        .unpivot(["order_count", "customers"], list(GRAINS), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "active_customers"
            ),
        )
    )


def cohort_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Sales are pre-aggregated by customer and month, which bounds the partitions of both windows.
    """
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_index("month_start") - month_index("cohort_month")
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_totals(sales, ["customer_id"])
        .join(customers.select("customer_id"), "customer_id")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            as_double(F.sum("revenue")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            safe_divide("active_customers", cohort_size).alias("retention"),
            "revenue",
        )
    )
