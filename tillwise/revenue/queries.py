"""Revenue jobs that run on a directory of raw tables. Order lines are deduplicated.

Jobs that write tables take an `out_dir`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning.deliveries import get_accepted_rows, parse_deliveries
from tillwise.cleaning.shop import CleanedShop
from tillwise.cleaning.tables import deduplicate_order_lines
from tillwise.operators.tidy import cast_to_double
from tillwise.revenue import (
    anomalies,
    costs,
    discounts,
    forecast,
    margins,
    scorecard,
    series,
)
from tillwise.revenue.sales import FACT_COLUMNS, sales_lines, drop_null_order_ids
from tillwise.sources.store import OutputFolder


def sales_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sales fact table: one row per sale with its customer, date and amount."""
    shop = CleanedShop(spark, data_dir)
    lines = deduplicate_order_lines(drop_null_order_ids(shop.items))
    sales = sales_lines(lines, shop.orders).select(*FACT_COLUMNS)
    return OutputFolder(spark, out_dir).save(
        "sales", cast_to_double(sales, "line_amount")
    )


def category_month_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a category-by-month revenue pivot table and return it in long format."""
    shop = CleanedShop(spark, data_dir)
    pivoted = series.category_month_pivot(shop.lines, shop.orders, shop.products)
    return series.unpivot_by_month(
        OutputFolder(spark, out_dir).save("category_month_pivot", pivoted)
    )


def rolling_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with a rolling mean over 30 trading days to show seasonality."""
    return series.rolling_revenue(CleanedShop(spark, data_dir).order_sales)


def monthly_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from the first sale to the last, including months without sales."""
    monthly_revenue = series.monthly_revenue(
        CleanedShop(spark, data_dir).order_sales, fill_gaps=True
    )
    return cast_to_double(monthly_revenue, "revenue")


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean revenue per calendar month across years, with the peak month flagged."""
    return series.seasonality_profile(CleanedShop(spark, data_dir).order_sales)


def revenue_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of monthly revenue and its goodness of fit."""
    return forecast.revenue_trend(CleanedShop(spark, data_dir).order_sales)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, its trend line and a two-month forecast with an error band."""
    return forecast.revenue_forecast(CleanedShop(spark, data_dir).order_sales)


def product_revenue_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a trend and a two-month forecast for every product sold in at least three months."""
    return forecast.product_forecasts(CleanedShop(spark, data_dir).sales)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each category's past monthly revenue fell within its forecast's error band."""
    shop = CleanedShop(spark, data_dir)
    return forecast.forecast_backtest(shop.sales, shop.products)


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories sorted by margin after discounts and returns, highest first."""
    shop = CleanedShop(spark, data_dir)
    return margins.category_margin(shop.lines, shop.orders, shop.products)


def gross_vs_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much revenue is overstated when returns are excluded."""
    shop = CleanedShop(spark, data_dir)
    return margins.gross_vs_net(shop.lines, shop.orders)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and cleaned revenue step by step for each category."""
    shop = CleanedShop(spark, data_dir)
    return margins.revenue_bridge(shop.items, shop.orders, shop.products)


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, net revenue and margin by year, country and category, with subtotals."""
    shop = CleanedShop(spark, data_dir)
    return margins.margin_rollup(shop.items, shop.orders, shop.products, shop.customers)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of assortment planning metrics per product."""
    shop = CleanedShop(spark, data_dir)
    return scorecard.product_scorecard(
        shop.stocked_products, shop.lines, shop.orders, shop.reviews
    )


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each category's daily revenue relative to the previous 30 days.

    Typical causes are promotions, outages and missing data loads.
    """
    shop = CleanedShop(spark, data_dir)
    return anomalies.unusual_sales_days(shop.sales, shop.products)


def _cost_history(shop: CleanedShop) -> DataFrame:
    return costs.cost_history(get_accepted_rows(parse_deliveries(shop.drops)))


def supplier_cost_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each SKU's SCD Type 2 cost history for point-in-time lookups."""
    history = _cost_history(CleanedShop(spark, data_dir))
    return OutputFolder(spark, out_dir).save("supplier_cost_history", history)


def cost_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of supplier cost changes on profit and count lines sold at a loss."""
    shop = CleanedShop(spark, data_dir)
    return costs.cost_change_impact(
        shop.sales, shop.products, _cost_history(shop), shop.items
    )


def discount_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of discounts and their estimated effect on units sold, per category."""
    shop = CleanedShop(spark, data_dir)
    return discounts.discount_effect(shop.sales, shop.products)
