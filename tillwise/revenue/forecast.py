"""Linear trends, forecasts and backtests of monthly gross revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.trend import (
    Z_95,
    predict_at,
    linear_trend,
    one_step_forecasts,
    trend_forecast,
)
from tillwise.revenue.series import monthly_category_totals, monthly_totals

# Forecast errors below this many dollars are treated as floating-point noise.
_NOISE_THRESHOLD = 0.001


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Fit a linear trend to months with sales; return one row of coefficients and fit metrics."""
    fit = linear_trend(monthly_totals(sales), "month_start", "revenue")
    return fit.withColumnRenamed("point_count", "month_count")


def revenue_forecast(sales: DataFrame, horizon: int = 2) -> DataFrame:
    return trend_forecast(monthly_totals(sales), "month_start", "revenue", horizon)


def product_forecasts(
    sales: DataFrame, horizon: int = 2, min_months: int = 3
) -> DataFrame:
    """Fit a trend and forecast `horizon` months per product sold in `min_months` or more months."""
    month_count = F.col("point_count")
    series = monthly_totals(
        sales.filter(F.col("product_id").isNotNull()), ["product_id"]
    )
    return (
        linear_trend(series, "month_start", "revenue", ["product_id"])
        .filter(month_count >= min_months)
        .select(
            "product_id",
            month_count.alias("month_count"),
            "intercept",
            "slope",
            *(
                predict_at(month_count + step).alias(f"forecast_{step + 1}")
                for step in range(horizon)
            ),
            (Z_95 * F.col("resid_std")).alias("band"),
        )
    )


def forecast_backtest(
    sales: DataFrame, products: DataFrame, min_history: int = 12
) -> DataFrame:
    """Compare monthly category revenue with one-step-ahead forecasts fitted on earlier months."""
    series = monthly_category_totals(sales, products)
    within_band = (
        F.abs(F.col("actual") - F.col("forecast")) <= F.col("band") + _NOISE_THRESHOLD
    )
    return (
        one_step_forecasts(series, "month_start", "revenue", ["category"])
        .filter(F.col("index") >= min_history)
        .select(
            "category",
            "month_start",
            "actual",
            "forecast",
            "band",
            within_band.alias("within_band"),
        )
    )
