"""Forecast each product's unit demand over the next lead time.

Most products have sales too sparse to forecast from the previous period alone. Demand is therefore
decomposed into total shop volume, which captures trend and seasonality, and the product's share
of it. The share blends short and long lookback windows, with weights fitted by regression on all
earlier periods. Each period is one lead time long; period 0 is the forecast period and period 1
is the one before it.
"""

from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date
from tillwise.functions.money import zero_if_null
from tillwise.inventory.demand import LEAD_DAYS
from tillwise.operators.learning import fit_blend
from tillwise.revenue.sales import drop_null_order_dates
from tillwise.sources.scratch import materialize

_LOOKBACK_PERIODS = (1, 4, 13, 52)


def product_demand_model(
    sales: DataFrame,
    products: DataFrame,
    cutoff: date = date(2024, 12, 18),
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Return predicted and actual units for `lead_days` from `cutoff`, per product sold before it.

    `predicted_units` uses only sales before `cutoff`. It is the median of a Poisson distribution
    with the forecast mean, which minimises expected absolute error.
    """
    period = F.ceil(F.datediff(F.lit(cutoff), as_date("order_date")) / lead_days)
    period_sales = materialize(
        drop_null_order_dates(sales)
        .groupBy("product_id", period.alias("period"))
        .agg(F.sum("quantity").alias("sold"))
        .join(products, "product_id", "left_semi"),
        "period-sales",
    )
    volumes = Counter(
        dict(period_sales.filter("period > 0").groupBy("period").sum("sold").collect())
    )
    volumes[0] = _forecast_total_volume(volumes, lead_days)
    features = materialize(_build_lookback_features(period_sales), "demand-histories")
    forecasts = [_forecast_from_share(length, volumes) for length in _LOOKBACK_PERIODS]
    baseline = forecasts[-1]
    training_data = features.filter((F.col("target") > 0) & (baseline > 0))
    # Count variance grows with the mean, so downweight best sellers or they would dominate the fit.
    mean_units = fit_blend(
        training_data, forecasts, F.col("units"), weight=1 / (1 + baseline)
    )
    if mean_units is None:
        mean_units = baseline
    return features.filter(F.col("target") == 0).select(
        "product_id",
        F.col("last_1").alias("previous_units"),
        F.col("units").alias("actual_units"),
        F.floor(F.greatest(mean_units, F.lit(0.0)) + 1 / 3)
        .cast("double")
        .alias("predicted_units"),
    )


def _build_lookback_features(period_sales: DataFrame) -> DataFrame:
    """Compute `units` and lookback totals per product for each period after its first sale."""
    units_by_period = F.map_from_entries(F.collect_list(F.struct("period", "sold")))
    product_window = Window.partitionBy("product_id").orderBy("target")
    lookback_cols = {
        f"last_{n}": zero_if_null(F.sum("units").over(product_window.rowsBetween(1, n)))
        for n in _LOOKBACK_PERIODS
    }
    return (
        # A product has at most one row per period, so group size is bounded by the period count.
        period_sales.groupBy("product_id")
        .agg(units_by_period.alias("sold_in"), F.max("period").alias("first_period"))
        .filter(F.col("first_period") > 0)
        .withColumn("target", F.explode(F.sequence(F.lit(0), "first_period")))
        .withColumn("units", zero_if_null(F.try_element_at("sold_in", "target")))
        .withColumns(lookback_cols)
        .filter(F.col("target") < F.col("first_period"))
        .select("product_id", F.col("target").cast("int"), "units", *lookback_cols)
    )


def _forecast_from_share(length: int, volumes: Counter) -> Column:
    """Forecast a product's units from its share of total volume over the last `length` periods."""
    scales = (
        volumes[target]
        / max(1, sum(volumes[target + lag] for lag in range(1, length + 1)))
        for target in range(max(volumes) + 1)
    )
    return F.expr(
        f"last_{length} * array({', '.join(f'{scale}D' for scale in scales)})[target]"
    )


def _forecast_total_volume(volumes: Counter, lead_days: int) -> float:
    """Forecast shop volume as the trailing mean, scaled by last year's seasonal factor if known."""

    def trailing_mean(period: int) -> float:
        return (volumes[period + 1] + volumes[period + 2]) / 2

    seasonal_lag = round(365 / lead_days)
    if not (volumes[seasonal_lag] and volumes[seasonal_lag + 2]):
        return trailing_mean(0)
    return trailing_mean(0) * volumes[seasonal_lag] / trailing_mean(seasonal_lag)
