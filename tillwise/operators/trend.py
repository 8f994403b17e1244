"""Linear trends for time series, fitted per group.

A series has one row per period, so every window is bounded by the number of calendar periods.
Periods are indexed in order from 0, and missing periods are skipped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

Z_95 = 1.96


def predict_at(index: Column) -> Column:
    return F.col("intercept") + F.col("slope") * index


def _index_series(
    series: DataFrame, order_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    index = F.row_number().over(Window.partitionBy(*by).orderBy(order_col)) - 1
    actual = F.col(value_col).cast("double")
    return series.select(*by, order_col, index.alias("index"), actual.alias("actual"))


def _with_linear_fit(indexed_df: DataFrame, window: WindowSpec) -> DataFrame:
    return indexed_df.withColumns(
        {
            "slope": F.regr_slope("actual", "index").over(window),
            "intercept": F.regr_intercept("actual", "index").over(window),
        }
    )


def _squared_error() -> Column:
    return F.pow(F.col("actual") - predict_at(F.col("index")), 2)


def _residual_std(ss_residual: Column, point_count: Column) -> Column:
    return F.sqrt(ss_residual / F.greatest(point_count - 2, F.lit(1)))


def linear_trend(
    series: DataFrame, order_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit least squares per group, returning point_count, intercept, slope, r_squared, resid_std.

    Squared residuals are summed directly, because the sum-of-squares shortcut loses all precision
    on a close fit. Fit statistics are null with fewer than two points, and r_squared is null for
    a constant series.
    """
    fitted_df = _with_linear_fit(
        _index_series(series, order_col, value_col, by), Window.partitionBy(*by)
    )
    point_count = F.count("*")
    ss_residual = F.sum(_squared_error())
    ss_total = F.when(
        F.min("actual") < F.max("actual"), F.var_pop("actual") * point_count
    )
    return fitted_df.groupBy(*by).agg(
        point_count.alias("point_count"),
        F.max("intercept").alias("intercept"),
        F.max("slope").alias("slope"),
        (1 - F.try_divide(ss_residual, ss_total)).alias("r_squared"),
        _residual_std(ss_residual, point_count).alias("resid_std"),
    )


def trend_forecast(
    series: DataFrame, order_col: str, value_col: str, horizon: int = 2, z: float = Z_95
) -> DataFrame:
    """Fit a linear trend to a monthly series and extrapolate it `horizon` months ahead.

    Forecast rows get a band of +/- `z` residual standard deviations. Its width is constant, so it
    reflects historical variation and is not a full prediction interval.
    """
    global_window = Window.partitionBy()
    point_count = F.count("*").over(global_window)
    band = z * _residual_std(F.sum(_squared_error()).over(global_window), point_count)
    steps = F.when(F.col("index") == point_count - 1, horizon).otherwise(0)
    months_ahead = F.col("ahead")
    fitted = predict_at(F.col("index") + months_ahead)
    return (
        _with_linear_fit(_index_series(series, order_col, value_col, ()), global_window)
        .withColumns({"band": band, "steps": steps})
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), "steps")))
        .select(
            (F.col("index") + months_ahead).alias("month_index"),
            F.add_months(order_col, months_ahead).alias(order_col),
            F.when(months_ahead == 0, F.col("actual")).alias("actual"),
            fitted.alias("fitted"),
            F.when(months_ahead > 0, fitted - F.col("band")).alias("band_low"),
            F.when(months_ahead > 0, fitted + F.col("band")).alias("band_high"),
        )
    )


def one_step_forecasts(
    series: DataFrame,
    order_col: str,
    value_col: str,
    by: Sequence[str] = (),
    z: float = Z_95,
) -> DataFrame:
    """Compute each period's one-step-ahead `forecast` and `band` from a fit on all earlier periods.

    No refitting is needed: a fit's residual sum of squares equals the running sum of the weighted
    squared errors of the preceding forecasts (Brown, Durbin and Evans, 1975).
    """
    expanding_window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n = F.col("index").cast("double")
    weighted_error = _squared_error() * n * (n - 1) / ((n + 1) * (n + 2))
    return _with_linear_fit(
        _index_series(series, order_col, value_col, by), expanding_window
    ).select(
        *by,
        order_col,
        "index",
        "actual",
        predict_at(n).alias("forecast"),
        (z * _residual_std(F.sum(weighted_error).over(expanding_window), n)).alias(
            "band"
        ),
    )
