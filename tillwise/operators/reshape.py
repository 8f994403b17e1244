"""Reshaping helpers for small, already aggregated results."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, using a balanced tree to reduce planning time."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    return union_all(dfs[: len(dfs) // 2]).unionByName(union_all(dfs[len(dfs) // 2 :]))


def fill_periods(series: DataFrame, period_col: str, interval: str) -> DataFrame:
    """Add a row of nulls for each missing period in a time series with one row per period.

    `interval` is the period length, such as `1 month`. The added `observed` column is false on
    the new rows. The series is small (bounded by the calendar) and is read only once.
    """
    start = F.col(period_col)
    last_day = F.coalesce(
        F.date_sub(F.lead(period_col).over(Window.orderBy(period_col)), 1), start
    )
    periods = F.sequence(start, F.col("_last_day"), F.expr(f"INTERVAL {interval}"))
    is_observed = F.col("_period") == start
    value_cols = [name for name in series.columns if name != period_col]
    return (
        series.withColumn("_last_day", last_day)
        .withColumn("_period", F.explode(periods))
        .select(
            F.col("_period").alias(period_col),
            *(F.when(is_observed, F.col(name)).alias(name) for name in value_cols),
            is_observed.alias("observed"),
        )
    )


def unpivot_metrics(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot all columns except `id_cols` into (metric, value) rows."""
    metrics = [name for name in df.columns if name not in id_cols]
    cast_df = df.select(*id_cols, *(F.col(name).cast("double") for name in metrics))
    return cast_df.unpivot(list(id_cols), metrics, "metric", "value")
