"""A skew-tolerant as-of join that avoids generating candidate row pairs."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day, elapsed_seconds
from tillwise.operators.skew import hot_keys, lookup

_EPOCH = date(1970, 1, 1)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tolerance: timedelta | None = None,
    slice_length: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    If set, `tolerance` limits the lookback, with both bounds inclusive. Ties between right rows are
    broken by the highest values of their other columns, in order. Null keys and times never match,
    and unmatched left rows get nulls. Time columns are timestamps without a time zone.

    Left rows (`probe`) and right rows (`offer`) are unioned into one timeline per key, which
    requires a single shuffle. Hot keys are further partitioned into time slices of `slice_length`.
    """
    payload_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]
    left_events = left.select(
        key, F.col(left_time).alias("time"), F.struct("*").alias("probe")
    )
    right_events = right.select(
        key, F.col(right_time).alias("time"), F.struct(*payload_cols).alias("offer")
    )
    events = left_events.unionByName(right_events, allowMissingColumns=True).dropna(
        subset=[key, "time"]
    )
    hot_key_values = hot_keys(events, key)
    is_hot = F.col(key).isin(hot_key_values)
    is_left = F.col("probe").isNotNull()
    matched = (
        events.filter(~is_hot)
        .withColumn("offer", _running_best_match([key], order=["time", is_left]))
        .filter(is_left)
    )
    if hot_key_values:
        hot_matches = _match_by_time_slice(events.filter(is_hot), key, slice_length)
        matched = matched.unionByName(
            lookup(left_events.filter(is_hot), hot_matches, [key, "time"])
        )
    if tolerance is not None:
        within_tolerance = F.col("time") - F.col("offer")[right_time] <= F.lit(
            tolerance
        )
        matched = matched.withColumn("offer", F.when(within_tolerance, F.col("offer")))
    unmatchable = left.filter(F.col(key).isNull() | F.col(left_time).isNull())
    return matched.select("probe.*", "offer.*").unionByName(
        unmatchable, allowMissingColumns=True
    )


def _running_best_match(
    by: list[str], order: list[Column | str], until: int = Window.currentRow
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, until)
    )
    return F.max("offer").over(window)


def _match_by_time_slice(
    events: DataFrame, key: str, slice_length: timedelta
) -> DataFrame:
    """Find the latest right row as of each distinct (key, time), sorting each slice separately.

    A slice needs only the latest right row from earlier slices, computed from an aggregate with
    one row per slice. That row is added to the slice with a null time, so it sorts first.
    """
    epoch_seconds = elapsed_seconds(start_of_day(_EPOCH), F.col("time"))
    best_per_timestamp = (
        events.groupBy(key, "time")
        .agg(F.max("offer").alias("offer"))
        .withColumn("slice", F.floor(epoch_seconds / slice_length.total_seconds()))
    )
    carry_forward = (
        best_per_timestamp.groupBy(key, "slice")
        .agg(F.max("offer").alias("offer"))
        .withColumn("offer", _running_best_match([key], order=["slice"], until=-1))
    )
    return (
        best_per_timestamp.unionByName(carry_forward, allowMissingColumns=True)
        .select(
            key,
            "time",
            _running_best_match([key, "slice"], order=["time"]).alias("offer"),
        )
        .dropna(subset="time")
    )
