"""Compute session conversion from streams of web sessions and orders.

A direct join would pair every session of a high-volume customer with each of their orders.
However, a session converts within 24 hours if and only if the customer's last order that day is
at or after the session start, or their first order the next day is at most 24 hours after it.
Orders are therefore pre-aggregated to those two timestamps and joined on customer and day.
Including the day in the join key also reduces skew from high-volume customers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.dates import as_date
from tillwise.functions.money import safe_divide, total
from tillwise.operators.keys import build_key_range_predicate
from tillwise.sources.partitions import month_partition
from tillwise.streaming.runtime import (
    MicroBatch,
    StreamJob,
    union_with_is_new_flag,
    deduplicate_new_rows,
)

_SESSION_COLUMNS = ["session_id", "customer_id", "session_date", "device"]
_JOIN_KEY = ["customer_id", "day"]
_GROUP_KEY = ["session_day", "device"]
_DELTA_SCHEMA = (
    "session_day date, device string, session_count bigint, converted_sessions bigint"
)


def session_conversion_job(
    sessions: DataFrame, orders: DataFrame, folder: str
) -> StreamJob:
    """Build a job that tracks the 24-hour session-to-order conversion rate per day and device."""
    job = StreamJob(sessions.sparkSession, folder)
    events = (
        sessions.select(*_SESSION_COLUMNS)
        .dropna(subset=["session_id", "session_date"])
        .unionByName(
            orders.select("customer_id", "order_date").dropna(),
            allowMissingColumns=True,
        )
        .withColumn(
            "day",
            F.unix_date(F.coalesce(as_date("session_date"), as_date("order_date"))),
        )
    )
    conversion_stats = (
        job.append_batches(
            "gains",
            events,
            _compute_conversion_deltas,
            StructType.fromDDL(_DELTA_SCHEMA),
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            *(
                total(name).alias(name)
                for name in ("session_count", "converted_sessions")
            )
        )
        .withColumn(
            "conversion_rate", safe_divide("converted_sessions", "session_count")
        )
    )
    job.upsert(conversion_stats, _GROUP_KEY, month_partition("session_day"))
    return job


def _compute_conversion_deltas(batch: MicroBatch) -> DataFrame:
    """Count a micro-batch's new sessions and newly converted sessions per day and device."""
    day, is_new = F.col("day"), F.col("is_new")
    # New orders can convert previous-day sessions, and new sessions can match next-day orders.
    day_filter = build_key_range_predicate(
        batch.rows.select(F.explode(F.array(day - 1, day, day + 1)).alias("day"))
    )
    sessions = batch.rows.dropna(subset="session_id").select(*_SESSION_COLUMNS, "day")
    orders = batch.rows.dropna(subset="order_date").select(*_JOIN_KEY, "order_date")
    existing_sessions = batch.earlier("visits", sessions).filter(day_filter)
    existing_orders = batch.earlier("orders", orders).filter(day_filter)
    new_sessions = batch.append(
        "visits", deduplicate_new_rows(sessions, existing_sessions, sessions.columns)
    )
    order_bounds = (
        union_with_is_new_flag(existing_orders, batch.append("orders", orders))
        .withColumn("days_later", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("customer_id", (day - F.col("days_later")).alias("day"))
        .agg(
            *_nearest_order_aggs("now", F.lit(True)),
            *_nearest_order_aggs("before", ~is_new),
        )
    )
    is_newly_converted = _is_converted("now") & (is_new | ~_is_converted("before"))
    return (
        union_with_is_new_flag(existing_sessions, new_sessions)
        .join(order_bounds, _JOIN_KEY, "left")
        .groupBy(F.date_from_unix_date(day).alias("session_day"), "device")
        .agg(
            F.count_if(is_new).alias("session_count"),
            F.count_if(is_newly_converted).alias("converted_sessions"),
        )
        .filter("session_count > 0 OR converted_sessions > 0")
    )


def _nearest_order_aggs(suffix: str, condition: Column) -> list[Column]:
    """Build aggregates for the last same-day and first next-day order matching `condition`."""
    order_time = F.when(condition, F.col("order_date"))
    is_same_day = F.col("days_later") == 0
    return [
        F.max(F.when(is_same_day, order_time)).alias(f"that_day_{suffix}"),
        F.min(F.when(~is_same_day, order_time)).alias(f"next_day_{suffix}"),
    ]


def _is_converted(suffix: str) -> Column:
    session_start = F.col("session_date")
    same_day_order = F.col(f"that_day_{suffix}")
    next_day_order = F.col(f"next_day_{suffix}")
    return (
        (same_day_order >= session_start)
        | (next_day_order - session_start <= timedelta(days=1))
    ).eqNullSafe(True)
