"""Session conversion rates and last-touch order attribution."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import elapsed_seconds
from tillwise.functions.money import (
    as_double,
    as_decimal,
    zero_if_null,
    safe_divide,
    total,
)
from tillwise.operators.asof import asof_join
from tillwise.operators.keys import distinct_keys, with_membership
from tillwise.revenue.sales import order_totals

DEVICES = ("desktop", "mobile", "tablet", "tv")


def session_conversion(
    sessions: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return the share of sessions whose customer purchased at any time, by country and device."""
    return conversion_from_visit_counts(visit_counts(sessions), customers, sales)


def visit_counts(sessions: DataFrame) -> DataFrame:
    """Count sessions per customer and device, excluding rows where either is null."""
    valid_sessions = sessions.filter(F.isnotnull("customer_id") & F.isnotnull("device"))
    return valid_sessions.groupBy("customer_id", "device").count()


def conversion_from_visit_counts(
    session_counts: DataFrame, customers: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute `session_conversion` from `visit_counts`, which may be partially aggregated."""
    customer_countries = customers.select("customer_id", "country").dropna()
    buyer_ids = distinct_keys(sales, "customer_id")
    flagged_customers = with_membership(
        customer_countries, buyer_ids, "customer_id", "bought"
    )
    return (
        session_counts.join(flagged_customers, "customer_id")
        .groupBy("country", "device")
        .agg(
            F.sum("count").alias("session_count"),
            total("count", F.col("bought")).alias("buyer_sessions"),
        )
        .withColumn("conversion_rate", safe_divide("buyer_sessions", "session_count"))
    )


def conversion_matrix(
    conversion: DataFrame, devices: Sequence[str] | None = None
) -> DataFrame:
    """Pivot `session_conversion` by device (all devices by default), leaving empty cells null."""
    by_country = conversion.groupBy("country")
    return by_country.pivot("device", devices and list(devices)).max("conversion_rate")


def attribute_orders(
    orders: DataFrame,
    sessions: DataFrame,
    items: DataFrame,
    window: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return each order's gross value and the customer's last session in the preceding `window`."""
    attributed_orders = asof_join(
        orders.select("order_id", "customer_id", "order_date"),
        sessions.select("customer_id", "session_date", "session_id", "device"),
        "customer_id",
        "order_date",
        "session_date",
        window,
    )
    return attributed_orders.join(order_totals(items), "order_id", "left").select(
        "order_id",
        "session_id",
        "device",
        elapsed_seconds(F.col("session_date"), F.col("order_date")).alias(
            "seconds_before"
        ),
        as_double(zero_if_null("line_amount")).alias("order_gross"),
    )


def device_revenue(attributed_orders: DataFrame) -> DataFrame:
    """Aggregate `attribute_orders` by device; `visited` is false for unattributed orders."""
    revenue = F.sum(as_decimal("order_gross"))
    has_session = F.col("session_id").isNotNull().alias("visited")
    return attributed_orders.groupBy(has_session, "device").agg(
        F.count("*").alias("order_count"),
        as_double(revenue).alias("revenue"),
        safe_divide(revenue, F.count("*")).alias("avg_order_value"),
        F.avg("seconds_before").alias("avg_seconds_before"),
    )
