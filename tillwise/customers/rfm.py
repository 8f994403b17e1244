"""Customer segmentation by recency, frequency and monetary value (RFM).

`order_sales` has one row per order with a sale; see `tillwise.revenue.sales.order_sales`.
`monetary` is kept as an exact decimal so that customers with equal spend get equal scores.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import start_of_day, elapsed_days
from tillwise.functions.money import as_double, as_decimal, zero_if_null, total
from tillwise.operators.quantiles import bucket_probabilities, quantiles, score_by_edges
from tillwise.sources.scratch import materialize

FEATURES = ("recency_days", "frequency", "monetary")
# The weights of the recency, frequency and monetary scores.
WEIGHTS = (0.2, 0.4, 0.4)
# Segments from best to worst, and the minimum weighted score for each segment except the last.
SEGMENTS = ("Champions", "Loyal", "Potential", "At Risk", "Churned")
SEGMENT_THRESHOLDS = (4.2, 3.4, 2.6, 1.8)


def purchase_history(order_sales: DataFrame) -> DataFrame:
    """Return each buyer's `last_sale`, order count and gross spend."""
    return (
        order_sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_sale"),
            F.count("*").alias("frequency"),
            total("line_amount").alias("monetary"),
        )
    )


def rfm_features(
    customers: DataFrame, orders: DataFrame, order_sales: DataFrame
) -> DataFrame:
    """Compute RFM features for every customer as of the latest timestamp in `orders`.

    Customers without a dated sale get the maximum buyer recency plus one day. The result is a
    plain scan of a materialized table, so it is cheap to reuse.
    """
    return features_from_purchase_history(
        customers, orders, purchase_history(order_sales)
    )


def features_from_purchase_history(
    customers: DataFrame, orders: DataFrame, buyer_history: DataFrame
) -> DataFrame:
    """Compute `rfm_features` from the output of `purchase_history`."""
    history = materialize(
        customers.select("customer_id").join(buyer_history, "customer_id", "left"),
        "purchase-history",
    )
    snapshot_ts = orders.agg(F.max("order_date")).scalar()
    min_last_sale = history.agg(F.min("last_sale").alias("since"))
    # Collect both timestamps as strings to avoid time zone conversion when building the literals.
    bounds = min_last_sale.select(
        F.col("since").cast("string"), snapshot_ts.cast("string")
    ).first()
    earliest, latest = (F.lit(timestamp).cast("timestamp_ntz") for timestamp in bounds)
    recency = F.coalesce(
        elapsed_days(F.col("last_sale"), latest),
        elapsed_days(earliest, latest) + 1,
        F.lit(0),
    )
    return history.select(
        "customer_id",
        recency.alias("recency_days"),
        zero_if_null("frequency").alias("frequency"),
        zero_if_null("monetary").alias("monetary"),
    )


def rfm_segments(
    features: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    thresholds: Sequence[float] = SEGMENT_THRESHOLDS,
    approximate: bool = False,
) -> DataFrame:
    """Add a quintile score per feature, their weighted sum `rfm_score`, and the `segment`.

    `approximate` computes quintile edges with a single-pass sketch instead of several exact passes.
    The sum uses doubles, so the scores (5, 1, 1) fall just below 1.8 and map to `Churned`.
    """
    edges = quantiles(features, FEATURES, bucket_probabilities(5), approximate)
    scores = {
        f"{name[0]}_score": score_by_edges(
            features, name, edges[name], name != "recency_days"
        )
        for name in FEATURES
    }
    weighted_score = sum(
        F.col(name) * weight for name, weight in zip(scores, weights, strict=True)
    )
    scored = features.withColumns(scores).withColumn("rfm_score", weighted_score)
    return scored.withColumn("segment", _assign_segment(thresholds))


def _assign_segment(thresholds: Sequence[float]) -> Column:
    bands = zip(SEGMENTS[:-1], thresholds, strict=True)
    cases = (F.when(F.col("rfm_score") >= threshold, name) for name, threshold in bands)
    return F.coalesce(*cases, F.lit(SEGMENTS[-1]))


def segment_summary(
    segments: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate customer count, revenue and mean age by segment and the customer columns in `by`.

    Null ages are ignored. Rows are sorted by revenue in descending order.
    """
    return (
        segments.join(
            customers.select("customer_id", "age", *by), "customer_id", "left"
        )
        .groupBy("segment", *by)
        .agg(
            F.count("*").alias("customer_count"),
            as_double(F.sum(as_decimal("monetary"))).alias("revenue"),
            F.avg("age").alias("mean_age"),
        )
        .orderBy(F.desc("revenue"), "segment", *by)
    )


def segment_migration(
    customers: DataFrame,
    orders: DataFrame,
    order_sales: DataFrame,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Aggregate customer count and added revenue by segment before `cutoff` and current segment.

    The earlier segmentation uses its own snapshot date and quintile edges. Customers who signed
    up on or after `cutoff` migrate from `New`.
    """
    order_sales = materialize(order_sales.drop("order_id"), "order-sales")
    before_cutoff = F.col("order_date") < start_of_day(cutoff)
    existing_customers = customers.filter(F.col("signup_date") < F.lit(cutoff))
    previous_segments = rfm_segments(
        rfm_features(
            existing_customers,
            orders.filter(before_cutoff),
            order_sales.filter(before_cutoff),
        )
    )
    current_segments = rfm_segments(rfm_features(customers, orders, order_sales))
    return (
        current_segments.alias("now")
        .join(previous_segments.alias("then"), "customer_id", "left")
        .groupBy(
            F.coalesce("then.segment", F.lit("New")).alias("from_segment"),
            F.col("now.segment").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            as_double(total("now.monetary") - total("then.monetary")).alias(
                "added_revenue"
            ),
        )
    )
