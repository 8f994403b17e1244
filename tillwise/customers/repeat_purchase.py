"""Predict the probability that a customer makes a repeat purchase in the next quarter."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import as_date, shift_months
from tillwise.functions.money import total
from tillwise.functions.ratings import has_valid_rating
from tillwise.operators.learning import fit_logistic_regression
from tillwise.operators.reshape import union_all
from tillwise.sources.scratch import materialize

_HORIZON_MONTHS = 3
_QUARTER_DAYS = 91
_YEAR_DAYS = 365


def repeat_purchase_model(
    order_sales: DataFrame,
    customers: DataFrame,
    reviews: DataFrame,
    sessions: DataFrame,
    cutoff: date = date(2024, 10, 1),
    training_months_back: Sequence[int] = (3, 12),
) -> DataFrame:
    """Return `p_repeat` and the actual outcome per known customer with a sale before `cutoff`.

    Trains a logistic regression on historical customer snapshots, with at most one labelled row
    per customer for each offset in `training_months_back`. The defaults cover the last complete
    quarter and the same season a year earlier. Labels must be known by `cutoff`, so each offset
    must be at least one quarter. Later and undated events are excluded from the model's inputs.
    """
    if any(months < _HORIZON_MONTHS for months in training_months_back):
        raise ValueError(
            f"Training dates must lie at least {_HORIZON_MONTHS} months back"
        )
    as_of_dates = [
        cutoff,
        *(shift_months(cutoff, -months) for months in set(training_months_back)),
    ]
    snapshots = _build_customer_snapshots(as_of_dates, order_sales, reviews, sessions)
    snapshots = materialize(
        snapshots.join(customers, "customer_id", "left_semi"), "customer-views"
    )
    is_training = F.col("as_of") < F.lit(cutoff)
    probability = fit_logistic_regression(
        snapshots.filter(is_training), _feature_columns(), F.col("bought_again")
    )
    if probability is None:
        # Without training data, fall back to a Poisson model with last year's order rate.
        probability = 1 - F.exp(-F.col("orders_in_year") * _HORIZON_MONTHS / 12)
    return snapshots.filter(~is_training).select(
        "customer_id", "prior_orders", "bought_again", probability.alias("p_repeat")
    )


def _feature_columns() -> list[Column]:
    count_cols = (
        "prior_orders",
        "orders_in_year",
        "orders_in_quarter",
        "visits_in_quarter",
        "reviews",
    )
    return [
        *(
            F.log1p(name)
            for name in (*count_cols, "days_since_first", "days_since_last")
        ),
        F.col("days_since_last") / _YEAR_DAYS,
        F.log1p(F.greatest("spend", F.lit(0))),
        F.least("days_since_visit", "days_since_last") / _YEAR_DAYS,
        F.coalesce(F.col("mean_rating") - 3, F.lit(0)),
    ]


def _build_customer_snapshots(
    as_of_dates: list[date],
    order_sales: DataFrame,
    reviews: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Build one row per as-of date and customer with a prior order, using a single shuffle."""

    def to_events(
        df: DataFrame, event_type: str, timestamp_col: str, value: Column
    ) -> DataFrame:
        return df.dropna(subset=["customer_id", timestamp_col]).select(
            "customer_id",
            F.lit(event_type).alias("kind"),
            as_date(timestamp_col).alias("day"),
            value.cast("double").alias("value"),
        )

    events = union_all(
        [
            to_events(order_sales, "order", "order_date", F.col("line_amount")),
            to_events(
                reviews.filter(has_valid_rating()),
                "review",
                "review_date",
                F.col("rating"),
            ),
            to_events(sessions, "visit", "session_date", F.lit(None)),
        ]
    )
    age_days, event_type = F.col("age"), F.col("kind")
    is_prior_order, is_prior_review, is_prior_visit = (
        (event_type == name) & (age_days > 0) for name in ("order", "review", "visit")
    )
    in_horizon = (age_days <= 0) & (
        F.col("day") < F.add_months("as_of", _HORIZON_MONTHS)
    )
    return (
        events.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .withColumn("age", F.datediff("as_of", "day"))
        .groupBy("customer_id", "as_of")
        .agg(
            F.bool_or((event_type == "order") & in_horizon).alias("bought_again"),
            F.count_if(is_prior_order).alias("prior_orders"),
            F.count_if(is_prior_order & (age_days <= _YEAR_DAYS)).alias(
                "orders_in_year"
            ),
            F.count_if(is_prior_order & (age_days <= _QUARTER_DAYS)).alias(
                "orders_in_quarter"
            ),
            F.max(F.when(is_prior_order, age_days)).alias("days_since_first"),
            F.min(F.when(is_prior_order, age_days)).alias("days_since_last"),
            total("value", is_prior_order).alias("spend"),
            F.count_if(is_prior_review).alias("reviews"),
            F.avg(F.when(is_prior_review, F.col("value"))).alias("mean_rating"),
            F.count_if(is_prior_visit & (age_days <= _QUARTER_DAYS)).alias(
                "visits_in_quarter"
            ),
            F.min(F.when(is_prior_visit, age_days)).alias("days_since_visit"),
        )
        .filter(F.col("prior_orders") > 0)
    )
