"""The modeling stage: segments, recommendations, the revenue trend and stock-out risk."""

from pyspark.sql import DataFrame

from tillwise.customers.rfm import features_from_purchase_history, rfm_segments
from tillwise.inventory.demand import stats_from_moments
from tillwise.inventory.risk import stockout_risk
from tillwise.operators.tidy import cast_to_double
from tillwise.plans.stage import RunContext, Stage
from tillwise.recommend.shortlist import recommend_from_counts
from tillwise.revenue.forecast import revenue_trend

# Control total column for each model table.
CONTROL_COLUMNS = {
    "rfm_segments": "rfm_score",
    "recommend_items": "score",
    "revenue_trend_fit": "slope",
    "stockout_risk": "recommended_reorder_point",
}


def _segments(run: RunContext) -> DataFrame:
    customers = run.saved("clean_customers")
    orders = run.saved("clean_orders")
    features = features_from_purchase_history(
        customers, orders, run.buyers.drop("revenue")
    )
    return cast_to_double(rfm_segments(features), "monetary")


def _build_stockout_risk(run: RunContext) -> DataFrame:
    return stockout_risk(stats_from_moments(run.demand, run.saved("clean_products")))


MODELING = Stage(
    name="modeling",
    saved_inputs=(
        "clean_customers",
        "clean_products",
        "clean_orders",
        "clean_order_items",
    ),
    recipes={
        "rfm_segments": _segments,
        "recommend_items": lambda run: recommend_from_counts(
            run.sums("by_customer_and_product")
        ),
        "revenue_trend_fit": lambda run: revenue_trend(run.daily_sales),
        "stockout_risk": _build_stockout_risk,
    },
)
