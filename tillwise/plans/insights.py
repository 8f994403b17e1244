"""The insights stage: analysis tables and findings for the eight business questions."""

from pyspark.sql import DataFrame

from tillwise.customers.loyalty import correlation_from_purchase_history
from tillwise.customers.rfm import segment_summary
from tillwise.customers.visits import conversion_from_visit_counts
from tillwise.inventory.risk import top_stockout_risks
from tillwise.plans.findings import format_findings, headline_findings
from tillwise.plans.stage import TableBuilders, RunContext, Stage
from tillwise.plans.sums import aggregate_by_reviewer
from tillwise.revenue.forecast import revenue_forecast
from tillwise.revenue.margins import (
    gross_vs_net_from_amounts,
    category_margin_from_amounts,
)
from tillwise.revenue.series import rolling_revenue, seasonality_profile
from tillwise.sources.store import OutputFolder

FINDINGS_TEXT = "findings.txt"

_INSIGHT_RECIPES: TableBuilders = {
    "segment_summary": lambda run: segment_summary(
        run.saved("rfm_segments"), run.saved("clean_customers")
    ),
    "rolling_daily_revenue": lambda run: rolling_revenue(run.daily_sales),
    "seasonality_profile": lambda run: seasonality_profile(run.daily_sales),
    "category_margin": lambda run: category_margin_from_amounts(
        run.daily_amounts.withColumnRenamed("line_amount", "revenue")
    ),
    "rating_repeat_correlation": lambda run: correlation_from_purchase_history(
        run.buyers, aggregate_by_reviewer(run.sums("of_ratings"))
    ),
    "session_conversion": lambda run: conversion_from_visit_counts(
        run.sums("of_visits"), run.saved("clean_customers"), run.sums("by_customer")
    ),
    "revenue_forecast": lambda run: revenue_forecast(run.daily_sales),
    "top_stockout_risks": lambda run: top_stockout_risks(run.saved("stockout_risk")),
    "gross_vs_net": lambda run: gross_vs_net_from_amounts(run.daily_amounts),
}


def _build_findings(run: RunContext) -> DataFrame:
    return headline_findings({name: run.saved(name) for name in _INSIGHT_RECIPES})


def _write_findings_text(out: OutputFolder) -> None:
    out.save_text(
        FINDINGS_TEXT, "\n".join(format_findings(out.read("findings"))) + "\n"
    )


INSIGHTS = Stage(
    name="insights",
    saved_inputs=(
        "clean_customers",
        "clean_products",
        "clean_orders",
        "clean_order_items",
        "clean_reviews",
        "clean_web_sessions",
        "rfm_segments",
        "stockout_risk",
    ),
    recipes={**_INSIGHT_RECIPES, "findings": _build_findings},
    write_text=_write_findings_text,
)
