"""Cleaning stage: transforms raw tables and external exports into analysis-ready tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning import audit, tables
from tillwise.cleaning.catalog import supplier_only_skus
from tillwise.cleaning.legacy import clean_legacy_customers
from tillwise.customers.activity import weekly_active_customers
from tillwise.functions.money import is_return
from tillwise.functions.ratings import has_valid_rating
from tillwise.inventory.demand import demand_moments
from tillwise.operators.reshape import union_all
from tillwise.plans.stage import (
    DUPLICATE_LINES_TABLE,
    STATE_PREFIX,
    RunContext,
    Stage,
    sums_table,
)
from tillwise.plans.sums import (
    DEMAND_AGGREGATE,
    LINE_AGGREGATES,
    COUNT_AGGREGATES,
    tally,
)
from tillwise.reports.standard import (
    category_revenue_from_sums,
    payment_mix,
    return_rate,
    top_customers_from_revenue,
)
from tillwise.revenue.sales import drop_null_categories
from tillwise.revenue.series import pivot_by_month, monthly_totals
from tillwise.sources.schemas import SOURCE_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.store import SplitOutput

# State tables holding the IDs of rows that were dropped or labelled during cleaning.
REJECTED_REVIEWS = f"{STATE_PREFIX}rejected_reviews"
CUSTOMERS_WITHOUT_CITY = f"{STATE_PREFIX}customers_without_city"


def clean_and_deduplicate_lines(items: DataFrame) -> SplitOutput:
    """Return the cleaned order lines and their removed duplicates from a single computation."""
    flagged_lines = tables.enrich_lines(
        tables.flag_duplicate_lines(items, "posted_before")
    )
    return SplitOutput(flagged_lines, "posted_before", DUPLICATE_LINES_TABLE)


def rejected_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.filter(~has_valid_rating()).select("review_id")


def _customers_without_city(run: RunContext) -> DataFrame:
    return run.raw.customers.filter(F.isnull("city")).select("customer_id")


def _aggregate_lines(
    add_up: Callable[[DataFrame], DataFrame], run: RunContext
) -> DataFrame:
    return add_up(run.lines(with_repeats=True))


def _build_tally(name: str, run: RunContext) -> DataFrame:
    return tally(name, run.saved)


def _legacy_customers(run: RunContext) -> DataFrame:
    return clean_legacy_customers(run.raw.legacy, run.rescue_dates)


def _pivot(run: RunContext) -> DataFrame:
    sales = drop_null_categories(run.daily_amounts).filter(~is_return())
    return pivot_by_month(monthly_totals(sales, ["category"]))


def _build_audit(run: RunContext) -> DataFrame:
    """Build the cleaning audit alongside line aggregation. Only the pivot metrics wait for it."""
    raw = run.raw.tables(SOURCE_TABLES)

    def audit_steps(steps: list[str], *table_names: str) -> DataFrame:
        return audit.cleaning_audit(
            raw, {name: run.saved(name) for name in table_names}, steps
        )

    source_audit = audit_steps(["load", "reviews", "products", "customers", "catalog"])
    source_audit = materialize(source_audit, "audit")
    non_pivot_tables = (
        name for name in audit.AUDITED_TABLES if name != "category_month_pivot"
    )
    cleaned_audit = audit_steps(
        ["order_items", "crosscheck", "legacy", "weekly"], *non_pivot_tables
    )
    cleaned_audit = materialize(cleaned_audit, "audit")
    return union_all(
        [source_audit, cleaned_audit, audit_steps(["pivot"], "category_month_pivot")]
    ).coalesce(1)


CLEANING = Stage(
    name="cleaning",
    raw_inputs=SOURCE_TABLES,
    recipes={
        "clean_order_items": lambda run: clean_and_deduplicate_lines(run.raw.items),
        "clean_orders": lambda run: run.raw.orders,
        "clean_products": lambda run: tables.clean_products(
            run.raw.products, run.raw.catalog
        ),
        "clean_legacy_customers": _legacy_customers,
        "clean_customers": lambda run: tables.clean_customers(run.raw.customers),
        "clean_reviews": lambda run: tables.clean_reviews(run.raw.reviews),
        "clean_web_sessions": lambda run: run.raw.sessions,
        "supplier_only_skus": lambda run: supplier_only_skus(
            run.raw.catalog, run.raw.products
        ),
        "category_return_rate": lambda run: return_rate(
            run.raw.items, run.raw.products
        ),
        "payment_mix_by_country": lambda run: payment_mix(
            run.raw.orders, run.raw.customers
        ),
        "weekly_active_customers": lambda run: weekly_active_customers(run.raw.orders),
        REJECTED_REVIEWS: lambda run: rejected_reviews(run.raw.reviews),
        CUSTOMERS_WITHOUT_CITY: _customers_without_city,
        **{sums_table(name): partial(_build_tally, name) for name in COUNT_AGGREGATES},
        **{
            sums_table(name): partial(_aggregate_lines, agg_fn)
            for name, agg_fn in LINE_AGGREGATES.items()
        },
        sums_table(DEMAND_AGGREGATE): lambda run: demand_moments(
            run.sums("by_product_and_day")
        ),
        "category_revenue": lambda run: category_revenue_from_sums(
            run.sums("by_category")
        ),
        "top_customers": lambda run: top_customers_from_revenue(
            run.raw.customers, run.buyers
        ),
        "category_month_pivot": _pivot,
        "cleaning_audit": _build_audit,
    },
    write_text=lambda store: audit.write_log(store.read("cleaning_audit"), store),
)
