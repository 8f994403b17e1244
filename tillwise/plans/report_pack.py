"""Build and save all ten standard reports in one run."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.plans.manifest import build_manifest
from tillwise.reports import standard
from tillwise.sources.schemas import OPERATIONAL_TABLES
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder


class ReportSpec(NamedTuple):
    """A report's transformation, raw input tables and the column summed for its control total."""

    operator: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    control_column: str

    def build(self, shop: Shop) -> DataFrame:
        return self.operator(*map(shop.table, self.inputs))


REPORTS = {
    "category_revenue": ReportSpec(
        standard.category_revenue,
        ("order_items", "products", "shop_orders"),
        "total_revenue",
    ),
    "top_customers": ReportSpec(
        standard.top_customers,
        ("customers", "shop_orders", "order_items"),
        "lifetime_spend",
    ),
    "monthly_revenue_trend": ReportSpec(
        standard.monthly_revenue_trend, ("order_items", "shop_orders"), "revenue"
    ),
    "category_return_rate": ReportSpec(
        standard.return_rate, ("order_items", "products"), "return_line_items"
    ),
    "active_every_quarter": ReportSpec(
        standard.active_every_quarter, ("shop_orders",), "quarters_active"
    ),
    "top_rated_products": ReportSpec(
        standard.top_rated_products, ("products", "reviews"), "review_count"
    ),
    "buyer_session_stats": ReportSpec(
        standard.buyer_session_stats, ("web_sessions", "shop_orders"), "session_count"
    ),
    "product_revenue_rank": ReportSpec(
        standard.rank_products, ("order_items", "products"), "revenue"
    ),
    "payment_mix_by_country": ReportSpec(
        standard.payment_mix, ("shop_orders", "customers"), "order_count"
    ),
    "city_revenue_per_customer": ReportSpec(
        standard.city_revenue_per_customer,
        ("customers", "shop_orders", "order_items"),
        "total_revenue",
    ),
}


def save_report_pack(shop: Shop, out: OutputFolder) -> DataFrame:
    """Save each report as CSV under `reports/` and return row counts and control totals read back.

    Reading a report's part files in filename order preserves its sort order.
    """
    shop.tables(OPERATIONAL_TABLES)
    folder = OutputFolder(out.spark, out.path("reports"))
    saved = folder.save_all(
        {name: partial(r.build, shop) for name, r in REPORTS.items()}, "csv"
    )
    control_columns = {name: report.control_column for name, report in REPORTS.items()}
    return build_manifest(saved, control_columns).withColumnRenamed("output", "report")
