"""Export a run's main tables to CSV for non-Spark consumers. Stages themselves use Parquet."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.plans.manifest import build_manifest
from tillwise.sources.schemas import quoted
from tillwise.sources.store import OutputFolder, read_table

EXPORT_FOLDER = "processed"

# Exported tables, each mapped to its control total column, if any.
EXPORTS = {
    "category_revenue": "total_revenue",
    "top_customers": "lifetime_spend",
    "category_return_rate": "return_line_items",
    "payment_mix_by_country": "order_count",
    "clean_customers": "age",
    "clean_products": "unit_price",
    "clean_orders": None,
    "clean_order_items": "line_amount",
    "clean_reviews": "rating",
    "clean_web_sessions": "duration_minutes",
    "clean_legacy_customers": None,
    "supplier_only_skus": "stock_units",
    "category_month_pivot": None,
    "weekly_active_customers": "active_customers",
    "rfm_segments": "monetary",
    "stockout_risk": "recommended_reorder_point",
}


def export_tables(out: OutputFolder, names: Collection[str] = EXPORTS) -> None:
    """Write the exportable tables in `names` to `processed/`, overwriting previous exports."""
    readers = {name: partial(out.read, name) for name in EXPORTS if name in names}
    OutputFolder(out.spark, out.path(EXPORT_FOLDER)).save_all(readers, "csv")


def build_export_manifest(out: OutputFolder) -> DataFrame:
    """Read back each CSV export and return its row count and control total.

    The pivot table's control total is the sum of all its month columns.
    """
    export_dir = out.path(EXPORT_FOLDER)
    exported_tables = {
        name: read_table(
            out.spark, f"{export_dir}/{name}", out.read(name).schema, "csv"
        )
        for name in EXPORTS
    }
    month_cols = exported_tables["category_month_pivot"].columns[1:]
    control_cols = {name: column for name, column in EXPORTS.items() if column}
    control_cols["category_month_pivot"] = F.expr(
        " + ".join(["0", *map(quoted, month_cols)])
    )
    return build_manifest(exported_tables, control_cols)
