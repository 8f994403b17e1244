"""Cleaning and data-quality jobs that run on a directory of raw tables.

Jobs that write tables accept an `out_dir`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning import (
    audit,
    catalog,
    date_rescue,
    deliveries,
    identity,
    legacy,
    prices,
    tables,
)
from tillwise.customers.activity import weekly_active_customers
from tillwise.reports.standard import return_rate
from tillwise.revenue.series import category_month_pivot
from tillwise.sources.schemas import OPERATIONAL_TABLES, SOURCE_TABLES
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop, scan_tables
from tillwise.sources.store import OutputFolder


def load_operational_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the six operational tables, register them for SQL, and count rows and nulls."""
    return audit.profile_columns(scan_tables(spark, data_dir))


def orphan_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with orphaned customer, order or product keys, which inner joins would drop."""
    return audit.orphan_key_check(Shop(spark, data_dir).tables(OPERATIONAL_TABLES))


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines and add a return flag and signed amount."""
    return tables.clean_order_items(Shop(spark, data_dir).items)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews with a valid rating and flag those that have text."""
    return tables.clean_reviews(Shop(spark, data_dir).reviews)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer cities and genders with default labels, and flag missing ages."""
    return tables.clean_customers(Shop(spark, data_dir).customers)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag list price outliers and enrich products with supplier catalog data."""
    shop = Shop(spark, data_dir)
    return tables.clean_products(shop.products, shop.catalog)


def csv_stage_handover(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the cleaned reviews as CSV and read them back as a downstream consumer would."""
    reviews = clean_reviews(spark, data_dir)
    return OutputFolder(spark, out_dir).save("clean_reviews.csv", reviews, "csv")


def clean_legacy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize legacy customers and deduplicate them to one record per person."""
    return legacy.clean_legacy_customers(Shop(spark, data_dir).legacy)


def legacy_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning outcome of each legacy row, so that every removal can be audited."""
    return legacy.get_row_outcomes(Shop(spark, data_dir).legacy)


def legacy_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy signup dates that match no known format, with a best-effort parse of each."""
    return date_rescue.rescue_dates(Shop(spark, data_dir).legacy)


def legacy_rescued_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean legacy customers, also using best-effort signup dates to rank duplicates."""
    return legacy.clean_legacy_customers(
        Shop(spark, data_dir).legacy, rescue_dates=True
    )


def legacy_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster legacy rows by person, matching transitively on shared attributes."""
    return identity.identity_clusters(Shop(spark, data_dir).legacy)


def supplier_only_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supplier catalog SKUs that are missing from the products table."""
    shop = Shop(spark, data_dir)
    return catalog.supplier_only_skus(shop.catalog, shop.products)


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched IDs between the products table and the supplier catalog."""
    shop = Shop(spark, data_dir)
    return catalog.catalog_reconciliation(shop.products, shop.catalog)


def ingest_catalog_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the supplier feed into typed records, save the valid ones and quarantine the rest."""
    return deliveries.ingest_deliveries(
        Shop(spark, data_dir).drops, OutputFolder(spark, out_dir)
    )


def category_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean prices per category with and without outliers, and against supplier prices."""
    return prices.category_price_profile(clean_products(spark, data_dir))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines priced outside their category's approximate IQR fences."""
    shop = Shop(spark, data_dir)
    return prices.charged_price_fences(shop.items, shop.products)


def return_rate_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the return rate before and after deduplication; the two should be close."""
    shop = Shop(spark, data_dir)
    return audit.return_rate_crosscheck(
        shop.items, tables.distinct_lines(shop.items), shop.products
    )


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed the purchases in the same order, for accounting review."""
    return audit.unmatched_returns(tables.distinct_lines(Shop(spark, data_dir).items))


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that share an email and therefore split one customer's history."""
    return identity.duplicate_accounts(Shop(spark, data_dir).customers)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit metrics for every cleaning step, without saving the cleaned tables."""
    shop = Shop(spark, data_dir)
    lines = tables.distinct_lines(shop.items)
    cleaned = {
        "clean_order_items": lines,
        "clean_legacy_customers": legacy.clean_legacy_customers(shop.legacy),
        "category_return_rate": return_rate(shop.items, shop.products),
        "category_month_pivot": category_month_pivot(lines, shop.orders, shop.products),
        "weekly_active_customers": weekly_active_customers(shop.orders),
    }
    return audit.cleaning_audit(shop.tables(SOURCE_TABLES), cleaned)


def cleaning_log_shares(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log the rates of duplicates, returns, reviews without text and price outliers."""
    raw = Shop(spark, data_dir).tables(["order_items", "reviews", "products"])
    cleaned = {"clean_order_items": tables.distinct_lines(raw["order_items"])}
    metrics = materialize(audit.cleaning_audit(raw, cleaned, ["load", *raw]), "audit")
    audit.write_log(metrics, OutputFolder(spark, out_dir), "cleaning_log_shares")
    return audit.compute_audit_shares(metrics)
