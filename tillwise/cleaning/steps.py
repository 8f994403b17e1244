"""Individual cleaning steps, each run in isolation on its raw table to show its effect."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning import catalog, legacy, tables
from tillwise.operators import dedup, quantiles, tidy
from tillwise.sources.shop import Shop


def _load_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tidy.nullify_placeholders(Shop(spark, data_dir).legacy, legacy.RAW_COLUMNS)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the supplier catalog's columns to match the shop's schema."""
    return catalog.standardize_catalog(Shop(spark, data_dir).catalog)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop legacy rows in which every value is missing."""
    return tidy.drop_blank_rows(_load_legacy_rows(spark, data_dir), legacy.RAW_COLUMNS)


def drop_junk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop test accounts from the legacy rows."""
    return tidy.drop_junk_rows(_load_legacy_rows(spark, data_dir), legacy.JUNK_VALUES)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim legacy text columns and convert customer names to title case."""
    legacy_df = _load_legacy_rows(spark, data_dir).drop("signup_dt")
    trim_cols = ["email_addr", "home_city", "marketing_segment"]
    return tidy.normalize_text(legacy_df, trim_cols, title_cols=["customer_name"])


def standardize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw legacy signup date alongside its parsed value."""
    legacy_df = _load_legacy_rows(spark, data_dir).select("row_id", "signup_dt")
    return tidy.standardize_dates(
        legacy_df, "signup_dt", legacy.DATE_FORMATS, into="signup_date"
    )


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy records by email only, keeping the latest signup."""
    records = legacy.get_valid_records(Shop(spark, data_dir).legacy)
    return dedup.dedup_keep_latest(records, "email", "signup_date", "row_id")


def dedup_normalized_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy records by normalized name and city only."""
    records = legacy.get_valid_records(Shop(spark, data_dir).legacy)
    return dedup.dedup_normalized_key(
        records, ["name", "city"], "signup_date", "row_id"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, keeping the first occurrence of each."""
    items = Shop(spark, data_dir).items
    return dedup.dedup_keep_first(items, tables.LINE_DEDUP_KEYS, "order_item_id")


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a return flag and amount to all order lines, including duplicates."""
    return tables.enrich_lines(Shop(spark, data_dir).items)


def filter_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep reviews with a rating from 1 to 5."""
    return tidy.filter_valid_range(Shop(spark, data_dir).reviews, "rating")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer cities and genders with default labels."""
    return tidy.fill_missing(
        Shop(spark, data_dir).customers, tables.CUSTOMER_FILL_VALUES
    )


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add missing-value flags for each customer's city, age and gender."""
    flags = {f"{name}_missing": name for name in ("city", "age", "gender")}
    return tidy.flag_missing(Shop(spark, data_dir).customers, missing=flags)


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose list price is outside the IQR fences."""
    products = Shop(spark, data_dir).products
    return quantiles.flag_iqr_outliers(products, "unit_price", into="price_outlier")


def enrich_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich products with the supplier's latest price, cost and stock."""
    shop = Shop(spark, data_dir)
    return catalog.enrich_with_catalog(shop.products, shop.catalog)
