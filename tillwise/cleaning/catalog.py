"""Reconciliation of the supplier catalog with the shop's product table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.keys import reconcile_keys
from tillwise.operators.tidy import normalize_headers

# Maps supplier column names to internal column names.
CATALOG_COLUMN_MAPPING = {
    "sku": "product_id",
    "item_name": "catalog_name",
    "dept": "category",
    "list_price_usd": "catalog_price",
    "supplier_cost": "catalog_cost",
    "in_stock_units": "stock_units",
}


def standardize_catalog(catalog: DataFrame) -> DataFrame:
    """Rename supplier columns to their internal names and replace NaN prices with null."""
    price = F.col("catalog_price")
    renamed = normalize_headers(catalog, CATALOG_COLUMN_MAPPING)
    return renamed.withColumn("catalog_price", F.when(~F.isnan(price), price))


def get_latest_listings(catalog: DataFrame) -> DataFrame:
    """Return all fields of the latest listing for each SKU, using internal column names."""
    listings = standardize_catalog(catalog).filter(F.col("product_id").isNotNull())
    value_cols = [
        name for name in CATALOG_COLUMN_MAPPING.values() if name != "product_id"
    ]
    return listings.groupBy("product_id").agg(
        *(F.max_by(c, "row_id").alias(c) for c in value_cols)
    )


def enrich_with_catalog(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the supplier's price, cost and stock. Duplicate SKUs do not cause join fan-out."""
    latest_listings = get_latest_listings(catalog).select(
        "product_id",
        "catalog_price",
        "catalog_cost",
        "stock_units",
        F.lit(True).alias("in_supplier_catalog"),
    )
    is_listed = F.col("in_supplier_catalog").isNotNull()
    return products.join(latest_listings, "product_id", "left").withColumn(
        "in_supplier_catalog", is_listed
    )


def supplier_only_skus(catalog: DataFrame, products: DataFrame) -> DataFrame:
    """Return catalog rows with no match in the product table."""
    listings = standardize_catalog(catalog)
    return listings.join(products, "product_id", "left_anti").select(*listings.columns)


def catalog_reconciliation(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row counting the IDs in the product table, the catalog, both, and each alone."""
    return reconcile_keys(products, standardize_catalog(catalog), "product_id").toDF(
        "product_keys", "catalog_keys", "in_both", "product_only", "catalog_only"
    )
