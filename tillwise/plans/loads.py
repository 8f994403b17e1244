"""Incremental loads that keep stored tables up to date without a full rebuild.

Each table is a partitioned Parquet directory, and a load rewrites only the affected partitions.
Loads are idempotent, so an interrupted job can safely be rerun.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.catalog import get_latest_listings
from tillwise.cleaning.deliveries import (
    get_accepted_rows,
    parse_deliveries,
    recency_sort_key,
)
from tillwise.cleaning.tables import transform_per_order
from tillwise.functions.dates import month_start
from tillwise.functions.money import as_double, is_sale, line_amount, total
from tillwise.functions.text import normalize_key, null_if_empty
from tillwise.operators.dedup import keep_best
from tillwise.operators.keys import distinct_keys
from tillwise.operators.skew import lookup
from tillwise.revenue.sales import (
    drop_null_order_dates,
    lines_with_category,
    join_orders,
)
from tillwise.sources import files, partitions
from tillwise.sources.scratch import materialize, scratch_scope
from tillwise.sources.store import OutputFolder

_CATALOG_MERGE_KEY = ("product_id",)
_CUSTOMER_MERGE_KEY = ("source", "source_id")
_CONTACT_COLUMNS = ("name", "email", "city", "signup_date")
_LOAD_NAME_PATTERN = re.compile(r"[\w.-]+")


def _start(df: DataFrame, path: str, merge_key: tuple[str, ...]) -> None:
    if not files.is_complete(df.sparkSession, path):
        partitions.overwrite_blocks(
            df.select("*", partitions.hash_partition(*merge_key)), path
        )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    partitions.finish_pending_upsert(spark, path)
    return partitions.read_partitioned_table(spark, path)


def _upsert_changes(changes: DataFrame, path: str, merge_key: tuple[str, ...]) -> None:
    with scratch_scope():
        changes = materialize(
            changes.select("*", partitions.hash_partition(*merge_key)), "changes"
        )
        partitions.upsert(changes, path, merge_key)


def init_catalog_table(catalog: DataFrame, path: str) -> None:
    """Create the table at `path` from the supplier's full `catalog` if it does not exist."""
    null_delivery_cols = {
        "file_date": F.lit(None).cast("date"),
        "line_id": F.lit(None).cast("bigint"),
    }
    _start(
        get_latest_listings(catalog).withColumns(null_delivery_cols),
        path,
        _CATALOG_MERGE_KEY,
    )


def merge_deliveries(raw_deliveries: DataFrame, path: str) -> None:
    """Upsert raw delivery lines, keeping the latest record per product regardless of load order."""
    incoming_df = get_accepted_rows(parse_deliveries(raw_deliveries)).withColumn(
        "stored", F.lit(False)
    )
    existing_df = _read_table(raw_deliveries.sparkSession, path).withColumn(
        "stored", F.lit(True)
    )
    priority = F.struct(recency_sort_key(), "stored")
    latest_df = keep_best(
        existing_df.unionByName(incoming_df), F.col("product_id"), priority
    )
    _upsert_changes(
        latest_df.filter(~F.col("stored")).drop("stored"), path, _CATALOG_MERGE_KEY
    )


def init_customer_table(customers: DataFrame, path: str) -> None:
    """Create the unified customer table from the shop's `customers` if it does not exist."""
    accounts = customers.select(
        F.lit("shop").alias("source"),
        F.col("customer_id").alias("source_id"),
        F.lit(None).cast("bigint").alias("legacy_row_id"),
        *_CONTACT_COLUMNS,
        F.lit(None).cast("string").alias("marketing_segment"),
    )
    _start(accounts, path, _CUSTOMER_MERGE_KEY)


def merge_legacy_customers(legacy_df: DataFrame, path: str) -> None:
    """Upsert cleaned legacy customers by email, ignoring case and surrounding whitespace.

    Matched accounts keep their existing contact values and have nulls filled from the legacy
    record. Unmatched legacy customers are inserted.
    """
    accounts = _read_table(legacy_df.sparkSession, path).filter(
        F.col("source") == "shop"
    )
    accounts, legacy_df = (
        df.withColumn("address", _normalized_email()) for df in (accounts, legacy_df)
    )
    latest_df = keep_best(
        legacy_df.dropna(subset="address"), F.col("address"), F.col("row_id")
    )
    legacy_by_email = latest_df.select("address", F.struct("*").alias("person"))
    updates = lookup(accounts, legacy_by_email, "address").select(
        "source",
        "source_id",
        F.col("person.row_id").alias("legacy_row_id"),
        *(
            F.coalesce(column, f"person.{column}").alias(column)
            for column in _CONTACT_COLUMNS
        ),
        "person.marketing_segment",
    )
    inserts = lookup(
        legacy_df, distinct_keys(accounts, "address"), "address", "left_anti"
    ).select(
        F.lit("legacy").alias("source"),
        F.col("row_id").alias("source_id"),
        F.col("row_id").alias("legacy_row_id"),
        *_CONTACT_COLUMNS,
        "marketing_segment",
    )
    _upsert_changes(updates.unionByName(inserts), path, _CUSTOMER_MERGE_KEY)


def _normalized_email() -> Column:
    return null_if_empty(normalize_key("email"))


def merge_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, path: str, load_name: str
) -> None:
    """Merge new `orders` and their raw `items` into the monthly category revenue table.

    Each order must arrive in a single load with all its lines, which makes distinct order counts
    additive. Each load's exact aggregates are saved under its name in `<path>.loads`, and the
    affected months are recomputed from them. Repeating a load name does not double count.
    """
    if not _LOAD_NAME_PATTERN.fullmatch(load_name):
        raise ValueError(
            f"A load name takes letters, digits, '_', '.' and '-', not {load_name!r}"
        )
    spark = orders.sparkSession
    loads = OutputFolder(orders.sparkSession, f"{path}.loads")
    if not loads.has(f"load={load_name}"):
        loads.save(
            f"load={load_name}", _aggregate_monthly_revenue(orders, items, products)
        )
    completed_paths = map(loads.path, files.list_complete_children(spark, loads.root))
    monthly_revenue = (
        spark.read.parquet(*completed_paths)
        .filter(partitions.affected_partitions_filter(loads.read(f"load={load_name}")))
        .groupBy("month_start", "category", partitions.PARTITION_COLUMN)
        .agg(
            F.sum("order_count").alias("order_count"),
            *(as_double(F.sum(name)).alias(name) for name in ("gross", "net")),
        )
    )
    partitions.overwrite_blocks(monthly_revenue, path)


def _aggregate_monthly_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    return (
        transform_per_order(
            items, lambda lines: join_orders(lines, drop_null_order_dates(orders))
        )
        .transform(lines_with_category, products, items)
        .groupBy(month_start("order_date").alias("month_start"), "category")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total(line_amount(), is_sale()).alias("gross"),
            total(line_amount()).alias("net"),
        )
        .select("*", partitions.month_partition("month_start"))
    )
