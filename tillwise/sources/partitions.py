"""Upsert into plain Parquet tables using dynamic partition overwrite.

Tables are partitioned by the integer column `block`, either a month or a key hash. The table folder
contains only current rows, so any Parquet reader can use it. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.lists import is_in_list
from tillwise.operators.skew import lookup
from tillwise.sources import files
from tillwise.sources.store import read_table, write_table

PARTITION_COLUMN = "block"
_NUM_HASH_PARTITIONS = 16


def hash_partition(*keys: str) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_NUM_HASH_PARTITIONS)).alias(PARTITION_COLUMN)


def month_partition(date_col: str) -> Column:
    return (100 * F.year(date_col) + F.month(date_col)).alias(PARTITION_COLUMN)


def read_partitioned_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, str(path)).drop(PARTITION_COLUMN)


def affected_partitions_filter(rows: DataFrame) -> Column:
    """Build a filter for the partitions in `rows`. Months and hashes are few enough to collect."""
    return is_in_list(
        PARTITION_COLUMN,
        [
            partition
            for (partition,) in rows.select(PARTITION_COLUMN).distinct().collect()
        ],
    )


def overwrite_blocks(rows: DataFrame, path: str) -> None:
    """Overwrite the partitions in `rows` once all are computed, creating the table if needed."""
    spark = rows.sparkSession
    writer = rows.hint("rebalance", PARTITION_COLUMN).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(str(path), "overwrite", PARTITION_COLUMN)
    if not files.is_complete(spark, path):
        if not files.list_children(spark, path, f"{PARTITION_COLUMN}=*"):
            write_table(
                rows.drop(PARTITION_COLUMN).limit(0), f"{path}/{PARTITION_COLUMN}=0"
            )
        files.write_text(spark, f"{path}/{files.SUCCESS_FILE}", "")


def upsert(updates_df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Idempotently insert or replace rows, matching on `keys` with null-safe equality.

    `updates_df` must have a `block` column and one row per key. Affected partitions are first
    staged in full at `<path>.next`, so their unchanged rows survive a crash during the
    partition swap.
    """
    spark = updates_df.sparkSession
    if not files.is_complete(spark, path):
        overwrite_blocks(updates_df, path)
        return
    finish_pending_upsert(spark, path)
    existing_df = read_table(spark, str(path), updates_df.schema).filter(
        affected_partitions_filter(updates_df)
    )
    unchanged_df = lookup(existing_df, updates_df.select(*keys), keys, "left_anti")
    write_table(updates_df.unionByName(unchanged_df), f"{path}.next")
    finish_pending_upsert(spark, path)


def finish_pending_upsert(spark: SparkSession, path: str) -> None:
    """Apply any partitions that `upsert` has fully staged but not yet applied."""
    staging_path = f"{path}.next"
    if files.is_complete(spark, staging_path) and not files.exists(
        spark, f"{staging_path}/_APPLIED"
    ):
        overwrite_blocks(read_table(spark, staging_path), path)
        files.write_text(spark, f"{staging_path}/_APPLIED", "")
