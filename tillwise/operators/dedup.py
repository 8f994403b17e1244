"""Deduplication with explicit rules for which row to keep.

Rows are selected by aggregation, so map-side partial aggregation reduces even a heavily skewed key
to one row per task before the shuffle. The exception is `clustered` deduplication, which leaves
rows partitioned and sorted by the first key so that a downstream join or aggregation on that key
avoids another shuffle. Use it only when that key has no `hot_keys`.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.text import normalize_key
from tillwise.operators.sizing import cluster_by
from tillwise.operators.skew import lookup


def distinct_rows(
    df: DataFrame, keys: Sequence[str], clustered: bool = False
) -> DataFrame:
    """Return the distinct combinations of `keys`, dropping other columns. Nulls compare equal."""
    df = df.select(*keys)
    return _keep_first_in_cluster(df, keys, keys[0]) if clustered else df.distinct()


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str, clustered: bool = False
) -> DataFrame:
    """Keep the row with the lowest `order_by` (a unique id) per `keys`. Nulls compare equal."""
    if clustered:
        return _keep_first_in_cluster(df, keys, order_by)
    value_cols = [name for name in df.columns if name != order_by and name not in keys]
    first_values = [F.min_by(name, order_by).alias(name) for name in value_cols]
    return (
        df.groupBy(*keys)
        .agg(F.min(order_by).alias(order_by), *first_values)
        .select(*df.columns)
    )


def flag_repeats(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    into: str,
    clustered: bool = False,
) -> DataFrame:
    """Add a boolean column `into` marking the duplicates that `dedup_keep_first` would drop."""
    if clustered:
        previous_row_marker = F.lag(F.lit(True)).over(
            Window.partitionBy(*keys).orderBy(order_by)
        )
        return cluster_by(df, keys[0]).withColumn(into, previous_row_marker.isNotNull())
    first_ids = df.groupBy(*keys).agg(F.min(order_by).alias(into))
    return lookup(df, first_ids, keys).withColumn(into, F.col(into) != F.col(order_by))


def _keep_first_in_cluster(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    flagged = flag_repeats(df, keys, order_by, "_repeat", clustered=True)
    return flagged.filter(~F.col("_repeat")).drop("_repeat")


def keep_best(df: DataFrame, group: Column, priority: Column) -> DataFrame:
    """Keep the whole row with the highest `priority` in each `group`."""
    best_row = F.max_by(F.struct(*df.columns), priority)
    return (
        df.groupBy(group.alias("_group")).agg(best_row.alias("_best")).select("_best.*")
    )


def with_best_id(
    df: DataFrame, group: Column, priority: Column, id_col: str, into: str
) -> DataFrame:
    """Add a column `into` with the id of the row that `keep_best` selects for each row's group."""
    grouped = df.withColumn("_group", group)
    best_ids = grouped.groupBy("_group").agg(F.max_by(id_col, priority).alias(into))
    return lookup(grouped, best_ids, "_group").drop("_group")


def recency_priority(ts: str, tiebreak: str) -> Column:
    """Build a priority that ranks the latest row highest. Null timestamps count as the latest."""
    return F.struct(F.col(ts).isNull().alias("undated"), ts, tiebreak)


def grouping_key(key: str, tiebreak: str) -> Column:
    """Build a grouping key from `key` that puts each row with a null key in its own group."""
    return F.struct(key, F.when(F.col(key).isNull(), F.col(tiebreak)).alias("alone"))


def normalized_grouping_key(
    cols: Sequence[str], fallback_cols: Sequence[str]
) -> Column:
    """Build a trimmed, case-insensitive key from `cols`, or use `fallback_cols` if any is null."""
    all_non_null = reduce(and_, (F.col(name).isNotNull() for name in cols))
    normalized = [
        F.when(all_non_null, normalize_key(name)).alias(f"key_{name}") for name in cols
    ]
    fallback = [
        F.when(~all_non_null, F.col(name)).alias(name) for name in fallback_cols
    ]
    return F.struct(*normalized, *fallback)


def dedup_keep_latest(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """Keep the latest row per `key`, breaking ties by highest `tiebreak`. Keep all null-key rows."""
    return keep_best(df, grouping_key(key, tiebreak), recency_priority(ts, tiebreak))


def dedup_normalized_key(
    df: DataFrame,
    cols: Sequence[str],
    ts: str,
    tiebreak: str,
    match_null_keys: bool = False,
) -> DataFrame:
    """Keep the latest row per `cols`, ignoring case and surrounding whitespace.

    A row with a null in `cols` is deduplicated only against its exact duplicates. With
    `match_null_keys`, all such rows form a single group and only one is kept.
    """
    fallback_cols = (
        [] if match_null_keys else [name for name in df.columns if name != tiebreak]
    )
    return keep_best(
        df, normalized_grouping_key(cols, fallback_cols), recency_priority(ts, tiebreak)
    )
