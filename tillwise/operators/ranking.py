"""Row numbering and ranking without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order: Order, into: str) -> DataFrame:
    """Return the first `k` rows in `order`, numbered from 1. The limit runs before the window."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(into, F.row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order: Order, into: str
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    Spark applies this limit in every task before the shuffle, so a skewed group stays small.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(into, row_number).filter(F.col(into) <= k)


def with_global_row_number(df: DataFrame, order: Order, into: str) -> DataFrame:
    """Add a global 1-based row number in `order`, which should have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. Range boundaries are sampled, so the partitions are materialized first.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_serial", F.monotonically_increasing_id()),
        "sorted",
    )
    rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_serial").alias("first"))
        .select("_range", (rows_before + 1 - F.col("first")).alias("_shift"))
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    joined_df = partitioned_df.join(F.broadcast(offsets), "_range")
    return joined_df.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(into)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: Order, value_col: str, into: str, total_col: str
) -> DataFrame:
    """Add the sum of `value_col` over preceding rows in `order`, and its total as `total_col`.

    As in `with_global_row_number`, each range partition computes a local running sum, which is
    offset by the totals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "sorted")
    running_window = Window.orderBy("_range")
    global_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partitioned_df.groupBy("_range").agg(
        (F.sum(F.sum(value_col)).over(running_window) - F.sum(value_col)).alias(
            "_shift"
        ),
        F.sum(F.sum(value_col)).over(global_window).alias(total_col),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy(*order)
    ) - F.col(value_col)
    joined_df = partitioned_df.join(F.broadcast(offsets), "_range")
    return joined_df.select(
        *df.columns, (local_sum + F.col("_shift")).alias(into), total_col
    )


def with_group_rank(
    df: DataFrame,
    by: Sequence[str],
    row_number_col: str,
    into: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Convert global row numbers, ordered by `by` first, to 1-based ranks within each group.

    Rows with equal `ties` values share a rank and leave a gap after it. Nulls compare as equal.
    """

    def with_min_row_number(
        target_df: DataFrame, cols: Sequence[str], name: str
    ) -> DataFrame:
        return lookup(
            target_df, df.groupBy(*cols).agg(F.min(row_number_col).alias(name)), cols
        )

    numbered_df = with_min_row_number(df, [*by, *ties], "_shared") if ties else df
    global_rank = F.col("_shared" if ties else row_number_col)
    rank = global_rank - F.col("_start") + 1
    return with_min_row_number(numbered_df, by, "_start").select(
        *df.columns, rank.alias(into)
    )
