"""Key-based filtering, reconciliation and referential integrity checks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import total
from tillwise.operators.skew import lookup

_BLOCK_BITS = 10
_MAX_RANGES = 32


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def with_membership(df: DataFrame, keys: DataFrame, key: str, into: str) -> DataFrame:
    """Add a non-null flag for whether `key` exists in `keys`, which must have no duplicates."""
    members = keys.select(key, F.lit(True).alias(into))
    return df.join(members, key, "left").select(
        *df.columns, F.col(into).isNotNull().alias(into)
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `df` whose key is in `keys`. See `build_key_filter`."""
    return build_key_filter(keys)(df)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to `keys`, a single integer column.

    The scan is pruned with `build_key_range_predicate`. `keys` is read three times and must not
    contain nulls.
    """
    in_range = build_key_range_predicate(keys)
    return lambda df: lookup(df.filter(in_range), keys.distinct(), keys.columns, "semi")


def build_key_range_predicate(keys: DataFrame) -> Column:
    """Build a range predicate covering all non-null values of `keys`, a single integer column.

    The key range is split into about a thousand blocks, and the non-empty ones are pushed down to
    the scan as ranges, which may also match other values. This enables data skipping on a table
    sorted by the key, and a single old key does not force a scan of the full history.
    """
    (key,) = keys.columns
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    keys = keys.dropna()
    block = F.shiftright(key, max(0, (max_key - min_key).bit_length() - _BLOCK_BITS))
    _, lows, highs = zip(
        *sorted(keys.groupBy(block).agg(F.min(key), F.max(key)).collect())
    )
    widest_gaps = sorted(zip(highs, lows[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    bounds = [
        min_key,
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        max_key,
    ]
    ranges = [
        f"{key} BETWEEN {low} AND {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join(ranges))


def reconcile_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row of distinct non-null key counts: per side, in both, and in one side only."""
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left"))
    )
    on_left = F.col("on_left")
    on_right = F.col("on_right")
    return (
        tagged_keys.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.bool_or("is_left").alias("on_left"),
            F.bool_or(~F.col("is_left")).alias("on_right"),
        )
        .agg(
            F.count_if(on_left).alias("left_keys"),
            F.count_if(on_right).alias("right_keys"),
            F.count_if(on_left & on_right).alias("in_both"),
            F.count_if(~on_right).alias("left_only"),
            F.count_if(~on_left).alias("right_only"),
        )
    )


def count_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting the `child` rows whose `key` is null or missing from `parent`."""
    key_counts = with_membership(child.groupBy(key).count(), parent, key, "known")
    is_orphan = F.col(key).isNotNull() & ~F.col("known")
    return key_counts.agg(
        total("count").alias("row_count"),
        total("count", where=F.col(key).isNull()).alias("null_rows"),
        total("count", where=is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
