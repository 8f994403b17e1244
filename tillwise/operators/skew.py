"""Skew handling for hot keys: values, such as a best seller's ID, on a large fraction of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.sizing import (
    input_bytes,
    is_broadcastable,
    shuffle_partitions,
    tasks_to_hold,
)
from tillwise.sources.scratch import materialize, drop_materialized

_PROBED_SHARE = 0.002
# A lower count for a key is sampling noise, or means the table is too small for skew to matter.
_MIN_SAMPLE_COUNT = 5
# Salted keys are hash-partitioned, so each must be small enough for several to share a partition.
_SALTS_PER_PARTITION = 4

# Like table statistics, estimates are cached for as long as a plan and its input size are unchanged.
_hot_key_cache: dict[tuple, list] = {}


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of `key`, including null, with enough rows to fill a shuffle partition.

    There are at most as many hot keys as partitions. They are estimated by sampling the key
    column, so use them only to choose between plans that give the same result.
    """
    key_df = df.select(key)
    num_partitions = shuffle_partitions(df)
    cache_key = (key_df.semanticHash(), input_bytes(key_df), num_partitions)
    if cache_key not in _hot_key_cache:
        _hot_key_cache[cache_key] = _estimate_hot_keys(key_df, key, num_partitions)
    return list(_hot_key_cache[cache_key])


def _estimate_hot_keys(key_df: DataFrame, key: str, num_partitions: int) -> list:
    top_counts = (
        key_df.sample(_PROBED_SHARE, seed=0)
        .rollup(key)
        .agg(F.grouping(key).alias("is_total"), F.count("*").alias("seen"))
        .filter(F.col("seen") >= _MIN_SAMPLE_COUNT)
        .orderBy(F.desc("is_total"), F.desc("seen"))
        .take(1 + num_partitions)
    )
    return [
        row[key]
        for row in top_counts[1:]
        if row.seen * num_partitions >= top_counts[0].seen
    ]


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a computed `table` using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the output partitioning. A plain join to an aggregate on the same key does not
    qualify, leaving the hot key in a single task. A null-safe join qualifies because it shuffles
    on its own derived keys. A `table` that turns out to be small is still broadcast.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to `table`, salting hot keys to spread them across tasks.

    A small `table` is left for Spark to broadcast. Otherwise, each hot key gets salts in proportion
    to its sampled frequency, and its rows in `table` are replicated for each salt. Unlike `lookup`,
    this does not depend on AQE. If `rows` is expensive to compute, pass a scan with a similar key
    distribution as `like` to be sampled instead. The sample never affects the result.

    Each task sorts its partition of both sides, so if either side is too large for the session's
    shuffle partitions, the partition count is increased to keep tasks small.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return rows.join(table, keys, how)
    num_partitions = max(
        shuffle_partitions(rows), tasks_to_hold(rows), tasks_to_hold(table)
    )
    salt_counts = F.broadcast(
        _salt_counts((rows if like is None else like).select(*keys), num_partitions)
    )
    # Salt by partition ID: a retried task must assign the same salts, which rules out random ones.
    partition_id = F.spark_partition_id()
    num_salts = F.coalesce("_salts", F.lit(1))
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, keys))
    salted_df = rows.join(salt_counts, keys, "left").withColumn(
        "_salt", F.when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    )
    replicated_df = table.join(salt_counts, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df, replicated_df = salted_df.drop("_salts"), replicated_df.drop("_salts")
    if num_partitions > shuffle_partitions(rows):
        salted_df, replicated_df = (
            df.repartition(num_partitions, *keys, "_salt")
            for df in (salted_df, replicated_df)
        )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _salt_counts(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Return the `_salts` count of keys that need several salts, at most a few keys per partition."""
    total_salts = _SALTS_PER_PARTITION * num_partitions
    sampled = keys.sample(_PROBED_SHARE, seed=0).groupBy(*keys.columns)
    sampled = materialize(sampled.agg(F.count("*").alias("_seen")), "sampled-keys")
    num_salts = F.ceil(
        total_salts * F.col("_seen") / sampled.agg(F.sum("_seen")).scalar()
    ).cast("int")
    candidates = sampled.filter(F.col("_seen") >= _MIN_SAMPLE_COUNT).withColumn(
        "_salts", num_salts
    )
    salt_counts = materialize(candidates.filter("_salts > 1").drop("_seen"), "salts")
    drop_materialized(sampled)
    return salt_counts
