"""Pair generation within groups, with large groups split across many tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.narrowing import repartition_narrowed
from tillwise.operators.sizing import tasks_to_hold

BLOCK_ROWS = 256


def find_large_groups(
    df: DataFrame, by: str, into: str, threshold: int = BLOCK_ROWS
) -> DataFrame:
    """Return the row count of each group with more than `threshold` rows."""
    return df.groupBy(by).agg(F.count("*").alias(into)).filter(F.col(into) > threshold)


def pairs_within_groups(
    df: DataFrame, by: str, fields: Sequence[str], group_size: Column
) -> DataFrame:
    """Return every pair of rows in a group as structs `a` and `b` of `fields`, with `a` < `b`.

    The first field must be unique within a group. `group_size` is the group's approximate row
    count, or null for a small group. Each group is hashed into blocks of about `BLOCK_ROWS` rows,
    and no more than two blocks are collected together.
    """
    return (
        _build_block_pairs(df, by, fields, group_size, fields[0])
        .select(
            by,
            "_low",
            "_high",
            F.explode(F.slice("rows", 1, F.col("before"))).alias("a"),
            "b",
        )
        .filter("_low = _high OR a._own <> b._own")
        .select(by, "a", "b")
    )


def pairs_by_member(
    df: DataFrame,
    by: str,
    fields: Sequence[str],
    group_size: Column,
    frequency_col: str,
    num_partitions: int,
    narrow_types: Mapping[str, str],
) -> DataFrame:
    """Return the `pairs_within_groups` pairs in either order, partitioned by `b`'s first field.

    Aggregating the result by pair needs no further shuffle. Instead of the pairs, one row per
    group member is shuffled, with arrays of its partners downcast to `narrow_types`. To limit skew,
    each pair is assigned to the member with the lower `frequency_col` (its number of groups), so
    a member that appears in most groups receives very few pairs.
    """
    member_col = fields[0]
    preceding = F.slice("rows", 1, F.col("before"))
    cross_block = F.filter(preceding, lambda row: row["_own"] != F.col("b._own"))
    partners = F.when(F.col("_low") == F.col("_high"), preceding).otherwise(cross_block)
    partner_lists = (
        _build_block_pairs(
            df.withColumn("_rare", -F.col(frequency_col)),
            by,
            ["_rare", *fields],
            group_size,
            member_col,
        )
        .filter("before > 0")
        .select("b", partners.alias("a"))
        .selectExpr(
            *(f"b.{name}" for name in fields), *(f"a.{n} AS _all_{n}" for n in fields)
        )
    )
    array_types = {
        f"_all_{name}": dtype for name, dtype in narrow_types.items() if name in fields
    }
    partner_fields = (
        F.col(f"_all_{name}")[F.col("_at")].alias(name) for name in fields[1:]
    )
    return (
        repartition_narrowed(partner_lists, num_partitions, member_col, array_types)
        .select("*", F.posexplode(f"_all_{member_col}").alias("_at", "_partner"))
        .select(
            F.struct(F.col("_partner").alias(member_col), *partner_fields),
            F.struct(*fields),
        )
        .toDF("a", "b")
    )


def _build_block_pairs(
    df: DataFrame, by: str, fields: Sequence[str], group_size: Column, member_col: str
) -> DataFrame:
    """Return each row `b` of every block pair, with the sorted `rows` and its index `before`."""
    num_blocks = F.greatest(F.ceil(group_size / BLOCK_ROWS).cast("int"), F.lit(1))
    own_block = F.pmod(F.hash(member_col), num_blocks)
    other_block = F.col("_other")
    block_pair_keys = [by, "_low", "_high"]
    row = F.struct(*fields, own_block.alias("_own"))
    return (
        df.withColumn("_other", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .select(
            by, F.least(own_block, other_block), F.greatest(own_block, other_block), row
        )
        .toDF(*block_pair_keys, "row")
        # This step is compute-heavy for its input size, so AQE must not coalesce the partitions.
        .repartition(tasks_to_hold(df), *block_pair_keys)
        .groupBy(*block_pair_keys)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(*block_pair_keys, "rows", F.posexplode("rows").alias("before", "b"))
    )
