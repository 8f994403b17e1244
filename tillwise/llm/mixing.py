"""Mix sources to target weights by hash-threshold sampling, using only Spark expressions.

Each document has a deterministic hash. A source's target is a number of full passes plus a
remainder, which is filled by documents that hash below a threshold. The threshold is found by
iterative histogram refinement, narrowing to one bucket per round. The texts are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.ranking import with_global_row_number
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

_HASH_BITS = 63
_BUCKET_BITS = 9


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each source a `weight`, repeating `weight_cycle` in code point order, nulls last."""
    sources = materialize(
        docs.select(F.col(source_col).alias("source")).distinct(), "sources"
    )
    ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "place")
    weight = F.lit(list(map(float, weight_cycle)))[
        ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked.select(F.col("source").alias(source_col), weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add `source_size`, `target` and `copies`, the number of times the row is sampled.

    A budget of `share` times the total size is split across sources by their `weight` in `weights`.
    Each target is capped at `max_passes` times the source's size, and the excess is redistributed.
    The sampled size is within half a document of the target. Samples are nested: with the same
    `seed`, a larger share samples every row at least as often.

    A null source forms its own group. Sources without a positive weight are not sampled, and those
    with several weights use the maximum. Null or negative sizes count as 0. Rows with the same id
    and size are sampled equally often, so they count as one large document. Existing columns with
    the output names are overwritten. Empty input yields empty output.
    """
    size = F.greatest(size.cast("long"), F.lit(0))
    doc_hash = F.xxhash64(F.lit(seed), id_col, F.when(F.col(id_col).isNull(), size))
    keys = [
        F.col(source_col).alias("source"),
        F.shiftrightunsigned(doc_hash, 1).alias("hash"),
    ]
    doc_sizes = materialize(docs.select(*keys, size.alias("size")), "sizes")
    weights = weights.groupBy(source_col).agg(F.max("weight")).toDF("source", "weight")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(lookup(sources, weights, "source", "left"), "source-sizes")
    targets = _with_targets(sources, share, max_passes)
    plan = materialize(
        lookup(targets, _compute_hash_thresholds(doc_sizes, targets), "source", "left"),
        "mix",
    )

    extra_copy = F.coalesce(F.col("hash") <= F.col("threshold"), F.lit(False)).cast(
        "int"
    )
    output_row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
        .withField("copies", (F.col("passes") + extra_copy).cast("int"))
    )
    # `plan` is materialized, so Spark broadcasts it based on actual size or splits skewed sources.
    joined = lookup(docs.select(F.struct("*").alias("row"), *keys), plan, "source")
    return joined.select(output_row.alias("row")).select("row.*")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    exploded = df.select(F.struct("*"), F.explode(F.array_repeat(F.lit(0), "copies")))
    return exploded.toDF("row", "copy").select("row.*")


def _with_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Allocate target sizes by water-filling: uncapped sources split the remaining budget."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    max_size = F.col("source_size") * max_passes
    remaining_budget, active_weight = 0.0, 1.0
    while True:
        target = F.least(max_size, weight * remaining_budget / active_weight)
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(target >= max_size, max_size).otherwise(0)),
            F.sum(F.when(target < max_size, weight)),
        ).first()
        if (
            not uncapped_weight
            or (share * total_size - capped_size) / uncapped_weight
            <= remaining_budget / active_weight
        ):
            break
        remaining_budget = share * total_size - capped_size
        active_weight = uncapped_weight
    target_size = F.round(target).cast("long")
    pass_size = F.greatest("source_size", F.lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.call_function("div", target_size, pass_size).alias("passes"),
        (target_size % pass_size).alias("missing"),
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the maximum hash sampled in the final partial pass of each source with a remainder."""
    boundaries = targets.filter(F.col("missing") > 0).select(
        "source",
        "missing",
        F.lit(0).alias("low"),
        F.lit((1 << _HASH_BITS) - 1).alias("high"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("low")
    ) - F.col("size")
    agg_exprs = (
        F.sum("size").alias("size"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = (
            lookup(
                doc_sizes.filter(F.col("size") > 0), boundaries.drop("size"), "source"
            )
            .filter(F.col("hash").between(F.col("low"), F.col("high")))
            .groupBy("source", "missing", F.shiftright("hash", shift))
            .agg(*agg_exprs)
            .select(
                "source",
                "low",
                "high",
                "size",
                (F.col("missing") - preceding_size).alias("missing"),
            )
        )
        contains_threshold = (F.col("missing") >= 0) & (
            F.col("missing") < F.col("size")
        )
        boundaries = materialize(histogram.filter(contains_threshold), "boundaries")
        if boundaries.filter(F.col("low") < F.col("high")).isEmpty():
            break
    exclude_boundary = (2 * F.col("missing") < F.col("size")).cast("long")
    return boundaries.select(
        "source", (F.col("low") - exclude_boundary).alias("threshold")
    )
