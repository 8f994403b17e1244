"""Generate pairs of products bought by the same customer, handling skewed basket sizes.

A product is a vector of quantities by customer, and a basket is a customer's full purchase history.
Ordinary baskets have at most `BULK_BASKET_THRESHOLD` products and are paired in blocks at a bounded
cost per row. For larger (bulk) baskets, such as a reseller's, it is cheaper to prune candidate
pairs with a bound on cosine similarity and score only the remainder. This affects only products in
bulk baskets. Nothing is sampled or truncated, so results are exact.

An *entry* is a row of `customer_id`, `product_id` and `quantity`, with statistics for the product's
whole vector. A *term* is one customer's contribution to a pair's cosine similarity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.pairing import (
    BLOCK_ROWS,
    find_large_groups,
    pairs_by_member,
    pairs_within_groups,
)
from tillwise.operators.ranking import (
    top_k_per_group,
    with_group_rank,
    with_global_row_number,
)
from tillwise.operators.sizing import task_count, task_count_for_workload, tasks_to_hold
from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize

BULK_BASKET_THRESHOLD = 3_000
PAIR_KEY = ["product_id", "other_product_id"]

# Similarities are compared to nine decimal places, so bounds need at least this much tolerance.
_SIMILARITY_TOLERANCE = 2e-9
_PAIRS_PER_TASK = 1_500_000
_COMPACT_TYPES = {
    "product_id": "int",
    "quantity": "tinyint",
    "square": "int",
    "square_then": "int",
}
# Every pair stores a lower bound, so round it down to one of this many levels to fit in a byte.
_QUANTIZATION_LEVELS = 127


def compute_vector_stats(interactions: DataFrame) -> DataFrame:
    """Compute each product's squared L2 norm, buyer count, total quantity and maximum quantity."""
    quantity = F.col("quantity").cast("double")
    return interactions.groupBy("product_id").agg(
        F.sum(quantity * quantity).alias("square"),
        F.count("*").alias("buyers"),
        F.sum(quantity).alias("units"),
        F.max(quantity).alias("peak"),
    )


def build_vector_entries(
    interactions: DataFrame, stats: DataFrame | None = None
) -> DataFrame:
    stats = compute_vector_stats(interactions) if stats is None else stats
    entries = lookup(interactions, stats, "product_id")
    return entries.withColumn("quantity", F.col("quantity").cast("double"))


def large_baskets(interactions: DataFrame, limit: int) -> DataFrame:
    sizes = find_large_groups(
        interactions, "customer_id", "basket_size", min(limit, BLOCK_ROWS)
    )
    return materialize(sizes, "large-baskets")


def split_baskets(
    interactions: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the entries of ordinary baskets and of bulk baskets (None if there are none)."""
    return _split_by_basket_size(
        build_vector_entries(interactions), large_baskets(interactions, limit), limit
    )


def split_baskets_with_levels(
    interactions: DataFrame,
    stats: DataFrame,
    limit: int,
    k: int,
    **squared_norms: Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Like `split_baskets`, but reuse `stats` and add lower-bound levels to ordinary entries."""
    sizes = large_baskets(interactions, limit)
    stats = materialize(stats, "vectors")
    ordinary, bulk = _split_by_basket_size(
        build_vector_entries(interactions, stats), sizes, limit
    )
    stats_with_levels = stats.join(
        compute_lower_bound_levels(ordinary, bulk, k, **squared_norms), "product_id"
    )
    entries = build_vector_entries(
        interactions, materialize(stats_with_levels, "levels")
    )
    return _split_by_basket_size(entries, sizes, limit)[0], bulk


def _split_by_basket_size(
    entries: DataFrame, sizes: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    entries = lookup(entries, sizes, "customer_id", "left")
    is_bulk = F.coalesce(F.col("basket_size") > limit, F.lit(False))
    bulk = None if sizes.filter(is_bulk).isEmpty() else entries.filter(is_bulk)
    return entries.filter(~is_bulk), bulk


def generate_basket_pairs(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each pair of entries within a basket as structs `a` and `b`, lower product ID first."""
    fields = ["product_id", "quantity", "square", *extra_cols]
    return pairs_within_groups(entries, "customer_id", fields, F.col("basket_size"))


def generate_pairs_by_product(
    entries: DataFrame, num_partitions: int, *extra_cols: str
) -> DataFrame:
    """Like `generate_basket_pairs`, but in either order, with a pair's terms in one partition."""
    fields = ["product_id", "quantity", "square", *extra_cols]
    size = F.col("basket_size")
    return pairs_by_member(
        entries, "customer_id", fields, size, "buyers", num_partitions, _COMPACT_TYPES
    )


def estimate_pairing_partitions(interactions: DataFrame, limit: int) -> int:
    """Estimate the partitions needed to aggregate the ordinary baskets' pairs in memory."""
    size = F.col("count")
    ordinary = interactions.groupBy("customer_id").count().filter(size <= limit)
    (ordered_pair_count,) = ordinary.agg(F.sum(size * (size - 1))).first()
    return task_count_for_workload(
        interactions, (ordered_pair_count or 0) // 2 // _PAIRS_PER_TASK
    )


def aggregate_by_pair(pairs: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate the output of `generate_pairs_by_product` per pair, lower product ID first."""
    sums = pairs.groupBy("a.product_id", "b.product_id").agg(*aggregates.values())
    names = [*PAIR_KEY, *aggregates]
    return (
        sums.toDF(*names)
        .select(F.least(*PAIR_KEY), F.greatest(*PAIR_KEY), *aggregates)
        .toDF(*names)
    )


def compute_lower_bound_levels(
    ordinary: DataFrame, bulk: DataFrame | None, k: int, **squared_norms: Column
) -> DataFrame:
    """Compute a quantized lower bound on each product's `k`-th highest similarity.

    The bound comes from a single basket's `k` + 1 highest-weight entries. One level is returned for
    each of the `squared_norms`, which are null for excluded entries. Products in `bulk` baskets get
    level 0, because their pairs are still missing the bulk terms.
    """
    levels = {}
    entries = ordinary.withColumns(squared_norms)
    entries = entries.select("customer_id", "product_id", "quantity", *squared_norms)
    for name in squared_norms:
        weight = F.col("quantity") / F.sqrt(name)
        window = Window.partitionBy("customer_id").orderBy(weight.desc())
        window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lower_bound = F.coalesce(
            weight * F.nth_value(weight, k + 1).over(window), F.lit(0)
        )
        levels[name] = F.floor(_QUANTIZATION_LEVELS * F.sqrt(lower_bound)).cast(
            "tinyint"
        )
    max_levels = (
        entries.repartition(tasks_to_hold(entries), "customer_id")
        .withColumns(levels)
        .groupBy("product_id")
        .agg(*(F.max(name).alias(name) for name in squared_norms))
    )
    if bulk is None:
        return max_levels
    bulk_levels = bulk.select(
        "product_id", *(F.lit(0).cast("tinyint") for _ in squared_norms)
    )
    return (
        max_levels.union(bulk_levels)
        .groupBy("product_id")
        .agg(*(F.min(n).alias(n) for n in squared_norms))
    )


def reaches_level(terms: str) -> Column:
    """Check that a struct of summed terms meets `level`, the smaller of its products' bounds."""
    sqrt_bound = F.col(f"{terms}.level") / _QUANTIZATION_LEVELS
    return (
        F.col(f"{terms}.dot") / F.sqrt(f"{terms}.squares")
        >= sqrt_bound * sqrt_bound - _SIMILARITY_TOLERANCE
    )


def ordinary_terms(
    entries: DataFrame, min_similarity: float | None = None
) -> DataFrame:
    """Return cosine terms, pruning pairs whose upper bound is below `min_similarity`.

    A customer's contribution to a dot product is at most their quantity of one product times the
    other's maximum quantity (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007).
    """
    if min_similarity is None:
        return _to_cosine_terms(generate_basket_pairs(entries))
    upper_bound = F.expr(
        "least(a.units * b.peak, b.units * a.peak) / sqrt(a.square * b.square)"
    )
    return _to_cosine_terms(
        generate_basket_pairs(entries, "units", "peak").filter(
            upper_bound >= min_similarity - _SIMILARITY_TOLERANCE
        )
    )


def measured_terms(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute cosine terms from `entries` for the given distinct `pairs`.

    Each pair expands its sparser vector and looks up those customers in the denser one, so the cost
    of a pair with a best seller is bounded by the other product's buyer count.
    """
    sizes = entries.groupBy("product_id").agg(
        F.struct(F.count("*"), "product_id").alias("size")
    )
    oriented_pairs = (
        pairs.select(*PAIR_KEY)
        .transform(lookup, sizes, "product_id")
        .transform(
            lookup, sizes.toDF("other_product_id", "other_size"), "other_product_id"
        )
        .select(
            F.least("size", "other_size")["product_id"].alias("shorter"),
            F.greatest("size", "other_size")["product_id"].alias("longer"),
        )
    )
    entry = F.struct("product_id", "quantity", "square")
    keyed_entries = entries.select("customer_id", "product_id", entry)
    expanded = lookup(
        oriented_pairs, keyed_entries.toDF("customer_id", "shorter", "a"), "shorter"
    )
    matched = lookup(
        expanded,
        keyed_entries.toDF("customer_id", "longer", "b"),
        ["customer_id", "longer"],
    )
    return _to_cosine_terms(matched)


def _to_cosine_terms(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("a.product_id", "b.product_id").alias("product_id"),
        F.greatest("a.product_id", "b.product_id").alias("other_product_id"),
        (F.col("a.square") * F.col("b.square")).alias("squares"),
        (F.col("a.quantity") * F.col("b.quantity")).alias("dot"),
        F.lit(1).cast("bigint").alias("shared_customers"),
    )


def sum_cosine_terms(terms: DataFrame) -> DataFrame:
    """Sum the terms for each pair. Values are whole numbers, so summation order does not matter."""
    return terms.groupBy(*PAIR_KEY).agg(
        F.max("squares").alias("squares"),
        F.sum("dot").alias("dot"),
        F.sum("shared_customers").alias("shared_customers"),
    )


def cosine_similarity() -> Column:
    """Return the cosine similarity of a pair's summed terms, capped at 1."""
    return F.least(F.col("dot") / F.sqrt("squares"), F.lit(1.0))


def compute_bulk_lower_bounds(bulk: DataFrame, k: int) -> DataFrame:
    """Compute a lower bound on each bulk entry's `k`-th highest `similarity` from its basket alone.

    The bound uses the basket's `k` + 1 highest-weight entries, as one may be the entry itself.
    """
    weights = bulk.withColumn("weight", F.col("quantity") / F.sqrt("square"))
    thresholds = (
        top_k_per_group(weights, ["customer_id"], k + 1, [F.desc("weight")], "place")
        .filter(F.col("place") == k + 1)
        .select("customer_id", F.col("weight").alias("bar"))
    )
    return lookup(weights, thresholds, "customer_id").withColumn(
        "similarity", F.expr("weight * bar")
    )


def find_seed_pairs(bulk: DataFrame, top_n: int) -> DataFrame:
    """Among entries with multiple bulk buyers, pair each with its basket's `top_n` by `reach`."""
    multi_buyer = bulk.filter(F.col("buyers_left") > 1)
    top_entries = top_k_per_group(
        multi_buyer, ["customer_id"], top_n, [F.desc("reach"), "product_id"], "place"
    )
    candidates = top_entries.select("customer_id", F.col("product_id").alias("partner"))
    return _to_canonical_pairs(
        lookup(multi_buyer, candidates, "customer_id")
    ).distinct()


def find_bulk_candidate_pairs(
    bulk: DataFrame, min_shared: int = 1, k: int | None = None
) -> DataFrame:
    """Return a superset of the pairs that share only bulk buyers and meet a similarity threshold.

    The `floor` column of `bulk` holds each product's threshold. Candidates must be able to share
    `min_shared` customers and, if `k` is given, to rank in a product's top `k`.

    The cosine of two products is at most the product of their suffix norms (`reach`) at the lowest
    tier they share (Cauchy-Schwarz; see Anastasiu and Karypis, "L2AP", 2014). Each entry therefore
    only needs to be joined to a prefix of its basket, sorted by descending suffix norm.
    """
    entries = bulk.filter(F.col("buyers_left") >= min_shared)
    candidates = entries.select("customer_id", "product_id", "reach", "direction")
    if k is not None:
        # Products with identical weights over these buyers tie, and ties are broken by lowest ID.
        candidates = top_k_per_group(
            candidates, ["customer_id", "direction"], k + 1, ["product_id"], "twin"
        )
    numbered = with_global_row_number(
        candidates, ["customer_id", F.desc("reach"), "product_id"], "position"
    )
    candidates = with_group_rank(numbered, ["customer_id"], "position", "place").select(
        "customer_id", "place", F.col("product_id").alias("partner"), "reach"
    )
    # The suffix norms at ranks 1, 2, 4, 8... give the prefix length to within a factor of two.
    is_power_of_two = F.bit_count("place") == 1
    norm_index = candidates.groupBy("customer_id").agg(
        F.collect_list(F.when(is_power_of_two, F.col("reach"))).alias("rungs"),
        F.max("place").alias("places"),
    )
    num_qualifying = F.size(F.filter("rungs", lambda norm: norm >= F.col("needed")))
    prefix_length = F.least(F.pow(2, num_qualifying).cast("bigint") - 1, "places")
    min_norm = (F.col("floor") - _SIMILARITY_TOLERANCE) / F.col("reach")
    return (
        entries.select("customer_id", "product_id", min_norm.alias("needed"))
        .transform(lookup, norm_index, "customer_id")
        .withColumn("depth", prefix_length)
        .filter(F.col("depth") > 0)
        # A basket's entries are co-located, so repartition before the explode to avoid skew.
        .repartition(task_count(bulk), "customer_id", "product_id")
        .withColumn("place", F.explode(F.sequence(F.lit(1), "depth")))
        .transform(lookup, candidates, ["customer_id", "place"])
        .filter(F.col("reach") >= F.col("needed"))
        .transform(_to_canonical_pairs)
    )


def _to_canonical_pairs(partnered: DataFrame) -> DataFrame:
    id_cols = ("product_id", "partner")
    ordered = partnered.filter("product_id <> partner").select(
        F.least(*id_cols), F.greatest(*id_cols)
    )
    return ordered.toDF(*PAIR_KEY)


def with_similarity_bounds(bulk: DataFrame) -> DataFrame:
    """Materialize bulk entries with their suffix statistics: `reach`, `buyers_left`, `direction`.

    Bulk buyers are bucketed into tiers by log2 of basket size. An entry's `reach` is its suffix
    norm: the L2 norm of its product's unit vector restricted to buyers in its tier and above.
    """
    tier = F.floor(F.log2("basket_size")).alias("tier")
    bulk = bulk.select("customer_id", "product_id", "quantity", "square", tier)
    squared_weight = F.col("quantity") * F.col("quantity") / F.col("square")
    suffix_window = Window.partitionBy("product_id").orderBy(F.desc("tier"))
    suffix_stats = (
        bulk.groupBy("product_id", "tier")
        .agg(
            F.sum(squared_weight).alias("mass"),
            F.count("*").alias("buyers"),
            F.bit_xor(F.xxhash64("customer_id", squared_weight)).alias("fingerprint"),
        )
        .select(
            "product_id",
            "tier",
            F.sqrt(F.sum("mass").over(suffix_window)).alias("reach"),
            F.sum("buyers").over(suffix_window).alias("buyers_left"),
            F.bit_xor("fingerprint").over(suffix_window).alias("direction"),
        )
    )
    return materialize(
        lookup(bulk, suffix_stats, ["product_id", "tier"]), "bulk-entries"
    )
