"""Item-item cosine similarity over the full catalogue, based on quantities bought per customer.

`interactions` has one row per `customer_id` and `product_id`, with a positive `quantity`. It is
read several times, so it should be materialized, as it is when returned by `interaction_matrix`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.components import label_components
from tillwise.operators.pairing import find_large_groups
from tillwise.operators.ranking import top_k_per_group
from tillwise.operators.reshape import union_all
from tillwise.operators.skew import lookup
from tillwise.recommend import baskets
from tillwise.recommend.baskets import BULK_BASKET_THRESHOLD, PAIR_KEY
from tillwise.sources.scratch import materialize

# A pair stays a candidate if its estimate is at most this many standard deviations below threshold.
_NUM_STD_DEVS = 1.5
_MAX_SKEW_RATIO = 3
_CANDIDATES_PER_NEIGHBOUR = 4


def round_score(score: Column) -> Column:
    """Round a score to nine decimal places so floating-point noise does not break ties."""
    return F.rint(score * 1e9) / 1e9


def nearest_neighbours(
    interactions: DataFrame, k: int = 10, basket_limit: int = BULK_BASKET_THRESHOLD
) -> DataFrame:
    """Find each product's exact `k` nearest neighbours among those sharing a customer with it.

    Each pair is aggregated in the task that generates it, and pruned there unless it can still
    rank in the top `k` for one of its products.
    """
    ordinary, bulk = baskets.split_baskets_with_levels(
        interactions,
        baskets.compute_vector_stats(interactions),
        basket_limit,
        k,
        level=F.col("square"),
    )
    num_partitions = baskets.estimate_pairing_partitions(interactions, basket_limit)
    pairs = baskets.generate_pairs_by_product(ordinary, num_partitions, "level")
    pair_sums = baskets.aggregate_by_pair(
        pairs, terms=_cosine_terms_agg("square", "level")
    )
    return _compute_neighbours(_prune_pairs(pair_sums, "terms"), bulk, k)


def _cosine_terms_agg(
    squared_norm_col: str, level_col: str, condition: str = "true"
) -> Column:
    return F.struct(
        F.expr(f"max(a.{squared_norm_col} * b.{squared_norm_col}) AS squares"),
        F.expr(f"sum(a.quantity * b.quantity) FILTER (WHERE {condition}) AS dot"),
        F.expr(f"count_if({condition}) AS shared_customers"),
        F.expr(f"max(least(a.{level_col}, b.{level_col})) AS level"),
    )


def _prune_pairs(pair_sums: DataFrame, terms_col: str) -> DataFrame:
    return (
        pair_sums.filter(baskets.reaches_level(terms_col))
        .select(*PAIR_KEY, f"{terms_col}.*")
        .drop("level")
    )


def nearest_neighbours_earlier_and_current(
    interactions: DataFrame, k: int = 10, basket_limit: int = BULK_BASKET_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Compute `nearest_neighbours` for the interactions flagged `earlier` and for all of them.

    Both results share a single pair generation pass.
    """
    earlier_squared_norms = baskets.compute_vector_stats(
        interactions.filter("earlier")
    ).select("product_id", F.col("square").alias("square_then"))
    vector_stats = baskets.compute_vector_stats(interactions).join(
        earlier_squared_norms, "product_id", "left"
    )
    squared_norms = {
        "level": F.col("square"),
        "level_then": F.expr("if(earlier, square_then, NULL)"),
    }
    ordinary, bulk = baskets.split_baskets_with_levels(
        interactions, vector_stats, basket_limit, k, **squared_norms
    )
    num_partitions = baskets.estimate_pairing_partitions(interactions, basket_limit)
    pair_sums = baskets.aggregate_by_pair(
        baskets.generate_pairs_by_product(
            ordinary, num_partitions, "earlier", "square_then", *squared_norms
        ),
        past=_cosine_terms_agg("square_then", "level_then", "a.earlier AND b.earlier"),
        present=_cosine_terms_agg("square", "level"),
    )
    is_candidate = baskets.reaches_level("past") | baskets.reaches_level("present")
    pair_sums = materialize(pair_sums.filter(is_candidate), "pairs")
    earlier_bulk = None
    if bulk is not None:
        earlier_bulk = bulk.filter("earlier").withColumn("square", F.col("square_then"))
    return (
        _compute_neighbours(_prune_pairs(pair_sums, "past"), earlier_bulk, k),
        _compute_neighbours(_prune_pairs(pair_sums, "present"), bulk, k),
    )


def _compute_neighbours(
    pair_sums: DataFrame, bulk: DataFrame | None, k: int
) -> DataFrame:
    """Compute the top `k` neighbours from ordinary-basket sums and any bulk-basket entries."""
    if bulk is not None:
        pair_sums = materialize(pair_sums, "pairs")
        bulk = baskets.with_similarity_bounds(bulk)
        bulk_with_bounds = lookup(
            bulk,
            _compute_similarity_lower_bounds(pair_sums, bulk, k),
            "product_id",
            "left",
        )
        bulk_with_bounds = materialize(
            bulk_with_bounds.fillna({"floor": 0.0}), "floors"
        )
        pair_sums = _add_bulk_terms(
            pair_sums, baskets.find_bulk_candidate_pairs(bulk_with_bounds, k=k), bulk
        )
    return _top_k_neighbours(pair_sums, k)


def _top_k_neighbours(
    pair_sums: DataFrame, k: int, of: DataFrame | None = None
) -> DataFrame:
    symmetric_pairs = pair_sums.select(
        F.stack(F.lit(2), *PAIR_KEY, *reversed(PAIR_KEY)).alias(*PAIR_KEY),
        baskets.cosine_similarity().alias("similarity"),
        "shared_customers",
    )
    if of is not None:
        symmetric_pairs = symmetric_pairs.join(of, "product_id", "left_semi")
    order_by = [round_score(F.col("similarity")).desc(), "other_product_id"]
    return top_k_per_group(
        symmetric_pairs, ["product_id"], k, order_by, "neighbour_rank"
    ).select(
        "product_id",
        "neighbour_rank",
        "other_product_id",
        "similarity",
        "shared_customers",
    )


def _compute_similarity_lower_bounds(
    pair_sums: DataFrame, bulk: DataFrame, k: int
) -> DataFrame:
    """Compute a lower bound (`floor`) on each product's `k`-th highest similarity.

    All terms are positive, so any subset gives a valid bound: the ordinary baskets, a single bulk
    basket, or a few seed pairs evaluated over all bulk buyers. A tighter bound improves pruning
    without changing the result.
    """

    def get_kth_neighbour(partial_sums: DataFrame) -> DataFrame:
        return _top_k_neighbours(partial_sums, k, of=bulk).filter(
            F.col("neighbour_rank") == k
        )

    seed_pairs = baskets.find_seed_pairs(bulk, _CANDIDATES_PER_NEIGHBOUR * (k + 1))
    lower_bounds = [
        get_kth_neighbour(pair_sums),
        baskets.compute_bulk_lower_bounds(bulk, k),
        get_kth_neighbour(
            baskets.sum_cosine_terms(baskets.measured_terms(seed_pairs, bulk))
        ),
    ]
    return (
        union_all(df.select("product_id", "similarity") for df in lower_bounds)
        .groupBy("product_id")
        .agg(F.max("similarity").alias("floor"))
    )


def _add_bulk_terms(
    pair_sums: DataFrame, candidates: DataFrame, bulk: DataFrame
) -> DataFrame:
    """Add bulk-basket terms, which only affect pairs whose products both appear in `bulk`."""
    bulk_products = materialize(
        bulk.select("product_id", F.lit(True).alias("held")).distinct(), "held"
    )
    flagged = pair_sums.join(bulk_products, "product_id", "left").join(
        bulk_products.toDF("other_product_id", "other_held"), "other_product_id", "left"
    )
    both_in_bulk = F.coalesce(F.col("held") & F.col("other_held"), F.lit(False))
    affected, unaffected = (
        flagged.filter(condition).select(*pair_sums.columns)
        for condition in (both_in_bulk, ~both_in_bulk)
    )
    pairs = affected.select(*PAIR_KEY).unionByName(candidates).distinct()
    updated = baskets.sum_cosine_terms(
        affected.unionByName(baskets.measured_terms(pairs, bulk))
    )
    return unaffected.unionByName(updated)


def similar_pairs(
    interactions: DataFrame,
    min_similarity: float,
    min_shared: int = 1,
    basket_limit: int = BULK_BASKET_THRESHOLD,
) -> DataFrame:
    """Find all pairs with at least `min_similarity` and at least `min_shared` shared customers.

    The result is exact, with the lower product ID first in each pair.
    """
    ordinary, bulk = baskets.split_baskets(interactions, basket_limit)
    ordinary = ordinary.filter(F.col("buyers") >= min_shared)
    pair_sums = baskets.sum_cosine_terms(
        baskets.ordinary_terms(ordinary, min_similarity)
    )
    if bulk is not None:
        pair_sums = materialize(pair_sums, "pairs")
        bulk = baskets.with_similarity_bounds(bulk)
        bulk_with_bounds = bulk.withColumn("floor", F.lit(min_similarity))
        pair_sums = _add_bulk_terms(
            pair_sums,
            baskets.find_bulk_candidate_pairs(bulk_with_bounds, min_shared),
            bulk,
        )
    return (
        pair_sums.filter(F.col("shared_customers") >= min_shared)
        .select(*PAIR_KEY, baskets.cosine_similarity().alias("similarity"))
        .filter(round_score(F.col("similarity")) >= min_similarity)
    )


def approx_similar_pairs(
    interactions: DataFrame,
    min_similarity: float = 0.5,
    max_error: float = 0.09,
    sketch_size: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Approximate `similar_pairs` using sketches, with absolute error of at most `max_error`.

    A few qualifying pairs may be missed. Each sketch samples up to about `sketch_size` of a
    product's buyers, with probability proportional to squared weight. A customer's random value is
    the same for all products, so similar products sample the same buyers (Daliri et al., "Sampling
    Methods for Inner Product Sketching", 2024). Shared samples give hard bounds and an estimate
    used to select candidate pairs. Only candidates whose bounds are too wide are computed exactly
    from their full vectors.
    """
    # Only the similarity above the lower bound from shared samples is uncertain.
    std_dev = f"sqrt(greatest({min_similarity} - least, 0) / {sketch_size})"
    candidate_threshold = f"{min_similarity} - {_NUM_STD_DEVS} * {std_dev}"
    clamped_estimate = (
        f"least(greatest(estimate, most - {max_error}), least + {max_error}, most)"
    )
    candidates = (
        _estimate_similarity_bounds(interactions, sketch_size, seed)
        .filter(f"estimate >= {candidate_threshold} AND most >= {min_similarity}")
        .selectExpr(
            "*",
            f"if(most - least <= {2 * max_error}, {clamped_estimate}, NULL) AS settled",
        )
    )
    # For unresolved pairs, scan the shorter vector and look up its customers in the longer one.
    entries = interactions.select("product_id", "customer_id", "quantity").hint("merge")
    return (
        candidates.withColumn("walked", F.when(F.isnull("settled"), F.col("shorter")))
        .join(entries.toDF("walked", "customer_id", "a"), "walked", "left")
        .join(
            entries.toDF("longer", "customer_id", "b"),
            ["longer", "customer_id"],
            "left",
        )
        .filter("settled IS NOT NULL OR b IS NOT NULL")
        .groupBy(F.least("shorter", "longer"), F.greatest("shorter", "longer"))
        .agg(
            F.expr(
                "least(coalesce(max(settled), sum(double(a) * b) / sqrt(max(squares))), 1)"
            )
        )
        .toDF(*PAIR_KEY, "similarity")
        .filter(F.col("similarity") >= min_similarity)
    )


def _estimate_similarity_bounds(
    interactions: DataFrame, sketch_size: int, seed: int
) -> DataFrame:
    """Estimate and bound the similarity of pairs whose sketches share a buyer.

    Returns an `estimate`, a lower bound (`least`) and an upper bound (`most`). All other buyers
    contribute at most the product of the residual norms (Cauchy-Schwarz). A buyer with far more
    weight in one product than the other is rarely sampled, but would dominate the estimate when
    they are. Such buyers cannot make a pair similar, so their scaled contribution is capped.
    """
    uniform_hash = f"shiftrightunsigned(xxhash64(customer_id, {seed}), 11) / pow(2, 53)"
    basket_sizes = find_large_groups(interactions, "customer_id", "basket_size")
    sketches = (
        baskets.build_vector_entries(interactions)
        .withColumn("mass", F.expr("quantity * quantity / square"))
        .filter(f"{uniform_hash} < {sketch_size} * mass")
        .transform(lookup, basket_sizes, "customer_id", "left")
    )
    term = "sqrt(a.mass * b.mass)"
    scaled_term = (
        f"least({term} / least(a.mass, b.mass), {_MAX_SKEW_RATIO}) / {sketch_size}"
    )
    residual_bound = "sqrt(greatest(1 - sum(a.mass), 0) * greatest(1 - sum(b.mass), 0))"
    return (
        baskets.generate_basket_pairs(sketches, "mass", "buyers")
        .groupBy(
            F.expr("if(a.buyers <= b.buyers, a.product_id, b.product_id) AS shorter"),
            F.expr("if(a.buyers <= b.buyers, b.product_id, a.product_id) AS longer"),
        )
        .agg(
            F.expr("max(a.square * b.square) AS squares"),
            F.expr(f"sum(greatest({term}, {scaled_term})) AS estimate"),
            F.expr(f"sum({term}) AS least"),
            F.expr(f"sum({term}) + {residual_bound} AS most"),
        )
    )


def affinity_groups(
    interactions: DataFrame, min_similarity: float = 0.3, min_shared: int = 3
) -> DataFrame:
    """Group products into connected components of the thresholded similarity graph."""
    edges = similar_pairs(interactions, min_similarity, min_shared).select(*PAIR_KEY)
    products = interactions.select("product_id").distinct()
    return label_components(products, edges, "group_id", "group_size")
