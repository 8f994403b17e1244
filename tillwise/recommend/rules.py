"""Association rule mining for pairs and triples of products ordered together.

Itemsets are counted level by level, as in Agrawal and Srikant's Apriori (1994): only frequent
products are paired, and only frequent pairs are extended. An itemset in `min_baskets` orders must
appear in at least one order outside the `min_baskets` - 1 largest. Those largest baskets, which may
contain the full catalogue, are therefore excluded from pair generation. Each product instead has a
membership bitmask for them (`giants`), and their support is counted from the set bits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.money import is_sale, zero_if_null
from tillwise.operators.pairing import find_large_groups, pairs_within_groups
from tillwise.operators.ranking import top_k
from tillwise.operators.sizing import is_broadcastable
from tillwise.operators.skew import lookup, salted_join
from tillwise.sources.scratch import materialize

_BITS = 64


def basket_rules(
    items: DataFrame,
    orders: DataFrame,
    min_baskets: int = 10,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine rules with one or two antecedent products, returning support, confidence and lift.

    A basket is the set of distinct products sold on a known order. Duplicate lines and returns
    are ignored.
    """
    basket_items = (
        items.filter(is_sale()).select("order_id", "product_id").dropna().distinct()
    )
    basket_items = materialize(
        basket_items.join(orders, "order_id", "left_semi"), "baskets"
    )
    total_baskets = basket_items.select("order_id").distinct().count()
    basket_pairs = _generate_frequent_item_pairs(basket_items, min_baskets)
    frequent_pairs = materialize(
        _find_frequent_itemsets(basket_pairs, ["a", "b"], min_baskets), "frequent-pairs"
    )

    # Join pairs on their less frequent product to avoid fan-out on best sellers.
    edges = basket_pairs.join(frequent_pairs, ["a", "b"], "left_semi")
    triples = edges.join(edges.withColumnRenamed("b", "c"), ["order_id", "a"]).filter(
        "b < c"
    )
    if is_broadcastable(frequent_pairs):
        # The pair (b, c) must also be frequent, but this pruning is not worth an extra shuffle.
        triples = triples.join(
            frequent_pairs.selectExpr("a AS b", "b AS c"), ["b", "c"], "left_semi"
        )
    triple_rules = _find_frequent_itemsets(
        triples, ["a", "b", "c"], min_baskets
    ).selectExpr(
        "stack(3, a, b, c, a, c, b, b, c, a) AS (a, b, suggested)", "basket_count"
    )
    triple_rules = lookup(
        triple_rules, frequent_pairs.toDF("a", "b", "given_baskets"), ["a", "b"]
    )
    pair_rules = frequent_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (a, suggested)", "basket_count"
    )
    pair_rules = pair_rules.withColumn("given_baskets", F.col("a.baskets"))
    confidence = F.col("basket_count") / F.col("given_baskets")
    return (
        triple_rules.unionByName(pair_rules, allowMissingColumns=True)
        .filter(confidence >= min_confidence)
        .select(
            F.least("a.id", "b.id").alias("given_product_id"),
            F.when(F.isnotnull("b"), F.greatest("a.id", "b.id")).alias("also_given_id"),
            F.col("suggested.id").alias("suggested_product_id"),
            "basket_count",
            (F.col("basket_count") / total_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence * total_baskets / F.col("suggested.baskets")).alias("lift"),
        )
    )


def _generate_frequent_item_pairs(
    basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Generate pairs of frequent products within each basket, skipping the largest baskets.

    Each pair (`a`, `b`) has the less frequent product first.
    """
    basket_sizes = materialize(
        find_large_groups(basket_items, "order_id", "size"), "large-baskets"
    )
    largest_baskets = top_k(
        basket_sizes, min(min_baskets - 1, _BITS), [F.desc("size"), "order_id"], "giant"
    )
    entries = basket_items.join(
        F.broadcast(largest_baskets.drop("size")), "order_id", "left"
    )
    product_stats = F.struct(
        F.count("*").alias("baskets"),
        F.col("product_id").alias("id"),
        zero_if_null(F.expr("bit_or(shiftleft(1L, giant - 1))")).alias("giants"),
    )
    products = entries.groupBy("product_id").agg(product_stats.alias("product"))
    frequent_products = products.filter(F.col("product.baskets") >= min_baskets)
    entries = salted_join(
        entries.filter(F.isnull("giant")),
        frequent_products,
        "product_id",
        like=basket_items,
    )
    entries = entries.join(basket_sizes, "order_id", "left")
    pairs = pairs_within_groups(entries, "order_id", ["product"], F.col("size"))
    return pairs.selectExpr("order_id", "a.product AS a", "b.product AS b")


def _find_frequent_itemsets(
    itemsets: DataFrame, item_cols: list[str], min_baskets: int
) -> DataFrame:
    large_basket_count = F.expr(
        f"bit_count({' & '.join(f'{item_col}.giants' for item_col in item_cols)})"
    )
    support_counts = itemsets.groupBy(*item_cols).agg(
        (F.count("*") + large_basket_count).alias("basket_count")
    )
    return support_counts.filter(F.col("basket_count") >= min_baskets)
