"""Connected components using alternating large-star and small-star operations.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of the longest path, and the edge count never increases. Each
node needs only its minimum neighbour, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.skew import lookup
from tillwise.sources.scratch import materialize, drop_materialized


def label_components(
    nodes: DataFrame, edges: DataFrame, label_col: str, size_col: str
) -> DataFrame:
    """Label each node with its component's minimum id (`label_col`) and size (`size_col`).

    `nodes` has one column of unique ids. `edges` has two id columns and is treated as undirected.
    """
    (node_col,) = nodes.columns
    roots = find_component_roots(edges).select(F.col("high").alias(node_col), "low")
    labelled = nodes.join(roots, node_col, "left").select(
        node_col, F.coalesce("low", node_col).alias(label_col)
    )
    sizes = roots.groupBy(F.col("low").alias(label_col)).agg(
        (F.count("*") + 1).alias(size_col)
    )
    return lookup(labelled, sizes, label_col, "left").select(
        node_col, label_col, F.coalesce(size_col, F.lit(1)).alias(size_col)
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return one (high, low) edge from each non-root node to its component's minimum node."""
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "links")
        drop_materialized(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    joined = lookup(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, "high")
        .select(source_node, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("end") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )
