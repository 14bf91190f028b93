"""Connected components for grouping directly or transitively linked records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathspan.operators.groups import with_group_totals
from pathspan.operators.skew import null_safe_join
from pathspan.workspace import checkpoint


def link_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Build ``(node, root)`` edges connecting all ``(node, key)`` rows that share a key.

    Each node links to its key's minimum node, so a key with n nodes yields O(n) edges, not O(n^2).
    """
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("root"), F.max("node").alias("highest"))
        .filter(F.col("root") < F.col("highest"))
    )
    edges = null_safe_join(node_keys, shared_keys, ["key"]).select("node", "root")
    return edges.filter(F.col("node") != F.col("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's minimum node, ``root``. Roots get no row.

    ``edges`` must have two columns of the same orderable type. Uses the alternating large-star and
    small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014):
    the edge count never grows, and long chains halve in length with each iteration.
    """
    endpoint_cols = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    current_edges = checkpoint(
        oriented_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("root").alias("lowest")
    )
    joined = null_safe_join(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", F.coalesce("lowest", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the minimum among them."""
    with_min_root = with_group_totals(edges, ["node"], lowest=F.min("root"))
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).isEmpty()
