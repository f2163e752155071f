"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of n nodes converges in O(log n) iterations rather than O(n).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode, when

from shelfwise.operators.skew import salted_join
from shelfwise.session import materialize


def build_edges_by_key(memberships: DataFrame) -> DataFrame:
    """Build edges that connect all nodes sharing a key, from ``(node, key)`` rows.

    Each node links to its key's smallest node, so a key with n nodes needs O(n) edges, not O(n^2).
    """
    key_parents = (
        memberships.groupBy("key")
        .agg(F.min("node").alias("parent"), F.max("node").alias("largest"))
        .filter(col("parent") < col("largest"))
    )
    joined = salted_join(memberships, key_parents, "key", "inner")
    return joined.filter(col("node") > col("parent")).select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in ``edges`` with the smallest node in its component.

    Args:
        edges: Rows of ``(node, parent)``, each with ``parent`` smaller than ``node``.

    Returns:
        Rows of ``(node, component)``.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    endpoints = explode(array("node", "parent")).alias("node")
    return edges.select(endpoints, col("parent").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    joined = salted_join(edges, grandparents, "parent")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = salted_join(edges, min_parents, "node", "inner")
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()
