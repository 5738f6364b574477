"""Connected components that scale to any graph diameter and component size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.operators.grouping import filter_groups
from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize


def links_from_shared_keys(memberships: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all ``node`` values that share a non-null ``key``.

    Each node is linked only to the key's minimum node, so a key with n nodes yields n edges instead of n squared.
    """
    # Most keys have a single node. Filtering them out by hash is much faster than using the raw keys and nodes.
    hashed = memberships.filter("key IS NOT NULL").withColumn(
        "digest", F.xxhash64("key")
    )
    shared = materialize(filter_groups(hashed, ["digest"], "count(*) > 1"))
    min_nodes = shared.groupBy("digest", "key").agg(F.min("node").alias("b"))
    return lookup(shared, min_nodes, ["digest", "key"], "inner").selectExpr(
        "node AS a", "b"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``root``, the minimum node of its component. Roots themselves are omitted.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never grows, the number of iterations is polylogarithmic, and the edges of a high-degree node are only
    combined through partial aggregation.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges


def with_root(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``root``, the minimum node connected to each row's ``node``, which may be the node itself."""
    return lookup(df, connected_components(links), ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    has_extra_edges = F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("end").agg(has_extra_edges).filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbour, if that is smaller than the root."""
    parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, parents, ["root"]).selectExpr(
        "node", "coalesce(above, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum root and attach its other roots to that minimum."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup(edges, min_roots, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
