"""Exact density-based clustering (DBSCAN) of geographic points.

Follows the grid method of Gan and Tao, "DBSCAN Revisited" (2015). Cells are small enough that any two points in the
same cell are neighbours. The first ``min_points`` points of a cell are its probe points (``is_scout``). Only these
run a radius search, so each point is compared a bounded number of times regardless of density. Any other point is
a core point, because its cell alone contains enough neighbours.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.functions.geo import chord_km, grid_cell, position
from showledger.operators.components import with_root
from showledger.operators.joins import lookup
from showledger.operators.proximity import join_within_radius, sum_weights_within_radius
from showledger.storage.scratch import materialize, materialize_with_metrics

_POINT_COLUMNS = ["latitude", "longitude"]


def cluster_by_density(
    locations: DataFrame, radius_km: float, min_points: int
) -> DataFrame:
    """Assign a ``point_role`` and a cluster label, ``area``, to distinct (``latitude``, ``longitude``) points.

    A point is "core" if at least ``min_points`` points, including itself, lie within the radius. Otherwise it is
    "border" if it has a core neighbour, or "alone" (noise) if not. ``area`` is the minimum connected core point for
    core points, the minimum area among the core neighbours for border points, and null for noise points.
    """
    cell_size_km = 0.999 * chord_km(radius_km) / math.sqrt(3)
    gridded = materialize(
        locations.withColumn("at", position()).withColumn(
            "node", grid_cell("at", cell_size_km)
        )
    )
    points = _classify_points(gridded, radius_km, min_points)
    points, metrics = materialize_with_metrics(
        points, n_others=F.expr("count_if(NOT is_scout)")
    )

    core = points.filter("is_core")
    links = _find_neighbouring_cells(core.filter("is_scout"), core, radius_km)
    if metrics["n_others"]:
        links = materialize(links)
        links = links.union(
            _find_missing_cell_links(core.filter("NOT is_scout"), links, radius_km)
        )

    components = with_root(core, links)
    areas = components.groupBy("root").agg(
        F.min(F.struct(*_POINT_COLUMNS)).alias("area")
    )
    labelled_core = materialize(
        lookup(components, areas, ["root"]).select(*_POINT_COLUMNS, "at", "area")
    )

    non_core = points.filter("NOT is_core").select(*_POINT_COLUMNS, "at")
    matches = join_within_radius(
        non_core, labelled_core.selectExpr("at AS other_at", "area"), radius_km
    ).drop("other_at")
    assigned = (
        non_core.unionByName(matches, allowMissingColumns=True)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("area").alias("area"))
    )
    return labelled_core.selectExpr(
        *_POINT_COLUMNS, "'core' AS point_role", "area"
    ).union(
        assigned.selectExpr(
            *_POINT_COLUMNS, "if(area IS NULL, 'alone', 'border')", "area"
        )
    )


def _classify_points(points: DataFrame, radius_km: float, min_points: int) -> DataFrame:
    # Spark pushes the row number limit down to each task, ahead of the window's shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(*_POINT_COLUMNS)
    )
    probes = points.withColumn("place", row_number).filter(F.col("place") <= min_points)
    counts = (
        join_within_radius(probes, points.selectExpr("at AS other_at"), radius_km)
        .groupBy(*_POINT_COLUMNS)
        .count()
    )
    return points.join(counts, _POINT_COLUMNS, "left").selectExpr(
        *points.columns,
        "count IS NOT NULL AS is_scout",
        f"coalesce(count >= {min_points}, true) AS is_core",
    )


def _find_neighbouring_cells(
    sparse_points: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return the distinct cell pairs (``a`` < ``b``) where points from the two inputs lie within the radius."""
    other_points = points.selectExpr("at AS other_at", "node AS other_node")
    pairs = join_within_radius(
        sparse_points.select("at", "node"), other_points, radius_km
    ).filter("node != other_node")
    return pairs.selectExpr(
        "least(node, other_node) AS a", "greatest(node, other_node) AS b"
    ).distinct()


def _find_missing_cell_links(
    non_probes: DataFrame, links: DataFrame, radius_km: float
) -> DataFrame:
    """Find dense cells that are connected only through non-probe points, skipping pairs already in ``links``."""
    # All points in a cell are within one radius, so representatives of connected cells are within three radii.
    representatives = non_probes.groupBy("node").agg(F.min("at").alias("at"))
    unlinked = _find_neighbouring_cells(
        representatives, representatives, 3 * radius_km
    ).join(links, ["a", "b"], "anti")
    candidates, metrics = materialize_with_metrics(unlinked, n=F.count("*"))
    if not metrics["n"]:
        return candidates
    sides = [
        lookup(non_probes, candidates.withColumn("node", F.col(end)), ["node"], "inner")
        for end in ("a", "b")
    ]
    query_points = sides[0].select("a", "b", "at")
    points = sides[1].withColumn("weight", F.lit(1))
    return sum_weights_within_radius(
        query_points, points, radius_km, by=["a", "b"]
    ).select("a", "b")
