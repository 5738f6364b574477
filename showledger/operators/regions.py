"""Spherical k-means clustering of geographic points."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.geo import AXES, EARTH_RADIUS_KM, to_lat_lon, position
from showledger.storage.scratch import materialize_with_metrics

Position = tuple[float, ...]

_SEED = 2024
_ROUNDING_TOLERANCE_KM2 = 1e-18


def cluster_into_regions(
    locations: DataFrame, n_regions: int, tolerance: float = 0.001
) -> DataFrame:
    """Assign the nearest centre and its ``region_id`` to distinct (``latitude``, ``longitude``) points.

    No region is empty, and moving every centre to the mean of its points would reduce the sum of squared distances
    by at most the fraction ``tolerance``. With fewer points than regions, each point is its own region.
    """
    points, metrics = materialize_with_metrics(
        locations.withColumn("at", position()), n=F.count("*")
    )
    if metrics["n"] <= n_regions:
        centres = sorted(tuple(row.at) for row in points.take(n_regions)) or [
            (EARTH_RADIUS_KM, 0.0, 0.0)
        ]
    else:
        vectors = points.select(
            array_to_vector(F.array(*(f"at.{axis}" for axis in AXES))).alias("features")
        )
        initial_centres = (
            KMeans(k=n_regions, seed=_SEED, maxIter=10).fit(vectors).clusterCenters()
        )
        centres = _refine_centres(
            points,
            [_project_to_surface(centre) for centre in initial_centres],
            n_regions,
            tolerance,
        )
    lat_lons = F.lit([list(to_lat_lon(*centre)) for centre in centres])
    assigned = points.withColumn(
        "region", _nearest_centre(centres)["region"]
    ).withColumn("centre", lat_lons[F.col("region")])
    return assigned.selectExpr(
        *locations.columns,
        "region + 1 AS region_id",
        "centre[0] AS centre_latitude",
        "centre[1] AS centre_longitude",
    )


def _refine_centres(
    points: DataFrame, centres: list[Position], n_regions: int, tolerance: float
) -> list[Position]:
    """Run Lloyd's algorithm with centres on the sphere's surface. MLlib's lie inside it and may have no points."""
    previous_cost = math.inf
    while True:
        regions = (
            points.select("at", _nearest_centre(centres).alias("nearest"))
            .groupBy("nearest.region")
            .agg(
                F.count("*").alias("n"),
                F.struct(*(F.avg(f"at.{axis}") for axis in AXES)).alias("mean"),
                F.sum("nearest.squared").alias("cost"),
                F.max_by("at", "nearest.squared").alias("farthest"),
            )
            .collect()
        )
        regions.sort(key=lambda row: row.region)
        means = [_project_to_surface(row.mean) for row in regions]
        cost_reduction = sum(
            row.n * math.dist(mean, centres[row.region]) ** 2
            for row, mean in zip(regions, means)
        )
        cost = sum(row.cost for row in regions)
        if len(regions) == n_regions and cost_reduction <= max(
            tolerance * cost, _ROUNDING_TOLERANCE_KM2
        ):
            return centres
        if cost >= previous_cost:
            raise ValueError(
                f"the locations are too close together to make {n_regions} regions"
            )
        previous_cost = cost
        # Reinitialize empty clusters at the farthest points of the highest-cost regions.
        highest_cost_regions = sorted(regions, key=lambda row: -row.cost)[
            : n_regions - len(regions)
        ]
        centres = means + [tuple(row.farthest) for row in highest_cost_regions]


def _nearest_centre(centres: Sequence[Position]) -> Column:
    """Return a struct (``squared`` distance, ``region``) for the centre nearest to position ``at``."""
    candidates = []
    for region, centre in enumerate(centres):
        squared_distance_sql = " + ".join(
            f"pow(at.{axis} - ({value!r}D), 2)" for axis, value in zip(AXES, centre)
        )
        candidates.append(
            f"struct({squared_distance_sql} AS squared, {region} AS region)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _project_to_surface(point: Sequence[float]) -> Position:
    norm = math.hypot(*point)
    return (
        tuple(float(value) * EARTH_RADIUS_KM / norm for value in point)
        if norm
        else (EARTH_RADIUS_KM, 0.0, 0.0)
    )
