"""Proximity analysis: schedule conflicts, nearby events, and venue clustering into districts and regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.dates import MICROS_PER_HOUR
from showledger.functions.geo import is_valid_location, position, get_valid_locations
from showledger.operators.density import cluster_by_density
from showledger.operators.grouping import select_distinct, filter_groups
from showledger.operators.joins import lookup
from showledger.operators.proximity import (
    count_rows_in_time_window,
    sum_weights_within_radius,
)
from showledger.operators.regions import cluster_into_regions
from showledger.storage.scratch import materialize
from showledger.warehouse import Warehouse


def venue_schedule_clashes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, hours: int = 2
) -> DataFrame:
    """Report bookings that start less than ``hours`` from another event at the same venue, with conflict counts."""
    return find_booking_conflicts(Warehouse(spark, data_dir, work_dir).current(), hours)


def nearby_same_day_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    radius_km: float = 2.0,
) -> DataFrame:
    """For each event, count the other same-day events within ``radius_km`` and those at identical coordinates."""
    return count_nearby_events(
        Warehouse(spark, data_dir, work_dir).current(), radius_km
    )


def venue_districts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    radius_km: float = 0.5,
    min_neighbours: int = 3,
) -> DataFrame:
    """Cluster venue locations by density into entertainment districts, each labelled by its smallest core point."""
    locations = get_valid_locations(Warehouse(spark, data_dir, work_dir).current())
    return cluster_by_density(locations, radius_km, min_neighbours + 1).selectExpr(
        *locations.columns,
        "point_role",
        "area.latitude AS district_latitude",
        "area.longitude AS district_longitude"
    )


def venue_regions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, n_regions: int = 12
) -> DataFrame:
    """Cluster all venue locations into compact regions for regional reports."""
    return cluster_into_regions(
        get_valid_locations(Warehouse(spark, data_dir, work_dir).current()), n_regions
    )


def find_booking_conflicts(current: DataFrame, hours: int) -> DataFrame:
    """Find conflicting bookings without generating booking pairs.

    ``n_clashes`` counts the bookings at the same venue within the time window, excluding those of the same event.
    """
    booking_keys = ["id", "venue", "city", "datetime"]
    valid_rows = current.filter(
        "id IS NOT NULL AND venue != '' AND city IS NOT NULL AND datetime IS NOT NULL"
    )
    bookings = materialize(select_distinct(valid_rows, booking_keys))
    window_micros = hours * MICROS_PER_HOUR
    venue_counts = count_rows_in_time_window(
        bookings, ["venue", "city"], "datetime", window_micros, "n_around"
    ).filter("n_around > 1")
    multi_start_bookings = filter_groups(
        bookings, ["id"], "min(datetime) < max(datetime)"
    )
    same_event_counts = count_rows_in_time_window(
        multi_start_bookings,
        ["id", "venue", "city"],
        "datetime",
        window_micros,
        "n_own",
    )
    with_counts = lookup(
        lookup(bookings, venue_counts, ["datetime", "venue", "city"], "inner"),
        same_event_counts,
        booking_keys,
    )
    return with_counts.selectExpr(
        *booking_keys, "n_around - coalesce(n_own, 1) AS n_clashes"
    ).filter("n_clashes > 0")


def count_nearby_events(current: DataFrame, radius_km: float) -> DataFrame:
    """Compute ``n_nearby`` and ``n_same_spot`` for each distinct id, date and valid location.

    Events are pre-aggregated by date and location before distances are computed. An event listed at several locations
    must not count as its own neighbour, so the same search also runs per event and those matches are subtracted.
    """
    location_date_keys = ["latitude", "longitude", "date"]
    event_locations = select_distinct(
        current.filter(is_valid_location()).filter(
            "id IS NOT NULL AND date IS NOT NULL"
        ),
        ["id", *location_date_keys],
    )
    location_counts = event_locations.groupBy(*location_date_keys).agg(
        F.count("*").alias("weight")
    )
    multi_location_events = filter_groups(
        event_locations, ["id", "date"], "count(*) > 1"
    ).withColumn("weight", F.lit(1))
    points = materialize(
        multi_location_events.unionByName(
            location_counts, allowMissingColumns=True
        ).withColumn("at", position())
    )

    radius_counts = sum_weights_within_radius(
        points.withColumnRenamed("weight", "n_here"),
        points,
        radius_km,
        by=["id", "date"],
    )
    total_counts = radius_counts.filter("id IS NULL").selectExpr(
        *location_date_keys, "n_here", "weight AS n_near"
    )
    same_event_counts = radius_counts.filter("id IS NOT NULL").selectExpr(
        "id", *location_date_keys, "weight AS n_own"
    )
    return lookup(
        lookup(event_locations, total_counts, location_date_keys),
        same_event_counts,
        ["id", *location_date_keys],
    ).selectExpr(
        "id",
        "date",
        "latitude",
        "longitude",
        "n_near - coalesce(n_own, 1) AS n_nearby",
        "n_here - 1 AS n_same_spot",
    )
