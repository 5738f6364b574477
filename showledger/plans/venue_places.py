"""Repair venue locations using the other venues in the same city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.functions.geo import (
    is_valid_location,
    is_within_radius,
    position,
    squared_chord_distance,
)
from showledger.functions.text import normalize_name
from showledger.operators.joins import lookup
from showledger.operators.proximity import join_within_radius
from showledger.schemas import COORDINATES

# Coordinates further than this from their city centre are treated as incorrect.
_CITY_RADIUS_KM = 50.0
# A venue without a city is assigned the city with the nearest centre within this radius.
_NEAREST_CITY_RADIUS_KM = 10.0
# Minimum number of distinct locations needed for a reliable city centre.
_MIN_CITY_LOCATIONS = 3

# Corrections for known coordinate errors, in the order they are tried.
_COORDINATE_REPAIRS = {
    "listed": ("latitude", "longitude"),
    "swapped": ("longitude", "latitude"),
    "latitude rescaled": ("latitude / 10", "longitude"),
    "longitude rescaled": ("latitude", "longitude / 10"),
}
# City names are not unique across countries.
_CITY_KEYS = ["city", "country"]


def with_canonical_city(variants: DataFrame) -> DataFrame:
    """Standardize each city to its most frequent case and spacing, and fill in missing countries from those rows."""
    normalized = variants.withColumns(
        {
            "place": normalize_name("city"),
            "country": F.expr("nullif(trim(country), '')"),
        }
    )
    most_frequent = (
        normalized.filter("place != ''")
        .groupBy("place", F.trim("city").alias("city"), "country")
        .agg(F.sum("n_rows").alias("votes"))
        .groupBy("place")
        .agg(F.expr("max(struct(country IS NOT NULL, votes, city, country)) AS usual"))
    )
    canonical_columns = {
        "city": F.col("usual.city"),
        "country": F.coalesce("country", "usual.country"),
    }
    return (
        lookup(normalized, most_frequent, ["place"])
        .withColumns(canonical_columns)
        .select(*variants.columns)
    )


def compute_city_centres(variants: DataFrame) -> DataFrame:
    """Compute the median location per city and country, as coordinates and as the position ``middle``."""
    return (
        variants.filter(is_valid_location() & F.isnotnull("city"))
        .select(*_CITY_KEYS, *COORDINATES)
        .distinct()
        .groupBy(*_CITY_KEYS)
        .agg(
            F.count("*").alias("n"),
            *(
                F.percentile_approx(name, 0.5).alias(f"mid_{name}")
                for name in COORDINATES
            ),
        )
        .filter(F.col("n") >= _MIN_CITY_LOCATIONS)
        .withColumn("middle", position("mid_latitude", "mid_longitude"))
    )


def with_repaired_position(variants: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``spot``: the first candidate coordinates within the variant's city, falling back to the city centre."""
    positions = {
        f"reading_{index}": position(*pair)
        for index, pair in enumerate(_COORDINATE_REPAIRS.values())
    }
    candidates = []
    for position_column, (source, (latitude, longitude)) in zip(
        positions, _COORDINATE_REPAIRS.items(), strict=True
    ):
        is_in_city = F.coalesce(
            is_within_radius(position_column, "middle", _CITY_RADIUS_KM), F.lit(True)
        )
        candidate = f"struct(round({latitude}, 7) AS latitude, round({longitude}, 7) AS longitude, '{source}' AS source)"
        candidates.append(
            F.when(
                is_valid_location(latitude, longitude) & is_in_city, F.expr(candidate)
            )
        )
    city_centre = F.expr(
        "struct(mid_latitude AS latitude, mid_longitude AS longitude, 'city centre' AS source)"
    )
    fallback = F.when(F.isnotnull("middle"), city_centre)
    with_positions = lookup(variants, centres, _CITY_KEYS).withColumns(positions)
    return with_positions.select(
        *variants.columns, F.coalesce(*candidates, fallback).alias("spot")
    )


def with_nearest_city(records: DataFrame, centres: DataFrame) -> DataFrame:
    """Fill in missing cities with the nearest one in the same country. ``city_source`` marks the inferred values."""
    missing_city = records.filter(F.isnull("city") & is_valid_location()).select(
        "master_id", "country", position().alias("at")
    )
    cities = centres.selectExpr(
        "middle AS other_at", "city AS city_name", "country AS city_country"
    )
    nearest = (
        join_within_radius(missing_city, cities, _NEAREST_CITY_RADIUS_KM)
        .filter("coalesce(country = city_country, true)")
        .groupBy("master_id")
        .agg(
            F.min(
                F.struct(
                    squared_chord_distance("at", "other_at"),
                    "city_name",
                    "city_country",
                )
            ).alias("nearest")
        )
    )
    filled_columns = {
        "city": F.coalesce("city", "nearest.city_name"),
        "country": F.coalesce("country", "nearest.city_country"),
        "city_source": F.when(F.isnotnull("city"), "listed").when(
            F.isnotnull("nearest"), "nearest city"
        ),
    }
    return (
        records.join(nearest, "master_id", "left")
        .withColumns(filled_columns)
        .drop("nearest")
    )
