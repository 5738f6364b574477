"""Build one master record per real-world venue.

``venue_matching`` groups the variants that describe the same venue. Each attribute is then chosen by a vote over the
history rows, and ``venue_places`` repairs incorrect coordinates and fills in a missing city or country.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.concurrency import run_concurrently
from showledger.functions.text import extract_digits
from showledger.operators.joins import lookup
from showledger.plans.identity import group_event_ids
from showledger.plans.venue_matching import resolve_variants, occurrence_aggregates
from showledger.plans.venue_places import (
    compute_city_centres,
    with_nearest_city,
    with_repaired_position,
    with_canonical_city,
)
from showledger.schemas import COORDINATES, VENUE_COLUMNS
from showledger.storage.scratch import materialize
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

# Minimum number of occurrences before a new name or address replaces the most frequent one.
_MIN_SIGHTINGS = 2
_VOTED = ("venue", "city", "country", "address")
# Prefer mixed-case names without a comma: side rooms have their own addresses, and single-case names suggest poor data.
_IS_PROPER = "NOT contains(venue, ',') AND venue NOT IN (lower(venue), upper(venue))"


def venue_master_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resolve misspelt, renamed, moved and wrongly located venues into one record each.

    ``former_name`` and ``former_address`` are set if the venue was renamed or has moved. ``coordinate_source`` shows
    whether its coordinates are as listed, repaired, or defaulted to the city centre, and ``city_source`` whether its
    city is as listed or inferred from its coordinates.
    """
    return _publish(Warehouse(spark, data_dir, work_dir)).read("venue_master")


def venue_master_crosswalk(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each venue variant in the history to its ``master_id``, for joining listings to master records."""
    return _publish(Warehouse(spark, data_dir, work_dir)).read("venue_crosswalk")


def trusted_venue_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a deduplicated venue and city report that counts each show once, at its master venue.

    The dashboard's report splits a venue across its spellings, includes events from other venues with the same name,
    and counts a show once per id and per duplicate row. ``n_ids`` and ``n_listings`` are the counts before
    deduplication to ``n_shows``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    current = warehouse.current()
    store, shows = run_concurrently(
        spark, lambda: _publish(warehouse), lambda: group_event_ids(current)
    )
    return count_shows_per_venue(
        current, shows, store.read("venue_crosswalk"), store.read("venue_master")
    )


def build_master_records(variants: DataFrame) -> DataFrame:
    """Build one record per ``master_id`` from the resolved variants."""
    variants = with_canonical_city(variants)
    canonical, centres = run_concurrently(
        variants.sparkSession,
        lambda: materialize(_select_canonical_values(variants)),
        lambda: materialize(compute_city_centres(variants)),
    )
    # Take the postal code and coordinates from the latest variant that has them, preferring the canonical address.
    addresses = canonical.selectExpr("master_id", "address AS chosen")
    candidates = lookup(
        with_repaired_position(variants, centres), addresses, ["master_id"]
    )
    sort_keys = "address <=> chosen, last_seen, n_rows"
    details = candidates.groupBy("master_id").agg(
        F.expr(
            f"max(if(trim(postal_code) != '', struct({sort_keys}, postal_code), NULL)).postal_code AS postal_code"
        ),
        F.expr(
            f"max(if(spot IS NULL, NULL, struct(spot.source != 'city centre', {sort_keys}, spot))).spot AS spot"
        ),
        F.count("*").alias("n_variants"),
        *occurrence_aggregates(),
    )
    records = canonical.join(details, "master_id").selectExpr(
        "master_id",
        *(f"spot.{name}" if name in COORDINATES else name for name in VENUE_COLUMNS),
        "former_venue AS former_name",
        "former_address",
        "n_variants",
        "n_rows",
        "first_seen",
        "last_seen",
        "spot.source AS coordinate_source",
    )
    return with_nearest_city(materialize(records), centres)


def count_shows_per_venue(
    current: DataFrame, shows: DataFrame, crosswalk: DataFrame, masters: DataFrame
) -> DataFrame:
    """Count distinct shows, distinct ids and rows per master record, over the current rows with a non-null id."""
    venues = crosswalk.select("master_id", *VENUE_COLUMNS)
    id_counts = (
        lookup(current.filter("id IS NOT NULL"), venues, VENUE_COLUMNS, "inner")
        .groupBy("master_id", "id")
        .count()
    )
    venue_counts = (
        lookup(id_counts, shows, ["id"], "inner")
        .groupBy("master_id")
        .agg(
            F.count_distinct("group_id").alias("n_shows"),
            F.count("*").alias("n_ids"),
            F.sum("count").alias("n_listings"),
        )
    )
    return masters.select("master_id", "venue", "city").join(venue_counts, "master_id")


def _select_canonical_values(variants: DataFrame) -> DataFrame:
    """Select each venue's canonical attribute values, with the name and address they replaced as ``former_<column>``.

    Values that overlap in time are treated as alternative spellings, and the most frequent is selected. A value that
    first appears after the most frequent was last seen is a real change and takes precedence. Rows that satisfy
    ``_IS_PROPER`` outrank any number of other rows.
    """
    group_keys = ["master_id", "part"]
    value_counts = (
        variants.withColumn("n_proper", F.expr(f"if({_IS_PROPER}, n_rows, 0)"))
        .unpivot(
            ["master_id", "n_proper", "n_rows", "first_seen", "last_seen"],
            list(_VOTED),
            "part",
            "value",
        )
        .withColumn("value", F.regexp_replace(F.trim("value"), " {2,}", " "))
        .filter("value != ''")
        .groupBy(*group_keys, "value")
        .agg(F.sum("n_proper").alias("n_proper"), *occurrence_aggregates())
    )
    most_frequent = value_counts.groupBy(*group_keys).agg(
        F.expr("max(struct(n_proper, n_rows, last_seen, value, first_seen)) AS usual")
    )
    is_similar = F.expr("levenshtein(lower(value), lower(usual.value), 2) >= 0")
    is_side_room = F.expr(
        "substring_index(value, ',', 1) = substring_index(usual.value, ',', 1)"
    )
    is_equivalent = (
        is_similar & (extract_digits("value") == extract_digits("usual.value"))
    ) | is_side_room
    has_min_occurrences = (
        F.expr("if(usual.n_proper > 0, n_proper, n_rows)") >= _MIN_SIGHTINGS
    )
    candidate = "struct(last_seen, n_rows, value)"
    canonical = (
        lookup(value_counts, most_frequent, group_keys)
        .withColumn("is_other", ~is_equivalent & has_min_occurrences)
        .groupBy(*group_keys)
        .agg(
            F.expr("max(usual.value) AS usual"),
            F.expr(
                f"max(if(is_other AND first_seen > usual.last_seen, {candidate}, NULL)).value AS successor"
            ),
            F.expr(
                f"max(if(is_other AND last_seen < usual.first_seen, {candidate}, NULL)).value AS forerunner"
            ),
        )
        .withColumn("value", F.coalesce("successor", "usual"))
        .withColumn("former", F.expr("if(successor IS NULL, forerunner, usual)"))
    )
    return canonical.groupBy("master_id").agg(
        *(
            F.expr(f"max(if(part = '{name}', value, NULL)) AS {name}")
            for name in _VOTED
        ),
        *(
            F.expr(f"max(if(part = '{name}', former, NULL)) AS former_{name}")
            for name in ("venue", "address")
        ),
    )


def _publish(warehouse: Warehouse) -> Store:
    store = warehouse.store("venue_master")
    crosswalk = store.write(resolve_variants(warehouse.history()))
    records = store.write(build_master_records(crosswalk.read(store.spark)))
    store.commit(
        "resolve venues",
        replace={"venue_crosswalk": crosswalk, "venue_master": records},
    )
    return store
