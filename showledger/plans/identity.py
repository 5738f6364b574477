"""Entity resolution for venue names, addresses and event ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.text import normalize_name
from showledger.operators.components import (
    connected_components,
    links_from_shared_keys,
    with_root,
)
from showledger.operators.grouping import select_distinct
from showledger.operators.joins import lookup
from showledger.operators.similar_text import find_similar_pairs
from showledger.storage.scratch import materialize
from showledger.warehouse import Warehouse


def venue_name_near_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find likely spelling variants of a venue name within a city, which reports would count as separate venues."""
    return find_similar_venue_names(Warehouse(spark, data_dir, work_dir).history())


def venue_identity_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group entries that refer to the same venue, matching transitively on name or address."""
    return group_venue_entries(Warehouse(spark, data_dir, work_dir).history())


def duplicate_event_groups(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Map each event id to the smallest id among its duplicates, so that each show can be counted once."""
    return group_event_ids(Warehouse(spark, data_dir, work_dir).current())


def find_similar_venue_names(listings: DataFrame) -> DataFrame:
    """Return all pairs of venue names in the same city within edit distance 2, after normalizing case and spacing."""
    names = (
        listings.selectExpr("city", "venue AS label")
        .filter("city IS NOT NULL AND trim(label) != ''")
        .distinct()
    )
    normalized = materialize(names.withColumn("text", normalize_name("label")))
    return find_similar_pairs(normalized, ["city"]).withColumnsRenamed(
        {"a": "venue_a", "b": "venue_b"}
    )


def group_venue_entries(listings: DataFrame) -> DataFrame:
    """Label each distinct (venue, city, postal code, address) with its group's size and smallest (venue, city)."""
    venue_cols = ["venue", "city", "postal_code", "address"]
    distinct_venues = select_distinct(
        listings.filter("city IS NOT NULL AND trim(venue) != ''"), venue_cols
    )
    # Entries with the same normalized name and city share a node, so only address matches need edges.
    node_key = F.struct(
        normalize_name("venue").alias("venue"), normalize_name("city").alias("city")
    )
    entries = materialize(distinct_venues.withColumn("node", node_key))
    with_address = entries.filter("postal_code != '' AND address != ''")
    edges = links_from_shared_keys(
        with_address.selectExpr("node", "struct(postal_code, address) AS key")
    )
    labeled = with_root(entries, edges)
    groups = labeled.groupBy("root").agg(
        F.expr("min(struct(venue, city)) AS first"), F.expr("count(*) AS group_size")
    )
    grouped = lookup(labeled, groups, ["root"])
    return grouped.selectExpr(
        *venue_cols,
        "first.venue AS group_venue",
        "first.city AS group_city",
        "group_size",
    )


def group_event_ids(current: DataFrame) -> DataFrame:
    """Group ids transitively by matching URL (ignoring the query string) or matching name, venue and start time."""
    rows = current.filter("id IS NOT NULL").selectExpr(
        "*", "id AS node", "substring_index(url, '?', 1) AS link"
    )
    url_key = "if(link != '', array(link), NULL)"
    show_key = """if(name IS NOT NULL AND venue != '' AND datetime IS NOT NULL,
        array(trim(lower(name)), venue, CAST(datetime AS STRING)), NULL)"""
    match_keys = rows.selectExpr("node", f"stack(2, {url_key}, {show_key}) AS key")

    components = connected_components(links_from_shared_keys(match_keys))
    group_sizes = components.groupBy("root").agg(F.expr("count(*) + 1 AS group_size"))
    ids = (
        rows.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    grouped = lookup(ids, group_sizes, ["root"])
    return grouped.selectExpr(
        "node AS id", "root AS group_id", "coalesce(group_size, 1) AS group_size"
    )
