"""Queries over the raw API pages: flattened listings, fetch quality metrics and payload fields not in the listing."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.json_keys import extract_key_paths, shape
from showledger.functions.text_forms import parse_listing_column
from showledger.operators.joins import lookup
from showledger.operators.ranking import top_row_per_key, with_rank_and_share
from showledger.schemas import LISTING_COLUMNS
from showledger.sources.pages import (
    event_schema,
    event_value,
    explode_pages,
    flatten_pages,
    extract_page_events,
    parse_pages,
)
from showledger.storage.scratch import materialize, materialize_with_metrics
from showledger.warehouse import Warehouse

# The default search: one country, four weeks ahead.
HOME_COUNTRY = "Netherlands"
HORIZON_DAYS = 28

_SIGHTING_ORDER = ("run_at", "page_id", "position")


def listing_from_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the events of all parseable pages into the 15 listing columns, preserving the raw text values."""
    listing = flatten_pages(Warehouse(spark, data_dir, work_dir).pages(spread=True))
    return listing.select("page_id", "position", "run_at", *LISTING_COLUMNS)


def horizon_filter(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    country: str = HOME_COUNTRY,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return fetched events in ``country`` that start at most ``days`` days (default 28) after the run date."""
    return events_within_horizon(
        Warehouse(spark, data_dir, work_dir).pages(spread=True), country, days
    )


def fetch_run_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count pages and events per fetch run, along with unparseable pages, empty pages and null ids."""
    return compute_run_metrics(Warehouse(spark, data_dir, work_dir).pages(spread=True))


def paging_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that each search has a successful response for every page from 1 through its first empty page."""
    return audit_searches(Warehouse(spark, data_dir, work_dir).pages(spread=True))


def payload_key_census(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect source schema drift: count events per run and JSON key path, and report when each path first appeared."""
    return count_key_paths(Warehouse(spark, data_dir, work_dir).pages(spread=True))


def enriched_listing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each event's latest values for fields the 15 listing columns omit: status, type, prices, all venues."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.store("enriched").publish(
        "enriched_listing", get_latest_event_details(warehouse.pages(spread=True))
    )


def top_event_types(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank event types by event count. Each event is counted once, using its latest fetched record."""
    return rank_event_types(
        get_latest_event_types(Warehouse(spark, data_dir, work_dir).pages(spread=True))
    )


def events_within_horizon(pages: DataFrame, country: str, days: int) -> DataFrame:
    """Return events in ``country`` starting at or before ``end_bound``: 00:00 on the run date plus ``days`` days."""
    end_bound = F.date_add(F.col("run_at").cast("date"), days).cast("timestamp_ntz")
    return (
        flatten_pages(pages, ["id", "name", "country", "datetime"])
        .withColumns(
            {"datetime": parse_listing_column("datetime"), "end_bound": end_bound}
        )
        .filter((F.col("country") == country) & F.expr("datetime <= end_bound"))
        .select("page_id", "position", "id", "name", "datetime", "end_bound")
    )


def compute_run_metrics(pages: DataFrame) -> DataFrame:
    """Compute page and event metrics per run. Each page is counted at its first row, so one parse yields both."""
    counts_by_id = (
        explode_pages(pages, event_schema(["id"]))
        .groupBy("run_at", "event.id")
        .agg(
            F.expr("count_if(coalesce(position, 1) = 1) AS n_pages"),
            F.expr("count_if(NOT readable) AS n_unreadable"),
            F.expr("count_if(readable AND position IS NULL) AS n_empty"),
            F.expr("count(position) AS n_events"),
            F.expr("max(position) AS last_position"),
        )
    )
    return counts_by_id.groupBy("run_at").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_pages", "n_unreadable", "n_empty", "n_events")
        ),
        F.expr("sum(if(id IS NULL, n_events, 0)) AS n_null_ids"),
        F.expr("count(id) AS n_ids"),
        F.expr("coalesce(max(last_position), 0L) AS max_page_events"),
    )


def audit_searches(pages: DataFrame) -> DataFrame:
    """Report pagination completeness per search. A successful response has HTTP status 200 and a parseable body."""
    search_keys = ["run_at", "search_id"]
    page_stats = materialize(
        parse_pages(pages, event_schema(["id"]))
        .withColumn("good", F.expr("http_status <=> 200 AND readable"))
        .groupBy(*search_keys, "page_number")
        .agg(
            F.expr("count_if(good) AS n_good"),
            F.expr("count_if(NOT good) AS n_failed"),
            F.expr("bool_or(good AND size(events) = 0) AS is_end"),
        )
    )
    end_pages = page_stats.groupBy(*search_keys).agg(
        F.expr("min(if(is_end, page_number, NULL)) AS end_page")
    )
    is_fetched_sql = (
        "n_good > 0 AND page_number BETWEEN 1 AND coalesce(end_page, page_number)"
    )
    return (
        lookup(page_stats, end_pages, search_keys)
        .groupBy(*search_keys, "end_page")
        .agg(
            F.expr(
                f"greatest(coalesce(end_page, max(page_number)), 0) - count_if({is_fetched_sql}) AS n_missing"
            ),
            F.expr("count_if(n_good > 1) AS n_repeated"),
            F.expr("sum(n_failed) AS n_failed"),
        )
        .withColumn("complete", F.expr("end_page IS NOT NULL AND n_missing = 0"))
    )


def count_key_paths(pages: DataFrame) -> DataFrame:
    """Count events per run and JSON key path.

    Events are pre-aggregated by shape (their JSON with the values stripped), so only the distinct shapes have to be
    parsed in Python.
    """
    shape_counts = (
        extract_page_events(pages, "string")
        .groupBy("run_at", shape("event").alias("shape"))
        .count()
    )
    # Also count every event under a null path to get the run total in the same pass.
    path = F.explode(
        F.array_append(extract_key_paths("shape"), F.lit(None).cast("string"))
    ).alias("path")
    path_counts = (
        shape_counts.select("run_at", "count", path)
        .groupBy("run_at", "path")
        .agg(F.sum("count").alias("n_events"))
    )
    path_counts = materialize(path_counts)
    run_totals = path_counts.filter("path IS NULL").selectExpr(
        "run_at", "n_events AS n_all"
    )
    first_run_at = F.min("run_at").over(Window.partitionBy("path"))
    return lookup(
        path_counts.filter("path IS NOT NULL"), run_totals, ["run_at"]
    ).select(
        "run_at",
        "path",
        "n_events",
        F.expr("n_events / n_all AS share"),
        first_run_at.alias("first_run_at"),
    )


def get_latest_event_details(pages: DataFrame) -> DataFrame:
    """Return the latest details per event id. Min and max prices only cover ranges in the first range's currency."""
    currency = event_value("priceRanges", 0, "currency")
    prices = F.filter(
        "event.priceRanges", lambda price: price.currency.eqNullSafe(currency)
    )
    venue_names = F.expr("array_compact(event._embedded.venues.name)")
    columns = {
        "name": event_value("name"),
        "status": event_value("dates", "status", "code"),
        **_classification_columns(),
        "currency": currency,
        "min_price": F.array_min(prices["min"]),
        "max_price": F.array_max(prices["max"]),
        "n_venues": F.expr("coalesce(array_size(event._embedded.venues), 0)"),
        "venue_names": F.when(
            F.array_size(venue_names) > 0, F.array_join(venue_names, " | ")
        ),
    }
    return _get_latest_events(
        pages, ["name", "dates", "classifications", "priceRanges", "_embedded"], columns
    )


def get_latest_event_types(pages: DataFrame) -> DataFrame:
    """Return ``id``, ``event_type`` and ``genre`` from the latest record of each event."""
    return _get_latest_events(pages, ["classifications"], _classification_columns())


def rank_event_types(events: DataFrame) -> DataFrame:
    """Return the event count, share of the total and rank per type. The null type gets a count and share, but no rank."""
    counts = events.groupBy("event_type").agg(F.count("*").alias("n_events"))
    counts, metrics = materialize_with_metrics(counts, n_all=F.sum("n_events"))
    return with_rank_and_share(
        counts.withColumn("typed", F.isnotnull("event_type")), ["typed"], "n_events"
    ).select(
        "event_type",
        "n_events",
        (F.col("n_events") / (metrics["n_all"] or 1)).alias("share"),
        F.expr("if(typed, rank, NULL) AS type_rank"),
    )


def _classification_columns() -> dict[str, Column]:
    return {
        "event_type": event_value("classifications", 0, "segment", "name"),
        "genre": event_value("classifications", 0, "genre", "name"),
    }


def _get_latest_events(
    pages: DataFrame, json_keys: list[str], columns: dict[str, Column]
) -> DataFrame:
    events = extract_page_events(pages, event_schema(["id", *json_keys])).select(
        "event.id",
        *_SIGHTING_ORDER,
        *(value.alias(name) for name, value in columns.items()),
    )
    return top_row_per_key(
        events.filter("id IS NOT NULL"), ["id"], _SIGHTING_ORDER
    ).drop(*_SIGHTING_ORDER)
