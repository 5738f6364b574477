"""Structured Streaming jobs over the raw API response pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.text_forms import cast_listing_columns
from showledger.schemas import LISTING_COLUMNS
from showledger.sources.pages import (
    event_schema,
    explode_pages,
    listing_event_schema,
    parse_pages,
    with_listing_text,
)
from showledger.storage.parquet import ParquetTable
from showledger.storage.store import Store
from showledger.storage.upserts import UpsertTable, appended, keep_greatest
from showledger.streaming.runner import run_into_store
from showledger.warehouse import Warehouse

_ORIGIN = ("page_id", "position", "run_at")
_TARGETS = {
    "listing": (*_ORIGIN, *LISTING_COLUMNS),
    "quarantine": (*_ORIGIN, "reason", "content"),
}


def stream_pages_to_listing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse incoming pages into typed listing rows, quarantine invalid records and return the full listing table."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return append_listings(
        warehouse.page_stream(), warehouse.store("page_listing"), every
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count fetched pages, failures, throttled requests and events per ten-minute window."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return track_fetch_health(
        warehouse.page_stream(), warehouse.store("fetch_health"), every
    )


def append_listings(
    pages: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Append typed events from a stream of pages to the ``listing`` table.

    Unparseable pages and events that fail type validation are written to the ``quarantine`` table in the same commit,
    along with the rejection reason.
    """
    events_df = (
        explode_pages(pages, listing_event_schema())
        .filter("position IS NOT NULL OR NOT readable")
        .withColumn("as_sent", F.col("event"))
    )
    routed_df = (
        cast_listing_columns(with_listing_text(events_df))
        .withColumn("reason", F.expr("if(readable, problem, 'unreadable page')"))
        .selectExpr(
            *_TARGETS["listing"],
            "reason",
            "if(reason IS NULL, NULL, coalesce(to_json(as_sent), unreadable_body)) AS content",
            "if(reason IS NULL, 'listing', 'quarantine') AS target",
        )
    )

    def append_batch(batch_df: DataFrame) -> dict[str, ParquetTable]:
        tables_by_target = store.write_split(batch_df, by="target")
        return {
            name: appended(store, name, tables_by_target[name])[name]
            for name in _TARGETS
        }

    store.create(
        {name: routed_df.select(*columns).schema for name, columns in _TARGETS.items()}
    )
    run_into_store(routed_df, store, append_batch, every)
    return store.read("listing")


def track_fetch_health(
    pages: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Upsert windowed metrics from a stream of pages into ``fetch_health``. State grows by 144 rows per day."""
    # A window's counts only increase, so the row with the highest page count is the latest.
    health_table = UpsertTable(
        store, "fetch_health", keep_greatest(["window_start"], order=["n_pages"])
    )
    metrics_df = (
        parse_pages(pages, event_schema(["id"]))
        .groupBy(F.window("fetched_at", "10 minutes").start.alias("window_start"))
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("count_if(NOT (http_status <=> 200 AND readable)) AS n_failed"),
            F.expr("count_if(http_status = 429) AS n_throttled"),
            F.expr("sum(size(events)) AS n_events"),
        )
    )
    store.create({health_table.name: metrics_df.schema})
    run_into_store(metrics_df, store, health_table.upserted, every)
    return health_table.read()
