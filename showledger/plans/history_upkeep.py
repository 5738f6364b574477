"""History table maintenance jobs: merging staged loads and applying repairs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.comparisons import DETAILS_STRUCT_SQL
from showledger.functions.dates import instant
from showledger.operators.joins import lookup
from showledger.operators.merge import close_current_rows, close_and_insert
from showledger.plans.fetch import get_latest_event_types
from showledger.plans.loading import (
    read_load_log,
    merge_staged,
    select_load_rows,
    find_unprocessed_loads,
)
from showledger.schemas import LISTING_COLUMNS, TEXT, build_schema
from showledger.sources.tables import has_table, collect_scheduled_times
from showledger.storage.history import HistoryTable, LoadReport
from showledger.storage.scratch import materialize
from showledger.storage.store import Store
from showledger.storage.upserts import UpsertTable
from showledger.warehouse import Warehouse

ROLLBACK_MOMENT = datetime(2024, 2, 1, 12)
# A load contains every event from its load date through this many days later.
LISTED_DAYS_AHEAD = 27


def history_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the staged loads into the history sequentially: close changed rows and insert unmatched ones.

    Returns the resulting history. Loads that were already applied or rejected are skipped.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    merge_staged(history, warehouse.staged())
    return history.read()


def history_bootstrap(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Initialize the history, or rebuild it after data loss, by replaying all staged loads."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table(start_empty=True)
    merge_staged(history, warehouse.staged())
    return history.read()


def history_merge_versioned(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the staged loads with null-safe change detection, inserting each new version in the same load."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    merge_staged(history, warehouse.staged(), rule=close_and_insert)
    return history.read()


def merge_load_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the staged loads and return the audit log: each load's status and input, inserted and closed row counts."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    merge_staged(history, warehouse.staged())
    return read_load_log(history).drop("name", "reason")


def latest_listing_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest listing per event, with first-seen and last-seen timestamps and a load count."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return upsert_latest_listings(warehouse.staged(), warehouse.store("latest"))


def expire_vanished_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Close the rows of upcoming events missing from the latest load, which the merge leaves current indefinitely.

    Returns the resulting history.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    expire_missing_events(history, warehouse.staged())
    return history.read()


def history_add_columns(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add event type and genre columns to the stored history and backfill current rows from the raw pages.

    This migration is idempotent: once applied, rerunning it is a no-op.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    new_columns = build_schema(event_type=TEXT, genre=TEXT)
    history.add_columns(new_columns)
    if not history.store.head.notes.get("types_filled"):
        event_types = materialize(get_latest_event_types(warehouse.pages()))

        def backfill_event_types(rows: DataFrame) -> DataFrame:
            needs_backfill = F.expr("is_current AND id IS NOT NULL")
            return rows.filter(~needs_backfill).unionByName(
                lookup(
                    rows.filter(needs_backfill).drop(*new_columns.names),
                    event_types,
                    ["id"],
                )
            )

        affected_rows = lookup(history.current_versions(), event_types, ["id"], "semi")
        history.rewrite(
            "fill event types", backfill_event_types, affected_rows, types_filled=True
        )
    return history.read()


def history_rollback(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    moment: datetime = ROLLBACK_MOMENT,
) -> DataFrame:
    """Roll back all loads after ``moment``: delete the rows they inserted and reopen those they closed."""
    history = Warehouse(spark, data_dir, work_dir).history_table()
    history.roll_back(moment)
    return history.read()


def history_consolidation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact per-load changes into the affected monthly partitions to speed up reads. Run this weekly.

    If no history is stored yet, it is first built from the input table and the staged loads.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    is_new = not warehouse.has_stored_history()
    history = warehouse.history_table()
    if is_new and has_table(spark, data_dir, "staged_events"):
        merge_staged(history, warehouse.staged())
    history.consolidate()
    return history.read()


def history_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish a compacted history that merges identical listings with overlapping or adjacent validity periods."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.store("compacted").publish(
        "compacted_history", merge_identical_versions(warehouse.history())
    )


def expire_missing_events(history: HistoryTable, staged: DataFrame) -> None:
    """Close events that fall in the latest load's date range but are missing from it, as of that load's timestamp."""
    expiry_loads = [
        LoadReport(f"expiry at {load_ts}", load_ts)
        for load_ts in collect_scheduled_times(staged, "load_ts")[-1:]
    ]
    for load in history.pending(expiry_loads):
        load_date = load.loaded_at.date()
        is_upcoming = F.col("date").between(
            load_date, load_date + timedelta(days=LISTED_DAYS_AHEAD)
        ) & F.isnotnull("id")
        listed_ids = (
            staged.filter(F.col("load_ts") == instant(load.loaded_at))
            .select("id")
            .distinct()
        )
        missing_events = lookup(
            history.current_versions().filter(is_upcoming), listed_ids, ["id"], "anti"
        )
        history.commit(*history.prepare([load], close_current_rows(missing_events)))


def upsert_latest_listings(staged: DataFrame, store: Store) -> DataFrame:
    """Upsert unprocessed staged rows, with one commit per load. The result does not depend on arrival order."""
    table = UpsertTable(store, "latest_listing", _merge_latest_listing)
    load_log = store.head.notes.get("loads", [])
    applied_loads = list(map(LoadReport.from_note, load_log))
    pending_loads, new_rows = find_unprocessed_loads(staged, applied_loads)
    # A late-arriving row must not increment n_loads if its id was already counted for the same load.
    partial_loads = [
        load
        for load in pending_loads
        if load.name in {applied.name for applied in applied_loads}
    ]
    already_counted = select_load_rows(staged, partial_loads, "load_ts").join(
        new_rows, "row_id", "anti"
    )
    already_counted = already_counted.selectExpr(
        "id", "load_ts", "0L AS n_loads"
    ).distinct()
    latest_row_aggs = _latest_details_by("row_id"), F.max("row_id").alias("row_id")
    deduplicated = (
        new_rows.filter("id IS NOT NULL")
        .groupBy("load", "id", "load_ts")
        .agg(*latest_row_aggs)
    )
    audit_exprs = (
        "load_ts AS first_seen",
        "load_ts AS last_seen",
        "coalesce(n_loads, 1) AS n_loads",
    )
    rows = lookup(deduplicated, already_counted, ["id", "load_ts"]).selectExpr(
        "load", "id", "newest.*", *audit_exprs, "row_id"
    )
    store.create({table.name: rows.drop("load").schema})
    written_by_load = store.write_split(rows, by="load") if pending_loads else {}
    for load in pending_loads:
        load_log = [*load_log, load.as_note()]
        store.commit(
            f"upsert {load.name}",
            replace=table.upserted(written_by_load[load.name]),
            notes={"loads": load_log},
        )
    return table.read().drop("row_id")


def merge_identical_versions(history: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent validity periods of identical listings; ``n_rows`` counts the rows merged into each.

    Most listings are unique, so they are identified by counting rows per hash and bypass the sort. The rest are
    aggregated to one row per start date, so a window partition holds at most one row per load.
    """
    rows = history.selectExpr(
        f"struct({', '.join(LISTING_COLUMNS)}) AS listing",
        "effective_start_date AS since",
        "greatest(effective_start_date, effective_end_date) AS until",
        "effective_end_date IS NULL AS endless",
        "1L AS n_rows",
    ).withColumn("fingerprint", F.xxhash64("listing"))
    duplicate_hashes = materialize(
        rows.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    period_aggs = [
        F.max("until").alias("until"),
        F.bool_or("endless").alias("endless"),
        F.sum("n_rows").alias("n_rows"),
    ]
    listing_window = Window.partitionBy("fingerprint", "listing").orderBy("since")
    preceding_window = listing_window.rowsBetween(Window.unboundedPreceding, -1)
    is_contiguous = F.bool_or("endless").over(preceding_window) | (
        F.max("until").over(preceding_window) >= F.col("since")
    )
    merged_periods = (
        lookup(rows, duplicate_hashes, ["fingerprint"], "semi")
        .groupBy("fingerprint", "listing", "since")
        .agg(*period_aggs)
        .withColumn("after_gap", ~is_contiguous.eqNullSafe(True))
        .withColumn("period", F.count_if("after_gap").over(listing_window))
        .groupBy("fingerprint", "listing", "period")
        .agg(F.min("since").alias("since"), *period_aggs)
    )
    return (
        lookup(rows, duplicate_hashes, ["fingerprint"], "anti")
        .unionByName(merged_periods.drop("period"))
        .selectExpr(
            "listing.*",
            "since AS effective_start_date",
            "if(endless, NULL, until) AS effective_end_date",
            "endless AS is_current",
            "n_rows",
        )
    )


def _latest_details_by(order: str) -> Column:
    return F.expr(f"max_by({DETAILS_STRUCT_SQL}, {order}) AS newest")


def _merge_latest_listing(rows: DataFrame) -> DataFrame:
    """Merge the stored rows per id. A late-arriving older load can update ``first_seen`` but never the listing."""
    merged = rows.groupBy("id").agg(
        _latest_details_by("(last_seen, row_id)"),
        F.expr("max((last_seen, row_id)).row_id AS row_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_loads").alias("n_loads"),
    )
    return merged.select(
        "id", "newest.*", "first_seen", "last_seen", "n_loads", "row_id"
    )
