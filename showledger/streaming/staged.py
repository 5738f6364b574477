"""Structured Streaming jobs over the staged rows.

All jobs use Spark's state store, so the cost of a micro-batch depends only on its size. Each task pre-aggregates its
rows before the stateful operator, so hot ids or venues do not cause skew.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from showledger.operators.grouping import aggregate_by
from showledger.operators.joins import lookup
from showledger.plans.star import VENUES
from showledger.schemas import (
    INSTANT,
    LISTING,
    LISTING_COLUMNS,
    TEXT,
    VENUE_COLUMNS,
    build_schema,
)
from showledger.storage.parquet import ParquetTable
from showledger.storage.scratch import materialize
from showledger.storage.store import Store
from showledger.storage.upserts import (
    UpsertTable,
    sum_signed_counts,
    appended,
    keep_greatest,
)
from showledger.streaming.runner import run_into_store
from showledger.streaming.transitions import detect_transitions
from showledger.warehouse import Warehouse

_WATCHED = ("date", "time", "venue")
_ALERT = build_schema(
    id=TEXT, load_ts=INSTANT, column_name=TEXT, old_value=TEXT, new_value=TEXT
)
_COUNT = build_schema(venue=TEXT, city=TEXT, n_events=LongType())
_EPOCH = "TIMESTAMP_NTZ'1970-01-01'"
_LOAD_MICROS = f"timestampdiff(MICROSECOND, {_EPOCH}, load_ts)"


def stream_distinct_listings(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate listings, which daily loads repeat for weeks, emitting only the first occurrence of each."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return append_distinct_listings(
        warehouse.staged_stream(), warehouse.store("distinct_listings"), every
    )


def stream_change_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when a newer load changes an event's date, time or venue."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    # Files written in parallel have no defined order, so each batch reads all available files.
    return emit_change_alerts(
        warehouse.staged_stream(batch_bytes=None),
        warehouse.store("change_alerts"),
        every,
    )


def stream_venue_city_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain running event counts per venue and city, based on the latest row for each event."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return track_venue_counts(
        warehouse.staged_stream(), warehouse.store("live_venue_counts"), every
    )


def stream_unknown_venues(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Queue incoming venue records that do not match any current history row."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    store = warehouse.store("unknown_venues")
    return queue_unknown_venues(
        warehouse.staged_stream(), warehouse.current(), store, every
    )


def append_distinct_listings(
    staged_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Append each distinct listing in the stream to the ``listings`` table once."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped_df = staged_df.withColumn("batch_time", F.current_timestamp())
    listings_df = aggregate_by(
        timestamped_df,
        LISTING_COLUMNS,
        F.expr("min(batch_time) = max(batch_time) AS is_new"),
    )

    def append_batch(batch_df: DataFrame) -> dict[str, ParquetTable]:
        return appended(store, "listings", batch_df.filter("is_new").drop("is_new"))

    store.create({"listings": LISTING})
    run_into_store(listings_df, store, append_batch, every)
    return store.read("listings")


def emit_change_alerts(
    staged_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Append change alerts to the ``alerts`` table. Micro-batches must arrive in ``row_id`` order.

    A row is ignored unless its ``load_ts`` is later than that of every earlier row for the same event.
    """
    watched_sql = ", ".join(f"CAST({name} AS STRING) AS {name}" for name in _WATCHED)
    updates_df = staged_df.filter("id IS NOT NULL").selectExpr(
        "id",
        "array(row_id) AS turn",
        f"array({_LOAD_MICROS}) AS rank",
        f"struct({watched_sql}) AS value",
    )
    stack_args = ", ".join(f"'{name}', old.{name}, new.{name}" for name in _WATCHED)
    diff_df = detect_transitions(updates_df).selectExpr(
        "id",
        f"{_EPOCH} + rank[0] * INTERVAL 1 MICROSECOND AS load_ts",
        f"stack({len(_WATCHED)}, {stack_args}) AS (column_name, old_value, new_value)",
    )
    store.create({"alerts": _ALERT})
    run_into_store(
        diff_df.filter("old_value != new_value"),
        store,
        partial(appended, store, "alerts"),
        every,
    )
    return store.read("alerts")


def track_venue_counts(
    staged_df: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Incrementally update ``venue_city_counts``, decrementing the old venue and city when an event moves."""
    # Only the latest row per event matters, so ``turn`` sorts the rows newest first.
    updates_df = staged_df.filter("id IS NOT NULL").selectExpr(
        "id",
        f"array(~{_LOAD_MICROS}, ~row_id) AS turn",
        f"array({_LOAD_MICROS}, row_id) AS rank",
        "struct(venue, city) AS value",
    )
    deltas_sql = "stack(2, old.venue, old.city, -1L, new.venue, new.city, 1L) AS (venue, city, n_events)"
    deltas_df = (
        detect_transitions(updates_df).selectExpr(deltas_sql).filter("venue != ''")
    )
    counts_table = UpsertTable(
        store, "venue_city_counts", sum_signed_counts("n_events")
    )
    store.create({counts_table.name: _COUNT})
    run_into_store(
        deltas_df,
        store,
        lambda batch_df: counts_table.upserted(counts_table.combine(batch_df)),
        every,
    )
    return counts_table.read()


def queue_unknown_venues(
    staged_df: DataFrame, current: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Upsert venue records that are missing from ``current`` into the ``unknown_venues`` table.

    ``name_known`` flags records whose venue name already exists, which would cause fact table fan-out once merged.
    """
    queue_table = UpsertTable(
        store, "unknown_venues", keep_greatest(VENUE_COLUMNS, order=["n_rows"])
    )
    known_venues_df = materialize(VENUES.sets(current))
    known_names_df = known_venues_df.selectExpr(
        "venue", "true AS name_known"
    ).distinct()
    # Aggregate before joining so that a hot venue reaches the joins as a single row.
    venue_stats_df = aggregate_by(
        VENUES.members(staged_df),
        VENUE_COLUMNS,
        F.min("load_ts").alias("first_load_ts"),
        F.count("*").alias("n_rows"),
    )

    def find_unknown_venues(stats_df: DataFrame) -> DataFrame:
        unknown_df = lookup(
            lookup(stats_df, known_venues_df, VENUE_COLUMNS, "anti"),
            known_names_df,
            ["venue"],
        )
        return unknown_df.selectExpr(
            *VENUE_COLUMNS,
            "name_known IS NOT NULL AS name_known",
            "first_load_ts",
            "n_rows",
        )

    store.create({queue_table.name: find_unknown_venues(venue_stats_df).schema})
    run_into_store(
        venue_stats_df,
        store,
        lambda batch_df: queue_table.upserted(find_unknown_venues(batch_df)),
        every,
    )
    return queue_table.read()
