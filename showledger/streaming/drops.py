"""Streaming ingestion of drops from the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from showledger.plans.loading import StagingTables, load_drops, load_of, stage_drops
from showledger.sources.drops import parse_drop_lines, stream_drop_lines
from showledger.sources.landing import LandingFolder
from showledger.storage.history import HistoryTable
from showledger.streaming.runner import run
from showledger.warehouse import Warehouse


def stream_drops_to_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the landing folder, merge each drop exactly once in arrival order, and return the history."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    watch_landing(warehouse.landing(), history, every)
    return history.read()


def watch_landing(
    landing: LandingFolder, history: HistoryTable, every: str | None = None
) -> None:
    """Merge each new drop into the history on arrival, effective from its landing time, and archive it.

    The stream's checkpoint tracks which files are new. The history's load log keeps the merge idempotent when a
    micro-batch is replayed. Spark's file source never emits a path twice, so a drop redelivered under the same name
    is picked up with the next micro-batch, or when the stream ends.
    """

    def load_ready_drops(staging_tables: StagingTables) -> None:
        known_names = {
            *staging_tables,
            *(report.name for report in history.reports().values()),
        }
        # Zero-byte files produce no rows in a micro-batch, so include them explicitly.
        ready_drops = [
            drop
            for drop in landing.waiting_drops()
            if drop.name in known_names or not drop.n_bytes
        ]
        sorted_drops = sorted(
            ready_drops, key=lambda drop: (drop.created_at, drop.name)
        )
        load_drops(landing, history, list(map(load_of, sorted_drops)), staging_tables)

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        drop_names = [
            name for (name,) in batch_df.select("drop_name").distinct().collect()
        ]
        load_ready_drops(stage_drops(history, parse_drop_lines(batch_df), drop_names))

    lines = stream_drop_lines(history.spark, landing.path)
    run(
        lines.writeStream.foreachBatch(merge_batch),
        f"{history.store.root}/checkpoint",
        every,
    )
    load_ready_drops({})
