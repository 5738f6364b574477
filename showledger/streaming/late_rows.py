"""Streaming merge of staged rows, with a ledger of late-arriving rows.

Each row is assigned to its *arrival load*, the latest load started when it arrives. It is late if its own is older.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.comparisons import DETAILS_STRUCT_SQL, details_differ_sql
from showledger.functions.dates import instant, timestamp_array
from showledger.operators.joins import lookup, lookup_nullable_key
from showledger.operators.stand_ins import stand_ins
from showledger.plans.loading import SUPERSEDED_REASON, prepare_loads, select_load_rows
from showledger.schemas import INPUT_TABLES, INSTANT, TEXT, build_schema
from showledger.sources.tables import create_local_dataframe
from showledger.storage.history import HistoryTable, LoadReport, PreparedLoad
from showledger.storage.parquet import ParquetTable
from showledger.storage.scratch import materialize, scratch_scope
from showledger.storage.store import Store
from showledger.storage.upserts import UpsertTable
from showledger.streaming.runner import run_into_store
from showledger.warehouse import Warehouse

_ARRIVAL = build_schema(INPUT_TABLES["staged_events"], arrival_load_ts=INSTANT)
_LEDGER = build_schema(_ARRIVAL, outcome=TEXT, reason=TEXT, load=TEXT)
_NAME = "arrivals up to row "


def stream_late_row_ledger(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge loads as their rows arrive and return the outcome of every late-arriving row."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    # Files written in parallel have no relative order, so each micro-batch reads all available files.
    staged = warehouse.staged_stream(batch_bytes=None)
    ledger = merge_on_arrival(
        staged, warehouse.history_table(), warehouse.store("arrivals"), every
    )
    return ledger.select("row_id", "id", "load_ts", "arrival_load_ts", "outcome")


def merge_on_arrival(
    staged: DataFrame, history: HistoryTable, store: Store, every: str | None = None
) -> DataFrame:
    """Merge a stream whose micro-batches arrive in ``row_id`` order and return the late rows with all their columns.

    Each arrival load is merged when the next one starts, and the last when the stream ends. If more of its rows arrive
    later, it is rolled back and merged again. Each late row is committed together with its arrival load, along with
    its ``outcome`` and, if it was superseded or rejected, the ``reason``.
    """
    arrivals = UpsertTable(store, "rows", combine=lambda df: df, filed_by=["row_id"])

    def append_batch(batch_df: DataFrame) -> dict[str, ParquetTable]:
        df = _with_arrival_load(
            batch_df, store.read("rows").agg(F.max("arrival_load_ts")).first()[0]
        )
        return arrivals.upserted(df)

    store.create({"rows": _ARRIVAL})
    history.store.create({"late_rows": _LEDGER})
    merge_complete_loads = (
        (lambda: _merge_arrivals(store.read("rows"), history, is_over=False))
        if every
        else None
    )
    run_into_store(staged, store, append_batch, every, after_each=merge_complete_loads)
    _merge_arrivals(store.read("rows"), history, is_over=True)
    in_merged_load = F.col("load").isin(
        [load.name for load in _get_merged_reports(history)]
    )
    return history.store.read("late_rows").filter(in_merged_load).drop("load")


def _with_arrival_load(
    batch_df: DataFrame, latest_load_ts: datetime | None
) -> DataFrame:
    """Add the running maximum of ``load_ts``. It only increases at a load's first row, so no window is needed."""
    timestamps = [latest_load_ts or datetime.min]
    start_ids = []
    for start_id, load_ts in sorted(
        row[::-1] for row in batch_df.groupBy("load_ts").agg(F.min("row_id")).collect()
    ):
        if load_ts > timestamps[-1]:
            timestamps.append(load_ts)
            start_ids.append(start_id)
    n_started = F.size(
        F.filter(F.lit(start_ids).cast("array<bigint>"), lambda x: x <= F.col("row_id"))
    )
    return batch_df.withColumn(
        "arrival_load_ts", timestamp_array(timestamps)[n_started]
    )


def _get_merged_reports(history: HistoryTable) -> list[LoadReport]:
    return [
        report for report in history.reports().values() if report.name.startswith(_NAME)
    ]


def _merge_arrivals(arrivals: DataFrame, history: HistoryTable, is_over: bool) -> None:
    last_load = next(reversed(_get_merged_reports(history)), None)
    recent = (
        arrivals.filter(F.col("arrival_load_ts") >= instant(last_load.loaded_at))
        if last_load
        else arrivals
    )
    stats = sorted(
        recent.groupBy("arrival_load_ts")
        .agg(F.count("*"), F.max("row_id"), F.min("load_ts"))
        .collect()
    )
    complete_loads = stats if is_over else stats[:-1]
    loads = history.pending(
        [
            LoadReport(f"{_NAME}{max_row_id}", ts, n)
            for ts, n, max_row_id, _ in complete_loads
        ]
    )
    if not loads:
        return
    if (
        last_load
        and last_load.loaded_at == loads[0].loaded_at
        and not history.take_back(last_load)
    ):
        history.roll_back(last_load.loaded_at - timedelta(microseconds=1))

    df = select_load_rows(arrivals, loads, "arrival_load_ts")
    candidates = arrivals.filter(
        F.col("load_ts")
        > instant(min(min_load_ts for *_, min_load_ts in complete_loads))
    )
    with scratch_scope():
        late_df = materialize(
            _with_superseded(df.filter("load_ts < arrival_load_ts"), candidates)
        )
        to_merge = df.filter("load_ts = arrival_load_ts").unionByName(
            late_df.filter("NOT superseded").drop("superseded")
        )
        for prepared_loads in prepare_loads(history, loads, to_merge):
            ledger = _with_outcomes(late_df, prepared_loads, history).selectExpr(
                *_LEDGER.names, "load AS part"
            )
            partitions = history.store.write_split(ledger, by="part")
            for load in prepared_loads:
                history.commit(load, late_rows=partitions[load.report.name])


def _with_superseded(df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Flag each late row as superseded if the same id arrived from a newer load by the end of its arrival load."""
    late_keys = df.filter("id IS NOT NULL").select("id", "arrival_load_ts").distinct()
    id_loads = arrivals.groupBy("id", F.col("arrival_load_ts").alias("seen_in")).agg(
        F.max("load_ts").alias("newest")
    )
    latest = (
        lookup(
            id_loads, late_keys, ["id"], "inner", F.expr("seen_in <= arrival_load_ts")
        )
        .groupBy(*late_keys.columns)
        .agg(F.max("newest").alias("newest"))
    )
    return lookup(df, latest, late_keys.columns).selectExpr(
        *df.columns, "(newest > load_ts) <=> true AS superseded"
    )


def _with_outcomes(
    df: DataFrame, loads: list[PreparedLoad], history: HistoryTable
) -> DataFrame:
    """Add ``outcome`` and ``reason`` to the late rows of ``loads``, based on each load's status and changes."""
    first_commit = history.store.head.number + 1
    statuses = [
        (load.report.name, commit, load.report.reason)
        for commit, load in enumerate(loads, first_commit)
    ]
    statuses = create_local_dataframe(
        history.spark, statuses, "load string, changed_by bigint, rejection string"
    )
    join_key = F.expr("if(id IS NULL, NULL, struct(id, changed_by)) AS own")
    df = lookup(df, statuses, ["load"], "inner").select(
        "*", join_key, F.expr(f"{DETAILS_STRUCT_SQL} AS listed")
    )
    changes = (
        history.changes_of(loads)
        .filter("id IS NOT NULL")
        .select(join_key, "n", F.expr(f"{DETAILS_STRUCT_SQL} AS details"))
    )
    closed = stand_ins(
        changes.filter("n < 0")
        .groupBy("own", "details")
        .agg(F.count("*").alias("copies")),
        ["own"],
    )
    changes_by_key = (
        closed.unionByName(
            changes.filter("n > 0").select("own", "n"), allowMissingColumns=True
        )
        .groupBy("own")
        .agg(
            F.expr("count(n) > 0 AS inserts"), F.collect_list("details").alias("closed")
        )
    )
    outcome_expr = f"""CASE
        WHEN superseded THEN 'superseded'
        WHEN rejection IS NOT NULL THEN 'rejected'
        WHEN id IS NULL OR inserts THEN 'inserted'
        WHEN exists(closed, version -> {details_differ_sql("listed", "version")}) THEN 'closing'
        ELSE 'unchanged' END AS outcome"""
    reason_expr = f"if(superseded, '{SUPERSEDED_REASON}', rejection) AS reason"
    return lookup_nullable_key(
        df, changes_by_key, "own", spread_by=["row_id"]
    ).selectExpr("*", outcome_expr, reason_expr)
