"""Steps shared by all jobs that ingest loads into the history table: stage, validate, merge and commit."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import reduce
from hashlib import sha1
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.functions.dates import instant, timestamp_array
from showledger.operators.joins import lookup
from showledger.operators.merge import (
    MAX_TURNS,
    MergeResult,
    LoadSeries,
    close_or_insert,
)
from showledger.schemas import LISTING_COLUMNS
from showledger.sources.drops import cast_records
from showledger.sources.landing import LandedObject, LandingFolder
from showledger.sources.tables import create_local_dataframe
from showledger.storage.history import HistoryTable, Load, LoadReport, PreparedLoad
from showledger.storage.parquet import ParquetTable, observe_metrics
from showledger.storage.scratch import scratch_scope
from showledger.storage.store import Store

log = logging.getLogger(__name__)

MergeRule = Callable[[DataFrame, LoadSeries], MergeResult]
# Maps each load name to its typed rows. A load without rows maps to an empty table.
StagingTables = dict[str, ParquetTable]

SUPERSEDED_REASON = "a newer load already lists the event"


def load_of(drop: LandedObject, loaded_at: datetime | None = None) -> Load:
    """Create the load for one delivery of a drop. ``loaded_at`` defaults to its arrival time."""
    return Load(
        drop.name,
        loaded_at or drop.created_at,
        landed_at=drop.created_at,
        serial=drop.n_bytes,
    )


def select_load_rows(
    rows: DataFrame, loads: Sequence[Load], time_column: str
) -> DataFrame:
    """Filter to rows whose ``time_column`` matches one of ``loads``, and add that load's name as ``load``."""
    load_times = [load.loaded_at for load in loads]
    return rows.filter(F.col(time_column).isin(*map(instant, load_times))).withColumn(
        "load", _lookup_by_time(_load_names_array(loads), load_times, time_column)
    )


def find_unprocessed_loads(
    staged: DataFrame, processed_loads: Sequence[LoadReport]
) -> tuple[list[LoadReport], DataFrame]:
    """Return one load per ``load_ts`` with rows not covered by ``processed_loads``, oldest first, and those rows.

    Each load is named after its timestamp, and its ``serial`` is its ``row_id`` high-water mark. Row ids increase in
    arrival order, so rows above the mark of a processed load are late arrivals. Rows that violate this order cannot be
    distinguished from processed rows, so they raise an error instead of being silently lost.
    """
    high_water_marks = {load.loaded_at: load.serial for load in processed_loads}
    processed_counts = Counter()
    for load in processed_loads:
        processed_counts[load.loaded_at] += load.n_rows
    high_water_mark = _lookup_by_time(
        F.lit(list(high_water_marks.values())).cast("array<bigint>"),
        list(high_water_marks),
        "load_ts",
    )
    is_new = F.coalesce(F.col("row_id") > high_water_mark, F.lit(True))
    load_stats = sorted(
        staged.groupBy("load_ts")
        .agg(F.count_if(is_new), F.count_if(~is_new), F.max("row_id"))
        .collect()
    )
    if out_of_order_loads := [
        str(load_ts)
        for load_ts, _, n_old, _ in load_stats
        if n_old > processed_counts[load_ts]
    ]:
        raise ValueError(
            f"late rows of the loads {out_of_order_loads} need row ids above those that were already taken"
        )
    loads = [
        LoadReport(str(load_ts), load_ts, n_new, serial=max_row_id)
        for load_ts, n_new, _, max_row_id in load_stats
        if n_new
    ]
    for load in loads:
        if load.loaded_at in high_water_marks:
            log.warning("%d row(s) of load %s came late", load.n_rows, load.name)
    return loads, select_load_rows(staged.filter(is_new), loads, "load_ts")


def remove_superseded_rows(
    late_rows: DataFrame, loaded_rows: DataFrame, time_column: str, store: Store
) -> DataFrame:
    """Remove late rows whose id has a newer record in ``loaded_rows``, since they would close a newer version.

    The removed rows are appended to the store's ``superseded`` table, with the reason.
    """
    latest_per_id = (
        loaded_rows.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max(time_column).alias("newest"))
    )
    is_superseded = F.col("newest") > F.col(time_column)
    superseded = lookup(
        late_rows, latest_per_id, ["id"], "semi", is_superseded
    ).withColumn("reason", F.lit(SUPERSEDED_REASON))
    if "superseded" in store:
        # Skip rows already written by a run that was interrupted after this step.
        superseded = lookup(
            superseded, store.read("superseded"), superseded.columns, "anti"
        )
    superseded, observation = observe_metrics(superseded, n=F.count("*"))
    store.commit("set late rows aside", append={"superseded": store.write(superseded)})
    if observation.get["n"]:
        log.warning(
            "%d late row(s) set aside in %s: %s",
            observation.get["n"],
            store.root,
            SUPERSEDED_REASON,
        )
    return lookup(late_rows, latest_per_id, ["id"], "anti", is_superseded)


def merge_staged(
    history: HistoryTable, staged: DataFrame, rule: MergeRule = close_or_insert
) -> list[LoadReport]:
    """Merge each unprocessed ``load_ts`` in a stored table of typed rows as one load, oldest first.

    Rows that arrive after their load was merged form an additional load with the same timestamp, unless superseded.
    """
    return [
        history.commit(load)
        for batch in prepare_staged(history, staged, rule)
        for load in batch
    ]


def prepare_staged(
    history: HistoryTable, staged: DataFrame, rule: MergeRule = close_or_insert
) -> Iterator[list[PreparedLoad]]:
    """Prepare the loads that ``merge_staged`` commits, batched as described in ``prepare_loads``."""
    processed_loads = [
        report
        for report in history.reports().values()
        if report.name == str(report.loaded_at)
    ]
    loads, rows = find_unprocessed_loads(staged, processed_loads)
    original_reasons = {
        report.name: report.reason for report in reversed(processed_loads)
    }
    if late_loads := [load for load in loads if load.name in original_reasons]:
        is_late = F.col("load").isin([load.name for load in late_loads])
        newer_loads = [
            report
            for report in processed_loads
            if report.loaded_at > late_loads[0].loaded_at and not report.reason
        ]
        newer_rows = select_load_rows(staged, newer_loads, "load_ts")
        valid_late_rows = remove_superseded_rows(
            rows.filter(is_late), newer_rows, "load_ts", history.store
        )
        rows = rows.filter(~is_late).unionByName(valid_late_rows)
        loads = [
            replace(
                load, reason=original_reasons.get(load.name) and "its load was rejected"
            )
            for load in loads
        ]
    return prepare_loads(history, loads, rows, rule)


def prepare_loads(
    history: HistoryTable,
    loads: Sequence[LoadReport],
    rows: DataFrame,
    rule: MergeRule = close_or_insert,
) -> Iterator[list[PreparedLoad]]:
    """Compute the changes for each load not already rejected. The ``load`` column of ``rows`` holds the load name.

    A long backlog is split into batches. Each batch must be committed before the next one is requested.
    """
    for batch in batched(loads, MAX_TURNS):
        history.consolidate_if_due()
        valid_rows = rows.filter(
            F.col("load").isin([load.name for load in batch if not load.reason])
        )
        sequenced_rows = valid_rows.withColumn(
            "turn",
            F.array_position(_load_names_array(batch), F.col("load")).cast("int"),
        )
        with scratch_scope():
            merge_scope = history.reach_of(sequenced_rows)
            load_series = LoadSeries(
                sequenced_rows, len(batch), merge_scope.ids, merge_scope.most_rows
            )
            changes, rejection_reasons = rule(
                history.current_versions(within=merge_scope), load_series
            )
            reports = [
                replace(load, reason=load.reason or rejection_reasons.get(load_number))
                for load_number, load in enumerate(batch, 1)
            ]
            prepared = history.prepare(reports, changes, within=merge_scope)
        yield prepared


def write_staging_tables(
    history: HistoryTable, rows: DataFrame, load_names: Sequence[str]
) -> StagingTables:
    """Write one staging table per load, parsing the input only once.

    ``rows`` must have the typed listing columns, ``load`` and ``problem``.
    """
    # Hash the load name, since it may not be a valid directory name.
    keyed = rows.selectExpr(*LISTING_COLUMNS, "load", "problem", "sha1(load) AS stage")
    partitions = history.store.write_split(keyed, by="stage")
    return {name: partitions[sha1(name.encode()).hexdigest()] for name in load_names}


def merge_staging_tables(
    history: HistoryTable,
    loads: Sequence[Load],
    staging_tables: StagingTables,
    until_problem: bool = False,
) -> Iterator[LoadReport]:
    """Lazily merge newly staged loads in order, committing one load for each report yielded.

    One invalid row rejects its entire load. Later loads are still processed unless ``until_problem`` is set.
    """
    rows = reduce(
        ParquetTable.plus, (staging_tables[load.name] for load in loads)
    ).read(history.spark)
    counts_by_load = defaultdict(Counter)
    for name, problem, n_rows in rows.groupBy("load", "problem").count().collect():
        counts_by_load[name][problem] = n_rows
    validation_reports = []
    for load in loads:
        counts = counts_by_load[load.name]
        reasons = [
            f"{counts[problem]} record(s) with {problem}"
            for problem in sorted(filter(None, counts))
        ]
        validation_reports.append(
            LoadReport(
                **asdict(load), n_rows=counts.total(), reason="; ".join(reasons) or None
            )
        )
        if until_problem and reasons:
            break
    for batch in prepare_loads(history, validation_reports, rows):
        for load in batch:
            yield history.commit(load, staging_tables[load.report.name])


def stage_drops(
    history: HistoryTable, records: DataFrame, drop_names: Sequence[str]
) -> StagingTables:
    """Cast raw drop records to the listing schema and write them to staging tables."""
    return write_staging_tables(
        history,
        cast_records(records).withColumnRenamed("drop_name", "load"),
        drop_names,
    )


def load_drops(
    landing: LandingFolder,
    history: HistoryTable,
    loads: Sequence[Load],
    staging_tables: StagingTables | None = None,
    until_rejected: bool = False,
) -> list[LoadReport]:
    """Merge the drops named by ``loads``, archiving applied drops and quarantining rejected ones.

    A drop is moved only after its commit. If an earlier run stopped between the two steps, that delivery is moved now
    without being reloaded, whereas a new delivery with the same name is loaded normally. Pass ``staging_tables`` if a
    stream has already read some of the drops. With ``until_rejected``, drops after the first rejection stay pending.
    """
    reports_by_name = defaultdict(list)
    for report in history.reports().values():
        reports_by_name[report.name].append(report)
    loads = history.pending(loads)
    pending_names = [load.name for load in loads]
    for drop in landing.waiting():
        previous_reports = [
            report
            for report in reports_by_name[drop.name]
            if drop.landed_at(report.landed_at)
        ]
        if previous_reports and drop.name not in pending_names:
            log.warning(
                "%s was %s before and is not loaded again",
                drop.name,
                previous_reports[-1].status,
            )
            _file_away(landing, previous_reports[-1])
    log.info("found %d drop(s) to load in %s", len(pending_names), landing.path)
    if not pending_names:
        return []
    if unstaged_names := [
        name for name in pending_names if name not in (staging_tables or {})
    ]:
        staging_tables = stage_drops(
            history, landing.read(unstaged_names), unstaged_names
        ) | (staging_tables or {})
    reports = []
    for report in merge_staging_tables(
        history, loads, staging_tables, until_problem=until_rejected
    ):
        _file_away(landing, report)
        reports.append(report)
        if until_rejected and report.reason:
            break
    return reports


def read_load_log(history: HistoryTable) -> DataFrame:
    """Return the history's load log as a DataFrame. ``n_current`` is the number of current rows after each load."""
    rows, n_current = [], history.count_current()
    for report in reversed(history.reports().values()):
        outcome = (report.name, report.loaded_at, report.status, report.reason)
        rows.append(
            (*outcome, report.n_rows, report.n_inserted, report.n_closed, n_current)
        )
        n_current -= report.n_inserted - report.n_closed
    schema = """name string, load_ts timestamp_ntz, status string, reason string,
        n_rows bigint, n_inserted bigint, n_closed bigint, n_current bigint"""
    return create_local_dataframe(history.spark, reversed(rows), schema)


def _file_away(landing: LandingFolder, report: LoadReport) -> None:
    if report.reason:
        landing.reject(report.name, report.reason)
    else:
        landing.archive(report.name)


def _load_names_array(loads: Sequence[Load]) -> Column:
    return F.lit([load.name for load in loads]).cast("array<string>")


def _lookup_by_time(
    values: Column, timestamps: Sequence[datetime], time_column: str
) -> Column:
    """Return the element of ``values`` at the index of ``time_column`` in ``timestamps``, or null if not found."""
    return F.get(
        values,
        F.array_position(timestamp_array(timestamps), F.col(time_column)).cast("int")
        - 1,
    )
