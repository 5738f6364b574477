"""Replay a snapshot's objects into a landing folder in their original arrival order."""

import zlib
from bisect import insort
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.dates import instant
from showledger.operators.joins import lookup_nullable_key
from showledger.plans.loading import StagingTables, load_drops, load_of, stage_drops
from showledger.sources.drops import parse_record_fields, cast_records
from showledger.sources.landing import RETENTION, LandingFolder
from showledger.sources.snapshot import (
    ScratchLandingFolder,
    with_record_counts,
    written_objects,
)
from showledger.sources.tables import create_local_dataframe
from showledger.storage.history import HistoryTable, Load
from showledger.storage.scratch import materialize, scratch_scope
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

LAST_SWEEP = datetime(2024, 3, 31)
TIME_TO_MEND = timedelta(hours=1)


def landing_lifecycle(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    until: datetime = LAST_SWEEP,
) -> DataFrame:
    """Simulate a landing folder over time: load each day's drops on arrival and delete expired objects at midnight.

    Returns each object's load outcome and deletion time. The folder is private to the job; a restart replays the
    arrivals into a new one and moves already processed drops aside without reloading them.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    scratch = ScratchLandingFolder(spark)
    history = warehouse.history_table()
    records = warehouse.table("drop_records")
    deleted_at = {}
    with written_objects(
        warehouse.table("landing_objects"), records, scratch.folder.path
    ) as arrivals:
        # Run cleanup only at midnights with something to delete, so the loads are merged in a few batches.
        cleanup_times = sorted(
            {_ceil_to_midnight(obj.created_at + RETENTION) for obj in arrivals}
        )
        batch_start = datetime.min
        for now in [
            *(midnight for midnight in cleanup_times if midnight <= until),
            datetime.max,
        ]:
            batch = [obj for obj in arrivals if batch_start <= obj.created_at < now]
            for obj in batch:
                scratch.folder.receive(obj.path, obj.name, obj.created_at)
            due_drops = [
                obj for obj in batch if obj.state(obj.created_at.date()) == "due"
            ]
            load_drops(scratch.folder, history, list(map(load_of, due_drops)))
            if now <= until:
                scratch.sweep(now)
                deleted_at = {
                    obj.name: now for obj in arrivals if obj.is_expired(now)
                } | deleted_at
            batch_start = now

    reports, outcomes = history.reports(), []
    for obj in arrivals:
        report = reports.get(load_of(obj).key)
        outcome = (
            (report.status, report.n_inserted, report.n_closed)
            if report
            else ("not_loaded", 0, 0)
        )
        outcomes.append((obj.name, *outcome, deleted_at.get(obj.name)))
    schema = "object_name string, outcome string, n_inserted bigint, n_closed bigint, deleted_at timestamp_ntz"
    objects = create_local_dataframe(spark, outcomes, schema)
    n_kept = "if(deleted_at IS NULL, n_records, 0) AS n_kept"
    summary = with_record_counts(objects, records).selectExpr(*objects.columns, n_kept)
    return warehouse.store("lifecycle").publish("objects", summary)


@dataclass(order=True)
class _LandingEvent:
    """The arrival of a snapshot object under ``name``. ``path`` is its temporary location, or None once landed."""

    at: datetime
    object_name: str
    is_mended: bool
    name: str
    path: str | None = field(compare=False)

    @property
    def load(self) -> Load:
        serial = zlib.crc32(f"{self.is_mended} {self.object_name}".encode())
        return Load(self.name, self.at, landed_at=self.at, serial=serial)


def replay_landings(
    landings: DataFrame,
    records: DataFrame,
    folder: LandingFolder,
    history: HistoryTable,
    store: Store,
) -> DataFrame:
    """Land and load objects in arrival order, allowing repeated file names, and return the history.

    ``landings`` has the columns of ``landing_objects`` plus ``lands_as``, the target file name. A rejected drop is
    cleaned and retried once, an hour later; the removed records go to the ``quarantine`` table in ``store``.
    """
    names = dict(landings.select("object_name", "lands_as").collect())
    with ExitStack() as stack:

        def prepare_events(
            objects: DataFrame, rows: DataFrame, is_retry: bool
        ) -> list[_LandingEvent]:
            files = stack.enter_context(written_objects(objects, rows, folder.path))
            return [
                _LandingEvent(
                    obj.created_at, obj.name, is_retry, names[obj.name], obj.path
                )
                for obj in files
            ]

        queue = prepare_events(landings, records, is_retry=False)
        stages = {}
        while queue:
            report = history.reports().get(queue[0].load.key)
            if report is None:
                _load_next_batch(queue, folder, history, stages)
                continue
            event = queue.pop(0)
            if report.reason and not event.is_mended:
                object_filter = F.col("object_name") == event.object_name
                retry = landings.filter(object_filter).withColumn(
                    "created_at", instant(event.at + TIME_TO_MEND)
                )
                with scratch_scope():
                    insort(
                        queue,
                        *prepare_events(
                            retry,
                            _clean_records(
                                records.filter(object_filter), event.object_name, store
                            ),
                            True,
                        ),
                    )
    load_drops(folder, history, [])
    return history.read()


def with_removal_reason(records: DataFrame) -> DataFrame:
    """Add a removal ``reason`` to a drop's records that are invalid or superseded by a later one with the same id."""
    typed = materialize(
        cast_records(parse_record_fields(records)).select(
            *records.columns, "id", "problem"
        )
    )
    latest = (
        typed.filter("problem IS NULL AND id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("record_id").alias("last"))
    )
    reason = "coalesce(problem, if(record_id < last, 'a later record has the same id', NULL)) AS reason"
    return lookup_nullable_key(typed, latest, "id", spread_by=["record_id"]).selectExpr(
        *records.columns, reason
    )


def _clean_records(records: DataFrame, object_name: str, store: Store) -> DataFrame:
    """Return the valid, deduplicated records. Quarantine the rest unless an earlier run already did."""
    validated = materialize(with_removal_reason(records))
    cleaned_objects = store.head.notes.get("mended", [])
    if object_name not in cleaned_objects:
        quarantined = {
            "quarantine": store.write(validated.filter("reason IS NOT NULL"))
        }
        store.commit(
            f"mend {object_name}",
            append=quarantined,
            notes={"mended": [*cleaned_objects, object_name]},
        )
    return validated.filter("reason IS NULL")


def _load_next_batch(
    queue: Sequence[_LandingEvent],
    folder: LandingFolder,
    history: HistoryTable,
    stages: StagingTables,
) -> None:
    """Land queued objects until a name repeats, then load them, stopping at the first rejection.

    ``stages`` caches the parsed rows of the latest drop for each name, so a deferred drop is parsed only once.
    """
    load_drops(folder, history, [])
    first_by_name = {event.name: event for event in reversed(queue)}
    batch = list(takewhile(lambda event: first_by_name[event.name] is event, queue))
    for event in batch:
        if event.path:
            folder.receive(event.path, event.name, event.at)
            event.path = None
            stages.pop(event.name, None)
    loads = [event.load for event in batch]
    if unstaged := [
        load.name for load in history.pending(loads) if load.name not in stages
    ]:
        stages.update(stage_drops(history, folder.read(unstaged), unstaged))
    load_drops(folder, history, loads, stages, until_rejected=True)


def _ceil_to_midnight(moment: datetime) -> datetime:
    """Return the first midnight at or after ``moment``."""
    midnight = datetime.combine(moment.date(), time())
    return midnight if midnight == moment else midnight + timedelta(days=1)
