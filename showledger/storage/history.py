"""SCD Type 2 history table storage.

A load affects only a small part of the history, so it never rewrites the table. It appends inserted rows to
``versions`` and closed rows to ``closures``. Reads join the two on a compact version id, and only for start months
that contain closed rows. ``consolidate`` compacts the accumulated closures into ``versions``. It partitions rows by
start month, so that later rewrites can skip unaffected partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import filterfalse
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from showledger.functions.ageing import (
    PRUNING_COLUMNS,
    lower_bound_aggregates,
    lower_bound_filter,
)
from showledger.functions.dates import instant, timestamp_array
from showledger.operators.joins import lookup
from showledger.schemas import HISTORY, INSTANT, LISTING_COLUMNS, build_schema
from showledger.storage.files import FileSystem
from showledger.storage.parquet import (
    ParquetTable,
    observe_metrics,
    parse_partition_value,
    union_partitions,
)
from showledger.storage.scratch import materialize, materialize_with_metrics
from showledger.storage.store import Store

log = logging.getLogger(__name__)

# Once this many loads have closed rows since the last compaction, the next load compacts the history first.
MAX_UNFOLDED_LOADS = 64

# A version's id is the file and row index where it was first written. Rows inserted by a load store it explicitly.
_VERSION_ID_COLUMNS = ("first_file", "first_row")
_VERSION_ID_SCHEMA = build_schema(**dict.fromkeys(_VERSION_ID_COLUMNS, LongType()))
_ROW_ID_EXPRS = (
    "xxhash64(substring_index(_metadata.file_path, '/', -2))",
    "_metadata.row_index",
)
_CHANGES_SCHEMA = build_schema(
    HISTORY, _VERSION_ID_SCHEMA, former_end=INSTANT, changed_by=LongType(), n=LongType()
)
_MONTH_COLUMN = "start_month"
_START_MONTH_EXPR = "substring_index(CAST(effective_start_date AS STRING), '-', 2)"


@dataclass(frozen=True)
class Load:
    """A batch to merge into the history, applied or rejected only once.

    Names are not unique: ``landed_at`` distinguishes deliveries of the same drop, and ``serial`` breaks any ties.
    """

    name: str
    loaded_at: datetime
    landed_at: datetime | None = field(default=None, kw_only=True)
    serial: int = field(default=0, kw_only=True)

    @property
    def key(self) -> tuple[str, datetime | None, int]:
        return self.name, self.landed_at, self.serial


@dataclass(frozen=True)
class LoadReport(Load):
    """The outcome of a load. ``reason`` is set if it was rejected."""

    n_rows: int = 0
    n_inserted: int = 0
    n_closed: int = 0
    reason: str | None = None

    @property
    def status(self) -> str:
        return "rejected" if self.reason else "applied"

    def as_note(self) -> dict[str, Any]:
        return {
            name: str(value) if isinstance(value, datetime) else value
            for name, value in asdict(self).items()
        }

    @classmethod
    def from_note(cls, note: Mapping[str, Any]) -> LoadReport:
        times = {
            name: datetime.fromisoformat(note[name])
            for name in ("loaded_at", "landed_at")
            if note.get(name)
        }
        return cls(**{**note, **times})


@dataclass(frozen=True)
class PreparedLoad:
    """A load whose changes are written but not yet committed."""

    report: LoadReport
    versions: ParquetTable
    closures: ParquetTable
    closed_months: Sequence[str]


class MergeScope(NamedTuple):
    """The subset of the history that incoming rows can affect, materialized in scratch tables.

    ``versions`` holds the current rows for the incoming ids. ``ids`` holds each id's combined count of current and
    incoming rows as ``n_rows``, and ``most_rows`` is the maximum of those counts.
    """

    versions: DataFrame
    ids: DataFrame
    most_rows: int


class HistoryTable:
    """The history table stored at ``path``, created if it does not exist.

    A new history is either empty or seeded from the Parquet table ``start_from``. The seed table is read in place,
    never copied or modified, and must remain unchanged until the history is first compacted or rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, start_from: str | None = None):
        self.spark = spark
        self.store = Store(spark, path)
        if "versions" not in self.store:
            folders = (
                (FileSystem(spark, start_from).absolute(start_from),)
                if start_from
                else ()
            )
            self._start_over("create", ParquetTable(HISTORY, folders), loads=[])

    def read(self) -> DataFrame:
        """Return one row per stored version."""
        return self._with_closures(self.store.head.tables["versions"]).drop(
            *_VERSION_ID_COLUMNS
        )

    def current_versions(self, within: MergeScope | None = None) -> DataFrame:
        """Return current listings and their start dates for a merge rule, optionally only ``within`` a scope."""
        versions = within.versions if within else self.read()
        return versions.filter("is_current").select(
            *LISTING_COLUMNS, "effective_start_date"
        )

    def reach_of(self, incoming_df: DataFrame) -> MergeScope:
        """Materialize the current rows for the ids in ``incoming_df``, so a merge need not rescan the history.

        A first scan of three narrow columns computes lower bounds for pruning, and a second reads rows within them.
        Closed rows are excluded only after filtering by id, so neither scan has to be split by month.
        """

        def sum_counts(df: DataFrame) -> DataFrame:
            return (
                df.groupBy(*df.drop("n").columns)
                .agg(F.sum("n").alias("n"))
                .filter("n > 0")
            )

        opened = self._with_ids(self.store.head.tables["versions"]).filter(
            "is_current AND id IS NOT NULL"
        )
        closures = self.store.read("closures")
        scan_columns = ("id", *PRUNING_COLUMNS)
        incoming_counts = sum_counts(
            incoming_df.filter("id IS NOT NULL").selectExpr("id", "1L AS n")
        )
        matched = lookup(opened, incoming_counts, ["id"], "semi").selectExpr(
            *scan_columns, "1L AS n"
        )
        id_stats = (
            sum_counts(matched.union(closures.select(*scan_columns, "n")))
            .unionByName(incoming_counts, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.sum("n").alias("n_rows"),
                *(F.min(name).alias(name) for name in PRUNING_COLUMNS),
            )
        )
        id_stats, metrics = materialize_with_metrics(
            id_stats, most_rows=F.max("n_rows"), **lower_bound_aggregates()
        )
        pruned = lookup(
            opened.filter(lower_bound_filter(metrics)),
            id_stats.select("id"),
            ["id"],
            "semi",
        )
        current = pruned.join(closures, list(_VERSION_ID_COLUMNS), "anti").select(
            *HISTORY.names, *_VERSION_ID_COLUMNS
        )
        return MergeScope(materialize(current), id_stats, metrics["most_rows"] or 0)

    def count_current(self) -> int:
        """Count the current rows without a join."""
        opened = self.store.read("versions").filter("is_current").selectExpr("1L AS n")
        return (
            opened.union(self.store.read("closures").select("n"))
            .agg(F.sum("n"))
            .first()[0]
            or 0
        )

    def reports(self) -> dict[tuple, LoadReport]:
        """Return the stored reports of applied and rejected loads by key, oldest first, excluding rolled-back loads."""
        return {
            report.key: report
            for report in map(LoadReport.from_note, self.store.head.notes["loads"])
        }

    def pending[L: Load](self, loads: Sequence[L]) -> list[L]:
        """Return the ``loads`` that have been neither applied nor rejected."""
        processed = self.reports()
        return [load for load in loads if load.key not in processed]

    def prepare(
        self,
        loads: Sequence[LoadReport],
        changes: DataFrame,
        within: MergeScope | None = None,
    ) -> list[PreparedLoad]:
        """Write a merge rule's ``changes`` for a sequence of loads, which must be committed next and in order.

        Rows to close are looked up in the merge scope ``within`` if given, and otherwise in the full history.
        """
        aggs = {}
        for turn in range(1, len(loads) + 1):
            aggs[f"inserted_{turn}"] = F.expr(f"count_if(turn = {turn} AND n > 0)")
            aggs[f"closed_{turn}"] = F.expr(f"count_if(turn = {turn} AND n < 0)")
            aggs[f"months_{turn}"] = F.expr(
                f"collect_set(if(turn = {turn} AND n < 0, {_START_MONTH_EXPR}, NULL))"
            )
        # Rebalance to avoid small files: changes are few but span many tasks, each of which writes a file per table.
        df, observation = observe_metrics(
            self._changed_rows(loads, changes, within).hint("rebalance"), **aggs
        )
        partitions = self.store.write_split(df.drop("turn"), by="target")
        metrics = observation.get
        return [
            PreparedLoad(
                replace(
                    load,
                    n_inserted=metrics[f"inserted_{turn}"],
                    n_closed=metrics[f"closed_{turn}"],
                ),
                partitions[f"versions_{turn}"],
                partitions[f"closures_{turn}"],
                metrics[f"months_{turn}"],
            )
            for turn, load in enumerate(loads, 1)
        ]

    def commit(
        self,
        load: PreparedLoad,
        stage: ParquetTable | None = None,
        **extra_tables: ParquetTable,
    ) -> LoadReport:
        """Atomically apply and record the load, replace the ``stage`` table and append to any extra tables."""
        report, notes = load.report, self.store.head.notes
        self.store.commit(
            f"{report.status} {report.name}",
            replace=stage and {"stage": stage},
            append={
                "versions": load.versions,
                "closures": load.closures,
                **extra_tables,
            },
            notes={
                "loads": [*notes["loads"], report.as_note()],
                "closed_months": sorted({*notes["closed_months"], *load.closed_months}),
            },
        )
        outcome = (
            report.reason or f"{report.n_inserted} inserted, {report.n_closed} closed"
        )
        log.info(
            "%s %s with %d row(s): %s",
            report.status,
            report.name,
            report.n_rows,
            outcome,
        )
        return report

    def changes_since(self, commit_number: int) -> DataFrame | None:
        """Return the change feed of listings opened (``n`` = 1) or closed (``n`` = -1) after ``commit_number``.

        ``changed_at`` is the load timestamp and ``changed_by`` is the load's commit number. ``former_end`` is set when
        a closed row had been current despite having an end date. Returns None if the changes are unavailable because
        the history has since been created or rewritten, or because they have been compacted.
        """
        notes = self.store.head.notes
        if commit_number < notes["known_since"]:
            return None
        base = self.store.at(max(commit_number, notes["rewritten_by"])).tables
        head = self.store.head.tables
        versions, closures = (
            head[name].folders[len(base[name].folders) :]
            for name in ("versions", "closures")
        )
        return self._feed(versions + closures)

    def changes_of(self, loads: Sequence[PreparedLoad]) -> DataFrame:
        """Return the change feed that ``changes_since`` will produce for ``loads`` once they are committed."""
        return self._feed(
            tuple(
                folder
                for load in loads
                for folder in load.versions.folders + load.closures.folders
            )
        )

    def all_changes(self) -> DataFrame:
        """Return the full history as a change feed: n = 1 at each row's start and n = -1 at its end, if any."""
        unpivot_expr = "stack(2, effective_start_date, 1L, effective_end_date, -1L) AS (changed_at, n)"
        changes = self.read().selectExpr(
            *LISTING_COLUMNS, unpivot_expr, "CAST(NULL AS TIMESTAMP_NTZ) AS former_end"
        )
        return changes.filter("changed_at IS NOT NULL")

    def roll_back(self, as_of: datetime) -> None:
        """Restore the history to its state at ``as_of``. Rolled-back loads can then be reapplied."""
        opened_later = F.col("effective_start_date") > instant(as_of)
        closed_later = F.coalesce(
            F.col("effective_end_date") > instant(as_of), F.lit(False)
        )
        reopen_exprs = {
            "effective_end_date": F.when(~closed_later, F.col("effective_end_date")),
            "is_current": closed_later | F.col("is_current"),
        }
        retained = [
            report.as_note()
            for report in self.reports().values()
            if report.loaded_at <= as_of
        ]
        affected = self.store.read("versions").filter(opened_later | closed_later)
        self.rewrite(
            "roll back",
            lambda df: df.filter(~opened_later).withColumns(reopen_exprs),
            affected,
            loads=retained,
        )

    def take_back(self, load: Load) -> bool:
        """Revert a load if it is the latest commit, without touching data files. Return whether it was reverted."""
        head = self.store.head
        previous = self.store.at(head.number - 1)
        if list(self.reports())[len(previous.notes["loads"]) :] != [load.key]:
            return False
        tables = {
            name: previous.tables.get(name, ParquetTable(table.schema))
            for name, table in head.tables.items()
        }
        notes = {
            **previous.notes,
            "rewritten_by": head.number + 1,
            "known_since": head.number + 1,
        }
        self.store.commit(f"take back {load.name}", replace=tables, notes=notes)
        return True

    def add_columns(self, columns: StructType) -> None:
        """Add columns to the schema without rewriting data files. Existing rows read as null in the new columns."""
        versions = self.store.head.tables["versions"]
        if new_columns := [
            column for column in columns if column.name not in versions.schema.names
        ]:
            evolved_table = ParquetTable(
                StructType([*versions.schema, *new_columns]), versions.folders
            )
            self.store.commit("add columns", replace={"versions": evolved_table})

    def rewrite(
        self,
        label: str,
        transform: Callable[[DataFrame], DataFrame],
        affected: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Atomically rewrite the history, merging in the closures and applying ``transform``.

        Month partitions with no ``affected`` rows and no pending closures keep their files. Rows within each new
        file are sorted so that scans can skip closed and old versions.
        """
        versions = self.store.head.tables["versions"]
        months = set(self.store.head.notes["closed_months"])
        if affected is not None and any(
            parse_partition_value(folder, _MONTH_COLUMN) for folder in versions.folders
        ):
            months.update(
                month
                for (month,) in affected.selectExpr(_START_MONTH_EXPR)
                .distinct()
                .collect()
            )

        def is_unaffected(folder: str) -> bool:
            return parse_partition_value(folder, _MONTH_COLUMN) not in (None, *months)

        source = self._with_closures(
            ParquetTable(
                versions.schema, tuple(filterfalse(is_unaffected, versions.folders))
            )
        )
        df = transform(source.drop(*_VERSION_ID_COLUMNS)).withColumn(
            _MONTH_COLUMN, F.expr(_START_MONTH_EXPR)
        )
        sorted_df = df.sortWithinPartitions(
            _MONTH_COLUMN, "is_current", "effective_start_date"
        )
        partitions = self.store.write_split(sorted_df, by=_MONTH_COLUMN)
        folders = (
            *filter(is_unaffected, versions.folders),
            *union_partitions(partitions).folders,
        )
        self._start_over(label, ParquetTable(versions.schema, folders), **notes)

    def consolidate(self) -> None:
        """Compact the history into one table partitioned by month, so reads need no join until the next load."""
        head = self.store.head
        if head.notes["closed_months"] or not all(
            parse_partition_value(f, _MONTH_COLUMN)
            for f in head.tables["versions"].folders
        ):
            self.rewrite("consolidate", lambda df: df, known_since=head.number)

    def consolidate_if_due(self) -> None:
        if len(self.store.head.tables["closures"].folders) >= MAX_UNFOLDED_LOADS:
            self.consolidate()

    def _with_ids(self, table: ParquetTable) -> DataFrame:
        """Read the versions in ``table`` with their version ids, without applying closures."""
        versions = ParquetTable(
            build_schema(table.schema, _VERSION_ID_SCHEMA), table.folders
        ).read(self.spark)
        if table.folders:
            ids = {
                name: F.expr(f"coalesce({name}, {expr})")
                for name, expr in zip(_VERSION_ID_COLUMNS, _ROW_ID_EXPRS)
            }
            versions = versions.withColumns(ids)
        return versions

    def _with_closures(self, table: ParquetTable) -> DataFrame:
        """Read the versions in ``table`` with their version ids and apply the closures."""
        versions = self._with_ids(table)
        if not (months := self.store.head.notes["closed_months"]):
            return versions
        # The lower bound is implied by the month filter, but it can be pushed down to skip files.
        lower_bound = f"effective_start_date >= TIMESTAMP_NTZ'{min(months)}'"
        in_affected_month = F.expr(lower_bound) & F.expr(_START_MONTH_EXPR).isin(months)
        closures = self.store.read("closures").selectExpr(
            *_VERSION_ID_COLUMNS, "effective_end_date AS closed_at"
        )
        merged = (
            versions.filter(in_affected_month)
            .join(closures, list(_VERSION_ID_COLUMNS), "left")
            .withColumn(
                "effective_end_date", F.coalesce("closed_at", "effective_end_date")
            )
            .withColumn("is_current", F.col("is_current") & F.isnull("closed_at"))
        )
        return versions.filter(~in_affected_month).unionByName(merged.drop("closed_at"))

    def _changed_rows(
        self, loads: Sequence[Load], changes: DataFrame, within: MergeScope | None
    ) -> DataFrame:
        """Build the rows to append to ``versions`` and ``closures``, tagged with their ``turn`` and ``target`` table.

        Merge rules identify rows to close by listing values. These are resolved to matching versions once, here.
        """
        changes, lower_bounds = materialize_with_metrics(
            changes, **lower_bound_aggregates(among="opened_in = 0")
        )
        load_time = timestamp_array(load.loaded_at for load in loads)[F.col("turn") - 1]
        inserted = changes.filter("n > 0").select(
            *LISTING_COLUMNS,
            load_time.alias("effective_start_date"),
            *(
                F.expr(expr).alias(name)
                for name, expr in zip(_VERSION_ID_COLUMNS, _ROW_ID_EXPRS)
            ),
            "opened_in",
        )
        versions = (
            within.versions
            if within
            else self._with_closures(self.store.head.tables["versions"])
        )
        pruned = versions.filter(lower_bound_filter(lower_bounds))
        current = pruned.filter("is_current").selectExpr(
            "*", "0 AS opened_in", "effective_end_date AS former_end"
        )
        # The leading hash in the join key is only there to speed up the sort.
        join_key = F.struct(
            F.xxhash64("id", "opened_in").alias("hash"), *LISTING_COLUMNS, "opened_in"
        ).alias("listing")
        candidates = current.unionByName(inserted, allowMissingColumns=True).select(
            "*", join_key
        )
        closed = lookup(
            candidates,
            changes.filter("n < 0").select(join_key, "turn"),
            ["listing"],
            "inner",
        )
        return (
            inserted.selectExpr("*", "opened_in AS turn", "1L AS n")
            .unionByName(closed.selectExpr("*", "-1L AS n"), allowMissingColumns=True)
            .withColumn("effective_end_date", F.when(F.col("n") < 0, load_time))
            .withColumn("is_current", F.col("n") > 0)
            .withColumn("changed_by", F.expr(f"{self.store.head.number}L + turn"))
            .selectExpr(
                *_CHANGES_SCHEMA.names,
                "turn",
                "if(n > 0, 'versions_', 'closures_') || turn AS target",
            )
        )

    def _feed(self, folders: tuple[str, ...]) -> DataFrame:
        changed_at = "if(n > 0, effective_start_date, effective_end_date) AS changed_at"
        changes = ParquetTable(_CHANGES_SCHEMA, folders).read(self.spark)
        return changes.selectExpr(
            *LISTING_COLUMNS, changed_at, "changed_by", "n", "former_end"
        )

    def _start_over(self, label: str, versions: ParquetTable, **notes: Any) -> None:
        commit_number = self.store.head.number + 1
        notes = {
            "rewritten_by": commit_number,
            "known_since": commit_number,
            "closed_months": [],
            **notes,
        }
        self.store.commit(
            label,
            replace={"versions": versions, "closures": ParquetTable(_CHANGES_SCHEMA)},
            notes=notes,
        )
