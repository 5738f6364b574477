"""Incremental refresh of the star schema, one load at a time, with stable surrogate keys.

Every stored row carries a signed count ``n``, and a refresh appends only deltas:

- a dimension row counts the current rows that have its attributes; ``present`` sums to 1 while there are any;
- ``links`` counts the current rows per id, date, venue name and promoter;
- ``bookings`` counts the links joined to ``dim_event``, and ``fct_events`` the bookings joined to ``dim_venue``.

Each delta records in ``changed_by`` the history commit that caused it. This allows the deltas for a whole backlog of
loads to be computed together, before any load is committed. Each history commit is then followed immediately by the
corresponding star schema commit.

A refresh reads only the data it can affect. Events and links are clustered by date and pruned to the months of the
changed rows. A merge inserts only for ids that are left without a current row, so an id can have rows in other months
only if a single commit gave it multiple dates; ``several_dates`` tracks those ids. Bookings are clustered by a hash
bucket of the venue name (``shelf``), and are read only for names that gain or lose a dimension row.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from showledger.concurrency import run_concurrently
from showledger.functions.ranges import in_months, in_numbers, month_number
from showledger.operators.copies import repeat_rows
from showledger.operators.grouping import filter_groups
from showledger.operators.joins import lookup
from showledger.plans.loading import prepare_staged
from showledger.plans.star import EVENTS, VENUES, Dimension, StarSchema
from showledger.schemas import LISTING, LISTING_COLUMNS
from showledger.storage.history import HistoryTable, PreparedLoad
from showledger.storage.parquet import (
    Metrics,
    ParquetTable,
    observe_metrics,
    union_partitions,
)
from showledger.storage.store import Store
from showledger.storage.upserts import UpsertTable, sum_signed_counts
from showledger.warehouse import Warehouse

# The key columns and count columns of each table.
_LAYOUT = {
    EVENTS.table: ((EVENTS.key, *EVENTS.columns), ("n", "present")),
    VENUES.table: ((VENUES.key, *VENUES.columns), ("n", "present")),
    "links": (("id", "date", "venue", "promotor_id"), ("n",)),
    "several_dates": (("id", "date"), ("n",)),
    "bookings": (("shelf", "venue", EVENTS.key, "promotor_id"), ("n",)),
    "fct_events": ((EVENTS.key, VENUES.key, "promotor_id"), ("n",)),
}
# Clustering columns. The second column lets a skewed date or venue spread across many files.
_FILED_BY = {
    EVENTS.table: ("date", "id"),
    "links": ("date", "id"),
    "bookings": ("shelf", EVENTS.key),
}
_SHELF = "pmod(xxhash64(venue), 65536)"

# One table's written deltas, keyed by the number of the commit that caused them.
_DeltasByTable = defaultdict[str, ParquetTable]


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build the star schema once, then merge the staged loads and refresh it after each one.

    Returns each fact with its event and venue attributes. Apart from surrogate keys, the result equals a full rebuild.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    star = IncrementalStarSchema(history, warehouse.store("incremental_star"))
    star.refresh()
    for loads in prepare_staged(history, warehouse.staged()):
        star.commit_with(loads)
    return star.read().joined()


class IncrementalStarSchema:
    """A star schema in ``store``, maintained incrementally from the change feed of ``history``."""

    def __init__(self, history: HistoryTable, store: Store):
        self._history = history
        self._store = store
        self._tables = {
            name: UpsertTable(
                store,
                name,
                sum_signed_counts(*counts),
                filed_by=_FILED_BY.get(name, ()),
            )
            for name, (_, counts) in _LAYOUT.items()
        }
        store.create(
            {
                name: _build_schema(*keys, *counts)
                for name, (keys, counts) in _LAYOUT.items()
            }
        )

    def read(self) -> StarSchema:
        events, venues = (
            self._tables[dimension.table].read().drop("n", "present")
            for dimension in (EVENTS, VENUES)
        )
        facts = repeat_rows(self._tables["fct_events"].read(), "n")
        return StarSchema(
            events, venues, facts.withColumnRenamed("promotor_id", "promotor_name")
        )

    def refresh(self) -> None:
        """Apply all history commits made since the last refresh."""
        last_applied = self._store.head.notes.get("history_commit", 0)
        latest = self._history.store.head.number
        if last_applied == latest:
            return
        feed = self._history.changes_since(last_applied)
        commits = range(last_applied + 1, latest + 1)
        rebuild_commit = None
        if feed is None:
            # On the initial build, or after the history is rewritten, its current rows replace all stored data.
            feed = self._history.current_versions().selectExpr(
                *LISTING_COLUMNS, f"{latest}L AS changed_by", "1L AS n"
            )
            commits, rebuild_commit = [latest], latest
        publish = self._prepare(feed, rebuild_commit)
        for commit in commits:
            publish(commit)

    def commit_with(self, loads: Sequence[PreparedLoad]) -> None:
        """Commit each load to the history, then update the star schema, which must be up to date beforehand."""
        publish = self._prepare(self._history.changes_of(loads))
        for load in loads:
            self._history.commit(load)
            publish(self._history.store.head.number)

    def _prepare(
        self, feed: DataFrame, rebuild_commit: int | None = None
    ) -> Callable[[int], None]:
        """Write the deltas for a change feed and return a function that publishes those of one history commit."""
        spark = self._store.spark
        date_filter = F.lit(True) if rebuild_commit else self._reach_of(feed)
        (events, event_metrics), (venues, venue_metrics), links = run_concurrently(
            spark,
            partial(self._write_dimension, EVENTS, feed, rebuild_commit, date_filter),
            partial(
                self._write_dimension,
                VENUES,
                feed,
                rebuild_commit,
                F.lit(True),
                shelves=_collect_changed_partitions(),
            ),
            lambda: self._write(
                "links", self._net_changes("links", feed, rebuild_commit)
            ),
        )
        # On the initial build the links represent the whole feed, and joining them to events reveals multi-date ids.
        is_initial = bool(
            rebuild_commit and links and not self._store.head.tables["links"].folders
        )
        booking_deltas = self._join_changes(
            "links", date_filter, links, EVENTS, date_filter, events
        )
        if is_initial:
            booking_deltas, observation = observe_metrics(
                booking_deltas, months=_collect_multi_date_months()
            )
        booking_deltas = self._netted(
            "bookings",
            booking_deltas.withColumn("shelf", F.expr(_SHELF)),
            is_whole=bool(rebuild_commit),
        )
        bookings = self._write("bookings", booking_deltas)
        bucket_filter = in_numbers("shelf", venue_metrics["shelves"])
        facts = self._join_changes(
            "bookings", bucket_filter, bookings, VENUES, F.lit(True), venues
        )
        candidates = (
            _filter_links_by_month(
                union_partitions(links).read(spark), observation.get["months"]
            )
            if is_initial
            else feed
        )
        facts, several_dates = run_concurrently(
            spark,
            partial(self._write, "fct_events", self._netted("fct_events", facts)),
            partial(
                self._write,
                "several_dates",
                self._net_changes(
                    "several_dates", _get_multi_date_inserts(candidates), rebuild_commit
                ),
            ),
        )
        written_deltas = events, venues, links, several_dates, bookings, facts

        def publish(commit: int) -> None:
            tables = {}
            for table, deltas in zip(
                self._tables.values(), written_deltas, strict=True
            ):
                tables |= table.upserted(deltas[str(commit)])
            metadata = {
                "history_commit": commit,
                EVENTS.key: event_metrics["last_key"],
                VENUES.key: venue_metrics["last_key"],
            }
            self._store.commit("refresh", replace=tables, notes=metadata)

        return publish

    def _reach_of(self, feed: DataFrame) -> Column:
        """Build a ``date`` predicate that covers all stored rows for the ids in ``feed``."""
        other_dates = lookup(
            self._store.read("several_dates"), feed.select("id"), ["id"], "semi"
        )
        months = (
            feed.select("date")
            .union(other_dates.select("date"))
            .agg(F.collect_set(month_number("date")))
            .first()[0]
        )
        return F.isnull("date") | in_months("date", months)

    def _write(self, table: str, changes: DataFrame) -> _DeltasByTable:
        target = self._tables[table]
        rows = changes.withColumn("commit", F.col("changed_by")).sortWithinPartitions(
            "commit", *target.filed_by
        )
        return self._store.write_split(rows, by="commit", options=target.write_options)

    def _netted(
        self, table: str, changes: DataFrame, is_whole: bool = False
    ) -> DataFrame:
        """Aggregate to one delta per key and commit. A whole table is range-partitioned by its clustering columns."""
        keys = [name for name in _LAYOUT[table][0] if name in changes.columns]
        net_deltas = sum_signed_counts("n")(changes.select(*keys, "changed_by", "n"))
        return self._tables[table].in_ranges(net_deltas) if is_whole else net_deltas

    def _net_changes(
        self, table: str, feed: DataFrame, rebuild_commit: int | None
    ) -> DataFrame:
        columns = [name for name in _LAYOUT[table][0] if name in LISTING_COLUMNS]
        changes = feed.select(*columns, "changed_by", "n")
        if rebuild_commit:
            changes = changes.union(
                self._store.read(table).selectExpr(*columns, f"{rebuild_commit}L", "-n")
            )
        return self._netted(table, changes, is_whole=bool(rebuild_commit))

    def _write_dimension(
        self,
        dimension: Dimension,
        feed: DataFrame,
        rebuild_commit: int | None,
        scan_filter: Column,
        **aggregates: Column,
    ) -> tuple[_DeltasByTable, Metrics]:
        """Write the dimension's deltas and return them with their ``aggregates`` and the ``last_key`` assigned."""
        key = dimension.key
        columns = dimension.columns
        last_key = self._store.head.notes.get(dimension.key, 0)
        changes = self._net_changes(
            dimension.table, dimension.members(feed), rebuild_commit
        )
        # Each write task assigns surrogate keys from its own range, which leaves gaps but avoids a second pass.
        new_key = F.monotonically_increasing_id() + (last_key + 1)
        if rebuild_commit and not last_key:
            rows = changes.select("*", new_key.alias(key), F.expr("1L AS present"))
        else:
            stored = self._store.read(dimension.table).filter(scan_filter)
            stored = lookup(stored, changes.select(*columns), columns, "semi")
            # Each window has one row per stored folder and per new commit. Stored rows (null changed_by) sort first.
            running_window = Window.partitionBy(*columns).orderBy("changed_by")
            rows = (
                stored.drop("present")
                .unionByName(changes, allowMissingColumns=True)
                .withColumn("n_after", F.sum("n").over(running_window))
                .withColumn(key, F.coalesce(key, new_key))
                .withColumn(key, F.min(key).over(Window.partitionBy(*columns)))
                .withColumn(
                    "present",
                    F.expr(
                        "CAST(n_after > 0 AS BIGINT) - CAST(n_after - n > 0 AS BIGINT)"
                    ),
                )
                .filter("changed_by IS NOT NULL")
                .drop("n_after")
            )
        rows, observation = observe_metrics(
            rows, last_key=F.greatest(F.max(key), F.lit(last_key)), **aggregates
        )
        return self._write(dimension.table, rows), observation.get

    def _join_changes(
        self,
        table: str,
        table_filter: Column,
        table_deltas: _DeltasByTable,
        dimension: Dimension,
        dim_filter: Column,
        dim_deltas: _DeltasByTable,
    ) -> DataFrame:
        """Compute the delta of a table's join to a dimension by the product rule: one term for each side's delta."""
        new_rows, new_dim_rows = (
            union_partitions(deltas).read(self._store.spark)
            for deltas in (table_deltas, dim_deltas)
        )
        rows = (
            self._store.read(table)
            .filter(table_filter)
            .withColumn("changed_by", F.lit(0))
        )
        dim_rows = (
            self._store.read(dimension.table)
            .filter(dim_filter)
            .withColumn("changed_by", F.lit(0))
        )
        table_term = _join_dimension_counts(
            new_rows, dimension, dim_rows.unionByName(new_dim_rows), "left"
        )
        return table_term.unionByName(
            _join_dimension_counts(rows, dimension, new_dim_rows, "inner")
        )


def _collect_changed_partitions() -> Column:
    return F.expr(f"collect_set(if(present != 0, {_SHELF}, NULL))")


def _collect_multi_date_months() -> Column:
    """Collect the months of links that join to an event with a different date, using null-safe comparison."""
    return F.collect_set(
        F.when(
            F.expr("id IS NOT NULL AND NOT date <=> entry_date"), month_number("date")
        )
    )


def _filter_links_by_month(links: DataFrame, months: Sequence[int]) -> DataFrame:
    """Return the links whose date is null or in ``months``, or no rows if ``months`` is empty."""
    return (
        links.filter(F.isnull("date") | in_months("date", months))
        if months
        else links.limit(0)
    )


def _get_multi_date_inserts(feed: DataFrame) -> DataFrame:
    """Return the dated inserts of ids that get multiple dates in one commit, counting null as a distinct date."""
    inserted = feed.filter("n > 0 AND id IS NOT NULL").select(
        "id", "date", "changed_by", "n"
    )
    has_multiple_dates = "min(date) < max(date) OR count(date) < count(*)"
    return filter_groups(inserted, ["id", "changed_by"], has_multiple_dates).filter(
        "date IS NOT NULL"
    )


def _join_dimension_counts(
    rows: DataFrame, dimension: Dimension, dim_rows: DataFrame, how: str
) -> DataFrame:
    """Join counted rows to a dimension, adding its surrogate key and its attributes as ``entry_<column>``.

    The signed counts are multiplied, and ``changed_by`` becomes the later of the two commits.
    """
    join_key = dimension.found_by
    attributes = [f"{column} AS entry_{column}" for column in dimension.columns]
    dim_rows = dim_rows.filter("present != 0")
    dim_rows = dim_rows.selectExpr(
        join_key, dimension.key, *attributes, "present", "changed_by AS entered_by"
    )
    combined_columns = {
        "n": F.expr(f"n * if({join_key} IS NULL, 1, coalesce(present, 0))"),
        "changed_by": F.greatest("changed_by", "entered_by"),
    }
    return (
        lookup(rows, dim_rows, [join_key], how)
        .withColumns(combined_columns)
        .drop("present", "entered_by")
    )


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [
            LISTING[name] if name in LISTING_COLUMNS else StructField(name, LongType())
            for name in columns
        ]
    )
