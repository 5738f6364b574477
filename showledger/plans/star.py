"""The star schema: an event dimension, a venue dimension and the fact table that references them.

Current rows join to events by id and to venues by *name*. A venue name with several attribute combinations therefore
fans out in the fact table. The dashboard's metrics are defined on that table, so this behaviour is preserved;
``fact_fanout_audit`` shows where it happens and ``fact_without_fanout`` builds the alternative.
"""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.concurrency import run_concurrently
from showledger.functions.dates import instant, is_valid_at
from showledger.operators.checks import unpivot_checks
from showledger.operators.grouping import aggregate_by, select_distinct
from showledger.operators.joins import fan_out, lookup, lookup_nullable_key
from showledger.operators.keys import with_dense_key
from showledger.operators.ranking import top_row_per_key
from showledger.schemas import (
    EVENT_COLUMNS,
    LISTING_COLUMNS,
    TRACKED_COLUMNS,
    VENUE_COLUMNS,
)
from showledger.storage.scratch import materialize_with_metrics
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

OLD_DIMENSION_MOMENT = datetime(2023, 9, 1, 12)


class Dimension(NamedTuple):
    """A dimension's table name, surrogate key and columns. The first column is the join key."""

    table: str
    key: str
    columns: tuple[str, ...]

    @property
    def found_by(self) -> str:
        return self.columns[0]

    def members(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a non-null join key for this dimension."""
        return rows.filter(f"{self.found_by} IS NOT NULL")

    def sets(self, rows: DataFrame) -> DataFrame:
        """Return the distinct combinations of this dimension's attributes in ``rows``."""
        return select_distinct(self.members(rows), self.columns)

    def build(self, rows: DataFrame) -> DataFrame:
        """Build the dimension from the distinct attribute combinations in ``rows``, with surrogate keys from 1."""
        return with_dense_key(self.sets(rows), self.key)


EVENTS = Dimension("dim_event", "event_sk", EVENT_COLUMNS)
VENUES = Dimension("dim_venue", "venue_sk", VENUE_COLUMNS)


class StarSchema(NamedTuple):
    """The dimension and fact tables from a single build."""

    dim_event: DataFrame
    dim_venue: DataFrame
    fct_events: DataFrame

    @classmethod
    def published_in(cls, store: Store) -> Self:
        return cls(*(store.read(table) for table in cls._fields))

    def joined(self) -> DataFrame:
        """Join the fact table to both dimensions on their surrogate keys."""
        with_events = lookup_nullable_key(self.fct_events, self.dim_event, EVENTS.key)
        return lookup_nullable_key(
            with_events, self.dim_venue, VENUES.key, spread_by=self.fct_events.columns
        )


def star_schema_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the star schema from the history. Return each fact with its event and venue attributes."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return build_star_schema(warehouse.current(), warehouse.store("star")).joined()


def dim_event(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a standalone event dimension: the distinct current event attributes with a dense surrogate key.

    It is stored separately from the star schema, whose facts would not match the regenerated keys.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.store(EVENTS.table).publish(
        EVENTS.table, EVENTS.build(warehouse.current())
    )


def dim_venue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a standalone venue dimension: the distinct current venue attributes with a dense surrogate key.

    It is stored separately from the star schema, whose facts would not match the regenerated keys.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    return warehouse.store(VENUES.table).publish(
        VENUES.table, VENUES.build(warehouse.current())
    )


def fct_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and return its facts with their natural keys, the event id and venue name."""
    facts = star_schema_build(spark, data_dir, work_dir)
    return facts.select(
        "fct_event_sk", EVENTS.key, VENUES.key, "promotor_name", "id", "venue"
    )


def star_key_checks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run uniqueness, not-null and referential integrity checks on the published star schema's keys.

    The star schema is built first if it has not been published yet.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    store = warehouse.store("star")
    return check_star_keys(
        StarSchema.published_in(store)
        if "fct_events" in store
        else build_star_schema(warehouse.current(), store)
    )


def fact_without_fanout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a fact table with exactly one row per event, using its latest current row and that row's venue."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return build_event_grain_facts(
        warehouse.current(), warehouse.store("star_by_event")
    )


def dim_venue_stable_keys(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    old_moment: datetime = OLD_DIMENSION_MOMENT,
) -> DataFrame:
    """Refresh the venue dimension by upsert, so that existing surrogate keys never change.

    If no dimension is stored yet, it is first built from the rows that were valid at ``old_moment``.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    store = warehouse.store("stable_venues")
    if VENUES.table not in store:
        refresh_venues(
            warehouse.history().filter(is_valid_at(instant(old_moment))), store
        )
    return refresh_venues(warehouse.current(), store)


def build_star_schema(current: DataFrame, store: Store) -> StarSchema:
    """Rebuild all three tables from the current rows and publish them in one commit.

    Surrogate keys are regenerated on every build, so the facts look them up in the persisted dimensions.
    """
    spark = store.spark
    events, venues = run_concurrently(
        spark,
        lambda: store.write(EVENTS.build(current)),
        lambda: store.write(VENUES.build(current)),
    )
    facts = current.selectExpr("id", "venue", "promotor_id AS promotor_name")
    facts = lookup_nullable_key(
        facts, events.read(spark).select("id", EVENTS.key), "id"
    )
    facts = fan_out(
        facts, venues.read(spark).select("venue", VENUES.key), "venue", census=current
    )
    facts = store.write(
        with_dense_key(
            facts.select(EVENTS.key, VENUES.key, "promotor_name"), "fct_event_sk"
        )
    )
    store.commit(
        "build star",
        replace={EVENTS.table: events, VENUES.table: venues, "fct_events": facts},
    )
    return StarSchema.published_in(store)


def build_event_grain_facts(current: DataFrame, store: Store) -> DataFrame:
    """Publish event-grain facts and their venue dimension, joining on all venue attributes instead of just the name.

    The facts retain all listing columns, so that an event without a venue name still has its city and address.
    """
    rows = EVENTS.members(current).select(*LISTING_COLUMNS, "effective_start_date")
    latest_rows = top_row_per_key(
        rows, ["id"], ["effective_start_date", *TRACKED_COLUMNS]
    )
    events = with_dense_key(latest_rows.drop("effective_start_date"), "fct_event_sk")
    venues = store.write(VENUES.build(events))
    facts = lookup(events, venues.read(store.spark), VENUE_COLUMNS)
    facts = facts.selectExpr(
        "fct_event_sk",
        VENUES.key,
        "promotor_id AS promotor_name",
        *EVENT_COLUMNS,
        *VENUE_COLUMNS,
    )
    store.commit(
        "build facts", replace={VENUES.table: venues, "fct_events": store.write(facts)}
    )
    return store.read("fct_events")


def check_star_keys(star: StarSchema) -> DataFrame:
    """Count the violations of each key constraint in the star schema."""

    def count_duplicate_keys(
        table: DataFrame, column: str, check_name: str
    ) -> DataFrame:
        return (
            table.groupBy(column)
            .count()
            .select(F.count_if(F.col("count") > 1).alias(check_name))
        )

    def count_foreign_key_violations(dimension: DataFrame, key: str) -> DataFrame:
        facts = star.fct_events.selectExpr(key, "1 AS n_facts", "false AS known")
        grouped = facts.union(dimension.selectExpr(key, "0", "true")).groupBy(key)
        return grouped.agg(
            F.sum("n_facts").alias("n_facts"), F.bool_or("known").alias("known")
        ).selectExpr(
            f"sum(if({key} IS NOT NULL AND NOT known, n_facts, 0)) AS {key}_exists",
            f"sum(if({key} IS NULL, n_facts, 0)) AS {key}_not_null",
        )

    return unpivot_checks(
        count_duplicate_keys(star.fct_events, "fct_event_sk", "fct_event_sk_unique"),
        count_duplicate_keys(star.dim_event, "id", "dim_event_id_unique"),
        count_duplicate_keys(star.dim_venue, "venue", "dim_venue_name_unique"),
        count_foreign_key_violations(star.dim_event, EVENTS.key),
        count_foreign_key_violations(star.dim_venue, VENUES.key),
    )


def refresh_venues(rows: DataFrame, store: Store) -> DataFrame:
    """Upsert the venue attributes in ``rows`` into the stored dimension, preserving existing surrogate keys.

    New attribute combinations get the next available keys and the status ``new``. Existing ones are retained, and
    marked ``retired`` if absent from ``rows``. The first refresh creates the dimension. Refreshes are idempotent.
    """
    incoming = aggregate_by(
        VENUES.members(rows), VENUE_COLUMNS, F.max("date").alias("fresh_date")
    )
    if VENUES.table not in store:
        initial_rows = incoming.selectExpr(
            *VENUE_COLUMNS, "'kept' AS status", "fresh_date AS last_date"
        )
        return store.publish(VENUES.table, with_dense_key(initial_rows, VENUES.key))
    merged = aggregate_by(
        store.read(VENUES.table).unionByName(incoming, allowMissingColumns=True),
        VENUE_COLUMNS,
        *(F.max(name).alias(name) for name in (VENUES.key, "last_date", "fresh_date")),
        F.expr("bool_or(status IS NULL) AS is_fresh"),
        F.expr("bool_and(coalesce(status, 'new') = 'new') AS is_new"),
    ).selectExpr(
        VENUES.key,
        *VENUE_COLUMNS,
        "CASE WHEN NOT is_fresh THEN 'retired' WHEN is_new THEN 'new' ELSE 'kept' END AS status",
        "if(is_fresh, fresh_date, last_date) AS last_date",
    )
    merged, metrics = materialize_with_metrics(merged, last_key=F.max(VENUES.key))
    new_venues = merged.filter(F.isnull(VENUES.key)).drop(VENUES.key)
    inserts = with_dense_key(new_venues, VENUES.key, after=metrics["last_key"] or 0)
    return store.publish(
        VENUES.table, merged.filter(F.isnotnull(VENUES.key)).unionByName(inserts)
    )
