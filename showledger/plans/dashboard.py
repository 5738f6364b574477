"""The two dashboard reports and related queries.

The reports count *fact rows*. They can be computed from a published star schema or directly from the current rows:
each row fans out to (event dimension rows for its id) x (venue dimension rows for its venue name) fact rows, so
multiplying counts gives the same results without assigning surrogate keys or building the fact table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.concurrency import run_concurrently
from showledger.functions.dates import week_of_year
from showledger.functions.text_forms import cast_listing_columns
from showledger.operators.grouping import hash_columns
from showledger.operators.joins import lookup_nullable_key
from showledger.plans.extracts import ExtractRegistry
from showledger.plans.fetch import HOME_COUNTRY
from showledger.plans.loading import merge_staging_tables, write_staging_tables
from showledger.plans.star import EVENTS, VENUES, StarSchema, build_star_schema
from showledger.storage.store import Store
from showledger.warehouse import Warehouse

TODAY = date(2024, 3, 10)


def pages_to_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the initial load: merge all fetch runs into a new history, build the star schema and write both reports.

    Runs are staged directly from the pages under their drop file names, so ``daily_run`` can continue from there.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table(start_empty=True)
    registry = ExtractRegistry(warehouse.pages(), warehouse.store("extracts"))
    runs, pages = registry.unloaded(history)
    if runs:
        typed_events = cast_listing_columns(registry.events(runs, pages, history))
        staging_tables = write_staging_tables(
            history, typed_events, [run.name for run in runs]
        )
        list(
            merge_staging_tables(history, registry.record(runs, pages), staging_tables)
        )
    star = build_star_schema(history.current_versions(), warehouse.store("star"))
    return publish_reports(star, warehouse.store("reports"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the history and publish both reports. Runs after the daily loads."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    return publish_reports(
        build_star_schema(warehouse.current(), warehouse.store("star")),
        warehouse.store("reports"),
    )


def venue_city_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count event facts per venue and city."""
    return count_facts_per_venue_and_city(
        Warehouse(spark, data_dir, work_dir).current()
    )


def weekly_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count event facts per week of the year, across all years. Weeks start on Sunday."""
    return count_facts_per_week(Warehouse(spark, data_dir, work_dir).current())


def top_venues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, how_many: int = 10
) -> DataFrame:
    """Return the rows of the venue and city report with the most events, ranked from 1."""
    sort_order = [F.desc("n_events"), "venue", "city"]
    top_rows = (
        venue_city_counts(spark, data_dir, work_dir)
        .orderBy(*sort_order)
        .limit(how_many)
    )
    return top_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("venue_rank"), "*"
    )


def next_30_days_count(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    today: date = TODAY,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Count distinct events in ``country`` from ``today`` to 30 days later, inclusive."""
    is_upcoming = (F.col("country") == country) & F.col("date").between(
        today, today + timedelta(days=30)
    )
    return (
        Warehouse(spark, data_dir, work_dir)
        .current()
        .filter(is_upcoming)
        .agg(F.count_distinct("id").alias("n_events"))
    )


def fact_fanout_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report venue names that cause join fan-out in the fact table because they match multiple dimension rows."""
    return find_fanout_venues(Warehouse(spark, data_dir, work_dir).current())


def publish_reports(star: StarSchema, store: Store) -> DataFrame:
    """Publish both reports from a star schema in one commit. Return their union, labelled by the ``report`` column."""
    venue_city, weekly = run_concurrently(
        store.spark,
        lambda: store.write(venue_city_report(star)),
        lambda: store.write(weekly_report(star)),
    )
    store.commit(
        "publish reports", replace={"venue_city": venue_city, "weekly": weekly}
    )
    venue_city_rows, weekly_rows = (
        store.read(name).withColumn("report", F.lit(name))
        for name in ("venue_city", "weekly")
    )
    return venue_city_rows.unionByName(weekly_rows, allowMissingColumns=True).select(
        "report", "venue", "city", "week", "n_events"
    )


def venue_city_report(star: StarSchema) -> DataFrame:
    """Count fact rows per venue and city, excluding those without a venue name."""
    per_key = (
        star.fct_events.groupBy(VENUES.key)
        .count()
        .join(star.dim_venue.filter("venue != ''"), VENUES.key)
    )
    return per_key.groupBy("venue", "city").agg(F.sum("count").alias("n_events"))


def weekly_report(star: StarSchema) -> DataFrame:
    """Count fact rows per week of the year."""
    per_key = (
        star.fct_events.groupBy(EVENTS.key)
        .count()
        .join(star.dim_event, EVENTS.key, "left")
    )
    return per_key.groupBy(week_of_year("date").alias("week")).agg(
        F.sum("count").alias("n_events")
    )


def count_facts_per_venue_and_city(current_rows: DataFrame) -> DataFrame:
    """Compute ``venue_city_report`` directly from the current rows, without building the star schema."""
    per_city = _aggregate_by_venue_name(
        current_rows.filter("venue != ''"), current_rows, "city"
    )
    return per_city.selectExpr(
        "venue",
        "city",
        "n_details * sum(facts_per_set) OVER (PARTITION BY venue) AS n_events",
    )


def count_facts_per_week(current_rows: DataFrame) -> DataFrame:
    """Compute ``weekly_report`` directly from the current rows, without building the star schema."""
    # Window partitions stay small: each id or venue spans at most 55 week values, regardless of its row count.
    event_fanout = (
        EVENTS.members(current_rows)
        .groupBy("id", week_of_year("date").alias("set_week"))
        .agg(F.count_distinct(hash_columns(EVENTS.columns)).alias("n_sets"))
        .selectExpr("*", "sum(n_sets) OVER (PARTITION BY id) AS n_sets_of_id")
        .filter("n_sets_of_id > 1")
    )
    rows = current_rows.select(
        "id", "date", "venue", hash_columns(VENUES.columns).alias("details")
    )
    week = F.when(F.isnotnull("n_sets"), F.col("set_week")).when(
        F.isnotnull("id"), week_of_year("date")
    )
    return (
        lookup_nullable_key(rows, event_fanout, "id")
        .withColumn("week", week)
        .groupingSets(
            [["venue", "week"], ["venue", "details"]], "venue", "week", "details"
        )
        .agg(F.expr("sum(coalesce(n_sets, 1)) AS facts_per_set"))
        .groupBy("venue", "week", F.isnull("details").alias("is_week"))
        .agg(
            F.sum("facts_per_set").alias("facts_per_set"),
            F.count("details").alias("n_details"),
        )
        .withColumn(
            "n_details",
            F.expr("if(venue IS NULL, 1, sum(n_details) OVER (PARTITION BY venue))"),
        )
        .filter("is_week")
        .groupBy("week")
        .agg(F.expr("sum(facts_per_set * n_details) AS n_events"))
    )


def find_fanout_venues(current_rows: DataFrame) -> DataFrame:
    """Return venue names that have multiple dimension rows, with their dimension, current and fact row counts."""
    fanout_venues = _aggregate_by_venue_name(
        VENUES.members(current_rows), current_rows
    ).filter("n_details > 1")
    return fanout_venues.selectExpr(
        "venue", "n_details", "n_rows", "n_details * facts_per_set AS n_facts"
    )


def _aggregate_by_venue_name(
    rows: DataFrame, current_rows: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute ``n_details``, ``n_rows`` and the facts per venue dimension row, by venue name and ``extra_keys``."""
    event_fanout = (
        EVENTS.members(current_rows)
        .groupBy("id")
        .agg(F.count_distinct(hash_columns(EVENTS.columns)).alias("n_sets"))
    )
    rows = rows.select(
        "id", "venue", *extra_keys, hash_columns(VENUES.columns).alias("details")
    )
    return (
        lookup_nullable_key(rows, event_fanout.filter("n_sets > 1"), "id")
        .groupBy("venue", *extra_keys)
        .agg(
            F.count_distinct("details").alias("n_details"),
            F.count("*").alias("n_rows"),
            F.expr("sum(coalesce(n_sets, 1)) AS facts_per_set"),
        )
    )
