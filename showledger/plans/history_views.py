"""Temporal queries over the SCD Type 2 event history.

Every window here runs over rows pre-aggregated to one per key and load time, so the partition size scales with the
number of loads rather than the number of rows per key.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.dates import hours_between, is_valid_at
from showledger.functions.text_forms import to_text_sql
from showledger.operators.checks import unpivot_checks
from showledger.operators.grouping import aggregate_by, filter_groups
from showledger.operators.joins import lookup
from showledger.schemas import HISTORY_COLUMNS, LISTING_COLUMNS, TRACKED_COLUMNS
from showledger.storage.summaries import refresh_summary
from showledger.storage.upserts import UpsertTable
from showledger.warehouse import Warehouse

# Days are grouped into blocks, each encoded as a bigint bitmask with one bit per day.
_BLOCK_DAYS = 62


def current_listing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the listing columns of every current row."""
    return Warehouse(spark, data_dir, work_dir).current().select(*LISTING_COLUMNS)


def listing_as_of(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    hours_before: int = 168,
) -> DataFrame:
    """Return each event's listing as of ``hours_before`` hours before its start, or nulls if it was not listed then."""
    return get_versions_before_start(
        Warehouse(spark, data_dir, work_dir).history(), hours_before
    )


def history_change_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the history as a column-level change feed, with the change time and the old and new values."""
    return build_change_log(Warehouse(spark, data_dir, work_dir).history())


def history_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the periods in which an event had no valid version and was therefore missing from the reports."""
    return find_gaps(Warehouse(spark, data_dir, work_dir).history())


def history_integrity_checks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate the history's SCD Type 2 invariants and return the violation count for each check."""
    return check_history_integrity(Warehouse(spark, data_dir, work_dir).history())


def rescheduled_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return rescheduled events with their number of date changes, net shift in days and latest change time."""
    return find_rescheduled_events(Warehouse(spark, data_dir, work_dir).history())


def daily_outlook_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Count events and venues in the next ``days`` days per country, as of noon on every past load day."""
    return compute_daily_outlook(Warehouse(spark, data_dir, work_dir).history(), days)


def venue_counts_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the listings opened and closed per venue, city and load, with a running total of active listings.

    The counts are persisted, so later runs apply only the rows inserted and closed by new loads.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    table = UpsertTable(
        warehouse.store("venue_counts"), "venue_turnover", _aggregate_venue_deltas
    )
    turnover = refresh_summary(warehouse.history_table(), table, venue_turnover)
    running_window = Window.partitionBy("venue", "city").orderBy("load_ts")
    return turnover.withColumn(
        "n_listed", F.sum(F.col("n_opened") - F.col("n_closed")).over(running_window)
    )


def get_versions_before_start(history: DataFrame, hours_before: int) -> DataFrame:
    """For each id and current start time, return the distinct versions valid ``hours_before`` hours earlier."""
    history = history.filter("id IS NOT NULL")
    version_cols = ["effective_start_date", "name", "date", "time", "venue"]
    as_of_times = (
        history.filter("is_current AND datetime IS NOT NULL")
        .selectExpr("id", "datetime AS event_start")
        .distinct()
        .withColumn("as_of", F.expr(f"event_start - INTERVAL {hours_before:d} HOURS"))
    )
    # Deduplicate rows with the same output values, keeping the latest end date (null means open-ended).
    latest_end = F.expr(
        "if(bool_or(effective_end_date IS NULL), NULL, max(effective_end_date)) AS effective_end_date"
    )
    versions = history.groupBy("id", *version_cols).agg(latest_end)
    was_valid = is_valid_at(F.col("as_of"))
    # The range condition is evaluated only against each id's distinct periods, which are bounded by the number of
    # loads. Versions are then attached with an equi-join, so every joined pair is an output row.
    periods = history.select(
        "id", "effective_start_date", "effective_end_date"
    ).distinct()
    matched = lookup(
        lookup(as_of_times, periods, ["id"], "inner", was_valid),
        versions,
        periods.columns,
        "inner",
    )
    unmatched = lookup(as_of_times, periods, ["id"], "anti", was_valid)
    return matched.drop("effective_end_date").unionByName(
        unmatched, allowMissingColumns=True
    )


def build_change_log(history: DataFrame) -> DataFrame:
    """Return one row per id, effective start and column that changed from the previous version.

    Rows that share an id and effective start are collapsed by taking the maximum of each column.
    """
    multi_version_rows = filter_groups(
        history.filter("id IS NOT NULL"),
        ["id"],
        "min(effective_start_date) < max(effective_start_date)",
    )
    versions = multi_version_rows.groupBy(
        "id", F.col("effective_start_date").alias("changed_at")
    ).agg(F.struct(*(F.max(name).alias(name) for name in TRACKED_COLUMNS)).alias("new"))
    changes = ", ".join(
        f"""if(old.{name} <=> new.{name}, NULL, named_struct(
            'column_name', '{name}',
            'old_value', {to_text_sql(name, f"old.{name}")},
            'new_value', {to_text_sql(name, f"new.{name}")}))"""
        for name in TRACKED_COLUMNS
    )
    return (
        versions.withColumn(
            "old", F.lag("new").over(Window.partitionBy("id").orderBy("changed_at"))
        )
        .filter("old IS NOT NULL")
        .selectExpr("id", "changed_at", f"inline(array_compact(array({changes})))")
    )


def find_gaps(history: DataFrame) -> DataFrame:
    """Return one row per id and effective end with no valid version; ``gap_end`` is null if the id never reappears."""
    # Track the number of valid versions: +1 at a row's start and -1 at its end, or 0 if its interval is empty.
    deltas = "stack(2, effective_start_date, weight, true, effective_end_date, -weight, false) AS (at, step, is_start)"
    timeline = (
        history.filter("id IS NOT NULL")
        .withColumn(
            "weight", F.expr("if(effective_end_date <= effective_start_date, 0, 1)")
        )
        .selectExpr("id", deltas)
        .filter("at IS NOT NULL")
        .groupBy("id", "at")
        .agg(
            F.expr("sum(step) AS step"),
            F.expr("bool_or(is_start) AS starts"),
            F.expr("bool_or(NOT is_start) AS ends"),
        )
    )
    id_window = "OVER (PARTITION BY id ORDER BY at)"
    return (
        timeline.selectExpr(
            "id",
            "ends",
            "at AS gap_start",
            f"sum(step) {id_window} AS n_valid",
            f"lead(if(starts, at, NULL)) IGNORE NULLS {id_window} AS gap_end",
        )
        .filter("ends AND n_valid = 0")
        .select(
            "id",
            "gap_start",
            "gap_end",
            hours_between("gap_start", "gap_end").alias("gap_hours"),
        )
    )


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Count the rows or ids that violate each SCD Type 2 invariant."""
    row_checks = {
        "null_id": "id IS NULL",
        "flag_mismatch": "is_current != (effective_end_date IS NULL)",
        "end_not_after_start": "effective_end_date <= effective_start_date",
    }
    id_checks = {
        "several_current": "n_current > 1",
        "no_current": "n_current = 0",
        "overlap": "overlaps",
    }
    row_totals = [F.sum(name).alias(name) for name in row_checks]
    id_totals = [
        F.expr(f"count_if(id IS NOT NULL AND {cond}) AS {name}")
        for name, cond in id_checks.items()
    ]
    window = "OVER (PARTITION BY id ORDER BY effective_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    violation_counts = (
        history.groupBy("id", "effective_start_date")
        .agg(
            *(
                F.expr(f"count_if({cond}) AS {name}")
                for name, cond in row_checks.items()
            ),
            F.expr("count_if(is_current) AS n_current"),
            F.expr("bool_or(effective_end_date IS NULL) AS endless"),
            F.expr("max(effective_end_date) AS last_end"),
        )
        .withColumn(
            "overlaps",
            F.expr(
                f"bool_or(endless) {window} OR max(last_end) {window} > effective_start_date"
            ),
        )
        .groupBy("id")
        .agg(
            *row_totals,
            F.sum("n_current").alias("n_current"),
            F.bool_or("overlaps").alias("overlaps"),
        )
        .agg(*row_totals, *id_totals)
    )
    duplicate_key_rows = filter_groups(
        history, ["id", "effective_start_date"], "count(*) > 1"
    )
    row_counts = aggregate_by(
        duplicate_key_rows, HISTORY_COLUMNS, F.count("*").alias("copies")
    )
    return unpivot_checks(
        violation_counts, row_counts.selectExpr("sum(copies - 1) AS repeated_row")
    )


def find_rescheduled_events(history: DataFrame) -> DataFrame:
    """Return one row per id whose date changed between consecutive versions. Reverting a date counts as a change."""
    id_window = Window.partitionBy("id").orderBy("effective_start_date")
    return (
        history.filter("id IS NOT NULL AND date IS NOT NULL")
        .groupBy("id", "effective_start_date")
        .agg(F.max("date").alias("date"))
        .withColumn("moved", F.col("date") != F.lag("date").over(id_window))
        .groupBy("id")
        .agg(
            F.expr("min_by(date, effective_start_date) AS first_date"),
            F.expr("max_by(date, effective_start_date) AS last_date"),
            F.expr("count_if(moved) AS n_moves"),
            F.expr("max(if(moved, effective_start_date, NULL)) AS last_moved_at"),
        )
        .filter("n_moves > 0")
        .withColumn("days_shifted", F.datediff("last_date", "first_date"))
        .select(
            "id", "first_date", "last_date", "n_moves", "days_shifted", "last_moved_at"
        )
    )


def compute_daily_outlook(history: DataFrame, days: int) -> DataFrame:
    """Count distinct events and venues in the next ``days`` days per country and load day, as of noon that day.

    Each row contributes to a range of days. The range is encoded as a bitmask to avoid exploding it into one row per
    day. Masks are combined per id or venue with a bitwise OR, which also deduplicates the counts.
    """

    def first_noon_day_sql(timestamp: str) -> str:
        return f"unix_date(CAST({timestamp} + INTERVAL '11:59:59.999999' HOUR TO SECOND AS DATE))"

    def mask_before_sql(day: str) -> str:
        return f"(shiftleft(1L, greatest(least({day} - block_start, {_BLOCK_DAYS}), 0)) - 1)"

    first_day = f"greatest(unix_date(date) - {days:d}, {first_noon_day_sql('effective_start_date')}) AS first_day"
    last_day = f"least(unix_date(date), {first_noon_day_sql('effective_end_date')} - 1) AS last_day"
    blocks = f"explode(sequence(first_day - pmod(first_day, {_BLOCK_DAYS}), last_day, {_BLOCK_DAYS})) AS block_start"
    masks = (
        history.filter("id IS NOT NULL AND date IS NOT NULL")
        .selectExpr("country", "id", "venue", first_day, last_day)
        .filter("first_day <= last_day")
        .selectExpr("*", blocks)
        .selectExpr(
            "country",
            "block_start",
            f"{mask_before_sql('last_day + 1')} - {mask_before_sql('first_day')} AS mask",
            "stack(2, true, id, false, nullif(venue, '')) AS (is_event, member)",
        )
        .filter("member IS NOT NULL")
        .groupBy("country", "block_start", "is_event", "member")
        .agg(F.bit_or("mask").alias("mask"))
    )
    daily_counts = (
        masks.groupBy("country", "block_start", "mask")
        .agg(
            F.expr("count_if(is_event) AS n_events"),
            F.expr("count_if(NOT is_event) AS n_venues"),
        )
        .withColumn("bit", F.expr(f"explode(sequence(0, {_BLOCK_DAYS - 1}))"))
        .filter("getbit(mask, bit) = 1")
        .groupBy(
            F.expr("date_from_unix_date(block_start + bit) AS load_day"), "country"
        )
        .agg(F.sum("n_events").alias("n_events"), F.sum("n_venues").alias("n_venues"))
    )
    load_days = history.selectExpr(
        "CAST(effective_start_date AS DATE) AS load_day"
    ).distinct()
    return daily_counts.join(load_days, "load_day", "semi")


def venue_turnover(changes: DataFrame) -> DataFrame:
    """Count the history rows opened and closed by ``changes`` per non-empty venue, city and load time.

    Closing a row that already had an end date retracts the closure counted at that previous end.
    """
    new_delta = "changed_at, greatest(n, 0), greatest(-n, 0)"
    retraction = "former_end, 0L, n"
    deltas = f"stack(2, {new_delta}, {retraction}) AS (load_ts, n_opened, n_closed)"
    return _aggregate_venue_deltas(
        changes.filter("venue != ''")
        .selectExpr("venue", "city", deltas)
        .dropna(subset="load_ts")
    )


def _aggregate_venue_deltas(rows: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("n_opened", "n_closed"))
    return (
        rows.groupBy("venue", "city", "load_ts")
        .agg(*totals)
        .filter("n_opened != 0 OR n_closed != 0")
    )
