"""Drill-down reports by location. Unlike the dashboard reports, these count distinct events rather than fact rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.functions.dates import week_start
from showledger.operators.joins import lookup
from showledger.operators.ranking import with_rank_and_share
from showledger.warehouse import Warehouse


def place_rollup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count distinct events and promoters in total and per country, city and venue, as indicated by ``grain``."""
    return roll_up_places(Warehouse(spark, data_dir, work_dir).current())


def top_venues_per_city(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, how_many: int = 3
) -> DataFrame:
    """Return each city's top venues by event count, including ties, with their share of the city's events."""
    return rank_venues(Warehouse(spark, data_dir, work_dir).current()).filter(
        F.col("venue_rank") <= how_many
    )


def city_weekly_trend(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count events per city and calendar week, including empty weeks, with weekly change and a four-week average."""
    return with_trend(
        weekly_events_per_city(Warehouse(spark, data_dir, work_dir).current())
    )


def promoter_share_by_city(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each promoter's share of a city's events and the city's Herfindahl index (sum of squared shares)."""
    return compute_promoter_shares(Warehouse(spark, data_dir, work_dir).current())


def roll_up_places(current_rows: DataFrame) -> DataFrame:
    """Compute exact counts at all four grains. Ids and promoters are unpivoted so one shuffle deduplicates both."""
    location_columns = ["country", "city", "venue"]
    members = (
        current_rows.filter("id IS NOT NULL AND venue != ''")
        .selectExpr(
            *location_columns,
            "stack(2, true, id, false, promotor_id) AS (is_event, member)"
        )
        .filter("member IS NOT NULL")
    )
    grouping_sets = [
        [*location_columns[:depth], "is_event", "member"]
        for depth in range(len(location_columns) + 1)
    ]
    grain = "element_at(array('venue', 'city', 'country', 'total'), bit_count(grouping_id()) + 1) AS grain"
    distinct_members = members.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        F.expr(grain)
    )
    # The placeholder is not counted, but ensures the total row exists even when there are no events.
    placeholder = current_rows.sparkSession.sql("SELECT 'total' AS grain")
    return (
        distinct_members.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("grain", *location_columns)
        .agg(
            F.expr("count_if(is_event) AS n_events"),
            F.expr("count_if(NOT is_event) AS n_promoters"),
        )
    )


def rank_venues(current_rows: DataFrame) -> DataFrame:
    """Compute ``n_events`` for each named venue, with its ``venue_rank`` and ``share`` within its city."""
    counts = (
        current_rows.filter("id IS NOT NULL AND city IS NOT NULL AND venue != ''")
        .groupBy("city", "venue")
        .agg(F.count_distinct("id").alias("n_events"))
    )
    return with_rank_and_share(counts, ["city"], "n_events").withColumnRenamed(
        "rank", "venue_rank"
    )


def weekly_events_per_city(current_rows: DataFrame) -> DataFrame:
    """Count distinct ids as ``n_events`` per ``city`` and ``week_start``, omitting weeks without events."""
    dated_events = current_rows.filter(
        "id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL"
    )
    return dated_events.groupBy("city", week_start("date").alias("week_start")).agg(
        F.count_distinct("id").alias("n_events")
    )


def with_trend(weekly: DataFrame) -> DataFrame:
    """Fill each city's missing weeks and add the weekly change and moving average. Windows hold one row per week."""
    city_window = Window.partitionBy("city").orderBy("week_start")
    # Explode each row to cover the gap up to the city's next week with events.
    return (
        weekly.withColumn(
            "until",
            F.coalesce(F.lead("week_start").over(city_window) - 7, "week_start"),
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(until, week_start), 7)) AS later"
        )
        .selectExpr(
            "city",
            "week_start + later AS week_start",
            "if(later = 0, n_events, 0) AS n_events",
        )
        .withColumn(
            "weekly_change", F.col("n_events") - F.lag("n_events").over(city_window)
        )
        .withColumn(
            "avg_4_weeks", F.avg("n_events").over(city_window.rowsBetween(-3, 0))
        )
    )


def compute_promoter_shares(current_rows: DataFrame) -> DataFrame:
    """Compute the event count, venue count and event share per city and promoter.

    City totals are joined back rather than computed over a window, because a single city can be very large.
    """
    id_or_venue = "stack(2, id, NULL, NULL, nullif(venue, '')) AS (id, venue)"
    per_promoter = (
        current_rows.filter(
            "id IS NOT NULL AND city IS NOT NULL AND promotor_id IS NOT NULL"
        )
        .selectExpr("city", "promotor_id AS promotor_name", id_or_venue)
        .distinct()
        .groupBy("city", "promotor_name")
        .agg(F.count("id").alias("n_events"), F.count("venue").alias("n_venues"))
    )
    per_city = per_promoter.groupBy("city").agg(
        F.expr("sum(n_events) AS n_all"),
        F.expr("sum(pow(n_events, 2)) / pow(sum(n_events), 2) AS city_concentration"),
    )
    shares = lookup(per_promoter, per_city, ["city"])
    return shares.selectExpr(
        *per_promoter.columns, "n_events / n_all AS share", "city_concentration"
    )
