"""Approximate aggregations that use fixed-size sketches where an exact result would shuffle every row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.functions.dates import hours_between
from showledger.operators.joins import lookup
from showledger.storage.summaries import refresh_summary
from showledger.storage.upserts import UpsertTable
from showledger.warehouse import Warehouse

# 2^14 registers use at most 16 KB with a standard error of 0.8%, so a 5% tolerance is six standard errors.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000
# The count error is less than 3.5 / _VENUES_TRACKED of all rows, or about 0.04%.
_VENUES_TRACKED = 10_000
_FREQUENT_SHARE = 0.0015
# Upper bound on the result size, since every reported venue accounts for over 0.1% of the rows.
_MOST_FREQUENT_VENUES = 1000


def approx_distinct_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate distinct event counts per country and month, per country and in total, each within 5%.

    One small sketch is stored per country and month, and these are unioned for the coarser grains. Later runs are
    incremental and add only newly inserted rows.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    table = UpsertTable(
        warehouse.store("sketches"), "monthly_event_ids", _merge_sketches
    )
    return estimate_distinct_events(
        refresh_summary(warehouse.history_table(), table, sketch_event_ids)
    )


def approx_lead_time_quantiles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the p10, p50 and p90 lead time per promoter, in hours from first listing to event start."""
    return lead_time_quantiles(Warehouse(spark, data_dir, work_dir).history())


def approx_frequent_venues(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the most frequent venue names in the full history, with estimated counts."""
    return frequent_venues(Warehouse(spark, data_dir, work_dir).history())


def sketch_event_ids(changes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch, ``ids``, per country and month from the inserted history rows in ``changes``."""
    # Hash the ids first because the sketch ignores empty strings.
    return (
        changes.filter("n > 0 AND id IS NOT NULL")
        .groupBy(
            "country", F.expr("trunc(CAST(changed_at AS DATE), 'month') AS month_start")
        )
        .agg(F.hll_sketch_agg(F.xxhash64("id"), _HLL_PRECISION).alias("ids"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate distinct event counts from the sketches at the month, country and total ``grain``."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_events")
    grain = F.expr("if(grouping(month_start) = 0, 'month', 'country') AS grain")
    by_country = sketches.groupingSets(
        [["country", "month_start"], ["country"]], "country", "month_start"
    )
    total = sketches.agg(F.lit("total").alias("grain"), estimate)
    all_grains = by_country.agg(grain, estimate).unionByName(
        total, allowMissingColumns=True
    )
    return all_grains.select("grain", "country", "month_start", "approx_events")


def lead_time_quantiles(history: DataFrame) -> DataFrame:
    """Estimate per-promoter quantiles of the whole hours between each id's earliest rows and their event start time."""
    rows = history.filter("id IS NOT NULL")
    first_listed = rows.groupBy("id").agg(
        F.min("effective_start_date").alias("effective_start_date")
    )
    lead_hours = F.floor(hours_between("effective_start_date", "datetime"))
    quantiles = F.percentile_approx(lead_hours, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        lookup(
            rows.filter("datetime IS NOT NULL"),
            first_listed,
            first_listed.columns,
            "semi",
        )
        .groupBy(F.col("promotor_id").alias("promotor_name"))
        .agg(F.count("*").alias("n_rows"), quantiles.alias("at"))
        .selectExpr(
            "promotor_name",
            "n_rows",
            "at[0] AS p10_hours",
            "at[1] AS p50_hours",
            "at[2] AS p90_hours",
        )
    )


def frequent_venues(listings: DataFrame) -> DataFrame:
    """Find frequent venue names in a single pass.

    The result includes every name found in at least 0.2% of the rows with a venue name, and none below 0.1%.
    """
    candidates = F.expr(
        f"approx_top_k(venue, {_MOST_FREQUENT_VENUES}, {_VENUES_TRACKED}) AS candidates"
    )
    return (
        listings.filter("venue != ''")
        .agg(candidates, F.count("*").alias("total_rows"))
        .select(F.inline("candidates").alias("venue", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * _FREQUENT_SHARE)
    )


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("country", "month_start").agg(
        F.hll_union_agg("ids").alias("ids")
    )
