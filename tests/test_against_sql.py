"""Compare every job expressible in SQL with its reference query on typical, edge-case and empty tables.

The edge-case run also checks each job's output schema and the physical plans of all its writes.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from showledger.catalog import JOBS
from showledger.plans import (
    cities,
    cities_sql,
    dashboard,
    dashboard_sql,
    fetch,
    fetch_sql,
    history_repair,
    history_repair_sql,
    history_upkeep,
    history_upkeep_sql,
    history_views,
    history_views_sql,
    identity,
    identity_sql,
    ingest,
    ingest_sql,
    landing_checks,
    landing_checks_sql,
    landing_replay,
    landing_replay_sql,
    load_checks,
    load_checks_sql,
    neighbours,
    neighbours_sql,
    star,
    star_sql,
)
from showledger.streaming import (
    drops,
    drops_sql,
    late_rows,
    late_rows_sql,
    pages,
    pages_sql,
    staged,
    staged_sql,
)
from tests.columns import EXPECTED_SCHEMAS
from tests.support import assert_same_rows, run_sql, settings

STATEMENTS = {
    ingest.daily_run: ingest_sql.DAILY_RUN,
    ingest.extract_to_drops: ingest_sql.EXTRACT_TO_DROPS,
    ingest.load_drops_to_history: ingest_sql.LOAD_DROPS_TO_HISTORY,
    ingest.backfill_drops: ingest_sql.BACKFILL_DROPS,
    landing_checks.drop_discovery: landing_checks_sql.DROP_DISCOVERY,
    landing_checks.landing_retention: landing_checks_sql.LANDING_RETENTION,
    landing_checks.typed_stage_load: landing_checks_sql.TYPED_STAGE_LOAD,
    landing_checks.bad_record_report: landing_checks_sql.BAD_RECORD_REPORT,
    fetch.listing_from_pages: fetch_sql.LISTING_FROM_PAGES,
    fetch.horizon_filter: fetch_sql.HORIZON_FILTER,
    fetch.fetch_run_metrics: fetch_sql.FETCH_RUN_METRICS,
    fetch.paging_audit: fetch_sql.PAGING_AUDIT,
    fetch.payload_key_census: fetch_sql.PAYLOAD_KEY_CENSUS,
    fetch.enriched_listing: fetch_sql.ENRICHED_LISTING,
    fetch.top_event_types: fetch_sql.TOP_EVENT_TYPES,
    history_upkeep.history_merge: history_upkeep_sql.HISTORY_MERGE,
    history_upkeep.history_bootstrap: history_upkeep_sql.HISTORY_BOOTSTRAP,
    history_upkeep.history_merge_versioned: history_upkeep_sql.HISTORY_MERGE_VERSIONED,
    history_upkeep.merge_load_metrics: history_upkeep_sql.MERGE_LOAD_METRICS,
    history_upkeep.latest_listing_upsert: history_upkeep_sql.LATEST_LISTING_UPSERT,
    history_upkeep.expire_vanished_events: history_upkeep_sql.EXPIRE_VANISHED_EVENTS,
    history_upkeep.history_add_columns: history_upkeep_sql.HISTORY_ADD_COLUMNS,
    history_upkeep.history_rollback: history_upkeep_sql.HISTORY_ROLLBACK,
    history_upkeep.history_consolidation: history_upkeep_sql.HISTORY_CONSOLIDATION,
    history_upkeep.history_compaction: history_upkeep_sql.HISTORY_COMPACTION,
    history_views.current_listing: history_views_sql.CURRENT_LISTING,
    history_views.listing_as_of: history_views_sql.LISTING_AS_OF,
    history_views.history_change_log: history_views_sql.HISTORY_CHANGE_LOG,
    history_views.history_gaps: history_views_sql.HISTORY_GAPS,
    history_views.history_integrity_checks: history_views_sql.HISTORY_INTEGRITY_CHECKS,
    history_views.rescheduled_events: history_views_sql.RESCHEDULED_EVENTS,
    history_views.daily_outlook_history: history_views_sql.DAILY_OUTLOOK_HISTORY,
    history_views.venue_counts_incremental: history_views_sql.VENUE_COUNTS_INCREMENTAL,
    load_checks.merge_conflicts: load_checks_sql.MERGE_CONFLICTS,
    load_checks.null_changes_missed: load_checks_sql.NULL_CHANGES_MISSED,
    load_checks.load_to_load_diff: load_checks_sql.LOAD_TO_LOAD_DIFF,
    load_checks.load_column_profile: load_checks_sql.LOAD_COLUMN_PROFILE,
    load_checks.load_volume_anomalies: load_checks_sql.LOAD_VOLUME_ANOMALIES,
    load_checks.local_time_audit: load_checks_sql.LOCAL_TIME_AUDIT,
    star.star_key_checks: star_sql.STAR_KEY_CHECKS,
    dashboard.pages_to_dashboard: dashboard_sql.PAGES_TO_DASHBOARD,
    dashboard.dashboard_refresh: dashboard_sql.DASHBOARD_REFRESH,
    dashboard.venue_city_counts: dashboard_sql.VENUE_CITY_COUNTS,
    dashboard.weekly_counts: dashboard_sql.WEEKLY_COUNTS,
    dashboard.top_venues: dashboard_sql.TOP_VENUES,
    dashboard.next_30_days_count: dashboard_sql.NEXT_30_DAYS_COUNT,
    dashboard.fact_fanout_audit: dashboard_sql.FACT_FANOUT_AUDIT,
    cities.place_rollup: cities_sql.PLACE_ROLLUP,
    cities.top_venues_per_city: cities_sql.TOP_VENUES_PER_CITY,
    cities.city_weekly_trend: cities_sql.CITY_WEEKLY_TREND,
    cities.promoter_share_by_city: cities_sql.PROMOTER_SHARE_BY_CITY,
    neighbours.venue_schedule_clashes: neighbours_sql.VENUE_SCHEDULE_CLASHES,
    neighbours.nearby_same_day_events: neighbours_sql.NEARBY_SAME_DAY_EVENTS,
    neighbours.venue_districts: neighbours_sql.VENUE_DISTRICTS,
    identity.venue_name_near_matches: identity_sql.VENUE_NAME_NEAR_MATCHES,
    identity.venue_identity_groups: identity_sql.VENUE_IDENTITY_GROUPS,
    identity.duplicate_event_groups: identity_sql.DUPLICATE_EVENT_GROUPS,
    drops.stream_drops_to_history: drops_sql.STREAM_DROPS_TO_HISTORY,
    pages.stream_pages_to_listing: pages_sql.STREAM_PAGES_TO_LISTING,
    pages.stream_fetch_health: pages_sql.STREAM_FETCH_HEALTH,
    staged.stream_distinct_listings: staged_sql.STREAM_DISTINCT_LISTINGS,
    staged.stream_change_alerts: staged_sql.STREAM_CHANGE_ALERTS,
    staged.stream_venue_city_counts: staged_sql.STREAM_VENUE_CITY_COUNTS,
    staged.stream_unknown_venues: staged_sql.STREAM_UNKNOWN_VENUES,
    late_rows.stream_late_row_ledger: late_rows_sql.STREAM_LATE_ROW_LEDGER,
    history_repair.history_repair: history_repair_sql.HISTORY_REPAIR,
    landing_replay.landing_lifecycle: landing_replay_sql.LANDING_LIFECYCLE,
}

# A single-partition exchange is safe after a partial aggregation or a local limit.
_SAFE_SINGLE_PARTITION_PATTERN = re.compile(
    r"Exchange SinglePartition.*\n.*(?:functions=\[partial_|LocalLimit).*"
)
_UNSCALABLE_PLAN_PATTERN = re.compile(
    "Cartesian|NestedLoop|Broadcast|SinglePartition.*\n.*|BatchEvalPython"
)


@pytest.mark.parametrize("job", STATEMENTS)
@pytest.mark.parametrize("tables", ["medium_tables", "empty_tables"], indirect=True)
def test_job_matches_reference_sql(spark, job, tables):
    assert_same_rows(job(spark, tables), run_sql(STATEMENTS[job], tables))


@pytest.mark.parametrize("name", JOBS)
def test_rows_schema_and_plans_on_edge_case_tables(
    spark, awkward_tables, monkeypatch, name
):
    """Plans must avoid Cartesian joins, forced broadcasts, unsafe single-partition stages and row-wise Python UDFs."""
    job = JOBS[name]
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = job(spark, awkward_tables)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        if job in STATEMENTS:
            assert_same_rows(result_df, run_sql(STATEMENTS[job], awkward_tables))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    assert not _UNSCALABLE_PLAN_PATTERN.findall(
        _SAFE_SINGLE_PARTITION_PATTERN.sub("", "".join(plans))
    )
