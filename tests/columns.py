"""Expected output schema for each job, including column order."""

_EVENT = "id string, name string, url string, date date, time string, timezone string, datetime timestamp_ntz"
_VENUE = "venue string, city string, country string, postal_code string, latitude double, longitude double, address string"
_LISTING = f"{_EVENT}, {_VENUE}, promotor_id string"
_HISTORY = f"{_LISTING}, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, is_current boolean"
_LISTING_AS_TEXT = ", ".join(
    f"{column.split()[0]} string" for column in _LISTING.split(", ")
)
_OCCURRENCE_STATS = "n_rows bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"

EXPECTED_SCHEMAS = {
    "approx_distinct_events": "grain string, country string, month_start date, approx_events bigint",
    "approx_frequent_venues": "venue string, approx_rows bigint, total_rows bigint",
    "approx_lead_time_quantiles": (
        "promotor_name string, n_rows bigint, p10_hours bigint, p50_hours bigint, p90_hours bigint"
    ),
    "backfill_drops": _HISTORY,
    "bad_record_report": "record_id bigint, object_name string, problem string, bad_value string",
    "city_weekly_forecast": "city string, week_start date, actual bigint, baseline double, forecast double",
    "city_weekly_trend": "city string, week_start date, n_events bigint, weekly_change bigint, avg_4_weeks double",
    "current_listing": _LISTING,
    "daily_outlook_history": "load_day date, country string, n_events bigint, n_venues bigint",
    "daily_run": _HISTORY,
    "dim_event": f"event_sk bigint, {_EVENT}",
    "dim_venue": f"venue_sk bigint, {_VENUE}",
    "dim_venue_stable_keys": f"venue_sk bigint, {_VENUE}, status string, last_date date",
    "drop_discovery": "object_name string, state string, n_records bigint",
    "duplicate_event_groups": "id string, group_id string, group_size bigint",
    "enriched_listing": (
        "id string, name string, status string, event_type string, genre string, currency string, min_price double, "
        "max_price double, n_venues int, venue_names string"
    ),
    "event_change_risk": "id string, first_listed timestamp_ntz, split string, changed boolean, risk double",
    "event_type_classifier": "id string, split string, predicted_type string, confidence double",
    "expire_vanished_events": _HISTORY,
    "extract_to_drops": f"drop_name string, {_LISTING_AS_TEXT}",
    "fact_fanout_audit": "venue string, n_details bigint, n_rows bigint, n_facts bigint",
    "fact_without_fanout": f"fct_event_sk bigint, venue_sk bigint, promotor_name string, {_EVENT}, {_VENUE}",
    "fct_events": (
        "fct_event_sk bigint, event_sk bigint, venue_sk bigint, promotor_name string, id string, venue string"
    ),
    "fetch_run_metrics": (
        "run_at timestamp_ntz, n_pages bigint, n_unreadable bigint, n_empty bigint, n_events bigint, "
        "n_null_ids bigint, n_ids bigint, max_page_events bigint"
    ),
    "history_add_columns": f"{_HISTORY}, event_type string, genre string",
    "history_bootstrap": _HISTORY,
    "history_change_log": (
        "id string, changed_at timestamp_ntz, column_name string, old_value string, new_value string"
    ),
    "history_compaction": f"{_HISTORY}, n_rows bigint",
    "history_gaps": "id string, gap_start timestamp_ntz, gap_end timestamp_ntz, gap_hours double",
    "history_integrity_checks": "check_name string, violations bigint",
    "history_merge": _HISTORY,
    "history_merge_versioned": _HISTORY,
    "history_repair": _HISTORY,
    "history_rollback": _HISTORY,
    "horizon_filter": (
        "page_id bigint, position int, id string, name string, datetime timestamp_ntz, end_bound timestamp_ntz"
    ),
    "landing_lifecycle": (
        "object_name string, outcome string, n_inserted bigint, n_closed bigint, deleted_at timestamp_ntz, "
        "n_kept bigint"
    ),
    "landing_retention": (
        "object_name string, created_at timestamp_ntz, expired boolean, n_removed bigint, n_kept bigint"
    ),
    "latest_listing_upsert": f"{_LISTING}, first_seen timestamp_ntz, last_seen timestamp_ntz, n_loads bigint",
    "listing_as_of": (
        "id string, event_start timestamp_ntz, as_of timestamp_ntz, effective_start_date timestamp_ntz, name string, "
        "date date, time string, venue string"
    ),
    "load_column_profile": (
        "load_ts timestamp_ntz, column_name string, n_rows bigint, n_null bigint, n_blank bigint, n_distinct bigint, "
        "max_length int"
    ),
    "load_drops_to_history": _HISTORY,
    "load_to_load_diff": "load_ts timestamp_ntz, id string, change_type string, changed_columns string",
    "load_volume_anomalies": "load_ts timestamp_ntz, city string, n_rows bigint, median_rows double, verdict string",
    "local_time_audit": (
        "id string, date date, time string, timezone string, datetime timestamp_ntz, problem string, "
        "expected_date date, expected_time string"
    ),
    "merge_conflicts": "load_ts timestamp_ntz, id string, n_rows bigint, n_variants bigint, would_fail boolean",
    "merge_load_metrics": (
        "load_ts timestamp_ntz, status string, n_rows bigint, n_inserted bigint, n_closed bigint, n_current bigint"
    ),
    "nearby_same_day_events": (
        "id string, date date, latitude double, longitude double, n_nearby bigint, n_same_spot bigint"
    ),
    "next_30_days_count": "n_events bigint",
    "null_changes_missed": (
        "id string, column_name string, direction string, first_load_ts timestamp_ntz, n_loads bigint"
    ),
    "pages_to_dashboard": "report string, venue string, city string, week bigint, n_events bigint",
    "paging_audit": (
        "run_at timestamp_ntz, search_id bigint, end_page int, n_missing bigint, n_repeated bigint, n_failed bigint, "
        "complete boolean"
    ),
    "payload_key_census": (
        "run_at timestamp_ntz, path string, n_events bigint, share double, first_run_at timestamp_ntz"
    ),
    "place_rollup": "grain string, country string, city string, venue string, n_events bigint, n_promoters bigint",
    "promoter_share_by_city": (
        "city string, promotor_name string, n_events bigint, n_venues bigint, share double, city_concentration double"
    ),
    "rescheduled_events": (
        "id string, first_date date, last_date date, n_moves bigint, days_shifted int, last_moved_at timestamp_ntz"
    ),
    "star_incremental_refresh": f"event_sk bigint, venue_sk bigint, promotor_name string, {_EVENT}, {_VENUE}",
    "star_key_checks": "check_name string, violations bigint",
    "star_schema_build": (
        f"fct_event_sk bigint, event_sk bigint, venue_sk bigint, promotor_name string, {_EVENT}, {_VENUE}"
    ),
    "stream_change_alerts": (
        "id string, load_ts timestamp_ntz, column_name string, old_value string, new_value string"
    ),
    "stream_distinct_listings": _LISTING,
    "stream_drops_to_history": _HISTORY,
    "stream_fetch_health": (
        "window_start timestamp_ntz, n_pages bigint, n_failed bigint, n_throttled bigint, n_events bigint"
    ),
    "stream_late_row_ledger": (
        "row_id bigint, id string, load_ts timestamp_ntz, arrival_load_ts timestamp_ntz, outcome string"
    ),
    "stream_pages_to_listing": f"page_id bigint, position int, run_at timestamp_ntz, {_LISTING}",
    "stream_unknown_venues": f"{_VENUE}, name_known boolean, first_load_ts timestamp_ntz, n_rows bigint",
    "stream_venue_city_counts": "venue string, city string, n_events bigint",
    "top_event_types": "event_type string, n_events bigint, share double, type_rank int",
    "top_venues": "venue_rank int, venue string, city string, n_events bigint",
    "top_venues_per_city": "city string, venue string, n_events bigint, venue_rank int, share double",
    "typed_stage_load": f"record_id bigint, object_name string, {_LISTING}",
    "venue_city_counts": "venue string, city string, n_events bigint",
    "venue_counts_incremental": (
        "venue string, city string, load_ts timestamp_ntz, n_opened bigint, n_closed bigint, n_listed bigint"
    ),
    "venue_districts": (
        "latitude double, longitude double, point_role string, district_latitude double, district_longitude double"
    ),
    "venue_identity_groups": (
        "venue string, city string, postal_code string, address string, group_venue string, group_city string, "
        "group_size bigint"
    ),
    "venue_name_near_matches": "city string, venue_a string, venue_b string, distance int",
    "venue_regions": (
        "latitude double, longitude double, region_id int, centre_latitude double, centre_longitude double"
    ),
    "venue_schedule_clashes": "id string, venue string, city string, datetime timestamp_ntz, n_clashes bigint",
    "weekly_counts": "week bigint, n_events bigint",
    "dashboard_refresh": "report string, venue string, city string, week bigint, n_events bigint",
    "drop_load_log": (
        "drop_name string, load_ts timestamp_ntz, status string, reason string, n_rows bigint, n_inserted bigint, "
        "n_closed bigint, n_current bigint"
    ),
    "history_consolidation": _HISTORY,
    "listing_from_pages": f"page_id bigint, position int, run_at timestamp_ntz, {_LISTING_AS_TEXT}",
    "trusted_venue_counts": "master_id string, venue string, city string, n_shows bigint, n_ids bigint, "
    "n_listings bigint",
    "venue_master_crosswalk": f"master_id string, {_VENUE}, {_OCCURRENCE_STATS}",
    "venue_master_records": (
        f"master_id string, {_VENUE}, former_name string, former_address string, n_variants bigint, {_OCCURRENCE_STATS}, "
        "coordinate_source string, city_source string"
    ),
}
