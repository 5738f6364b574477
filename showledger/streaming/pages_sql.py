"""DuckDB SQL equivalents of the final results of the streaming jobs in ``pages``."""

from showledger.plans.common_sql import PAGE_EVENTS, PAGE_TEXT, TYPED_ROWS

STREAM_PAGES_TO_LISTING = f"WITH {PAGE_TEXT}, {TYPED_ROWS} SELECT * EXCLUDE (is_bad) FROM typed_rows WHERE NOT is_bad"

STREAM_FETCH_HEALTH = f"""
WITH {PAGE_EVENTS}
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS n_pages,
    count(*) FILTER (http_status IS DISTINCT FROM 200 OR NOT readable) AS n_failed,
    count(*) FILTER (http_status = 429) AS n_throttled, CAST(sum(len(events)) AS BIGINT) AS n_events
FROM parsed_pages GROUP BY ALL"""
