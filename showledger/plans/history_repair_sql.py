"""DuckDB SQL equivalent of the ``history_repair`` plan."""

from showledger.plans.common_sql import LISTING_COLUMNS_SQL
from showledger.schemas import TRACKED_COLUMNS

_TRACKED_COLUMNS_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in TRACKED_COLUMNS)
_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER in_time" for name in TRACKED_COLUMNS
)

HISTORY_REPAIR = f"""
WITH kept AS (
    SELECT {LISTING_COLUMNS_SQL}, effective_start_date AS given_start, effective_end_date AS given_end FROM event_history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, given_start ORDER BY given_end DESC NULLS FIRST, {_TRACKED_COLUMNS_DESC}) = 1),
started AS (
    SELECT *, {_CHANGED} AS changed,
        CASE WHEN lag(given_end) OVER in_time > lag(given_start) OVER in_time
                  AND lag(given_end) OVER in_time < given_start
             THEN lag(given_end) OVER in_time ELSE given_start END AS since
    FROM kept WINDOW in_time AS (PARTITION BY id ORDER BY given_start)),
ended AS (
    SELECT *, coalesce(lead(since) OVER in_time, given_end) AS until, sum(changed::INT) OVER in_time AS version
    FROM started WINDOW in_time AS (PARTITION BY id ORDER BY given_start))
SELECT {LISTING_COLUMNS_SQL}, min(since) AS effective_start_date, last(until ORDER BY given_start) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM ended GROUP BY {LISTING_COLUMNS_SQL}, version"""
