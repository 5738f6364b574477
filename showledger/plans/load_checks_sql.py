"""DuckDB SQL equivalents of the ``load_checks`` queries."""

from showledger.plans.common_sql import (
    DETAILS_DIFFER,
    CURRENT_ROWS,
    LISTING_COLUMNS_SQL,
    STAGED_LOADS,
)
from showledger.schemas import LISTING_COLUMNS, TEXT_COLUMNS, TRACKED_COLUMNS

MERGE_CONFLICTS = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS version FROM event_history WHERE is_current),
failing AS (
    SELECT load_ts, s.id FROM numbered h JOIN staged_events s ON s.id = h.id AND {DETAILS_DIFFER}
    GROUP BY load_ts, s.id, version HAVING count(*) > 1),
variants AS (SELECT load_ts, {LISTING_COLUMNS_SQL}, count(*) AS copies FROM staged_events WHERE id IS NOT NULL GROUP BY ALL)
SELECT load_ts, id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_variants,
    EXISTS (FROM failing f WHERE f.load_ts = v.load_ts AND f.id = v.id) AS would_fail
FROM variants v GROUP BY load_ts, id HAVING n_rows > 1"""

_ONE_SIDED = ", ".join(
    f"CASE WHEN (h.{name} IS NULL) != (s.{name} IS NULL) THEN if(h.{name} IS NULL, 'filled', 'cleared') END AS {name}"
    for name in TRACKED_COLUMNS
)

NULL_CHANGES_MISSED = f"""
WITH {CURRENT_ROWS},
unchanged AS (
    SELECT s.id, load_ts, {_ONE_SIDED}
    FROM current_rows h JOIN staged_events s ON s.id = h.id WHERE {DETAILS_DIFFER} IS NOT TRUE)
SELECT id, column_name, direction, min(load_ts) AS first_load_ts, count(DISTINCT load_ts) AS n_loads
FROM unchanged UNPIVOT (direction FOR column_name IN ({", ".join(TRACKED_COLUMNS)}))
GROUP BY ALL"""

_DIFFERING = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in TRACKED_COLUMNS
)

LOAD_TO_LOAD_DIFF = f"""
WITH {STAGED_LOADS},
used AS (
    SELECT * FROM load_rows WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, step ORDER BY row_id DESC) = 1),
compared AS (
    SELECT coalesce(n.step, o.step + 1) AS step, coalesce(n.id, o.id) AS id,
        CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERING}) END AS changed_columns
    FROM used o FULL JOIN used n ON n.id = o.id AND n.step = o.step + 1)
SELECT load_ts, id, change_type, changed_columns FROM compared JOIN loads USING (step)
WHERE step > 1 AND changed_columns IS DISTINCT FROM ''"""

LOAD_COLUMN_PROFILE = "\nUNION ALL ".join(
    f"""SELECT load_ts, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(*) FILTER (regexp_full_match(text, ' *')) AS n_blank, count(DISTINCT {name}) AS n_distinct,
    CAST(max(length(text)) AS INTEGER) AS max_length
FROM (SELECT *, CAST({name if name in TEXT_COLUMNS else "NULL"} AS VARCHAR) AS text FROM staged_events)
GROUP BY load_ts"""
    for name in LISTING_COLUMNS
)

LOAD_VOLUME_ANOMALIES = """
WITH grid AS (
    SELECT *, (SELECT count(*) FROM staged_events s WHERE s.load_ts = l.load_ts AND s.city = c.city) AS n_rows
    FROM (SELECT DISTINCT load_ts FROM staged_events) l,
        (SELECT DISTINCT city FROM staged_events WHERE city IS NOT NULL) c)
SELECT *, CASE WHEN n_rows < median_rows / 2 THEN 'low' WHEN n_rows > 2 * median_rows THEN 'high'
               ELSE 'normal' END AS verdict
FROM (SELECT *, median(n_rows) OVER (PARTITION BY city) AS median_rows FROM grid)"""

LOCAL_TIME_AUDIT = """
WITH stated AS (
    SELECT DISTINCT id, date, time, timezone, datetime FROM event_history
    WHERE is_current AND date IS NOT NULL AND time IS NOT NULL AND timezone IS NOT NULL AND datetime IS NOT NULL),
expected AS (
    SELECT stated.*, timezone(zones.name, timezone('UTC', datetime)) AS wall,
        CAST(wall AS DATE) AS expected_date, strftime(wall, '%H:%M:%S') AS expected_time
    FROM stated LEFT JOIN pg_timezone_names() zones ON zones.name = timezone)
SELECT id, date, time, timezone, datetime,
    CASE WHEN wall IS NULL THEN 'unknown_zone' WHEN expected_date != date THEN 'wrong_date'
         WHEN expected_time != time THEN 'wrong_time' END AS problem,
    expected_date, expected_time
FROM expected WHERE problem IS NOT NULL"""
