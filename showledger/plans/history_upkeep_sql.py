"""DuckDB SQL equivalents of the ``history_upkeep`` plans."""

from showledger.plans.common_sql import (
    CONFLICTS,
    EMPTY_HISTORY,
    LATEST_SIGHTINGS,
    LISTING_COLUMNS_SQL,
    STAGED_LOADS,
    build_recursive_merge_sql,
)
from showledger.schemas import TRACKED_COLUMNS

HISTORY_MERGE = (
    f"WITH RECURSIVE {STAGED_LOADS}, {build_recursive_merge_sql()} SELECT * FROM merged"
)

HISTORY_BOOTSTRAP = f"WITH RECURSIVE {STAGED_LOADS}, {build_recursive_merge_sql(EMPTY_HISTORY)} SELECT * FROM merged"

_DIFFERS = " OR ".join(
    f"h.{name} IS DISTINCT FROM s.{name}" for name in TRACKED_COLUMNS
)

HISTORY_MERGE_VERSIONED = f"""
WITH used AS (
    SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY load_ts) AS turn FROM staged_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_ts ORDER BY row_id DESC) = 1),
before AS (
    SELECT {LISTING_COLUMNS_SQL}, 1 AS turn FROM event_history WHERE is_current
    UNION ALL SELECT {LISTING_COLUMNS_SQL}, turn + 1 FROM used),
inserted AS (
    SELECT * FROM used s
    WHERE NOT EXISTS (FROM before h WHERE h.id = s.id AND h.turn = s.turn)
        OR EXISTS (FROM before h WHERE h.id = s.id AND h.turn = s.turn AND ({_DIFFERS})))
SELECT {LISTING_COLUMNS_SQL}, effective_start_date, coalesce(closed_at, effective_end_date) AS effective_end_date,
    is_current AND closed_at IS NULL AS is_current
FROM (SELECT *, (SELECT min(load_ts) FROM inserted s WHERE s.id = h.id AND h.is_current) AS closed_at
      FROM event_history h)
UNION ALL
SELECT {LISTING_COLUMNS_SQL}, load_ts, lead(load_ts) OVER later, lead(load_ts) OVER later IS NULL
FROM inserted WINDOW later AS (PARTITION BY id ORDER BY load_ts)"""

MERGE_LOAD_METRICS = f"""
WITH RECURSIVE {STAGED_LOADS}, {build_recursive_merge_sql()},
sizes AS (SELECT step, count(*) AS n_all, count(*) FILTER (is_current) AS n_current FROM states GROUP BY step),
{CONFLICTS}
SELECT load_ts, if(l.step IN (SELECT step FROM conflicts), 'rejected', 'applied') AS status,
    (SELECT count(*) FROM load_rows s WHERE s.step = l.step) AS n_rows, new.n_all - old.n_all AS n_inserted,
    old.n_current + n_inserted - new.n_current AS n_closed, new.n_current
FROM loads l JOIN sizes old ON old.step = l.step - 1 JOIN sizes new ON new.step = l.step"""

LATEST_LISTING_UPSERT = f"""
SELECT {LISTING_COLUMNS_SQL}, min(load_ts) OVER event AS first_seen, max(load_ts) OVER event AS last_seen,
    count(DISTINCT load_ts) OVER event AS n_loads
FROM staged_events WHERE id IS NOT NULL WINDOW event AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, row_id DESC) = 1"""

EXPIRE_VANISHED_EVENTS = f"""
WITH newest AS (SELECT max(load_ts) AS t FROM staged_events),
judged AS (
    SELECT *, coalesce(is_current AND id IS NOT NULL AND date BETWEEN CAST(t AS DATE) AND CAST(t AS DATE) + 27
        AND NOT EXISTS (FROM staged_events s WHERE s.id = h.id AND s.load_ts = t), false) AS vanished
    FROM event_history h, newest)
SELECT {LISTING_COLUMNS_SQL}, effective_start_date, if(vanished, t, effective_end_date) AS effective_end_date,
    is_current AND NOT vanished AS is_current
FROM judged"""

HISTORY_ADD_COLUMNS = f"""
WITH {LATEST_SIGHTINGS}
SELECT h.*, event_type, genre FROM event_history h LEFT JOIN sightings s ON s.id = if(h.is_current, h.id, NULL)"""

HISTORY_ROLLBACK = f"""
SELECT {LISTING_COLUMNS_SQL}, effective_start_date, if(reopened, NULL, effective_end_date) AS effective_end_date,
    is_current OR reopened AS is_current
FROM (SELECT *, coalesce(effective_end_date > TIMESTAMP '2024-02-01 12:00:00', false) AS reopened FROM event_history)
WHERE effective_start_date <= TIMESTAMP '2024-02-01 12:00:00'"""

HISTORY_CONSOLIDATION = HISTORY_MERGE

HISTORY_COMPACTION = f"""
WITH periods AS (
    SELECT *, dense_rank() OVER (ORDER BY {LISTING_COLUMNS_SQL}) AS listing, effective_start_date AS since,
        greatest(effective_start_date, coalesce(effective_end_date, TIMESTAMP 'infinity')) AS until
    FROM event_history),
openings AS (
    SELECT DISTINCT listing, since FROM periods p
    WHERE NOT EXISTS (FROM periods o WHERE o.listing = p.listing AND o.since < p.since AND o.until >= p.since))
SELECT {LISTING_COLUMNS_SQL}, o.since AS effective_start_date, nullif(max(until), TIMESTAMP 'infinity') AS effective_end_date,
    max(until) = TIMESTAMP 'infinity' AS is_current, count(*) AS n_rows
FROM periods p ASOF JOIN openings o ON p.listing = o.listing AND p.since >= o.since
GROUP BY {LISTING_COLUMNS_SQL}, o.since"""
