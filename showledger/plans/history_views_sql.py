"""DuckDB SQL equivalents of the ``history_views`` queries."""

from showledger.plans.common_sql import LISTING_COLUMNS_SQL
from showledger.schemas import COORDINATES, TRACKED_COLUMNS


def _valid_at(as_of: str) -> str:
    return f"h.effective_start_date <= {as_of} AND coalesce(h.effective_end_date, TIMESTAMP 'infinity') > {as_of}"


def _as_text(column: str, value: str) -> str:
    if column in COORDINATES:
        return f"if(isnan({value}), 'NaN', printf('%.6f', {value}))"
    return (
        f"strftime({value}, '%Y-%m-%dT%H:%M:%SZ')"
        if column == "datetime"
        else f"CAST({value} AS VARCHAR)"
    )


CURRENT_LISTING = f"SELECT {LISTING_COLUMNS_SQL} FROM event_history WHERE is_current"

LISTING_AS_OF = f"""
WITH probes AS (
    SELECT id, datetime AS event_start, datetime - INTERVAL 168 HOURS AS as_of
    FROM event_history WHERE is_current AND id IS NOT NULL AND datetime IS NOT NULL)
SELECT DISTINCT p.*, effective_start_date, name, date, time, venue
FROM probes p LEFT JOIN event_history h ON h.id = p.id AND {_valid_at("as_of")}"""

_CHANGES = "\nUNION ALL ".join(
    f"""SELECT n.id, n.changed_at, '{name}' AS column_name,
    {_as_text(name, f"o.{name}")} AS old_value, {_as_text(name, f"n.{name}")} AS new_value
FROM versions n JOIN versions o ON o.id = n.id AND o.turn = n.turn - 1 WHERE o.{name} IS DISTINCT FROM n.{name}"""
    for name in TRACKED_COLUMNS
)

HISTORY_CHANGE_LOG = f"""
WITH versions AS (
    SELECT id, effective_start_date AS changed_at, row_number() OVER (PARTITION BY id ORDER BY changed_at) AS turn,
        {", ".join(f"max({name}) AS {name}" for name in TRACKED_COLUMNS)}
    FROM event_history WHERE id IS NOT NULL GROUP BY id, changed_at)
{_CHANGES}"""

HISTORY_GAPS = f"""
WITH ends AS (
    SELECT DISTINCT id, effective_end_date AS gap_start FROM event_history
    WHERE id IS NOT NULL AND effective_end_date IS NOT NULL),
gaps AS (
    SELECT *, (SELECT min(effective_start_date) FROM event_history h
               WHERE h.id = e.id AND effective_start_date > gap_start) AS gap_end
    FROM ends e WHERE NOT EXISTS (FROM event_history h WHERE h.id = e.id AND {_valid_at("gap_start")}))
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours FROM gaps"""

HISTORY_INTEGRITY_CHECKS = """
WITH ids AS (SELECT count(*) FILTER (is_current) AS n_current FROM event_history WHERE id IS NOT NULL GROUP BY id)
SELECT 'null_id' AS check_name, count(*) AS violations FROM event_history WHERE id IS NULL
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_history))
    FROM event_history
UNION ALL SELECT 'flag_mismatch', count(*) FROM event_history WHERE is_current = (effective_end_date IS NOT NULL)
UNION ALL SELECT 'end_not_after_start', count(*) FROM event_history WHERE effective_end_date <= effective_start_date
UNION ALL SELECT 'several_current', count(*) FROM ids WHERE n_current > 1
UNION ALL SELECT 'no_current', count(*) FROM ids WHERE n_current = 0
UNION ALL SELECT 'overlap', count(DISTINCT a.id) FROM event_history a JOIN event_history b ON a.id = b.id
    WHERE b.effective_start_date > a.effective_start_date
        AND b.effective_start_date < coalesce(a.effective_end_date, TIMESTAMP 'infinity')"""

RESCHEDULED_EVENTS = """
WITH dates AS (
    SELECT id, effective_start_date AS since, max(date) AS day,
        max(date) != lag(max(date)) OVER (PARTITION BY id ORDER BY effective_start_date) AS moved
    FROM event_history WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id, effective_start_date)
SELECT id, first(day ORDER BY since) AS first_date, last(day ORDER BY since) AS last_date,
    count(*) FILTER (moved) AS n_moves, CAST(last_date - first_date AS INTEGER) AS days_shifted,
    max(since) FILTER (moved) AS last_moved_at
FROM dates GROUP BY id HAVING n_moves > 0"""

DAILY_OUTLOOK_HISTORY = f"""
WITH days AS (SELECT DISTINCT CAST(effective_start_date AS DATE) AS load_day FROM event_history)
SELECT load_day, country, count(DISTINCT id) AS n_events, count(DISTINCT nullif(venue, '')) AS n_venues
FROM days JOIN event_history h ON date BETWEEN load_day AND load_day + 30
WHERE id IS NOT NULL AND {_valid_at("load_day + INTERVAL 12 HOURS")}
GROUP BY ALL"""

VENUE_COUNTS_INCREMENTAL = """
WITH steps AS (
    SELECT venue, city, effective_start_date AS load_ts, 1 AS step FROM event_history
    UNION ALL SELECT venue, city, effective_end_date, -1 FROM event_history WHERE effective_end_date IS NOT NULL)
SELECT venue, city, load_ts, count(*) FILTER (step = 1) AS n_opened, count(*) FILTER (step = -1) AS n_closed,
    CAST(sum(sum(step)) OVER (PARTITION BY venue, city ORDER BY load_ts) AS BIGINT) AS n_listed
FROM steps WHERE venue != '' GROUP BY venue, city, load_ts"""
