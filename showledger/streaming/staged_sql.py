"""DuckDB SQL equivalents of the final results of the streaming jobs in ``staged``."""

from showledger.plans.common_sql import (
    CURRENT_ROWS,
    LISTING_COLUMNS_SQL,
    VENUE_COLUMNS_SQL,
)
from showledger.schemas import VENUE_COLUMNS

STREAM_DISTINCT_LISTINGS = f"SELECT DISTINCT {LISTING_COLUMNS_SQL} FROM staged_events"

STREAM_CHANGE_ALERTS = """
WITH accepted AS (
    SELECT id, load_ts, unnest(['date', 'time', 'venue']) AS column_name,
        unnest([CAST(date AS VARCHAR), time, venue]) AS new_value
    FROM staged_events s
    WHERE id IS NOT NULL
        AND NOT EXISTS (FROM staged_events o WHERE o.id = s.id AND o.row_id < s.row_id AND o.load_ts >= s.load_ts))
SELECT id, load_ts, column_name, lag(new_value) OVER (PARTITION BY id, column_name ORDER BY load_ts) AS old_value,
    new_value
FROM accepted QUALIFY old_value != new_value"""

STREAM_VENUE_CITY_COUNTS = """
SELECT venue, city, count(*) AS n_events
FROM (SELECT * FROM staged_events WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_ts DESC, row_id DESC) = 1)
WHERE venue != '' GROUP BY venue, city"""

STREAM_UNKNOWN_VENUES = f"""
WITH {CURRENT_ROWS}, known AS (SELECT DISTINCT {VENUE_COLUMNS_SQL} FROM current_rows)
SELECT {VENUE_COLUMNS_SQL}, EXISTS (FROM known h WHERE h.venue = s.venue) AS name_known, min(load_ts) AS first_load_ts,
    count(*) AS n_rows
FROM staged_events s
WHERE venue IS NOT NULL AND NOT EXISTS (
    FROM known h WHERE {" AND ".join(f"h.{name} IS NOT DISTINCT FROM s.{name}" for name in VENUE_COLUMNS)})
GROUP BY {VENUE_COLUMNS_SQL}"""
