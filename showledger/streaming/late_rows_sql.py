"""DuckDB SQL equivalent of the final result of ``stream_late_row_ledger``."""

from showledger.plans.common_sql import (
    CONFLICTS,
    DETAILS_DIFFER,
    build_recursive_merge_sql,
)

STREAM_LATE_ROW_LEDGER = f"""
WITH RECURSIVE
arrivals AS (SELECT *, max(load_ts) OVER (ORDER BY row_id) AS arrival_load_ts FROM staged_events),
loads AS (
    SELECT arrival_load_ts AS load_ts, row_number() OVER (ORDER BY arrival_load_ts) AS step
    FROM arrivals GROUP BY arrival_load_ts),
marked AS MATERIALIZED (
    SELECT s.*, step, EXISTS (
        FROM arrivals o WHERE o.id = s.id AND o.load_ts > s.load_ts AND o.arrival_load_ts <= s.arrival_load_ts
    ) AS superseded
    FROM arrivals s JOIN loads ON loads.load_ts = s.arrival_load_ts),
load_rows AS MATERIALIZED (SELECT * EXCLUDE (load_ts), false AS is_bad FROM marked WHERE NOT superseded),
{build_recursive_merge_sql()}, {CONFLICTS}
SELECT row_id, id, load_ts, arrival_load_ts,
    CASE WHEN superseded THEN 'superseded'
         WHEN step IN (FROM conflicts) THEN 'rejected'
         WHEN NOT EXISTS (FROM numbered h WHERE h.step = s.step - 1 AND h.id = s.id) THEN 'inserted'
         WHEN EXISTS (FROM numbered h WHERE h.step = s.step - 1 AND h.id = s.id AND {DETAILS_DIFFER}) THEN 'closing'
         ELSE 'unchanged' END AS outcome
FROM marked s WHERE load_ts < arrival_load_ts"""
