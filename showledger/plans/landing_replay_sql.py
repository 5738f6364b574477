"""DuckDB SQL equivalent of the ``landing_lifecycle`` job."""

from showledger.plans.common_sql import (
    CONFLICTS,
    RECORD_TEXT,
    TYPED_ROWS,
    build_recursive_merge_sql,
)

LANDING_LIFECYCLE = f"""
WITH RECURSIVE {RECORD_TEXT}, {TYPED_ROWS},
loads AS (
    SELECT object_name, created_at AS load_ts, row_number() OVER (ORDER BY created_at, object_name) AS step
    FROM landing_objects WHERE object_name LIKE strftime(created_at, '%Y%m%d') || '%.csv'),
load_rows AS MATERIALIZED (SELECT * FROM typed_rows JOIN loads USING (object_name)), {build_recursive_merge_sql()}, {CONFLICTS},
sizes AS (SELECT step, count(*) AS n_all, count(*) FILTER (NOT is_current) AS n_closed FROM states GROUP BY step),
swept AS (
    SELECT object_name,
        date_trunc('day', created_at + INTERVAL 11 DAYS - INTERVAL 1 MICROSECOND)::TIMESTAMP AS midnight,
        CASE WHEN midnight <= '2024-03-31' THEN midnight END AS deleted_at
    FROM landing_objects)
SELECT o.object_name,
    CASE WHEN l.step IS NULL THEN 'not_loaded'
         WHEN l.step IN (FROM conflicts UNION SELECT step FROM load_rows WHERE is_bad) THEN 'rejected'
         ELSE 'applied' END AS outcome,
    coalesce(new.n_all - old.n_all, 0) AS n_inserted, coalesce(new.n_closed - old.n_closed, 0) AS n_closed, deleted_at,
    (SELECT count(*) FROM drop_records r WHERE r.object_name = o.object_name AND deleted_at IS NULL) AS n_kept
FROM swept o LEFT JOIN loads l USING (object_name)
    LEFT JOIN sizes new ON new.step = l.step LEFT JOIN sizes old ON old.step = l.step - 1"""
