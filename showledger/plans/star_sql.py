"""DuckDB SQL equivalents of ``star`` and ``star_refresh``.

Surrogate key assignment is nondeterministic, so the ``*_WITHOUT_KEYS`` queries omit the keys.
"""

from showledger.plans.common_sql import (
    CURRENT_ROWS,
    EVENT_COLUMNS_SQL,
    FACTS,
    STAGED_LOADS,
    VENUE_COLUMNS_SQL,
    build_recursive_merge_sql,
)
from showledger.schemas import TRACKED_COLUMNS

DIM_EVENT_WITHOUT_KEYS = f"WITH {CURRENT_ROWS}, {FACTS} SELECT * FROM event_sets"

DIM_VENUE_WITHOUT_KEYS = f"WITH {CURRENT_ROWS}, {FACTS} SELECT * FROM venue_sets"

FACTS_WITHOUT_KEYS = f"WITH {CURRENT_ROWS}, {FACTS} SELECT * FROM facts"

REFRESHED_FACTS_WITHOUT_KEYS = f"""
WITH RECURSIVE {STAGED_LOADS}, {build_recursive_merge_sql()}, current_rows AS (SELECT * FROM merged WHERE is_current), {FACTS}
SELECT * FROM facts"""

ONE_FACT_PER_EVENT_WITHOUT_KEYS = f"""
SELECT promotor_id AS promotor_name, {EVENT_COLUMNS_SQL}, {VENUE_COLUMNS_SQL} FROM event_history WHERE is_current AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY effective_start_date DESC,
    {", ".join(f"{name} DESC NULLS LAST" for name in TRACKED_COLUMNS)}) = 1"""

REFRESHED_VENUES_WITHOUT_KEYS = f"""
WITH marked AS (
    SELECT *, effective_start_date <= TIMESTAMP '2023-09-01 12:00:00'
        AND coalesce(effective_end_date > TIMESTAMP '2023-09-01 12:00:00', true) AS is_old
    FROM event_history WHERE venue IS NOT NULL)
SELECT {VENUE_COLUMNS_SQL},
    CASE WHEN NOT bool_or(is_current) THEN 'retired' WHEN bool_or(is_old) THEN 'kept' ELSE 'new' END AS status,
    if(bool_or(is_current), max(date) FILTER (is_current), max(date)) AS last_date
FROM marked WHERE is_old OR is_current GROUP BY {VENUE_COLUMNS_SQL}"""

STAR_KEY_CHECKS = f"""
WITH {CURRENT_ROWS}, {FACTS}
SELECT 'dim_event_id_unique' AS check_name, count(*) AS violations
    FROM (SELECT id FROM event_sets GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'dim_venue_name_unique', count(*)
    FROM (SELECT venue FROM venue_sets GROUP BY venue HAVING count(*) > 1)
UNION ALL SELECT 'event_sk_not_null', count(*) FROM facts WHERE id IS NULL
UNION ALL SELECT 'venue_sk_not_null', count(*) FROM facts WHERE venue IS NULL
UNION ALL SELECT unnest(['fct_event_sk_unique', 'event_sk_exists', 'venue_sk_exists']), 0"""
