"""DuckDB SQL equivalents of the ``ingest`` jobs."""

from showledger.plans.common_sql import (
    DROP_HOUR,
    PAGE_TEXT,
    RECORD_TEXT,
    RUN_LOADS,
    TYPED_ROWS,
    build_recursive_merge_sql,
)
from showledger.schemas import LISTING_COLUMNS


def build_drop_merge_sql(predicate: str, load_time: str, order_by: str) -> str:
    """Build a query for the history after merging the landing objects that match ``predicate``, in the given order."""
    return f"""
WITH RECURSIVE {RECORD_TEXT}, {TYPED_ROWS},
loads AS (
    SELECT object_name, {load_time} AS load_ts, row_number() OVER (ORDER BY {order_by}) AS step
    FROM landing_objects WHERE {predicate}),
load_rows AS MATERIALIZED (SELECT * FROM typed_rows JOIN loads USING (object_name)), {build_recursive_merge_sql()}
SELECT * FROM merged"""


DAILY_RUN = (
    f"WITH RECURSIVE {RUN_LOADS}, {build_recursive_merge_sql()} SELECT * FROM merged"
)

EXTRACT_TO_DROPS = f"""
WITH {PAGE_TEXT}
SELECT strftime(run_at, '%Y%m%d%H') || 'H_events.csv' AS drop_name,
    {", ".join(f"nullif({name}, '') AS {name}" for name in LISTING_COLUMNS)}
FROM listing_text"""

LOAD_DROPS_TO_HISTORY = build_drop_merge_sql(
    "object_name LIKE '20240321%.csv'", "created_at", "object_name"
)

BACKFILL_DROPS = build_drop_merge_sql(
    f"{DROP_HOUR} IS NOT NULL", DROP_HOUR, "object_name"
)
