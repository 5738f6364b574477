"""DuckDB SQL equivalent of the final result of the ``drops`` streaming job."""

from showledger.plans.common_sql import DROP_HOUR
from showledger.plans.ingest_sql import build_drop_merge_sql

STREAM_DROPS_TO_HISTORY = build_drop_merge_sql(
    f"{DROP_HOUR} IS NOT NULL", "created_at", "created_at, object_name"
)
