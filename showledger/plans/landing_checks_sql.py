"""DuckDB SQL equivalents of the ``landing_checks`` jobs."""

from showledger.plans.common_sql import DROP_HOUR, RECORD_TEXT, TYPED_ROWS, TYPED_VALUES

_N_RECORDS = "(SELECT count(*) FROM drop_records r WHERE r.object_name = o.object_name)"

DROP_DISCOVERY = f"""
SELECT object_name,
    CASE WHEN starts_with(object_name, 'archive/') THEN 'archived'
         WHEN object_name LIKE '20240321%.csv' THEN 'due'
         WHEN {DROP_HOUR} < TIMESTAMP '2024-03-21' THEN 'missed'
         ELSE 'ignored' END AS state,
    {_N_RECORDS} AS n_records
FROM landing_objects o"""

LANDING_RETENTION = f"""
SELECT object_name, created_at, created_at <= TIMESTAMP '2024-03-20' AS expired,
    if(expired, n_records, 0) AS n_removed, if(expired, 0, n_records) AS n_kept
FROM (SELECT *, {_N_RECORDS} AS n_records FROM landing_objects o)"""

TYPED_STAGE_LOAD = f"WITH {RECORD_TEXT}, {TYPED_ROWS} SELECT * EXCLUDE (is_bad) FROM typed_rows WHERE NOT is_bad"

_BAD_VALUES = "\nUNION ALL ".join(
    f"SELECT record_id, object_name, '{name}', {name} FROM listing_text t "
    f"WHERE splits AND {name} != '' AND {value} IS NULL"
    for name, value in TYPED_VALUES.items()
)

BAD_RECORD_REPORT = f"""
WITH {RECORD_TEXT}
SELECT record_id, object_name, 'field_count' AS problem, CAST(NULL AS VARCHAR) AS bad_value
FROM listing_text WHERE NOT splits
UNION ALL {_BAD_VALUES}"""
