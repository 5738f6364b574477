"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries favor obvious correctness over speed: they use the pairwise row comparisons that the jobs avoid.
"""

from showledger.schemas import (
    COORDINATES,
    EVENT_COLUMNS,
    LISTING_COLUMNS,
    TRACKED_COLUMNS,
    VENUE_COLUMNS,
)

LISTING_COLUMNS_SQL = ", ".join(LISTING_COLUMNS)
EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)
VENUE_COLUMNS_SQL = ", ".join(VENUE_COLUMNS)

CURRENT_ROWS = "current_rows AS (SELECT * FROM event_history WHERE is_current)"

# ``parsed_pages`` adds the readable and events columns; ``page_events`` has one row per event, with its position.
PAGE_EVENTS = """
parsed_pages AS (
    SELECT * EXCLUDE (body, doc), coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        CASE WHEN json_type(doc, '$._embedded.events') = 'ARRAY'
             THEN json_extract(doc, '$._embedded.events[*]') ELSE [] END AS events
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM listing_pages)),
page_events AS (
    SELECT page_id, run_at, CAST(generate_subscripts(events, 1) AS INTEGER) AS position, unnest(events) AS event
    FROM parsed_pages)"""

# ``listing_text`` has the listing columns of every event as unvalidated text.
PAGE_TEXT = f"""{PAGE_EVENTS},
listing_text AS (
    SELECT page_id, position, run_at,
        event ->> '$.id' AS id, event ->> '$.name' AS name, event ->> '$.url' AS url,
        event ->> '$.dates.start.localDate' AS date, event ->> '$.dates.start.localTime' AS time,
        event ->> '$.dates.timeZone' AS timezone, event ->> '$.dates.start.dateTime' AS datetime,
        place ->> '$.name' AS venue, place ->> '$.city.name' AS city, place ->> '$.country.name' AS country,
        place ->> '$.postalCode' AS postal_code,
        place ->> '$.location.latitude' AS latitude, place ->> '$.location.longitude' AS longitude,
        place ->> '$.address.line1' AS address, event ->> '$.promoter.name' AS promotor_id, true AS splits
    FROM (SELECT *, json_extract(event, '$._embedded.venues[0]') AS place FROM page_events))"""

_FIELD_PROJECTION = ", ".join(
    f"fields[{index}] AS {name}" for index, name in enumerate(LISTING_COLUMNS, 1)
)

# ``listing_text`` has the unquoted fields of every CSV record, and whether it parses into exactly 15 fields.
RECORD_TEXT = f"""
raw_fields AS (
    SELECT *, regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw FROM drop_records),
listing_text AS (
    SELECT record_id, object_name, {_FIELD_PROJECTION},
        len(raw) = 15 AND array_to_string(raw, ',') = record_text AS splits
    FROM (SELECT *, [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN raw] AS fields
          FROM raw_fields))"""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_COLUMN_FORMATS = {
    "date": (_DATE_PATTERN, "DATE"),
    "time": (_TIME_PATTERN, "VARCHAR"),
    "datetime": (f"{_DATE_PATTERN}T{_TIME_PATTERN}Z", "TIMESTAMP"),
    **{name: ("-?[0-9]+([.][0-9]+)?", "DOUBLE") for name in COORDINATES},
}
TYPED_VALUES = {
    name: f"CASE WHEN regexp_full_match(t.{name}, '{pattern}') THEN try_cast(t.{name} AS {sql_type}) END"
    for name, (pattern, sql_type) in _COLUMN_FORMATS.items()
}
_TYPED_PROJECTION = ", ".join(
    f"{TYPED_VALUES.get(name, f'''nullif(t.{name}, '')''')} AS {name}"
    for name in LISTING_COLUMNS
)
_HAS_CAST_ERROR = " OR ".join(
    f"(t.{name} != '' AND {value} IS NULL)" for name, value in TYPED_VALUES.items()
)

# ``typed_rows`` casts the ``listing_text`` columns and flags malformed rows with is_bad.
TYPED_ROWS = f"""
typed_rows AS (
    SELECT t.* EXCLUDE ({LISTING_COLUMNS_SQL}, splits), {_TYPED_PROJECTION}, coalesce(NOT splits OR {_HAS_CAST_ERROR}, false) AS is_bad
    FROM listing_text t)"""

# True when history row h and load row s have different non-null values in any tracked column.
_ANY_COLUMN_DIFFERS = " OR ".join(f"h.{name} != s.{name}" for name in TRACKED_COLUMNS)
_BOTH_NAN = " OR ".join(
    f"(isnan(h.{name}) AND isnan(s.{name}))" for name in COORDINATES
)
DETAILS_DIFFER = f"({_ANY_COLUMN_DIFFERS} OR {_BOTH_NAN})"

# The ``loads`` and ``load_rows`` CTEs for ``build_recursive_merge_sql``, built from the staging table.
STAGED_LOADS = """
loads AS (SELECT load_ts, row_number() OVER (ORDER BY load_ts) AS step FROM staged_events GROUP BY load_ts),
load_rows AS (SELECT *, false AS is_bad FROM staged_events JOIN loads USING (load_ts))"""

# The same CTEs built from the pages, with one load per fetch run.
RUN_LOADS = f"""{PAGE_TEXT}, {TYPED_ROWS},
loads AS (SELECT run_at AS load_ts, row_number() OVER (ORDER BY run_at) AS step FROM listing_pages GROUP BY run_at),
load_rows AS MATERIALIZED (SELECT * FROM typed_rows JOIN loads ON run_at = load_ts)"""


def build_recursive_merge_sql(
    initial_history_sql: str = "SELECT * FROM event_history",
) -> str:
    """Build the CTEs that merge ``loads`` and ``load_rows`` into the history.

    ``states`` holds the history after each ``step``, and ``merged`` holds the final state.
    """
    return f"""
states AS (
    SELECT CAST(0 AS BIGINT) AS step, * FROM ({initial_history_sql})
    UNION ALL (
        WITH judged AS (
            SELECT h.*, (SELECT count(*) FROM load_rows s WHERE s.step = h.step + 1 AND s.id = h.id AND h.is_current
                         AND {DETAILS_DIFFER}) AS n_closing
            FROM states h),
        turn AS (
            SELECT l.step, l.load_ts,
                NOT EXISTS (FROM load_rows s WHERE s.step = l.step AND is_bad)
                AND NOT EXISTS (FROM judged WHERE n_closing > 1) AS applies
            FROM loads l WHERE l.step = (SELECT max(step) + 1 FROM judged))
        SELECT turn.step, {LISTING_COLUMNS_SQL}, effective_start_date,
            CASE WHEN applies AND n_closing > 0 THEN load_ts ELSE effective_end_date END,
            is_current AND NOT (applies AND n_closing > 0)
        FROM judged, turn
        UNION ALL
        SELECT turn.step, {LISTING_COLUMNS_SQL}, turn.load_ts, NULL, true
        FROM load_rows s JOIN turn ON s.step = turn.step AND applies
        WHERE NOT EXISTS (FROM judged h WHERE h.id = s.id AND h.is_current))),
merged AS (
    SELECT * EXCLUDE (step) FROM states WHERE step = (SELECT count(*) FROM loads) AND is_current IS NOT NULL)"""


# Use after ``build_recursive_merge_sql``: ``numbered`` has every state's current rows, ``conflicts`` the failed steps.
CONFLICTS = f"""
numbered AS (SELECT *, row_number() OVER () AS version FROM states WHERE is_current),
conflicts AS (
    SELECT s.step FROM numbered h JOIN load_rows s ON s.step = h.step + 1 AND s.id = h.id AND {DETAILS_DIFFER}
    GROUP BY s.step, version HAVING count(*) > 1)"""

# An empty history. The recursion needs at least one row, so this has an all-null sentinel that ``merged`` filters out.
EMPTY_HISTORY = f"""
SELECT {LISTING_COLUMNS_SQL}, load_ts AS effective_start_date, load_ts AS effective_end_date, CAST(NULL AS BOOLEAN) AS is_current
FROM (SELECT 1) LEFT JOIN staged_events ON false"""

# ``facts`` joins ``current_rows`` to all matching event dimension rows by id and venue dimension rows by name.
FACTS = f"""
event_sets AS (SELECT DISTINCT {EVENT_COLUMNS_SQL} FROM current_rows WHERE id IS NOT NULL),
venue_sets AS (SELECT DISTINCT {VENUE_COLUMNS_SQL} FROM current_rows WHERE venue IS NOT NULL),
facts AS (
    SELECT c.promotor_id AS promotor_name, e.*, v.*
    FROM current_rows c LEFT JOIN event_sets e ON e.id = c.id LEFT JOIN venue_sets v ON v.venue = c.venue)"""

# ``sightings`` has the latest occurrence of each event id in the pages.
LATEST_SIGHTINGS = f"""{PAGE_EVENTS},
sightings AS (
    SELECT event ->> '$.id' AS id, event,
        event ->> '$.classifications[0].segment.name' AS event_type,
        event ->> '$.classifications[0].genre.name' AS genre
    FROM page_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_at DESC, page_id DESC, position DESC) = 1)"""

# The hour parsed from a landing object's name, or null if it is not a valid drop file name.
DROP_HOUR = """CASE WHEN regexp_full_match(object_name, '[0-9]{10}H_events[.]csv')
    THEN try_strptime(object_name[:10], '%Y%m%d%H') END"""
