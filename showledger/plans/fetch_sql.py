"""DuckDB SQL equivalents of the ``fetch`` plans."""

from showledger.plans.common_sql import (
    LATEST_SIGHTINGS,
    PAGE_EVENTS,
    PAGE_TEXT,
    TYPED_VALUES,
)

LISTING_FROM_PAGES = f"WITH {PAGE_TEXT} SELECT * EXCLUDE (splits) FROM listing_text"

HORIZON_FILTER = f"""
WITH {PAGE_TEXT}
SELECT * FROM (
    SELECT page_id, position, id, name, {TYPED_VALUES["datetime"]} AS datetime,
        CAST(CAST(run_at AS DATE) + 28 AS TIMESTAMP) AS end_bound
    FROM listing_text t WHERE country = 'Netherlands')
WHERE datetime <= end_bound"""

FETCH_RUN_METRICS = f"""
WITH {PAGE_EVENTS}
SELECT run_at, count(*) AS n_pages, count(*) FILTER (NOT readable) AS n_unreadable,
    count(*) FILTER (readable AND len(events) = 0) AS n_empty, CAST(sum(len(events)) AS BIGINT) AS n_events,
    (SELECT count(*) FROM page_events e WHERE e.run_at = p.run_at AND (event ->> '$.id') IS NULL) AS n_null_ids,
    (SELECT count(DISTINCT event ->> '$.id') FROM page_events e WHERE e.run_at = p.run_at) AS n_ids,
    max(len(events)) AS max_page_events
FROM parsed_pages p GROUP BY run_at"""

PAGING_AUDIT = f"""
WITH {PAGE_EVENTS},
responses AS (SELECT *, coalesce(http_status = 200 AND readable, false) AS good FROM parsed_pages),
searches AS (
    SELECT run_at, search_id, min(page_number) FILTER (good AND len(events) = 0) AS end_page,
        max(page_number) AS last_page, coalesce(list(page_number) FILTER (good), []) AS fetched,
        count(*) FILTER (NOT good) AS n_failed
    FROM responses GROUP BY ALL)
SELECT run_at, search_id, end_page,
    len([n FOR n IN generate_series(1, coalesce(end_page, last_page)) IF n NOT IN fetched]) AS n_missing,
    len(list_distinct([n FOR n IN fetched IF len([m FOR m IN fetched IF m = n]) > 1])) AS n_repeated,
    n_failed, end_page IS NOT NULL AND n_missing = 0 AS complete
FROM searches"""

PAYLOAD_KEY_CENSUS = f"""
WITH RECURSIVE {PAGE_EVENTS},
nodes AS (
    SELECT run_at, page_id, position, CAST(NULL AS VARCHAR) AS path, event AS node FROM page_events
    UNION ALL
    SELECT run_at, page_id, position,
        CASE WHEN json_type(node) = 'OBJECT' THEN concat_ws('.', nodes.path, child.key) ELSE nodes.path END, child.value
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT run_at, path, count(DISTINCT (page_id, position)) AS n_events,
    n_events / (SELECT count(*) FROM page_events e WHERE e.run_at = nodes.run_at) AS share,
    min(run_at) OVER (PARTITION BY path) AS first_run_at
FROM nodes WHERE path IS NOT NULL GROUP BY run_at, path"""

ENRICHED_LISTING = f"""
WITH {LATEST_SIGHTINGS},
parts AS (
    SELECT *, event ->> '$.priceRanges[0].currency' AS currency,
        [p FOR p IN json_extract(event, '$.priceRanges[*]') IF (p ->> '$.currency') IS NOT DISTINCT FROM currency]
            AS prices,
        json_extract(event, '$._embedded.venues[*]') AS venues
    FROM sightings)
SELECT id, event ->> '$.name' AS name, event ->> '$.dates.status.code' AS status, event_type, genre, currency,
    list_min([CAST(p ->> '$.min' AS DOUBLE) FOR p IN prices]) AS min_price,
    list_max([CAST(p ->> '$.max' AS DOUBLE) FOR p IN prices]) AS max_price,
    CAST(len(venues) AS INTEGER) AS n_venues,
    list_aggregate([v ->> '$.name' FOR v IN venues], 'string_agg', ' | ') AS venue_names
FROM parts"""

TOP_EVENT_TYPES = f"""
WITH {LATEST_SIGHTINGS}
SELECT event_type, count(*) AS n_events, n_events / sum(n_events) OVER () AS share,
    CASE WHEN event_type IS NOT NULL
         THEN CAST(rank() OVER (PARTITION BY event_type IS NULL ORDER BY n_events DESC) AS INTEGER) END AS type_rank
FROM sightings GROUP BY event_type"""
