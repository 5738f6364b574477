"""DuckDB reference queries for ``dashboard``."""

from showledger.plans.common_sql import (
    CURRENT_ROWS,
    EMPTY_HISTORY,
    FACTS,
    RUN_LOADS,
    build_recursive_merge_sql,
)

_VENUE_CITY = "SELECT venue, city, count(*) AS n_events FROM facts WHERE venue != '' GROUP BY venue, city"
_WEEKLY = "SELECT CAST(strftime(date, '%U') AS BIGINT) AS week, count(*) AS n_events FROM facts GROUP BY week"
_BOTH_REPORTS = f"""
SELECT 'venue_city' AS report, venue, city, CAST(NULL AS BIGINT) AS week, n_events FROM ({_VENUE_CITY})
UNION ALL SELECT 'weekly', NULL, NULL, week, n_events FROM ({_WEEKLY})"""

PAGES_TO_DASHBOARD = f"""
WITH RECURSIVE {RUN_LOADS}, {build_recursive_merge_sql(EMPTY_HISTORY)},
current_rows AS (SELECT * FROM merged WHERE is_current), {FACTS} {_BOTH_REPORTS}"""

DASHBOARD_REFRESH = f"WITH {CURRENT_ROWS}, {FACTS} {_BOTH_REPORTS}"

VENUE_CITY_COUNTS = f"WITH {CURRENT_ROWS}, {FACTS} {_VENUE_CITY}"

WEEKLY_COUNTS = f"WITH {CURRENT_ROWS}, {FACTS} {_WEEKLY}"

TOP_VENUES = f"""
WITH {CURRENT_ROWS}, {FACTS}
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, venue, city NULLS FIRST) AS INTEGER) AS venue_rank, *
FROM ({_VENUE_CITY}) QUALIFY venue_rank <= 10"""

NEXT_30_DAYS_COUNT = """
SELECT count(DISTINCT id) AS n_events FROM event_history
WHERE is_current AND country = 'Netherlands' AND date BETWEEN DATE '2024-03-10' AND DATE '2024-04-09'"""

FACT_FANOUT_AUDIT = f"""
WITH {CURRENT_ROWS}, {FACTS}
SELECT venue, count(*) AS n_details, (SELECT count(*) FROM current_rows c WHERE c.venue = v.venue) AS n_rows,
    (SELECT count(*) FROM facts f WHERE f.venue = v.venue) AS n_facts
FROM venue_sets v GROUP BY venue HAVING n_details > 1"""
