"""DuckDB reference queries for ``cities``."""

PLACE_ROLLUP = """
SELECT CASE grouping(country, city, venue) WHEN 0 THEN 'venue' WHEN 1 THEN 'city' WHEN 3 THEN 'country'
       ELSE 'total' END AS grain,
    country, city, venue, count(DISTINCT id) AS n_events, count(DISTINCT promotor_id) AS n_promoters
FROM event_history WHERE is_current AND id IS NOT NULL AND venue != ''
GROUP BY ROLLUP (country, city, venue)"""

TOP_VENUES_PER_CITY = """
SELECT city, venue, count(DISTINCT id) AS n_events,
    CAST(rank() OVER (PARTITION BY city ORDER BY n_events DESC) AS INTEGER) AS venue_rank,
    n_events / sum(n_events) OVER (PARTITION BY city) AS share
FROM event_history WHERE is_current AND id IS NOT NULL AND city IS NOT NULL AND venue != ''
GROUP BY city, venue QUALIFY venue_rank <= 3"""

CITY_WEEKLY_TREND = """
WITH counts AS (
    SELECT city, date - CAST(dayofweek(date) AS INTEGER) AS week_start, count(DISTINCT id) AS n
    FROM event_history WHERE is_current AND id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT city, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS DATE) AS week_start
    FROM counts GROUP BY city)
SELECT city, week_start, coalesce(n, 0) AS n_events, n_events - lag(n_events) OVER in_time AS weekly_change,
    avg(n_events) OVER (in_time ROWS 3 PRECEDING) AS avg_4_weeks
FROM weeks LEFT JOIN counts USING (city, week_start)
WINDOW in_time AS (PARTITION BY city ORDER BY week_start)"""

PROMOTER_SHARE_BY_CITY = """
SELECT *, sum(share * share) OVER (PARTITION BY city) AS city_concentration
FROM (
    SELECT city, promotor_id AS promotor_name, count(DISTINCT id) AS n_events,
        count(DISTINCT nullif(venue, '')) AS n_venues, n_events / sum(n_events) OVER (PARTITION BY city) AS share
    FROM event_history WHERE is_current AND id IS NOT NULL AND city IS NOT NULL AND promotor_id IS NOT NULL
    GROUP BY city, promotor_id)"""
