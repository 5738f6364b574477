"""DuckDB SQL equivalents of the ``neighbours`` queries."""

# Exclude NaN explicitly: Parquet statistics omit it, so DuckDB may treat the range predicates as always true.
_HAS_VALID_COORDINATES = """abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT isnan(latitude + longitude)
    AND NOT (latitude = 0 AND longitude = 0)"""
# The haversine distance between a and b.
_DISTANCE_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2))))"""

VENUE_SCHEDULE_CLASHES = """
WITH bookings AS (
    SELECT DISTINCT id, venue, city, datetime FROM event_history WHERE is_current AND venue != '')
SELECT a.*, count(*) AS n_clashes
FROM bookings a JOIN bookings b ON a.venue = b.venue AND a.city = b.city AND a.id != b.id
    AND b.datetime > a.datetime - INTERVAL 120 MINUTES AND b.datetime < a.datetime + INTERVAL 120 MINUTES
GROUP BY ALL"""

NEARBY_SAME_DAY_EVENTS = f"""
WITH entries AS (
    SELECT DISTINCT id, date, latitude, longitude FROM event_history
    WHERE is_current AND id IS NOT NULL AND date IS NOT NULL AND {_HAS_VALID_COORDINATES})
SELECT a.*, count(*) FILTER (a.id != b.id AND {_DISTANCE_KM} <= 2) AS n_nearby,
    count(*) FILTER (a.id != b.id AND a.latitude = b.latitude AND a.longitude = b.longitude) AS n_same_spot
FROM entries a JOIN entries b ON a.date = b.date
GROUP BY ALL"""

VENUE_DISTRICTS = f"""
WITH RECURSIVE points AS (
    SELECT latitude, longitude, row_number() OVER (ORDER BY latitude, longitude) AS point
    FROM event_history WHERE is_current AND {_HAS_VALID_COORDINATES} GROUP BY latitude, longitude),
near AS MATERIALIZED (SELECT a.point, b.point AS other FROM points a, points b WHERE {_DISTANCE_KM} <= 0.5),
core AS (SELECT point FROM near GROUP BY point HAVING count(*) >= 4),
reached AS (
    SELECT point, point AS origin FROM core
    UNION
    SELECT other, origin FROM reached JOIN near USING (point) WHERE point IN (FROM core)),
labels AS (SELECT point, min(origin) AS origin FROM reached GROUP BY point)
SELECT p.latitude, p.longitude,
    CASE WHEN p.point IN (FROM core) THEN 'core' WHEN origin IS NULL THEN 'alone' ELSE 'border' END AS point_role,
    d.latitude AS district_latitude, d.longitude AS district_longitude
FROM points p LEFT JOIN labels ON labels.point = p.point LEFT JOIN points d ON d.point = origin"""
