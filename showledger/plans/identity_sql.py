"""DuckDB SQL equivalents of the ``identity`` queries."""


def _normalize_text(column: str) -> str:
    return f"regexp_replace(trim(lower({column}), ' '), ' +', ' ', 'g')"


# Connected components: ``labels`` maps each node in ``memberships`` (node, key) to the smallest node reachable
# through shared keys.
_LABELS = """
links AS MATERIALIZED (SELECT DISTINCT a.node, b.node AS other FROM memberships a JOIN memberships b USING (key)),
reached AS (
    SELECT node, node AS origin FROM memberships
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other),
labels AS (SELECT node, min(origin) AS origin FROM reached GROUP BY node)"""

# DuckDB computes edit distance on bytes, so each distinct character in a pair is first mapped to a single byte.
VENUE_NAME_NEAR_MATCHES = f"""
WITH names AS (
    SELECT DISTINCT city, venue, string_split({_normalize_text("venue")}, '') AS letters
    FROM event_history WHERE {_normalize_text("venue")} != ''),
pairs AS (
    SELECT a.city, a.venue AS venue_a, b.venue AS venue_b, a.letters AS one, b.letters AS other,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM names a JOIN names b ON a.city = b.city AND a.venue < b.venue)
SELECT city, venue_a, venue_b,
    CAST(levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN one], ''),
                     array_to_string([chr(list_position(alphabet, c)) FOR c IN other], '')) AS INTEGER) AS distance
FROM pairs WHERE distance <= 2"""

VENUE_IDENTITY_GROUPS = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT venue, city, postal_code, address, row_number() OVER (ORDER BY venue, city) AS node
    FROM event_history WHERE city IS NOT NULL AND trim(venue, ' ') != '' GROUP BY venue, city, postal_code, address),
memberships AS (
    SELECT node, ['name', {_normalize_text("venue")}, {_normalize_text("city")}] AS key FROM entries
    UNION ALL SELECT node, ['address', postal_code, address] FROM entries WHERE postal_code != '' AND address != ''),
{_LABELS}
SELECT e.* EXCLUDE (node), g.venue AS group_venue, g.city AS group_city,
    count(*) OVER (PARTITION BY origin) AS group_size
FROM entries e JOIN labels ON labels.node = e.node JOIN entries g ON g.node = origin"""

DUPLICATE_EVENT_GROUPS = f"""
WITH RECURSIVE listed AS (SELECT * FROM event_history WHERE is_current AND id IS NOT NULL),
memberships AS (
    SELECT id AS node, ['id', id] AS key FROM listed
    UNION SELECT id, ['url', split_part(url, '?', 1)] FROM listed WHERE split_part(url, '?', 1) != ''
    UNION SELECT id, ['show', trim(lower(name), ' '), venue, CAST(datetime AS VARCHAR)] FROM listed
        WHERE name IS NOT NULL AND venue != '' AND datetime IS NOT NULL),
{_LABELS}
SELECT node AS id, origin AS group_id, count(*) OVER (PARTITION BY origin) AS group_size FROM labels"""
