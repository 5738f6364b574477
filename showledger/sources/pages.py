"""Parse raw search responses: JSON pages with an array of events under ``_embedded.events``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.schemas import LISTING_COLUMNS

# DDL type of each top-level event field used by any job. A job parses only the fields it requests.
EVENT_KEYS = {
    "id": "string",
    "name": "string",
    "url": "string",
    "dates": """struct<
        start: struct<localDate: string, localTime: string, dateTime: string>,
        timeZone: string,
        status: struct<code: string>>""",
    "_embedded": """struct<venues: array<struct<
        name: string,
        city: struct<name: string>,
        country: struct<name: string>,
        postalCode: string,
        location: struct<latitude: string, longitude: string>,
        address: struct<line1: string>>>>""",
    "promoter": "struct<name: string>",
    "classifications": "array<struct<segment: struct<name: string>, genre: struct<name: string>>>",
    "priceRanges": "array<struct<currency: string, min: double, max: double>>",
}

# Path to each listing column within an event; integers are array indices. Only the first venue is used.
_VENUE = ("_embedded", "venues", 0)
LISTING_PATHS = {
    "id": ("id",),
    "name": ("name",),
    "url": ("url",),
    "date": ("dates", "start", "localDate"),
    "time": ("dates", "start", "localTime"),
    "timezone": ("dates", "timeZone"),
    "datetime": ("dates", "start", "dateTime"),
    "venue": (*_VENUE, "name"),
    "city": (*_VENUE, "city", "name"),
    "country": (*_VENUE, "country", "name"),
    "postal_code": (*_VENUE, "postalCode"),
    "latitude": (*_VENUE, "location", "latitude"),
    "longitude": (*_VENUE, "location", "longitude"),
    "address": (*_VENUE, "address", "line1"),
    "promotor_id": ("promoter", "name"),
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def event_value(*path: str | int) -> Column:
    """Return the value at ``path`` in ``event``, or null if a field is missing or null or an index is out of bounds."""
    expr = "event"
    for segment in path:
        expr = (
            f"get({expr}, {segment})"
            if isinstance(segment, int)
            else f"{expr}.{segment}"
        )
    return F.expr(expr)


def event_schema(keys: Iterable[str]) -> str:
    """Return the event's DDL schema, pruned to the given top-level keys."""
    return f"struct<{', '.join(f'{key}: {EVENT_KEYS[key]}' for key in dict.fromkeys(keys))}>"


def listing_event_schema(columns: Sequence[str] = LISTING_COLUMNS) -> str:
    """Return the event schema needed to extract the given listing columns."""
    return event_schema(LISTING_PATHS[name][0] for name in columns)


def parse_pages(pages_df: DataFrame, event_ddl: str) -> DataFrame:
    """Add ``readable`` (the body is exactly one JSON object) and ``events`` (empty if the page has none).

    ``event_ddl`` is the array's element type: a schema from ``event_schema``, or "string" for raw JSON.
    """
    parsed = F.col("parsed")
    events = _get_page(parsed)["_embedded"]["events"]
    if event_ddl != "string":
        # A single non-object element nulls the typed array; only then fall back to parsing each element separately.
        raw_events = _get_page(_parse_body("string"))["_embedded"]["events"]
        events = F.coalesce(
            events,
            F.transform(
                raw_events, lambda event_json: F.from_json(event_json, event_ddl)
            ),
        )
    # Spark keeps parsing after a type mismatch, but also after a syntax error inside a declared field. If the record
    # is flagged as corrupt, reparse it with no page fields declared to distinguish the two.
    is_readable = _is_complete_json(parsed) & (
        parsed["trouble"].isNull() | _is_complete_json(_parse_body())
    )
    return (
        pages_df.withColumn("parsed", _parse_body(event_ddl))
        .withColumn("readable", is_readable)
        .withColumn("events", F.coalesce(F.when(F.col("readable"), events), F.array()))
        .drop("parsed")
    )


def explode_pages(pages_df: DataFrame, event_ddl: str) -> DataFrame:
    """Return one row per ``event`` with its 1-based ``position``. A page with no events yields one row with both null.

    The body is kept as ``unreadable_body`` only for pages that are not ``readable``.
    """
    unreadable_body = F.expr("if(readable, NULL, body)")
    parsed_df = (
        parse_pages(pages_df, event_ddl)
        .withColumn("unreadable_body", unreadable_body)
        .drop("body")
    )
    exploded_df = parsed_df.select(
        "*", F.posexplode_outer("events").alias("position", "event")
    ).drop("events")
    return exploded_df.withColumn("position", F.expr("position + 1"))


def extract_page_events(pages_df: DataFrame, event_ddl: str) -> DataFrame:
    """Return the page columns, ``position`` and ``event`` for each event on a readable page, keeping duplicates."""
    # An inner explode would make Spark add a filter for empty arrays, which parses every body a second time.
    return (
        explode_pages(pages_df, event_ddl)
        .filter("position IS NOT NULL")
        .drop("readable", "unreadable_body")
    )


def with_listing_text(
    events_df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Replace the ``event`` column with listing columns, as unvalidated strings."""
    return events_df.withColumns(
        {name: event_value(*LISTING_PATHS[name]) for name in columns}
    ).drop("event")


def flatten_pages(
    pages_df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Flatten readable pages to one row per event: page columns, ``position`` and listing columns as strings."""
    return with_listing_text(
        extract_page_events(pages_df, listing_event_schema(columns)), columns
    )


def _parse_body(event_ddl: str | None = None) -> Column:
    # from_json ignores anything after the first value. To detect trailing content, wrap the body in an array and
    # append a sentinel, which is the second element only if the body is exactly one JSON value.
    wrapped = F.expr(
        """concat('{"values":[', body, ',{"end_marker":', octet_length(body), '}]}')"""
    )
    page_fields = f"_embedded: struct<events: array<{event_ddl}>>," if event_ddl else ""
    return F.from_json(
        wrapped,
        f"values array<struct<{page_fields} end_marker: int>>, trouble string",
        _STRICT_JSON,
    )


def _get_page(parsed: Column) -> Column:
    return F.get(parsed["values"], 0)


def _is_complete_json(parsed: Column) -> Column:
    return _get_page(parsed).isNotNull() & F.get(parsed["values"], 1)[
        "end_marker"
    ].eqNullSafe(F.octet_length("body"))
