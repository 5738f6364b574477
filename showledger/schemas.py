"""Explicit column and type definitions. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
# Timestamps are stored as UTC wall-clock values, so no result depends on the session's time zone.
INSTANT = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# ``time`` is a string (HH:mm:ss) because Spark's CSV source has no time type; it compares and sorts chronologically.
EVENT = build_schema(
    id=TEXT,
    name=TEXT,
    url=TEXT,
    date=DateType(),
    time=TEXT,
    timezone=TEXT,
    datetime=INSTANT,
)
VENUE = build_schema(
    venue=TEXT,
    city=TEXT,
    country=TEXT,
    postal_code=TEXT,
    latitude=DoubleType(),
    longitude=DoubleType(),
    address=TEXT,
)
# ``promotor_id`` holds the promoter's name; the spelling is kept for compatibility with existing drops and tables.
LISTING = build_schema(EVENT, VENUE, promotor_id=TEXT)
HISTORY = build_schema(
    LISTING,
    effective_start_date=INSTANT,
    effective_end_date=INSTANT,
    is_current=BooleanType(),
)

EVENT_COLUMNS = tuple(EVENT.names)
VENUE_COLUMNS = tuple(VENUE.names)
LISTING_COLUMNS = tuple(LISTING.names)
HISTORY_COLUMNS = tuple(HISTORY.names)
# The columns whose changes the history tracks: all but the business key.
TRACKED_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "id")
TEXT_COLUMNS = tuple(field.name for field in LISTING if field.dataType == TEXT)
COORDINATES = ("latitude", "longitude")

INPUT_TABLES = {
    "listing_pages": build_schema(
        page_id=LongType(),
        run_at=INSTANT,
        search_id=LongType(),
        page_number=IntegerType(),
        fetched_at=INSTANT,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "landing_objects": build_schema(
        object_name=TEXT, created_at=INSTANT, header_line=TEXT
    ),
    "drop_records": build_schema(
        record_id=LongType(), object_name=TEXT, record_text=TEXT
    ),
    "staged_events": build_schema(
        build_schema(row_id=LongType(), load_ts=INSTANT), LISTING
    ),
    "event_history": HISTORY,
    "event_type_labels": build_schema(id=TEXT, event_type=TEXT),
}
