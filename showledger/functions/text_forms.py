"""Canonical string formats for the typed listing columns in pages and file drops.

Spark's casts are far more lenient ("2024-3", "1e5", " 52.1 "), which would let a corrupt file drop into the history.
A value is therefore cast only if it matches the format exactly; the cast then rejects invalid dates like 30 February.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.schemas import COORDINATES, LISTING, LISTING_COLUMNS

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_COORDINATE_PATTERN = "-?[0-9]+(?:[.][0-9]+)?"

FORMAT_PATTERNS = {
    "date": _DATE_PATTERN,
    "time": _TIME_PATTERN,
    "datetime": f"{_DATE_PATTERN}T{_TIME_PATTERN}Z",
    "latitude": _COORDINATE_PATTERN,
    "longitude": _COORDINATE_PATTERN,
}


def parse_listing_column(column: str) -> Column:
    """Parse a string listing column to its schema type. Empty or malformed values become null."""
    if column not in FORMAT_PATTERNS:
        return F.expr(f"nullif({column}, '')")
    # Strip the trailing Z, or Spark would look up a time zone for every row only to ignore it.
    text = f"substring({column}, 1, 19)" if column == "datetime" else column
    dtype = LISTING[column].dataType.simpleString()
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A{FORMAT_PATTERNS[column]}\z' THEN try_cast({text} AS {dtype}) END"
    )


def to_text_sql(column: str, value: str) -> str:
    """Build SQL that renders ``value`` in the format of listing column ``column``. Coordinates get six decimals."""
    if column in COORDINATES:
        return f"if({value} IS NULL, NULL, format_string('%.6f', {value}))"
    if column == "datetime":
        return f"regexp_replace(CAST({value} AS STRING), ' ([0-9:]+).*', 'T$1Z')"
    return f"CAST({value} AS STRING)"


def cast_listing_columns(df: DataFrame) -> DataFrame:
    """Cast the 15 string columns to their schema types; empty strings become null.

    For each column with a format, ``bad_<column>`` holds the raw value if it fails to parse. ``problem`` lists those
    columns, as in "bad date, bad latitude", and is null if there are none.
    """
    typed_cols = {name: parse_listing_column(name) for name in LISTING_COLUMNS}
    raw_cols = {
        f"bad_{name}": F.expr(f"nullif({name}, '')") for name in FORMAT_PATTERNS
    }
    invalid_cols = {
        f"bad_{name}": F.expr(f"if({name} IS NULL, bad_{name}, NULL)")
        for name in FORMAT_PATTERNS
    }
    errors_sql = ", ".join(
        f"if(bad_{name} IS NULL, NULL, 'bad {name}')" for name in FORMAT_PATTERNS
    )
    error_message = F.expr(f"nullif(concat_ws(', ', {errors_sql}), '')")
    return (
        df.withColumns(typed_cols | raw_cols)
        .withColumns(invalid_cols)
        .withColumn("problem", error_message)
    )
