"""Range predicates for data skipping on tables sorted by one column.

Parquet pushdown reduces a long IN list to its min and max, but evaluates each of several ranges separately. These
predicates may also match values between the requested ones, so use them only to prefilter for a join or exact filter.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RANGES = 128


def covering_ranges(
    values: Iterable[int], max_ranges: int = MAX_RANGES
) -> list[tuple[int, int]]:
    """Return up to ``max_ranges`` inclusive ranges that cover all ``values`` and as few other integers as possible."""
    if not (values := sorted(set(values))):
        return []
    gaps = [(values[i] - values[i - 1], i) for i in range(1, len(values))]
    splits = sorted(
        i for width, i in sorted(gaps, reverse=True)[: max_ranges - 1] if width > 1
    )
    return [
        (values[start], values[end - 1])
        for start, end in zip([0, *splits], [*splits, len(values)])
    ]


def in_numbers(column: str, values: Iterable[int]) -> Column:
    """Build a range predicate on an integer column that covers all ``values``."""
    return _any_of(
        f"{column} >= {first} AND {column} <= {last}"
        for first, last in covering_ranges(values)
    )


def month_number(column: str) -> Column:
    """Convert a date column to the number of months since January of year 0."""
    return 12 * F.year(column) + F.month(column) - 1


def in_months(column: str, months: Iterable[int]) -> Column:
    """Build a range predicate on a date column that covers all ``months``, given as ``month_number`` values."""

    def month_start(month: int) -> str:
        return f"make_date({month // 12}, {month % 12 + 1}, 1)"

    ranges = covering_ranges(months)
    return _any_of(
        f"{column} >= {month_start(first)} AND {column} < {month_start(last + 1)}"
        for first, last in ranges
    )


def _any_of(conditions: Iterable[str]) -> Column:
    return F.expr(" OR ".join(conditions) or "false")
