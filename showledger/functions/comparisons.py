"""SQL expressions for comparing two listings of the same event."""

from showledger.schemas import COORDINATES, TRACKED_COLUMNS

# SQL struct of all listing columns except the id. In struct comparisons, null equals null and NaN equals NaN.
DETAILS_STRUCT_SQL = f"struct({', '.join(TRACKED_COLUMNS)})"


def details_differ_sql(left: str, right: str) -> str:
    """Build a SQL predicate that is true if the details structs ``left`` and ``right`` differ in any field.

    Uses SQL three-valued logic, so a null never counts as a difference and the result may be null. Unlike in Spark's
    own comparison, NaN follows IEEE 754 and is not equal to itself.
    """
    not_equal = [f"{left}.{name} != {right}.{name}" for name in TRACKED_COLUMNS]
    both_nan = [
        f"(isnan({left}.{name}) AND isnan({right}.{name}))" for name in COORDINATES
    ]
    return f"({' OR '.join(not_equal + both_nan)})"
