"""Top-row selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.operators.joins import lookup


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls sort lowest; remaining columns break ties.

    Uses an aggregate instead of a window so that each task partially aggregates its rows before the shuffle.
    """
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    top_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *tie_breakers)).alias("greatest")
    )
    return top_rows.selectExpr(
        *(name if name in keys else f"greatest.{name}" for name in df.columns)
    )


def with_rank_and_share(
    counts: DataFrame, group_keys: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``rank`` (1 plus the number of group rows with a higher ``count_col``) and ``share`` of the group total.

    The window runs over each group's distinct counts instead of its rows. Counts that sum to N have fewer than
    sqrt(2N) + 1 distinct values, so the window stays small regardless of group size or the number of ties.
    """
    window = Window.partitionBy(*group_keys).orderBy(F.desc(count_col))
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_counts = (
        counts.groupBy(*group_keys, count_col)
        .agg(F.count("*").alias("n_tied"))
        .select(
            *group_keys,
            count_col,
            (F.coalesce(F.sum("n_tied").over(preceding_frame), F.lit(0)) + 1)
            .cast("int")
            .alias("rank"),
            (
                F.col(count_col)
                / F.sum(F.col(count_col) * F.col("n_tied")).over(full_frame)
            ).alias("share"),
        )
    )
    return lookup(counts, ranked_counts, [*group_keys, count_col], "inner")
