"""Compact the listings of skewed event ids so that the merge comparison stays linear."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.operators.joins import lookup
from showledger.schemas import TRACKED_COLUMNS
from showledger.storage.scratch import materialize, materialize_with_metrics

MAX_STAND_INS = 2 * len(TRACKED_COLUMNS) + 2


def stand_ins(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each skewed key's distinct ``details`` and their ``copies`` to a few representative rows.

    The merge only checks whether zero, one or multiple rows of a load conflict with a given listing, and the
    representative rows give exactly the same result as the full set. There are typically three per key, and at most
    ``MAX_STAND_INS``.

    If any row conflicts with the listing in a column, so does the row with that column's minimum or maximum. Once
    those extreme rows are separated out, a conflict in the remaining rows always means "multiple", and their min/max
    bounds are enough to detect it. A column whose remaining values differ conflicts with every value, so it can be
    set to null in the extreme rows, which lets most of them be deduplicated.
    """
    listings = listings.select(*keys, "details", "copies")
    skewed_keys = listings.groupBy(*keys).count().filter(F.col("count") > MAX_STAND_INS)
    skewed_keys, metrics = materialize_with_metrics(skewed_keys, n=F.count("*"))
    if not metrics["n"]:
        return listings
    skewed_rows = lookup(listings, skewed_keys, keys, "semi")
    extreme_rows = materialize(_get_rows_with_extremes(skewed_rows, keys))
    remaining_rows = lookup(skewed_rows, extreme_rows, [*keys, "details"], "anti")
    bounds = materialize(
        remaining_rows.groupBy(*keys).agg(
            _aggregate_extremes("min").alias("low"),
            _aggregate_extremes("max").alias("high"),
        )
    )

    masked_columns = (
        F.expr(f"if(low.{name} != high.{name}, NULL, details.{name}) AS {name}")
        for name in TRACKED_COLUMNS
    )
    compacted_extremes = (
        lookup(extreme_rows, bounds, keys)
        .groupBy(*keys, F.struct(*masked_columns))
        .sum("copies")
    )
    bound_rows = bounds.selectExpr(*keys, "stack(2, low, 2L, high, 2L)")
    return (
        lookup(listings, skewed_keys, keys, "anti")
        .union(compacted_extremes)
        .union(bound_rows)
    )


def _get_rows_with_extremes(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregates = [
        agg_func(F.struct("details", "copies"), f"details.{name}")
        for name in TRACKED_COLUMNS
        for agg_func in (F.min_by, F.max_by)
    ]
    per_key = listings.groupBy(*keys).agg(
        F.array_compact(F.array(*aggregates)).alias("holders")
    )
    return per_key.select(*keys, F.inline("holders")).distinct()


def _aggregate_extremes(agg_name: str) -> Column:
    return F.struct(
        *(F.expr(f"{agg_name}(details.{name}) AS {name}") for name in TRACKED_COLUMNS)
    )
