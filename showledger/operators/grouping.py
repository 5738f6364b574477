"""Helpers for grouping by many columns and for pre-filtering the rows that need it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.operators.joins import lookup


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate like ``groupBy(*keys).agg(...)``, using one struct key: about twice as fast for many string keys."""
    return (
        df.groupBy(F.struct(*keys).alias("packed"))
        .agg(*aggregates)
        .select("packed.*", "*")
        .drop("packed")
    )


def select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like ``select(*columns).distinct()``, with the same struct optimization as ``aggregate_by``."""
    return df.select(F.struct(*columns).alias("packed")).distinct().select("packed.*")


def hash_columns(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``, intended only for counting distinct value combinations per key."""
    # Spark's hash skips nulls, so add null flags to distinguish which column is null.
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def filter_groups(df: DataFrame, keys: Sequence[str], condition: str) -> DataFrame:
    """Return the rows of groups that satisfy an aggregate ``condition``, such as "count(*) > 1".

    Most ids have a single row. Filtering them out using a few narrow columns avoids nearly all downstream work.
    """
    matching_keys = (
        df.groupBy(*keys).agg(F.expr(condition).alias("is_wanted")).filter("is_wanted")
    )
    return lookup(df, matching_keys, keys, "semi")
