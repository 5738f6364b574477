"""Shared output format for data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame


def unpivot_checks(*count_dfs: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames of violation counts into one (``check_name``, ``violations``) row per check."""
    unpivoted_dfs = (
        df.fillna(0).unpivot([], df.columns, "check_name", "violations")
        for df in count_dfs
    )
    return reduce(DataFrame.union, unpivoted_dfs)
