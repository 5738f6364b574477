"""Surrogate keys."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.sources.tables import create_local_dataframe
from showledger.storage.scratch import materialize


def with_dense_key(df: DataFrame, key: str, after: int = 0) -> DataFrame:
    """Prepend a bigint column ``key`` with unique, consecutive values from ``after + 1`` to ``after + N``.

    A global ``row_number`` would move all rows to a single partition. Instead, the rows are written once and each
    key is the row's index within its file, offset by the row count of all earlier files. This needs only one count
    per file, with no sort or shuffle, and a retried task assigns the same keys.
    """
    indexed = materialize(df).select("*", "_metadata.file_name", "_metadata.row_index")
    row_counts = dict(sorted(indexed.groupBy("file_name").count().collect()))
    first_keys = accumulate(row_counts.values(), initial=after + 1)
    offsets = create_local_dataframe(
        df.sparkSession,
        zip(row_counts, first_keys),
        "file_name string, first_key bigint",
    )
    return indexed.join(offsets, "file_name").select(
        F.expr("first_key + row_index").alias(key), *df.columns
    )
