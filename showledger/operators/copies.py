"""Row replication based on a count column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PORTION = 100_000


def repeat_rows(rows: DataFrame, count: str, at_most: int | None = None) -> DataFrame:
    """Repeat each row the number of times given by column ``count``, then drop that column.

    Counts above ``PORTION`` are first split across tasks. That step is skipped if ``at_most``, a known upper bound
    on the counts, does not exceed ``PORTION``.
    """
    if at_most is None or at_most > PORTION:
        rows = rows.filter(F.col(count) <= PORTION).union(
            _split_large_counts(rows.filter(F.col(count) > PORTION), count)
        )
    return rows.withColumn(
        count, F.expr(f"explode(array_repeat(0, CAST({count} AS INT)))")
    ).drop(count)


def _split_large_counts(rows: DataFrame, count: str) -> DataFrame:
    # Set the partition count explicitly, because AQE would coalesce partitions this small.
    return (
        rows.withColumn("done", F.expr(f"explode(sequence(0, {count} - 1, {PORTION}))"))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "done"
        )
        .withColumn(count, F.expr(f"least({count} - done, {PORTION})"))
        .drop("done")
    )
