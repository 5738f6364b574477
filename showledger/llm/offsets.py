"""Running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_offset(
    df: DataFrame, keys: Sequence[str], weight: str, census: DataFrame | None = None
) -> DataFrame:
    """Add an ``offset`` column with the sum of the SQL expression ``weight`` over the preceding rows in each group.

    Rows are ordered by the ``lot`` column, a 64-bit hash. Its high bits split each group into buckets, a few per
    shuffle partition. One window runs over the rows in a bucket and another over the buckets in a group, so no window
    has to process all rows of a group. Pass ``census`` to compute the bucket totals from a DataFrame that has the same
    rows but is cheaper to read.
    """
    n_bits = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
    bucket = F.struct(*keys, F.shiftright("lot", 63 - n_bits).alias("span")).alias(
        "cell"
    )

    def with_preceding_frame(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    preceding_buckets = with_preceding_frame(
        Window.partitionBy(*(f"cell.{key}" for key in keys)).orderBy("cell.span")
    )
    preceding_rows = with_preceding_frame(Window.partitionBy("cell").orderBy("lot"))
    bucket_offsets = (
        (df if census is None else census)
        .groupBy(bucket)
        .agg(F.sum(F.expr(weight)).alias("total"))
        .select(
            "cell",
            F.coalesce(F.sum("total").over(preceding_buckets), F.lit(0)).alias(
                "offset"
            ),
        )
    )
    offset = F.col("offset") + F.coalesce(
        F.sum(F.expr(weight)).over(preceding_rows), F.lit(0)
    )
    return (
        df.select("*", bucket)
        .join(bucket_offsets, "cell")
        .withColumn("offset", offset)
        .drop("cell")
    )
