"""Skew-tolerant joins, used wherever a hot key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.storage.scratch import materialize_with_metrics

# Hot key threshold: the maximum number of rows per key that may be compared pairwise in a single task.
CROWD = 256
# Target number of output rows per task in a fan-out join.
LANE_ROWS = 1_000_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup_df``, which has few rows per key, using null-safe equality.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` if its measured size is small enough. Otherwise,
    adaptive query execution (AQE) splits skewed partitions across tasks, but only if both sides come directly from
    a shuffle and the next operator does not rely on the join's partitioning. A plain join that reads from or feeds
    an aggregate on the same key loses this optimization. Null-safe equality partitions by expressions derived from
    the keys, which no adjacent operator shares, so skew handling still applies.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    keys_match = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    join_condition = keys_match if condition is None else keys_match & condition
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup_nullable_key(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Run a left ``lookup`` against a table that has no null keys.

    Rows with a null key cannot match, so they are salted to avoid skew. The salt is a hash of the ``spread_by``
    columns, or of all columns by default.
    """
    salt = F.when(F.isnull(key), F.xxhash64(*(spread_by or df.columns))).otherwise(0)
    lookup_salt = F.isnull(key).cast("bigint")
    return lookup(
        df.withColumn("lane", salt),
        lookup_df.withColumn("lane", lookup_salt),
        [key, "lane"],
    ).drop("lane")


def fan_out(
    df: DataFrame, lookup_df: DataFrame, key: str, census: DataFrame
) -> DataFrame:
    """Run a left ``lookup`` against a table that may have many rows for a hot key.

    AQE detects skew from a join's input size, so it misses skew caused by fan-out. The output size per key is
    therefore computed up front from the row keys in ``census``. Keys with too much output, including null, are
    salted: their rows are hashed into buckets and their ``lookup_df`` rows are replicated to every bucket.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = census.selectExpr(key, "1 AS n_rows", "0 AS n_matches").union(
        lookup_df.selectExpr(key, "0", "1")
    )
    n_salts = F.expr(
        f"least({n_partitions}, ceil(sum(n_rows) / {LANE_ROWS} * greatest(sum(n_matches), 1))) AS n_lanes"
    )
    hot_keys, metrics = materialize_with_metrics(
        counts.groupBy(key).agg(n_salts).filter("n_lanes > 1"), n=F.count("*")
    )
    if not metrics["n"]:
        return lookup(df, lookup_df, [key])
    salted = lookup(df, hot_keys, [key]).withColumn(
        "lane", F.pmod(F.xxhash64(*df.columns), "n_lanes")
    )
    replicated = lookup(lookup_df, hot_keys, [key]).withColumn(
        "lane", F.expr("explode_outer(sequence(0, n_lanes - 1))")
    )
    # Set the partition count explicitly, because AQE would coalesce partitions this small.
    left = (
        salted.drop("n_lanes")
        .withColumn("route", F.struct(key, "lane"))
        .repartition(n_partitions, "route")
    )
    right = replicated.withColumn("route", F.struct(key, "lane")).drop(
        key, "lane", "n_lanes"
    )
    return left.join(right, "route", "left").drop("route", "lane")
