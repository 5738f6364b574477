"""Run a multi-step operator within the disk and memory footprint of its largest step."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from showledger.storage.scratch import materialize_with_cleanup

# Tasks process a few MB at a time. Arrow batches default to 64 MB, and both the JVM and Python hold copies.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "6m"}
# Delete each step's shuffle files as soon as its output is written, instead of waiting for garbage collection.
_LOW_FOOTPRINT_CONF = {
    **SMALL_BATCH_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply Spark settings that reduce disk and memory usage, and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key) for key in _LOW_FOOTPRINT_CONF}
    configure(spark, _LOW_FOOTPRINT_CONF)
    try:
        yield
    finally:
        configure(spark, previous_conf)


def configure(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)


def run_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` as a scratch table and delete its intermediate and shuffle files."""
    with frugally(spark):
        return materialize_with_cleanup(spark, build_df)
