"""Scratch space in the cluster's shared checkpoint folder."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from showledger.storage.files import FileSystem
from showledger.storage.parquet import Metrics, observe_metrics, write_parquet

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def scratch_path(spark: SparkSession) -> str:
    """An unused path below ``spark.checkpoint.dir`` or, where that is not set, in the session's warehouse folder."""
    sc = spark.sparkContext
    if not (
        base_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        base_dir = spark.conf.get("spark.sql.warehouse.dir")
        if base_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    return f"{base_dir.rstrip('/')}/showledger-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder, deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = scratch_path(spark)
    fs = FileSystem(spark, folder)
    fs.make_temporary_folder(folder)
    if stack := _cleanup_stack.get():
        stack.callback(fs.remove_temporary, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit. DataFrames backed by them must not be used afterwards."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(rows: DataFrame, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    return write_parquet(rows, f"{scratch_folder(spark)}/rows", options).read(spark)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Metrics]:
    """Materialize ``rows`` and compute ``aggregates`` over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return materialize(rows), observation.get


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete its intermediate scratch tables."""
    folder = scratch_folder(spark)
    with scratch_scope():
        return write_parquet(steps(), f"{folder}/rows").read(spark)
