"""Run a corpus pipeline with checkpoints, so an interrupted run resumes after its last completed stage."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.steps import frugally
from showledger.llm.tables import read_documents
from showledger.sources.tables import create_local_dataframe, table_path
from showledger.storage.files import FileSystem
from showledger.storage.parquet import observe_metrics
from showledger.storage.scratch import scratch_folder, scratch_scope
from showledger.storage.store import Store

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the ``documents`` table through the stages. Each output is written as Parquet and read by the next stage.

    Outputs are checkpointed in ``work_dir``, or in scratch space by default. A later run reuses them for the leading
    stages whose names and order match, unless an input table's size or modification time has changed. Stages are
    identified by name only, so rename a stage when you change its logic.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("every stage needs a name of its own")
    store = Store(spark, work_dir or scratch_folder(spark))
    input_metadata = _get_input_metadata(spark, data_dir)
    completed = (
        store.head.notes["stages"]
        if store.head.notes.get("inputs") == input_metadata
        else []
    )
    docs = read_documents(spark, data_dir)
    for index, (name, stage) in enumerate(stages):
        if index == len(completed) or completed[index][0] != name:
            with frugally(spark), scratch_scope():
                output_df = stage(spark, docs, data_dir)
                output_df, metrics = observe_metrics(
                    output_df,
                    n_rows=F.count("*"),
                    n_bytes=F.sum(F.octet_length("text")),
                )
                written = store.write(output_df)
            completed = [
                *completed[:index],
                [name, metrics.get["n_rows"], metrics.get["n_bytes"] or 0],
            ]
            store.commit(
                name,
                replace={name: written},
                notes={"inputs": input_metadata, "stages": completed},
            )
            log.info(
                "stage %s gave %d row(s) with %d byte(s) of text", *completed[index]
            )
        docs = store.read(name)
    return docs


def stage_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Return each completed ``stage`` in order, with its output row count (``n_rows``) and text size (``n_bytes``)."""
    completed = Store(spark, work_dir).head.notes.get("stages", [])
    return create_local_dataframe(
        spark, completed, "stage string, n_rows bigint, n_bytes bigint"
    )


def _get_input_metadata(spark: SparkSession, data_dir: str) -> dict[str, list]:
    fs = FileSystem(spark, data_dir)
    paths = filter(fs.exists, (table_path(data_dir, name) for name in _INPUT_TABLES))
    return {
        fs.absolute(path): [fs.size(path), str(fs.modified_at(path))] for path in paths
    }
