"""Run streaming queries that write to a store with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from showledger.storage.parquet import ParquetTable
from showledger.storage.scratch import scratch_scope
from showledger.storage.store import Store


def run(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None = None
) -> None:
    """Process all available data and return, or run until stopped if given a trigger interval such as "5 minutes"."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_into_store(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[DataFrame], Mapping[str, ParquetTable]],
    every: str | None = None,
    after_each: Callable[[], None] | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch of ``stream_df`` and commit the updated tables it returns.

    Each commit records the batch ID. Spark replays a batch if the query stopped before checkpointing it as complete;
    the replay is detected by its ID and leaves the store unchanged.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.head.notes.get("batch_id", -1)
        if batch_id == last_batch_id + 1:
            with scratch_scope():
                store.commit(
                    f"batch {batch_id}",
                    replace=write_batch(batch_df),
                    notes={"batch_id": batch_id},
                )
        elif batch_id == last_batch_id:
            # Consume the replayed batch anyway: Spark only saves upstream operator state while the batch is read.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{store.root} is at batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        if after_each:
            after_each()

    run(
        stream_df.writeStream.outputMode("update").foreachBatch(commit_batch),
        f"{store.root}/checkpoint",
        every,
    )
