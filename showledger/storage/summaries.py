"""Materialized aggregates of the history, refreshed incrementally from its change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from showledger.storage.history import HistoryTable
from showledger.storage.upserts import UpsertTable


def refresh_summary(
    history: HistoryTable,
    table: UpsertTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate unprocessed history changes, upsert the result into ``table`` and return the refreshed table.

    ``aggregate`` receives listings with ``changed_at`` and a signed row count ``n`` (positive for opened, negative for
    closed). A full refresh runs only the first time, or when a rewrite has made the change feed unavailable.
    """
    store = table.store
    processed_commit = store.head.notes.get("history_commit", 0)
    latest_commit = history.store.head.number
    if processed_commit != latest_commit:
        changes = history.changes_since(processed_commit)
        if changes is None:
            updated = {table.name: store.write(aggregate(history.all_changes()))}
        else:
            updated = table.upserted(aggregate(changes))
        store.commit(
            "follow history", replace=updated, notes={"history_commit": latest_commit}
        )
    return table.read()
