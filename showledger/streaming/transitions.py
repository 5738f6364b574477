"""Stateful change detection per id, with a cost independent of the number of ids already seen."""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def detect_transitions(stream_df: DataFrame) -> DataFrame:
    """Emit ``id``, the new ``rank``, ``old`` and ``new`` whenever the ``value`` of an id's highest-ranked row changes.

    ``stream_df`` must have a string ``id``, a struct ``value`` and the bigint arrays ``turn`` and ``rank``, all
    non-null. Within a micro-batch, rows are processed in ``turn`` order, and a row becomes current for its id if its
    ``rank`` exceeds all previous ones. ``old`` is null for an id's first row. The current rows are kept in Spark's
    state store.

    A stateful operator shuffles all rows for an id to one task. To limit skew, each task first drops the rows that are
    superseded within its own partition, which leaves few rows even for a hot key.

    Spark builds a pandas Series per column for every id, which costs far more than processing the id's few rows. The
    other fields are therefore packed into one column as two lines of JSON: ``turn`` and ``rank``, then ``value``.
    """
    change_columns = pd.Index(["id", "rank", "old", "new"])

    def parse_row(key: str, payload: str) -> tuple:
        order_json, value = payload.split("\n")
        sort_key, rank = json.loads(order_json)
        return key, sort_key, rank, value, payload

    def select_candidates(
        existing_rows: Iterable[tuple], pdf: pd.DataFrame
    ) -> list[tuple]:
        new_rows = [parse_row(key, payload) for key, payload in pdf.to_numpy().tolist()]
        candidates, running_max = [], None
        for key, sort_key, rank, value, payload in sorted([*existing_rows, *new_rows]):
            if running_max is None or (key, rank) > running_max:
                candidates.append((key, sort_key, rank, value, payload))
                running_max = key, rank
        return candidates

    def prefilter_partition(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdf_iter:
            has_duplicate_id = pdf.duplicated("id", keep=False)
            candidates = [
                (key, payload)
                for key, *_, payload in select_candidates([], pdf[has_duplicate_id])
            ]
            yield pdf[~has_duplicate_id]
            yield pd.DataFrame(candidates, columns=pdf.columns)

    def update_state(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        candidates, changes = [], []
        for pdf in pdf_iter:
            candidates = select_candidates(candidates, pdf)
        current_rank, current_value = state.get if state.exists else ([], None)
        for key, _, rank, value, _ in candidates:
            if rank > list(current_rank):
                if value != current_value:
                    changes.append((key, rank, current_value, value))
                current_rank, current_value = rank, value
        state.update((current_rank, current_value))
        if changes:
            # Pass an array, an explicit dtype and a prebuilt column index to skip pandas type inference.
            yield pd.DataFrame(
                np.array(changes, dtype=object), columns=change_columns, dtype=object
            )

    value_type = stream_df.schema["value"].dataType
    json_df = stream_df.selectExpr(
        "id", r"to_json(array(turn, rank)) || '\n' || to_json(value) AS row"
    )
    diff_df = (
        json_df.mapInPandas(prefilter_partition, json_df.schema.simpleString())
        .groupBy("id")
        .applyInPandasWithState(
            update_state,
            outputStructType="id string, rank array<bigint>, old string, new string",
            stateStructType="rank array<bigint>, value string",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return diff_df.withColumns(
        {name: F.from_json(name, value_type) for name in ("old", "new")}
    )
