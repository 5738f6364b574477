"""Exact deduplication of long substrings, with the same result as a suffix array over the whole corpus.

That array would not fit in one task, so the work is split into independent parts. A window is a substring of the
minimum length, and equal windows fall in segments with the same anchor. Segments whose anchor occurs only once cannot
contain duplicates. Identical segments are deduplicated, keeping the earliest. The rest are sorted by anchor into
blocks, and each block's Burrows-Wheeler transform identifies its equal windows. Hashes are only used to co-locate
candidates, never to decide equality.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showledger.llm.anchors import split_segments
from showledger.llm.arrays import (
    counts_to_bounds,
    byte_lengths,
    to_list_array,
    slice_by_size,
    run_starts,
    expand_counts,
)
from showledger.llm.burrows_wheeler import rank_substrings
from showledger.llm.rows import (
    KEY,
    DOC_KEY_SCHEMA,
    to_keyed_rows,
    to_keyed_texts,
    text_or_empty,
    unpack_rows,
)
from showledger.llm.shared_keys import SharedKeyPredicate, map_with_shared_keys
from showledger.llm.steps import run_with_cleanup
from showledger.operators.joins import lookup
from showledger.storage.scratch import materialize

_RUN_FIELDS = [*KEY, "start", "n_windows"]
_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, start bigint, n_windows bigint"
# Small enough for the transform of one block to fit in the CPU cache.
_BLOCK_BYTES = 1 << 17


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 100, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-byte substring that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Matches may
    overlap, never cross documents, and are evaluated against the original input. Adds ``removed``, the maximal removed
    spans as ``start`` and ``end`` UTF-8 byte offsets, and ``kept``, the remaining bytes. ``kept`` is binary because a
    span may end in the middle of a character. A skewed anchor with more than ``max_anchor_bytes`` of distinct segments,
    such as one at the edge of a licence notice, is too large for one block. Its windows are distributed individually
    across all tasks, with the same result.

    Every input row is returned exactly once. A null text is treated as empty, and null ids sort last. Rows with the
    same id and text count as one document, so they are not deduplicated against each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    repeats = run_with_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_windows(
            to_keyed_texts(docs), min_bytes, max_anchor_bytes
        ),
    )
    dedup_result = _remove_spans(
        text_or_empty("row.text").cast("binary"), F.col("edges"), min_bytes
    )
    rows = (
        to_keyed_rows(docs)
        .join(repeats, KEY, "left")
        .select("row", dedup_result.alias("cut"))
    )
    return unpack_rows(rows, kept=F.col("cut.kept"), removed=F.col("cut.removed"))


def _find_repeated_windows(
    texts: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return each document's sorted ``edges``: the alternating start and end offsets of runs of repeated windows."""
    candidates = materialize(_find_candidate_segments(texts, window))
    distinct_segments = materialize(
        _get_earliest_runs(candidates, "anchor", "bytes", "echoes")
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(F.col("n_windows") + (window - 1)).alias("n_bytes")
    )
    skewed_anchors = materialize(
        anchor_sizes.filter(F.col("n_bytes") > max_anchor_bytes).select("anchor")
    )
    first_occurrences = _find_first_windows(
        lookup(distinct_segments, skewed_anchors, ["anchor"], "anti"), window
    ).unionByName(
        _find_first_windows_by_grouping(
            lookup(distinct_segments, skewed_anchors, ["anchor"], "semi"), window
        )
    )
    # A candidate window is a duplicate unless it is a first occurrence. Runs of the same type are disjoint, and first
    # occurrences lie within the candidates, so duplicate status flips wherever an odd number of runs start or end.
    runs = candidates.selectExpr(*_RUN_FIELDS, "false AS is_first").unionByName(
        first_occurrences.selectExpr(*_RUN_FIELDS, "true AS is_first")
    )
    return (
        runs.repartition(*KEY)
        .distinct()
        .selectExpr(*KEY, "explode(array(start, start + n_windows)) AS edge")
        .groupBy(*KEY, "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )


def _find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus, along with their ``bytes``."""

    def extract_anchors(batch: pa.RecordBatch) -> np.ndarray:
        return split_segments(batch["text"], window).anchors

    def select_candidates(
        batch: pa.RecordBatch, is_shared: SharedKeyPredicate
    ) -> pa.RecordBatch:
        segments = split_segments(batch["text"], window)
        text_bytes = batch["text"].cast(pa.binary()).to_pylist()
        is_candidate = is_shared(segments.anchors) | segments.echoes
        rows = segments.rows[is_candidate]
        starts = segments.starts[is_candidate]
        n_windows = segments.n_windows[is_candidate]
        spans = zip(
            rows.tolist(), starts.tolist(), (starts + n_windows + window - 1).tolist()
        )
        return (
            _build_run_batch(batch, rows, starts, n_windows)
            .append_column(
                "anchor", pa.array(segments.anchors[is_candidate].view(np.int64))
            )
            .append_column("echoes", pa.array(segments.echoes[is_candidate]))
            .append_column(
                "bytes",
                pa.array(
                    [text_bytes[row][start:end] for row, start, end in spans],
                    pa.binary(),
                ),
            )
        )

    schema = f"{_RUN_SCHEMA}, anchor bigint, echoes boolean, bytes binary"
    return map_with_shared_keys(texts, extract_anchors, select_candidates, schema)


def _get_earliest_runs(runs: DataFrame, *keys: str) -> DataFrame:
    return (
        runs.groupBy(*keys)
        .agg(F.min(F.struct(*_RUN_FIELDS)).alias("earliest"))
        .select("earliest.*", *keys)
    )


def _find_first_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that are first occurrences within the deduplicated ``segments``."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            n_segments = np.diff(
                run_starts(batch["anchor"].to_numpy()), append=len(batch)
            )
            may_repeat = np.repeat(n_segments > 1, n_segments) | batch[
                "echoes"
            ].to_numpy(zero_copy_only=False)
            yield batch.select(_RUN_FIELDS).filter(~may_repeat)
            candidates = batch.filter(may_repeat)
            group_bounds = np.append(
                run_starts(candidates["anchor"].to_numpy()), len(candidates)
            )
            for block in slice_by_size(
                np.diff(
                    counts_to_bounds(byte_lengths(candidates["bytes"]))[group_bounds]
                ),
                _BLOCK_BYTES,
            ):
                yield _find_first_windows_in_block(
                    candidates[group_bounds[block.start] : group_bounds[block.stop]],
                    window,
                )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(search_partition, _RUN_SCHEMA)
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by anchor so that no anchor is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(rows["anchor"].to_numpy())[-1]
        yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def _find_first_windows_in_block(
    segments: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    segments = segments.sort_by([(name, "ascending") for name in _RUN_FIELDS])
    ranks = rank_substrings(b"".join(segments["bytes"].to_pylist()), window)
    segment_idx, offset = expand_counts(segments["n_windows"].to_numpy())
    window_ranks = ranks[
        counts_to_bounds(byte_lengths(segments["bytes"]))[segment_idx] + offset
    ]
    # Windows are now in corpus order, so the lowest index for each rank is its earliest occurrence.
    earliest_by_rank = np.full(len(ranks), len(window_ranks))
    np.minimum.at(earliest_by_rank, window_ranks, np.arange(len(window_ranks)))
    first_occurrences = np.flatnonzero(
        earliest_by_rank[window_ranks] == np.arange(len(window_ranks))
    )
    run_start_idx = run_starts(
        segment_idx[first_occurrences],
        first_occurrences - np.arange(len(first_occurrences)),
    )
    rows = segment_idx[first_occurrences[run_start_idx]]
    starts = (
        segments["start"].to_numpy()[rows] + offset[first_occurrences[run_start_idx]]
    )
    return _build_run_batch(
        segments, rows, starts, np.diff(run_start_idx, append=len(first_occurrences))
    )


def _find_first_windows_by_grouping(segments: DataFrame, window: int) -> DataFrame:
    windows = segments.selectExpr(
        "*", "explode(sequence(0, n_windows - 1)) AS offset"
    ).selectExpr(
        *KEY,
        "start + offset AS start",
        "1L AS n_windows",
        f"substring(bytes, int(offset) + 1, {window}) AS bytes",
    )
    return _get_earliest_runs(windows, "bytes").select(*_RUN_FIELDS)


def _build_run_batch(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> pa.RecordBatch:
    keys = batch.select(KEY).take(rows)
    return keys.append_column("start", pa.array(starts)).append_column(
        "n_windows", pa.array(n_windows)
    )


def _remove_spans(text: Column, edges: Column, window: int) -> Column:
    """Return a struct of ``kept`` bytes and ``removed`` spans, given the boundaries of the runs of repeated windows."""

    @F.arrow_udf("kept binary, removed array<struct<start: bigint, end: bigint>>")
    def remove_spans_udf(texts: pa.Array, edges: pa.Array) -> pa.Array:
        rows = np.repeat(
            np.arange(len(texts)), edges.value_lengths().fill_null(0).to_numpy() // 2
        )
        starts, ends = edges.flatten().to_numpy().reshape(-1, 2).T + [[0], [window - 1]]
        # Runs of windows are disjoint, but their byte ranges may overlap or be adjacent and need merging.
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > ends[:-1])
        rows, starts, ends = (
            rows[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
        )
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))

        def get_kept_bytes(row: int, data: bytes) -> bytes:
            row_spans = slice(bounds[row], bounds[row + 1])
            return b"".join(
                data[start:end]
                for start, end in zip(
                    [0, *ends[row_spans]], [*starts[row_spans], len(data)]
                )
            )

        removed_spans = to_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
        )
        kept_bytes = pa.array(
            (get_kept_bytes(row, data.as_py()) for row, data in enumerate(texts)),
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [kept_bytes, removed_spans], ["kept", "removed"]
        )

    return remove_spans_udf(text, edges)
