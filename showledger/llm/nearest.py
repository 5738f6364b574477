"""Exact top-k vector search, with candidates pruned using per-segment means and standard deviations.

If two vectors are split into the same segments of length l, their squared distance is at least l times the sum of
squared differences of the segment means and standard deviations. The bound tightens as segments get shorter
(Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012). Given the vector
norms, a lower bound on the distance also gives an upper bound on the inner product.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from showledger.llm.arrays import expand_counts
from showledger.storage.parquet import Metrics
from showledger.storage.scratch import materialize_with_metrics

METRICS = ("inner_product", "euclidean")
# Number of score bounds a task holds in memory at a time.
_MAX_MATRIX_CELLS = 1 << 20
# At each resolution, the _N_PROBES * k candidates with the highest bounds are scored to raise the pruning threshold.
_N_PROBES = 8
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_INTEGER_SCORE = 9 * 10**18


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` column and an ``embedding`` array column. The score is the inner product or the
    negative squared distance, and is an exact integer if both arrays hold integers. Ties are broken by the smaller
    id, and a query never matches its own id. Both inputs are split into blocks of about ``block_values`` elements,
    and each pair of blocks is processed as one small task.

    Short vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. A row is dropped if its
    id or vector is null, or if a component or the squared norm is null or not finite. Integer scores are clamped to
    +/- 9 * 10**18 to avoid overflow.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    value_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    (queries, query_stats), (candidates, candidate_stats) = _materialize_valid_vectors(
        queries, value_type
    ), _materialize_valid_vectors(candidates, value_type)
    width = max(query_stats["width"] or 1, candidate_stats["width"] or 1)
    n_tile_rows = max(1, ceil(query_stats["n"] * width / block_values))
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_tile_columns = max(
        ceil(n_cores / n_tile_rows), ceil(candidate_stats["n"] * width / block_values)
    )

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        tile_exprs = (
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS {block_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr("*", *tile_exprs).groupBy("tile_row", "tile_column")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(
            _VectorBlock(query_table, width),
            _VectorBlock(candidate_table, width),
            k,
            metric == "euclidean",
        )

    tile_top_k = (
        group_by_tile(queries, "tile_row", n_tile_rows, "tile_column", n_tile_columns)
        .cogroup(
            group_by_tile(
                candidates, "tile_column", n_tile_columns, "tile_row", n_tile_rows
            )
        )
        .applyInArrow(search, f"query_id bigint, vec_id bigint, score {value_type}")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def summarize_segments(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so summary distances never exceed true distances."""
    n_segments = ceil(vectors.shape[1] / segment_length)
    padded = np.pad(
        vectors.astype(float),
        ((0, 0), (0, n_segments * segment_length - vectors.shape[1])),
    )
    segments = padded.reshape(len(vectors), n_segments, segment_length)
    return np.sqrt(segment_length) * np.hstack(
        (segments.mean(axis=2), segments.std(axis=2))
    )


def _materialize_valid_vectors(
    vectors: DataFrame, value_type: str
) -> tuple[DataFrame, Metrics]:
    squared_norm = (
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))"
    )
    valid_vectors = (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"CAST(embedding AS array<{value_type}>) AS embedding",
        )
        .filter(f"vec_id IS NOT NULL AND {squared_norm} < double('inf')")
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    return materialize_with_metrics(
        valid_vectors, n=F.count("*"), width=F.max(F.size("embedding"))
    )


class _VectorBlock:
    """A matrix of vectors with their squared norms and segment summaries, ordered from coarse to fine."""

    def __init__(self, rows: pa.Table, width: int):
        embeddings = rows["embedding"].combine_chunks()
        values = embeddings.flatten().to_numpy()
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = np.zeros((len(rows), width), values.dtype)
        self.vectors[expand_counts(embeddings.value_lengths().to_numpy())] = values
        self.squares = np.square(self.vectors, dtype=float).sum(axis=1)
        segment_lengths = [
            2 * 4**level for level in reversed(range(max(1, width.bit_length() // 2)))
        ]
        self.summaries = [
            summarize_segments(self.vectors, length) for length in segment_lengths
        ]


def _score_pairs(
    left: np.ndarray, right: np.ndarray, is_euclidean: bool, limit: float
) -> np.ndarray:
    """Score each pair of rows, clamped to +/- ``limit``. Integers can overflow, so the range check uses floats."""
    scores = np.einsum(
        "ij,ij->i", *((left - right, right - left) if is_euclidean else (left, right))
    )
    if limit < np.inf:
        float_scores = _score_pairs(
            left.astype(float), right.astype(float), is_euclidean, np.inf
        )
        scores[float_scores > limit], scores[float_scores < -limit] = limit, -limit
    return scores


def _search_tile(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, is_euclidean: bool
) -> pa.Table:
    may_overflow = (
        2 * (queries.squares.max(initial=0) + candidates.squares.max(initial=0))
        > _MAX_INTEGER_SCORE
    )
    limit = (
        _MAX_INTEGER_SCORE
        if may_overflow and queries.vectors.dtype == np.int64
        else np.inf
    )

    def compute_scores(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        chunks = np.array_split(
            np.stack((rows, columns)),
            1 + len(rows) * queries.vectors.shape[1] // _MAX_MATRIX_CELLS,
            axis=1,
        )
        pairs = (
            (queries.vectors[query_idx], candidates.vectors[candidate_idx])
            for query_idx, candidate_idx in chunks
        )
        return np.concatenate(
            [_score_pairs(left, right, is_euclidean, limit) for left, right in pairs]
        )

    def find_top_k(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.arange(len(candidates.ids))
        is_active = queries.ids[rows, None] != candidates.ids
        thresholds = np.full(len(rows), -np.inf)
        for query_summary, candidate_summary in zip(
            queries.summaries, candidates.summaries
        ):
            sum_squares = queries.squares[rows, None] + candidates.squares[columns]
            min_distance = (
                sum_squares * (1 - _ROUNDING_TOLERANCE)
                - 2 * query_summary[rows] @ candidate_summary[columns].T
            )
            bounds = np.where(
                is_active,
                -min_distance if is_euclidean else (sum_squares - min_distance) / 2,
                -np.inf,
            )
            if len(columns) > k:
                n_probes = min(_N_PROBES * k, len(columns))
                probes = np.argpartition(bounds, -n_probes, axis=1)[:, -n_probes:]
                scores = compute_scores(
                    np.repeat(rows, n_probes), columns[probes].ravel()
                ).reshape(probes.shape)
                scores = np.where(
                    np.take_along_axis(is_active, probes, axis=1), scores, -np.inf
                )
                thresholds = np.maximum(thresholds, np.sort(scores, axis=1)[:, -k])
            is_active &= np.maximum(bounds, -limit) >= thresholds[:, None]
            column_mask = is_active.any(axis=0)
            is_active = is_active[:, column_mask]
            columns = columns[column_mask]
        row, column = np.nonzero(is_active)
        scores = compute_scores(rows[row], columns[column])
        meets_threshold = scores >= thresholds[row]
        row = row[meets_threshold]
        column = columns[column[meets_threshold]]
        scores = scores[meets_threshold]
        top_k = np.lexsort((candidates.ids[column], -scores, row))[
            expand_counts(np.bincount(row))[1] < k
        ]
        return rows[row[top_k]], column[top_k]

    n_chunks = max(1, ceil(len(queries.ids) * len(candidates.ids) / _MAX_MATRIX_CELLS))
    rows, columns = map(
        np.concatenate,
        zip(*map(find_top_k, np.array_split(np.arange(len(queries.ids)), n_chunks))),
    )
    return pa.table(
        {
            "query_id": queries.ids[rows],
            "vec_id": candidates.ids[columns],
            "score": compute_scores(rows, columns),
        }
    )
