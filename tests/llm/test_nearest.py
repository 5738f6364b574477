import numpy as np
import pytest

from showledger.llm.nearest import nearest_neighbours, summarize_segments
from showledger.sources.tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows, element_type):
    return create_local_dataframe(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def test_lower_bounds_tighten_with_resolution_and_never_exceed_exact_distance():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 37))
    summaries = [
        (summarize_segments(left, length), summarize_segments(right, length))
        for length in (32, 8, 2)
    ]
    distances = [np.square(a - b).sum(axis=1) for a, b in [*summaries, (left, right)]]
    assert (np.diff(distances, axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
@pytest.mark.parametrize("spread, block_values", [(2, 1 << 21), (10**7, 2000)])
def test_search_matches_brute_force(spark, metric, spread, block_values):
    matrix = np.random.default_rng(1).integers(-spread, spread, (900, 21))
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()), "bigint")
    expected = []
    for query_id in range(0, len(matrix), 7):
        scores = (
            matrix @ matrix[query_id]
            if metric == "inner_product"
            else -np.square(matrix - matrix[query_id]).sum(axis=1)
        )
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:4]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 4, metric, block_values
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan")]),
        (7, [float("inf")]),
        (None, [9.0]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.25, 9.0]),
        (3, []),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(vectors(spark, rows, "float"))
    assert sorted(
        map(tuple, nearest_neighbours(vectors_df, vectors_df, 5).collect())
    ) == [
        *[(1, 1, 2, 0.5), (1, 2, 3, 0)],
        *[(2, 1, 1, 0.5), (2, 2, 3, 0)],
        *[(3, 1, 1, 0), (3, 2, 2, 0)],
    ]


def test_large_integer_scores_are_exact_or_clamped(spark):
    vectors_df = vectors(
        spark,
        [(0, [3, 1]), (1, [10**18, 1]), (2, [2**62, 0]), (3, [-(2**62), 0])],
        "bigint",
    )
    actual = (
        nearest_neighbours(vectors_df.filter("vec_id = 0"), vectors_df, 3)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in actual] == [
        (2, 9 * 10**18),
        (1, 3 * 10**18 + 1),
        (3, -9 * 10**18),
    ]
