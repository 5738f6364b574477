"""Tests that Naive Bayes scoring keeps per-task memory bounded regardless of row count."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from showledger.operators import naive_bayes
from showledger.sources.tables import create_local_dataframe
from tests.support import settings

LABELLED_ROWS = [
    (n, "music" if n % 3 else "sport", ["live", f"hall {n % 6}", f"act {n % 7}"])
    for n in range(60)
]
UNLABELLED_ROWS = [
    (60, None, ["hall 0", "unseen", None]),
    (61, None, []),
    (62, None, None),
]


@pytest.fixture(autouse=True)
def model_too_large_to_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def score_rows(spark, rows):
    df = create_local_dataframe(
        spark, rows, "id bigint, kind string, traits array<string>"
    )
    return naive_bayes.with_class_probabilities(df, F.col("kind"))[0]


def get_plan_operators(df, capsys):
    """Return the physical plan's shuffle, sort, join and aggregate operators, starting from the root."""
    capsys.readouterr()
    df.explain()
    return re.findall(
        r"- (Exchange|Sort|\w+Join|\w+Aggregate)\b", capsys.readouterr().out
    )


def compute_expected_probabilities(features):
    feature_counts = Counter(
        (label, feature)
        for _, label, row_features in LABELLED_ROWS
        for feature in row_features
    )
    scores = [
        prior
        * math.prod(
            feature_counts[label, feature] / prior + 15 for feature in features or ()
        )
        for label, prior in (("music", 2 / 3), ("sport", 1 / 3))
    ]
    return [score / sum(scores) for score in scores]


def test_join_stage_does_not_sort_or_aggregate_features(spark, capsys):
    operators = get_plan_operators(score_rows(spark, LABELLED_ROWS), capsys)
    assert "Sort" not in operators
    assert operators[:4] == [
        "HashAggregate",
        "HashAggregate",
        "Exchange",
        "ShuffledHashJoin",
    ]


@pytest.mark.parametrize("rows_per_core", [400, 1600])
def test_partition_size_stays_bounded_as_row_count_grows(
    spark, monkeypatch, rows_per_core
):
    monkeypatch.setattr(naive_bayes, "_TASK_ROWS", 200)
    rows = LABELLED_ROWS + [
        (100 + n, None, ["live"])
        for n in range(rows_per_core * spark.sparkContext.defaultParallelism)
    ]
    partition_sizes = Counter(
        partition_id
        for _, partition_id in score_rows(spark, rows)
        .select("chances", F.spark_partition_id())
        .collect()
    )
    assert partition_sizes.total() == len(rows)
    assert max(partition_sizes.values()) < 300


@pytest.mark.parametrize(
    ("task_traits", "join"), [(100, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_probabilities_are_correct_whether_or_not_model_fits_in_memory(
    spark, monkeypatch, capsys, task_traits, join
):
    monkeypatch.setattr(naive_bayes, "_TASK_TRAITS", task_traits)
    result_df = score_rows(spark, LABELLED_ROWS + UNLABELLED_ROWS)
    assert get_plan_operators(result_df, capsys)[2:4] == ["Exchange", join]
    expected = [
        (n, label, pytest.approx(compute_expected_probabilities(features)))
        for n, label, features in LABELLED_ROWS + UNLABELLED_ROWS
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize(("n_traits", "length"), [(600_000, 10), (6_000, 10_000)])
def test_model_with_many_or_long_features_uses_spillable_join(
    spark, capsys, n_traits, length
):
    df = spark.range(n_traits).selectExpr(
        "id", f"array(lpad(id, {length}, 'x')) AS traits"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        result_df, _ = naive_bayes.with_class_probabilities(df, F.col("id") % 2)
        assert get_plan_operators(result_df, capsys)[2:4] == [
            "Exchange",
            "SortMergeJoin",
        ]


def test_join_strategy_accounts_for_partition_coalescing(spark, monkeypatch, capsys):
    monkeypatch.setattr(naive_bayes, "_TASK_TRAITS", 10)
    n_cores = spark.sparkContext.defaultParallelism
    rows = [(n, "music", [f"act {n}"]) for n in range(20 * n_cores)]
    with settings(spark, {"spark.sql.shuffle.partitions": str(4 * n_cores)}):
        assert get_plan_operators(score_rows(spark, rows), capsys)[2:4] == [
            "Exchange",
            "SortMergeJoin",
        ]


def test_probabilities_equal_class_priors_without_training_features(spark):
    rows = [
        (0, "music", []),
        (1, "music", [None]),
        (2, "sport", None),
        (3, None, ["live"]),
    ]
    assert [row.chances for row in score_rows(spark, rows).collect()] == [
        pytest.approx([2 / 3, 1 / 3])
    ] * 4
