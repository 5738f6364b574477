"""Compare the generic operators with brute-force results, using inputs that exercise their skew handling."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from showledger.functions.geo import position
from showledger.operators import copies
from showledger.operators.components import connected_components, links_from_shared_keys
from showledger.operators.density import cluster_by_density
from showledger.operators.keys import with_dense_key
from showledger.operators.proximity import (
    count_rows_in_time_window,
    sum_weights_within_radius,
)
from showledger.operators.ranking import with_rank_and_share
from showledger.operators.similar_text import find_similar_pairs
from showledger.sources.tables import create_local_dataframe
from tests.support import assert_consecutive, day, great_circle_km, settings

POINT_SCHEMA = "latitude double, longitude double"


def find_connected_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    root = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def compute_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def generate_random_points(rng, centre, spread, n):
    def jitter(value):
        return value + rng.uniform(-spread, spread)

    return [
        (min(jitter(centre[0]), 90.0), (jitter(centre[1]) + 180) % 360 - 180)
        for _ in range(n)
    ]


def test_connected_components_on_chain_hub_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, node) for node in range(200, 400)),
        (900, 900),
    ]
    edges += [(rng.randrange(400, 520), rng.randrange(400, 520)) for _ in range(80)]
    actual = connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    assert sorted(actual.collect()) == sorted(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


def test_hot_key_produces_one_edge_per_node(spark):
    memberships = spark.range(1000).selectExpr(
        "id AS node", "if(id < 900, 'hot', NULL) AS key"
    )
    assert sorted(links_from_shared_keys(memberships).collect()) == [
        (node, 0) for node in range(900)
    ]


@pytest.mark.parametrize(
    "crowd",
    [pytest.param(10_000, id="by segments"), pytest.param(0, id="by deletions")],
)
def test_finds_all_similar_pairs(spark, crowd):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aab🎶", k=rng.randrange(9))) for _ in range(400)]
    rows = [(label % 2, label, text) for label, text in enumerate(texts)]
    actual = find_similar_pairs(
        create_local_dataframe(spark, rows, "city int, label int, text string"),
        ["city"],
        crowd,
    )
    pairs = (
        (a[0], a[1], b[1], compute_edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    )
    assert sorted(actual.collect()) == sorted(pair for pair in pairs if pair[-1] <= 2)


@pytest.mark.parametrize(
    "crowd",
    [pytest.param(10_000, id="point by point"), pytest.param(6, id="cells cut up")],
)
def test_sums_weights_within_radius_including_pole_and_antimeridian(spark, crowd):
    rng = random.Random(3)
    points = [
        *generate_random_points(rng, (52, 4), 0.03, 200),
        *generate_random_points(rng, (0, 180), 0.03, 60),
    ]
    points += [(90 - rng.uniform(0, 0.02), rng.uniform(-180, 180)) for _ in range(40)]
    weights = {point: rng.randint(1, 5) for point in points}
    df = create_local_dataframe(
        spark,
        [(*point, weight) for point, weight in weights.items()],
        f"{POINT_SCHEMA}, weight int",
    )
    df = df.withColumn("at", position())
    actual = sum_weights_within_radius(df.drop("weight"), df, 2.0, crowd=crowd)
    assert {(row.latitude, row.longitude): row.weight for row in actual.collect()} == {
        point: sum(
            weight
            for other, weight in weights.items()
            if great_circle_km(point, other) <= 2
        )
        for point in points
    }


def test_density_clustering_of_scattered_points_and_barely_connected_dense_cells(spark):
    rng = random.Random(4)
    points = [
        *generate_random_points(rng, (52, 4), 0.035, 160),
        *generate_random_points(rng, (0, 180), 0.01, 25),
    ]
    for step in range(6):
        # Two dense clusters, 510 m apart. In every other pair, one outlying point of each brings them within 500 m.
        west, east = 10.0 + step, 10.0046 + step
        points += [
            (n * 1e-6, longitude) for n in range(6) for longitude in (west, east)
        ]
        points += [(1e-5, west + 6e-5), (1e-5, east - 6e-5)][: 2 - step % 2]
    neighbours = {
        point: [other for other in points if great_circle_km(point, other) <= 0.5]
        for point in points
    }
    core = {point for point in points if len(neighbours[point]) >= 4}
    labels = find_connected_components(
        [
            (point, other)
            for point in core
            for other in neighbours[point]
            if other in core
        ]
    )
    expected = {}
    for point in points:
        label = min(
            (labels[other] for other in neighbours[point] if other in core),
            default=None,
        )
        expected[point] = (
            "core" if point in core else "border" if label else "alone",
            label,
        )
    assert {role for role, _ in expected.values()} == {"core", "border", "alone"}

    actual = cluster_by_density(
        create_local_dataframe(spark, points, POINT_SCHEMA), radius_km=0.5, min_points=4
    ).collect()
    assert len(actual) == len(points)
    assert {
        (row.latitude, row.longitude): (row.point_role, row.area and tuple(row.area))
        for row in actual
    } == expected


def test_counts_rows_in_time_window_across_bucket_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(2), day(rng.randint(1, 6), rng.randrange(24)))
        for _ in range(400)
    ]
    actual = count_rows_in_time_window(
        create_local_dataframe(spark, rows, "hall int, at timestamp_ntz"),
        ["hall"],
        "at",
        7_200_000_000,
        "n",
    )
    assert {(hall, ts): n for hall, ts, n in actual.collect()} == {
        (hall, ts): sum(
            hall == other_hall and abs((ts - other_ts).total_seconds()) < 7200
            for other_hall, other_ts in rows
        )
        for hall, ts in rows
    }


def test_dense_keys_are_stable_across_read_partitioning(spark):
    keyed_df = with_dense_key(
        spark.range(0, 5000, 1, 7).filter("id % 3 != 0"), "key", after=40
    )
    first_read = dict(keyed_df.collect())
    assert_consecutive(first_read, first=41)
    assert len(set(first_read.values())) == len(first_read) == 3333
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert dict(keyed_df.select("key", "id").collect()) == first_read


def test_ties_share_a_rank(spark):
    counts = create_local_dataframe(
        spark, [(None, 4), (None, 4), (None, 2), ("x", 1)], "city string, n int"
    )
    ranked = Counter(with_rank_and_share(counts, ["city"], "n").collect())
    assert ranked == {(None, 4, 1, 0.4): 2, (None, 2, 3, 0.2): 1, ("x", 1, 1, 1.0): 1}


def test_repeat_rows_distributes_large_count_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(copies, "PORTION", 10)
    counts = {"none": 0, "one": 1, "a portion": 10, "huge": 1005}
    repeated_df = copies.repeat_rows(
        create_local_dataframe(spark, counts.items(), "name string, n bigint"), "n"
    )
    actual = repeated_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.name for row in actual) == +Counter(counts)
    assert len({row.task for row in actual if row.name == "huge"}) >= min(
        2, spark.sparkContext.defaultParallelism
    )
