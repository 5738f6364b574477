import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from showledger.llm.sharding import assign_shards, write_shards
from showledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_consecutive, collect_rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in collect_rows(sharded_df):
        assert row["size"] == len((row["text"] or "").encode()) + 16
        shards[row["shard"]].append(row)
    for rows in shards.values():
        assert_consecutive((row["slot"] for row in rows), first=0)
    return shards


def test_grid_is_partitioned_into_quadrants_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (20 * x + y, f"{x:02}{y:02}", x, 1000.0 * y)
        for x in range(20)
        for y in range(20)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, x int, y double"
    )
    sharded_df = assign_shards(docs, ["x", "y"], target_bytes=2000)
    shards = group_by_shard(sharded_df)
    quadrants = {
        shard: {(row["x"] // 10, row["y"] // 10_000) for row in shard_rows}
        for shard, shard_rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ] == [list(range(100))] * 4


def test_shard_sizes_are_balanced_despite_source_and_text_skew(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 40)) for _ in range(2000)]
    texts += texts[:100] + ["much copied " * 12] * 1000
    rows = [
        (n, text, rng.choice(["hot", "hot", "a", "b", None]), len(text))
        for n, text in enumerate(texts)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, source string, n_chars bigint"
    )
    shards = group_by_shard(assign_shards(docs, ["source", "n_chars"], n_shards=7))
    sizes = [sum(row["size"] for row in shards[shard]) for shard in range(7)]
    assert max(sizes) < 1.02 * min(sizes)
    shards_per_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {row["text"] for row in shard_rows}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        texts[-1]
    ]


def test_handles_edge_case_rows(spark):
    non_finite_expr = "CASE doc_id WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf') ELSE doc_id END AS number"
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", non_finite_expr, "'old' AS Shard"
    )
    sharded_df = assign_shards(docs, ["number", "id"], n_shards=3)
    actual = sum(group_by_shard(sharded_df).values(), [])
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        make_edge_case_rows()
    )
    assert {row["shard"] for row in actual} <= {
        0,
        1,
        2,
    } and "Shard" not in sharded_df.columns
    assert_conflicting_columns_preserved(actual)
