"""Test the physical plan properties that jobs rely on for large tables and skewed keys."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from showledger.operators.joins import fan_out, lookup, lookup_nullable_key
from showledger.plans import dashboard, fetch, history_upkeep
from showledger.plans.loading import merge_staged
from showledger.schemas import LISTING_COLUMNS
from showledger.warehouse import Warehouse
from tests.brute_force import merge_sequentially
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    listing,
    queries_run,
    settings,
    staged,
    version,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark's skewed partition thresholds, scaled down for test data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("how", "hot"), [("left", "NULL"), ("inner", "7"), ("semi", "7"), ("anti", "NULL")]
)
def test_lookup_between_aggregations_uses_skew_join(spark, plan_of, how, hot):
    df = spark.range(0, 150_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = df.filter("key % 2 = 1").groupBy("key").agg(F.count("*").alias("n"))
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined = lookup(df, lookup_df, ["key"], how)
        result = joined.groupBy("key").agg(F.max(F.hash(*joined.columns)))
        result.collect()
        assert "skew=true" in plan_of(result)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, medium_tables, plan_of):
    plan = plan_of(dashboard.next_30_days_count(spark, medium_tables), "formatted")
    assert (
        "EqualTo(country,Netherlands)" in plan
        and "GreaterThanOrEqual(date,2024-03-10)" in plan
    )
    assert (
        "ReadSchema: struct<id:string,date:date,country:string,is_current:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    "job", [fetch.listing_from_pages, fetch.horizon_filter, fetch.fetch_run_metrics]
)
def test_filters_do_not_reparse_page_json(spark, medium_tables, plan_of, job):
    plan_lines = plan_of(job(spark, medium_tables)).splitlines()
    assert not [line for line in plan_lines if "Filter" in line and "from_json" in line]


def test_merge_writes_only_changed_rows(spark, medium_tables, work_dir):
    history_upkeep.history_merge(spark, medium_tables, work_dir)
    history = Warehouse(spark, medium_tables, work_dir).history_table()
    n_written = spark.read.parquet(f"{work_dir}/history/data/*").count()
    assert (
        0
        < n_written
        <= sum(
            report.n_inserted + report.n_closed for report in history.reports().values()
        )
    )


def test_merge_reads_history_in_two_queries_even_with_closed_and_edge_case_rows(
    spark, tmp_path
):
    initial_rows = [version("twice")] * 2 + [
        version("split"),
        version("split", name="B"),
        version(None),
    ]
    initial_rows += [
        version("", date=None),
        version("ended", end=day(1, 5)),
        version("absent"),
    ]
    loads = [
        (
            day(2),
            [
                listing("twice", name="B"),
                listing("split"),
                listing("new"),
                listing("new"),
                listing(None),
            ],
        ),
        (
            day(3),
            [
                listing(event_id, name="C")
                for event_id in ("twice", "split", "new", "", "ended", None)
            ],
        ),
    ]
    history = Warehouse(
        spark, write_tables(tmp_path, event_history=initial_rows)
    ).history_table()
    for load in loads:
        with settings(
            spark, {"spark.sql.maxMetadataStringLength": "2000"}
        ), queries_run(spark) as plans:
            merge_staged(history, make_dataframe(spark, "staged_events", staged(load)))
        assert sum("event_history.parquet" in plan for plan in plans) == 2
    assert_same_rows(history.read(), merge_sequentially(initial_rows, loads)[0])


def test_closed_rows_do_not_affect_merge_scope_counts_or_start_dates(spark, tmp_path):
    initial_rows = [
        version("a", datetime(2021, 3, 5), name="B"),
        version("a"),
        version("unlisted"),
    ]
    history = Warehouse(
        spark, write_tables(tmp_path, event_history=initial_rows)
    ).history_table()
    closing_load = staged((day(2), [listing("a"), listing("unlisted", name="B")]))
    merge_staged(history, make_dataframe(spark, "staged_events", closing_load))
    scope = history.reach_of(
        make_dataframe(
            spark,
            "staged_events",
            staged((day(3), map(listing, ("a", "a", "new", None)))),
        )
    )
    assert_same_rows(scope.versions.select(*version()), [version("a")])
    ids = scope.ids.select("id", "n_rows", "effective_start_date").collect()
    assert (
        sorted(map(tuple, ids)) == [("a", 3, day(1)), ("new", 1, None)]
        and scope.most_rows == 3
    )


def test_read_after_load_prunes_columns_and_joins_only_affected_months(
    spark, tmp_path, plan_of
):
    history = [
        version("old", datetime(2023, 3, 5)),
        version("between", datetime(2023, 8, 5)),
        version("recent"),
    ]
    loads = staged((day(2), [listing("old", name="B"), listing("recent", name="B")]))
    merged = history_upkeep.history_merge(
        spark, write_tables(tmp_path, event_history=history, staged_events=loads)
    )
    plan = plan_of(
        merged.filter("is_current").select("id", "venue", "date"), "formatted"
    )
    scanned = {
        name
        for schema in re.findall("ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }
    assert scanned & set(LISTING_COLUMNS) == {"id", "venue", "date"}
    assert "IN (2023-03,2024-03)" in plan


def test_fanout_and_null_join_keys_are_distributed_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("showledger.operators.joins.LANE_ROWS", 1000)
    df = spark.range(5000).selectExpr(
        "id", "CASE id % 10 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS name"
    )
    lookup_df = spark.range(-100, 2500).selectExpr(
        "greatest(id, -1) AS name", "id AS details"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        joined = fan_out(df, lookup_df, "name", census=df)
        assert_same_rows(joined, df.join(lookup_df, "name", "left"))
        for result, hot_key in (
            (joined, -1),
            (lookup_nullable_key(df, lookup_df, "name"), None),
        ):
            key_partitions = result.select("name", F.spark_partition_id()).collect()
            rows_per_partition = Counter(
                partition_id for key, partition_id in key_partitions if key == hot_key
            )
            assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


@pytest.mark.parametrize(
    "job", [dashboard.top_venues, dashboard.weekly_counts, dashboard.fact_fanout_audit]
)
def test_report_scans_history_at_most_twice(spark, medium_tables, plan_of, job):
    assert plan_of(job(spark, medium_tables)).count("FileScan") <= 2
