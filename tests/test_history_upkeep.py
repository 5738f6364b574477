"""Tests for the persisted history across runs: crash recovery, replays, rollbacks and migrations."""

from datetime import date, datetime
from pathlib import Path

import pytest

from showledger.plans import history_upkeep as upkeep
from showledger.plans.history_upkeep_sql import LATEST_LISTING_UPSERT
from showledger.schemas import HISTORY_COLUMNS
from showledger.storage.history import HistoryTable
from showledger.storage.store import Store
from showledger.warehouse import Warehouse
from tests.brute_force import merge_sequentially
from tests.support import (
    SimulatedCrash,
    append_rows,
    assert_same_rows,
    day,
    listing,
    make_page,
    collect_rows,
    run_sql,
    staged,
    inject_crash,
    version,
    list_visible_files,
    write_tables,
)

HISTORY = [version("a"), version("b"), version("gone", date=date(2024, 3, 20))]
LOADS = [
    (day(2), [listing("a", name="B"), listing("c"), listing(None)]),
    (day(3), [listing("b", name="B"), listing("b", name="C"), listing("d")]),
    (day(4), [listing("a"), listing("c", name="B"), listing(None)]),
]


@pytest.fixture
def data_dir(tmp_path):
    body = '{"_embedded":{"events":[{"id":"a","classifications":[{"segment":{"name":"Music"}}]}]}}'
    pages = [make_page(1, day(5), body=body)]
    return write_tables(
        tmp_path / "data",
        event_history=HISTORY,
        staged_events=staged(*LOADS),
        listing_pages=pages,
    )


def expected_history_after(loads):
    return merge_sequentially(HISTORY, loads)[0]


@pytest.mark.parametrize(
    "job",
    [
        upkeep.history_merge,
        upkeep.history_merge_versioned,
        upkeep.latest_listing_upsert,
        upkeep.expire_vanished_events,
        upkeep.history_add_columns,
        upkeep.history_consolidation,
    ],
)
def test_job_is_idempotent(spark, data_dir, work_dir, job):
    first_result = collect_rows(job(spark, data_dir, work_dir))
    files = list_visible_files(work_dir)
    assert_same_rows(job(spark, data_dir, work_dir), first_result)
    assert list_visible_files(work_dir) == files


def test_merge_commits_loads_atomically_and_resumes_after_crash(
    spark, data_dir, work_dir, monkeypatch
):
    inject_crash(monkeypatch, Store, "commit", call=3)
    with pytest.raises(SimulatedCrash):
        upkeep.history_merge(spark, data_dir, work_dir)
    warehouse = Warehouse(spark, data_dir, work_dir)
    assert_same_rows(warehouse.history(), expected_history_after(LOADS[:1]))

    assert_same_rows(
        upkeep.history_merge(spark, data_dir, work_dir), expected_history_after(LOADS)
    )
    reports = list(warehouse.history_table().reports().values())
    assert [
        (report.status, report.n_inserted, report.n_closed) for report in reports
    ] == [
        ("applied", 2, 1),
        ("rejected", 0, 0),
        ("applied", 2, 1),
    ]
    assert "'b'" in reports[1].reason


def test_rolled_back_loads_can_be_reapplied(spark, data_dir, work_dir):
    upkeep.history_merge(spark, data_dir, work_dir)
    for _ in range(2):
        assert_same_rows(
            upkeep.history_rollback(spark, data_dir, work_dir, moment=day(2)),
            expected_history_after(LOADS[:1]),
        )
    assert_same_rows(
        upkeep.history_merge(spark, data_dir, work_dir), expected_history_after(LOADS)
    )


def test_consolidated_history_preserves_rows_and_is_self_contained(
    spark, data_dir, work_dir
):
    upkeep.history_merge(spark, data_dir, work_dir)
    consolidated_df = upkeep.history_consolidation(spark, data_dir, work_dir)
    assert_same_rows(consolidated_df, expected_history_after(LOADS))
    assert all(work_dir in path for path in consolidated_df.inputFiles())
    assert_same_rows(
        upkeep.history_merge(spark, data_dir, work_dir), expected_history_after(LOADS)
    )


def get_consolidated_files(spark, data_dir, work_dir):
    history = Warehouse(spark, data_dir, work_dir).history_table()
    history.consolidate()
    return set(history.read().inputFiles())


def test_incremental_consolidation_rewrites_only_affected_partitions(
    spark, tmp_path, work_dir
):
    january = datetime(2024, 1, 31, 23)
    february = datetime(2024, 2, 9)
    history = [
        version("old", january),
        version("a", february),
        version("a"),
        version("b"),
    ]
    data_dir = write_tables(
        tmp_path / "data", event_history=history, staged_events=staged(*LOADS)
    )
    files_before = get_consolidated_files(spark, data_dir, work_dir)
    upkeep.history_merge(spark, data_dir, work_dir)
    consolidated_df = upkeep.history_consolidation(spark, data_dir, work_dir)
    assert_same_rows(consolidated_df, merge_sequentially(history, LOADS)[0])
    assert [
        path.split("/")[-2] for path in files_before & set(consolidated_df.inputFiles())
    ] == ["start_month=2024-01"]

    unused_dirs = Warehouse(spark, data_dir, work_dir).store("history").unused_folders()
    assert sum("start_month=" in folder for folder in unused_dirs) == 2
    assert not any(
        folder.split(work_dir)[1] in path
        for folder in unused_dirs
        for path in consolidated_df.inputFiles()
    )


def test_added_columns_are_null_until_backfilled_and_allow_further_merges(
    spark, data_dir, work_dir, monkeypatch
):
    inject_crash(monkeypatch, HistoryTable, "rewrite", call=1)
    with pytest.raises(SimulatedCrash):
        upkeep.history_add_columns(spark, data_dir, work_dir)
    evolved_df = Warehouse(spark, data_dir, work_dir).history()
    assert evolved_df.columns == [*HISTORY_COLUMNS, "event_type", "genre"]
    assert_same_rows(
        evolved_df, [{**row, "event_type": None, "genre": None} for row in HISTORY]
    )

    upkeep.history_add_columns(spark, data_dir, work_dir)
    expected = [
        {**row, "event_type": None, "genre": None}
        for row in expected_history_after(LOADS)
    ]
    expected[0]["event_type"] = "Music"
    assert_same_rows(upkeep.history_merge(spark, data_dir, work_dir), expected)


def test_out_of_order_load_does_not_overwrite_latest_listing(spark, tmp_path, work_dir):
    rows = staged(*reversed(LOADS))
    data_dir = write_tables(tmp_path / "data", staged_events=rows[:3])
    upkeep.latest_listing_upsert(spark, data_dir, work_dir)
    append_rows(data_dir, "staged_events", rows[3:])
    assert_same_rows(
        upkeep.latest_listing_upsert(spark, data_dir, work_dir),
        run_sql(LATEST_LISTING_UPSERT, data_dir),
    )


@pytest.mark.parametrize("job", [upkeep.history_rollback, upkeep.history_add_columns])
def test_rewrite_preserves_unchanged_partitions(spark, tmp_path, work_dir, job):
    december = datetime(2023, 12, 5)
    january = datetime(2024, 1, 5)
    history = [
        version("a", december, end=day(1)),
        version("a", december),
        version("old", january),
        version("a"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        event_history=history,
        listing_pages=[make_page(1, day(5), [listing("a")])],
    )
    files_before = get_consolidated_files(spark, data_dir, work_dir)
    rewritten_df = job(spark, data_dir, work_dir)
    assert [
        path.split("/")[-2] for path in files_before & set(rewritten_df.inputFiles())
    ] == ["start_month=2024-01"]
    assert_same_rows(rewritten_df, job(spark, data_dir))


def test_merge_consolidates_periodically_and_cleans_up_temp_tables(
    spark, data_dir, work_dir, monkeypatch
):
    monkeypatch.setattr("showledger.plans.loading.MAX_TURNS", 2)
    monkeypatch.setattr("showledger.storage.history.MAX_UNFOLDED_LOADS", 1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    merged_df = upkeep.history_merge(spark, data_dir, work_dir)
    assert_same_rows(merged_df, expected_history_after(LOADS))
    assert (
        any("start_month=" in path for path in merged_df.inputFiles())
        and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_late_arriving_rows_are_merged_or_quarantined(spark, data_dir, work_dir):
    upkeep.history_merge(spark, data_dir, work_dir)
    upkeep.latest_listing_upsert(spark, data_dir, work_dir)
    late_loads = [
        (day(2), [listing("late"), listing("c", name="old")]),
        (day(3), [listing("d", name="B")]),
    ]
    append_rows(data_dir, "staged_events", staged(*LOADS, *late_loads)[-3:])
    for _ in range(2):
        assert_same_rows(
            upkeep.history_merge(spark, data_dir, work_dir),
            [*expected_history_after(LOADS), version("late", day(2))],
        )
        latest_df = upkeep.latest_listing_upsert(spark, data_dir, work_dir)
        assert_same_rows(latest_df, run_sql(LATEST_LISTING_UPSERT, data_dir))
    history = Warehouse(spark, data_dir, work_dir).history_table()
    late_reports = [
        (report.n_rows, report.reason)
        for report in list(history.reports().values())[len(LOADS) :]
    ]
    assert late_reports == [(2, None), (1, "its load was rejected")]
    assert [
        (row.id, row.name) for row in history.store.read("superseded").collect()
    ] == [("c", "old")]

    append_rows(
        data_dir,
        "staged_events",
        [{"row_id": -1, "load_ts": day(2), **listing("out of order")}],
    )
    with pytest.raises(ValueError, match="need row ids above"):
        upkeep.history_merge(spark, data_dir, work_dir)
