"""What follows the history's changes must equal a rebuild, without reading the whole history again."""

import pytest

from showledger.plans import history_upkeep as upkeep
from showledger.plans.estimates import approx_distinct_events
from showledger.plans.history_views import venue_counts_incremental
from showledger.plans.star_refresh import star_incremental_refresh
from showledger.storage.history import HistoryTable
from showledger.warehouse import Warehouse
from tests.support import (
    append_rows,
    assert_same_rows,
    day,
    listing,
    collect_rows,
    staged,
    version,
    write_tables,
)

HISTORY = [
    version("a"),
    version("a"),
    version("b", city=None),
    version("c", end=day(2)),
    version(None, venue=""),
]
HISTORY += [version("a", end=day(9), is_current=True)]
LOADS = [
    (day(2), [listing("a", venue="Dome"), listing("d"), listing(None)]),
    (
        day(3),
        [
            listing("a", venue="Dome"),
            listing("d", name="B"),
            listing("e", country=None),
        ],
    ),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "data", event_history=HISTORY, staged_events=staged(LOADS[0])
    )


def test_summaries_follow_loads_a_consolidation_and_a_rollback(
    spark, data_dir, work_dir, tmp_path, monkeypatch
):
    def assert_like_a_rebuild(step, may_read_all):
        history = collect_rows(Warehouse(spark, data_dir, work_dir).history())
        for job in (venue_counts_incremental, approx_distinct_events):
            rebuilt = job(
                spark,
                write_tables(tmp_path / step / job.__name__, event_history=history),
            )
            with monkeypatch.context() as patch:
                if not may_read_all:
                    patch.delattr(HistoryTable, "read")
                assert_same_rows(job(spark, data_dir, work_dir), rebuilt)

    assert_like_a_rebuild("first", may_read_all=True)
    upkeep.history_merge(spark, data_dir, work_dir)
    assert_like_a_rebuild("merged", may_read_all=False)

    upkeep.history_consolidation(spark, data_dir, work_dir)
    append_rows(data_dir, "staged_events", staged(LOADS[1]))
    upkeep.history_merge(spark, data_dir, work_dir)
    assert_like_a_rebuild("consolidated and merged", may_read_all=False)

    upkeep.history_rollback(spark, data_dir, work_dir, moment=day(2))
    assert_like_a_rebuild("rolled back", may_read_all=True)


def test_a_summary_that_missed_loads_before_a_consolidation_starts_over(
    spark, data_dir, work_dir, tmp_path
):
    venue_counts_incremental(spark, data_dir, work_dir)
    upkeep.history_merge(spark, data_dir, work_dir)
    history = collect_rows(upkeep.history_consolidation(spark, data_dir, work_dir))
    rebuilt = venue_counts_incremental(
        spark, write_tables(tmp_path / "rebuilt", event_history=history)
    )
    assert_same_rows(venue_counts_incremental(spark, data_dir, work_dir), rebuilt)


def test_a_consolidation_leaves_the_incremental_star_as_it_is(
    spark, data_dir, work_dir, monkeypatch
):
    before = collect_rows(star_incremental_refresh(spark, data_dir, work_dir))
    upkeep.history_consolidation(spark, data_dir, work_dir)
    monkeypatch.delattr(HistoryTable, "current_versions")
    assert_same_rows(star_incremental_refresh(spark, data_dir, work_dir), before)
