"""Check that results stay correct under data skew from a hot key or a large group of duplicates."""

import pytest

from showledger.operators.joins import CROWD
from showledger.plans import (
    dashboard,
    history_upkeep,
    history_views,
    identity,
    load_checks,
    neighbours,
)
from tests.awkward import generate_edge_case_rows
from tests.support import assert_same_rows, run_sql, write_tables
from tests.test_against_sql import STATEMENTS


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory):
    tables = generate_edge_case_rows(seed=3, n_ids=CROWD)
    history, staged = (
        [
            {**row, "id": "hot"} if i % 3 == 0 else row
            for i, row in enumerate(tables[name])
        ]
        for name in ("event_history", "staged_events")
    )
    history += (
        [
            next(
                row
                for row in history
                if row["is_current"] and row["id"] not in ("hot", None)
            )
        ]
        * 2
        * CROWD
    )
    staged += [
        {**staged[-1], "id": "copied", "row_id": 10_000 + i} for i in range(2 * CROWD)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hot"), event_history=history, staged_events=staged
    )


@pytest.mark.parametrize(
    "job",
    [
        history_upkeep.history_merge,
        history_upkeep.history_bootstrap,
        history_upkeep.history_merge_versioned,
        history_upkeep.history_compaction,
        history_views.listing_as_of,
        load_checks.merge_conflicts,
        load_checks.null_changes_missed,
        dashboard.weekly_counts,
        neighbours.venue_schedule_clashes,
        neighbours.nearby_same_day_events,
        identity.duplicate_event_groups,
    ],
)
def test_job_matches_reference_sql(spark, hot_tables, job):
    assert_same_rows(job(spark, hot_tables), run_sql(STATEMENTS[job], hot_tables))
