"""Tests for the merge rules, using hand-written cases and sequential reference implementations."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from showledger.functions.comparisons import DETAILS_STRUCT_SQL
from showledger.operators import copies, merge
from showledger.operators.merge import MAX_TURNS
from showledger.operators.stand_ins import MAX_STAND_INS, stand_ins
from showledger.plans.history_upkeep import history_merge, history_merge_versioned
from showledger.plans.load_checks import merge_conflicts
from showledger.plans.load_checks_sql import MERGE_CONFLICTS
from showledger.warehouse import Warehouse
from tests.brute_force import (
    has_conflicting_values,
    merge_sequentially,
    merge_versioned_sequentially,
)
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    listing,
    collect_rows,
    run_sql,
    staged,
    version,
    write_tables,
)

# Field overrides per id: (current rows, day 2 load, day 3 load, expected final rows).
CASES = {
    "new": ([], [{}], [{}], [{"start": day(2)}]),
    "new twice": (
        [],
        [{}, {"name": "B"}],
        [],
        [{"start": day(2)}, {"start": day(2), "name": "B"}],
    ),
    "unchanged": ([{}], [{}], [{}, {}], [{}]),
    "absent": ([{}], [], [], [{}]),
    "changed": ([{}], [{"name": "B"}], [], [{"end": day(2)}]),
    "changed and listed again": (
        [{}],
        [{"name": "B"}],
        [{"name": "B"}],
        [{"end": day(2)}, {"name": "B", "start": day(3)}],
    ),
    "changed back": ([{}], [{"name": "B"}], [{}], [{"end": day(2)}, {"start": day(3)}]),
    "only in case": ([{}], [{"city": "OVERDAM"}], [], [{"end": day(2)}]),
    "filled": ([{"time": None}], [{}], [{}], [{"time": None}]),
    "cleared": ([{}], [{"time": None}], [], [{}]),
    "cleared and changed": ([{}], [{"time": None, "name": "B"}], [], [{"end": day(2)}]),
    "not a number": (
        [{"latitude": math.nan}],
        [{"latitude": math.nan}],
        [],
        [{"latitude": math.nan, "end": day(2)}],
    ),
    "one of two closed": (
        [{}, {"name": "B"}],
        [{}],
        [{}],
        [{}, {"name": "B", "end": day(2)}],
    ),
    "copies closed": ([{}, {}], [{"name": "B"}], [], [{"end": day(2)}] * 2),
    None: (
        [{}],
        [{"name": "B"}],
        [{}],
        [{}, {"name": "B", "start": day(2)}, {"start": day(3)}],
    ),
}


@pytest.fixture(scope="module")
def merged_cases(spark, tmp_path_factory):
    def build_rows(index, row_factory):
        return [
            row_factory(event_id, **overrides)
            for event_id, case in CASES.items()
            for overrides in case[index]
        ]

    loads = staged((day(2), build_rows(1, listing)), (day(3), build_rows(2, listing)))
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        event_history=build_rows(0, version),
        staged_events=loads,
    )
    return collect_rows(history_merge(spark, data_dir))


@pytest.mark.parametrize("event_id", CASES)
def test_standard_merge_rule(merged_cases, event_id):
    expected = [version(event_id, **overrides) for overrides in CASES[event_id][-1]]
    assert_same_rows([row for row in merged_cases if row["id"] == event_id], expected)


@pytest.fixture
def check_merge(spark, tmp_path, work_dir):
    """Provide a helper that checks a merge against the sequential reference and returns rejected load timestamps."""

    def check(history, loads):
        data_dir = write_tables(
            tmp_path / "data", event_history=history, staged_events=staged(*loads)
        )
        expected, rejected = merge_sequentially(history, loads)
        assert_same_rows(history_merge(spark, data_dir, work_dir), expected)
        history_table = Warehouse(spark, data_dir, work_dir).history_table()
        assert [
            report.loaded_at
            for report in history_table.reports().values()
            if report.reason
        ] == rejected
        assert history_table.count_current() == sum(
            row["is_current"] for row in expected
        )
        return rejected

    return check


def generate_random_loads(seed, n_loads):
    """Generate a history and loads with low-cardinality ids and values, so nearly every load causes a change."""
    rng = random.Random(seed)
    ids = [None, *(f"e{n}" for n in range(12))]

    def sample_overrides():
        return {
            "name": rng.choice(["A", "A", "B", None]),
            "city": rng.choice(["X", "X", "X", "", None]),
            "latitude": rng.choice([0.0] * 8 + [-0.0, None, math.nan]),
        }

    def sample_ids():
        return rng.sample(ids, 9) + rng.choices(ids, k=rng.choice([0, 2, 4]))

    history = [
        version(event_id, **sample_overrides()) for event_id in rng.choices(ids, k=14)
    ]
    load_times = [day(2) + timedelta(hours=n) for n in range(n_loads)]
    return history, [
        (
            load_ts,
            [listing(event_id, **sample_overrides()) for event_id in sample_ids()],
        )
        for load_ts in load_times
    ]


@pytest.mark.parametrize(
    ("seed", "n_loads"), [(1, 1), (2, 9), (3, 9), (4, MAX_TURNS + 3)]
)
def test_batch_merge_matches_sequential_merge(check_merge, seed, n_loads):
    check_merge(*generate_random_loads(seed, n_loads))


@pytest.mark.parametrize("seed", [2, 3])
def test_hot_key_path_matches_sequential_merge_for_all_ids(
    check_merge, monkeypatch, seed
):
    monkeypatch.setattr(merge, "CROWD", 0)
    monkeypatch.setattr("showledger.operators.stand_ins.MAX_STAND_INS", 1)
    check_merge(*generate_random_loads(seed, 9))


def test_merge_matches_old_rows_and_rows_with_null_dates(check_merge):
    old = {"date": date(2001, 1, 1)}
    undated = {"date": None}
    history = [
        version("old", datetime(2000, 1, 1), **old),
        version("undated", **undated),
        version("recent"),
    ]
    history += [version("unlisted", datetime(1999, 1, 1), **old)]
    check_merge(
        history,
        [
            (
                day(2),
                [
                    listing(event_id, name="B")
                    for event_id in ("old", "undated", "recent")
                ],
            )
        ],
    )


@pytest.mark.parametrize(("seed", "n_loads"), [(5, 9), (6, MAX_TURNS + 3)])
def test_versioned_batch_merge_matches_sequential_merge(spark, tmp_path, seed, n_loads):
    history, loads = generate_random_loads(seed, n_loads)
    data_dir = write_tables(
        tmp_path, event_history=history, staged_events=staged(*loads)
    )
    assert_same_rows(
        history_merge_versioned(spark, data_dir),
        merge_versioned_sequentially(history, loads),
    )


def test_rejected_load_affects_whether_later_loads_conflict(check_merge):
    # Each load inserts a new event and would close the previous load's event twice.
    loads = [
        (day(n + 1), [listing(f"e{n}"), *[listing(f"e{n - 1}", name="B")] * 2])
        for n in range(1, 6)
    ]
    assert check_merge([version("e0")], loads) == [day(2), day(4), day(6)]


def test_duplicates_exceeding_chunk_size_are_all_inserted_and_closed(
    check_merge, monkeypatch
):
    monkeypatch.setattr(copies, "PORTION", 7)
    loads = [
        (day(2), [listing("old", name="B"), *[listing("new")] * 30]),
        (day(3), [listing("new", name="B"), *[listing("old")] * 21]),
    ]
    assert check_merge([version("old")] * 25, loads) == []


def generate_high_cardinality_loads():
    """Generate loads with many distinct listings for one id; zero, two, then one conflict with a null-URL row."""
    listings = [
        listing("hot", url=f"https://listings.example/{n}")
        for n in range(6 * MAX_STAND_INS)
    ]
    late = {**listings[20], "time": "23:00:00"}
    early = {**listings[21], "time": "08:00:00"}
    return [
        (day(2), listings),
        (day(3), [*listings, late, {**late, "url": listings[22]["url"]}]),
        (day(4), [*listings, early, {**listings[23], "city": "Nederloo"}]),
        (day(5), [*listings, early]),
        (day(6), listings),
    ]


def test_hot_key_merge_rejects_only_conflicting_loads(check_merge):
    assert check_merge(
        [version("hot", url=None)], generate_high_cardinality_loads()
    ) == [day(3), day(4)]


def test_hot_key_conflicts_match_reference_sql(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        event_history=[version("hot", url=None)],
        staged_events=staged(*generate_high_cardinality_loads()),
    )
    conflicts = collect_rows(merge_conflicts(spark, data_dir))
    assert_same_rows(conflicts, run_sql(MERGE_CONFLICTS, data_dir))
    assert {row["load_ts"] for row in conflicts if row["would_fail"]} == {
        day(3),
        day(4),
    }


def test_representative_rows_preserve_capped_conflict_counts(spark):
    rng = random.Random(7)
    values = {
        "name": ["A", "B", "C", None],
        "city": ["X", "Y", None],
        "latitude": [1.0, 2.0, math.nan, None],
    }
    listings_by_id = {}
    for event_id in map(str, range(40)):
        base_values = {name: rng.choice(choices) for name, choices in values.items()}
        listings_by_id[event_id] = [
            listing(event_id, url=f"link {n}", **base_values)
            for n in range(2 * MAX_STAND_INS)
        ]
        for name in rng.choices(list(values), k=rng.randrange(5)):
            rng.choice(listings_by_id[event_id][20:23])[name] = rng.choice(values[name])
    listings_df = make_dataframe(
        spark,
        "event_history",
        [row for listings in listings_by_id.values() for row in listings],
    )
    representatives = collect_rows(
        stand_ins(
            listings_df.selectExpr(
                "id", f"{DETAILS_STRUCT_SQL} AS details", "1L AS copies"
            ),
            ["id"],
        )
    )

    conflict_counts = set()
    for event_id, listings in listings_by_id.items():
        event_representatives = [
            row for row in representatives if row["id"] == event_id
        ]
        assert len(event_representatives) <= 7
        for combination in product(*values.values()):
            probe = listing(url=None, **dict(zip(values, combination)))
            expected_count = min(
                2, sum(has_conflicting_values(probe, row) for row in listings)
            )
            assert (
                min(
                    2,
                    sum(
                        row["copies"]
                        for row in event_representatives
                        if has_conflicting_values(probe, row["details"])
                    ),
                )
                == expected_count
            )
            conflict_counts.add(expected_count)
    assert conflict_counts == {0, 1, 2}
