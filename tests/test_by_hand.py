"""The edge cases of the reports and audits, on a few rows whose results were worked out by hand."""

import json
import math
from collections import Counter
from datetime import date

import pytest

from showledger.plans import cities, fetch, history_upkeep, history_views, load_checks
from tests.support import (
    day,
    listing,
    make_page,
    collect_rows,
    staged,
    version,
    write_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    def compare(job, expected, columns="*", **tables):
        found = collect_rows(
            job(spark, write_tables(tmp_path / job.__name__, **tables)).select(
                columns.split()
            )
        )
        assert Counter(tuple(row.values()) for row in found) == Counter(expected)

    return compare


def test_the_change_log_sees_nulls_and_takes_the_greatest_value_of_a_start(check):
    before = version(latitude=math.nan, time=None)
    after = [
        version(start=day(2), latitude=math.nan, longitude=4.5, name=name)
        for name in ("A", "B", None)
    ]
    changes = [
        ("time", None, "20:00:00"),
        ("longitude", "4.250000", "4.500000"),
        ("name", "Quiet Quartet", "B"),
    ]
    history = [before, *after, version(None), version(None, day(2), name="B")]
    check(
        history_views.history_change_log,
        [("e1", day(2), *change) for change in changes],
        event_history=history,
    )


def test_a_gap_needs_an_end_that_no_other_row_covers(check):
    history = [
        *[version("gap", end=day(2))] * 2,
        *[
            version("gap", day(2, 6), day(3)),
            version("touching", end=day(2)),
            version("touching", day(2)),
        ],
        *[
            version("covered", end=day(2)),
            version("covered", is_current=False),
            version(None, end=day(2)),
        ],
    ]
    expected = [("gap", day(2), day(2, 6), 6.0), ("gap", day(3), None, None)]
    check(history_views.history_gaps, expected, event_history=history)


def test_a_version_is_valid_from_its_start_until_just_before_its_end(check):
    starts = {"datetime": day(10)}
    history = [
        version("a", end=day(3), name="old", **starts),
        *[version("a", day(3), name="new", **starts)] * 2,
    ]
    history += [
        version("not yet listed", day(4), **starts),
        version("no start", datetime=None),
    ]
    expected = [("a", day(3), "new"), ("not yet listed", day(3), None)]
    check(history_views.listing_as_of, expected, "id as_of name", event_history=history)


def test_each_integrity_check_counts_its_own_violations(check):
    history = [
        *[version(None)] * 3,
        *[version("twice")] * 2,
        *[version("overlap", end=day(5)), version("overlap", day(4))],
        *[version("touching", end=day(4)), version("touching", day(4))],
        *[version("backwards", day(2), day(2)), version("unflagged", is_current=False)],
    ]
    in_rows = {
        "null_id": 3,
        "repeated_row": 3,
        "flag_mismatch": 1,
        "end_not_after_start": 1,
    }
    in_ids = {"several_current": 1, "no_current": 2, "overlap": 1}
    check(
        history_views.history_integrity_checks,
        list((in_rows | in_ids).items()),
        event_history=history,
    )


def test_a_move_back_is_a_move_and_a_missing_date_is_none(check):
    dates = {
        1: date(2024, 4, 2),
        2: None,
        3: date(2024, 4, 9),
        4: date(2024, 4, 2),
        5: date(2024, 4, 2),
    }
    history = [version(start=day(n), date=when) for n, when in dates.items()]
    history += [
        version("stays"),
        version("stays", day(2)),
        version("stays", day(2), date=date(2024, 4, 1)),
    ]
    check(
        history_views.rescheduled_events,
        [("e1", dates[1], dates[1], 2, 0, day(4))],
        event_history=history,
    )


def test_the_outlook_is_taken_at_noon_and_includes_its_thirtieth_day(check):
    last_day = {"date": date(2024, 3, 31)}
    history = [
        *[
            version("at noon", day(1, 12), **last_day),
            version("after noon", day(1, 13), **last_day),
        ],
        *[
            version("ended", end=day(1, 12), **last_day),
            version("too far", date=date(2024, 4, 1)),
        ],
        version("today", date=date(2024, 3, 1), country=None, venue=""),
    ]
    expected = [(date(2024, 3, 1), "Netherlands", 1, 1), (date(2024, 3, 1), None, 1, 0)]
    check(history_views.daily_outlook_history, expected, event_history=history)


def test_compaction_unites_touching_periods_but_not_those_with_a_gap(check):
    periods = [(1, 3), (2, 4), (4, 5), (6, 2), (8, None), (9, 10)]
    history = [version(None, day(start), end and day(end)) for start, end in periods]
    expected = [
        (day(1), day(5), False, 3),
        (day(6), day(6), False, 1),
        (day(8), None, True, 2),
    ]
    columns = "effective_start_date effective_end_date is_current n_rows"
    check(history_upkeep.history_compaction, expected, columns, event_history=history)


def test_an_id_that_skips_a_load_is_removed_and_added_again(check):
    rows = staged(
        (day(1), [listing("skips"), listing("a", latitude=math.nan)]),
        (
            day(2),
            [listing("a", name="B"), listing("a", latitude=math.nan), listing(None)],
        ),
        (day(3), [listing("skips"), listing("a", url=None)]),
    )
    expected = [(day(2), "skips", "removed", None), (day(3), "skips", "added", None)]
    expected.append((day(3), "a", "changed", "url,latitude"))
    check(load_checks.load_to_load_diff, expected, staged_events=rows)


def test_the_profile_tells_nulls_from_blanks_and_counts_code_points(spark, tmp_path):
    names = (None, "", "  ", "\t", "😀😀😀")
    rows = staged(
        (day(1), [listing(name=name, latitude=math.nan, url=None) for name in names])
    )
    found = load_checks.load_column_profile(
        spark, write_tables(tmp_path, staged_events=rows)
    ).collect()
    expected = {
        "name": (5, 1, 2, 4, 3),
        "latitude": (5, 0, 0, 1, None),
        "url": (5, 5, 0, 0, None),
    }
    assert (
        len(found) == 15
        and {row[1]: row[2:] for row in found if row[1] in expected} == expected
    )


def test_volumes_are_judged_against_a_median_that_includes_empty_loads(check):
    sizes = {1: 0, 2: 2, 3: 6, 4: 9}
    rows = staged(
        *(
            (day(n), [listing(None)] * size + [listing(city=None)])
            for n, size in sizes.items()
        )
    )
    expected = [
        (0, 4.0, "low"),
        (2, 4.0, "normal"),
        (6, 4.0, "normal"),
        (9, 4.0, "high"),
    ]
    check(
        load_checks.load_volume_anomalies,
        expected,
        "n_rows median_rows verdict",
        staged_events=rows,
    )


def test_a_search_is_complete_only_with_every_page_up_to_an_empty_one(check):
    full = {"listings": [listing()]}
    failed = {"http_status": None}
    responses = [
        (1, 1, full),
        (1, 1, full),
        (1, 2, {}),
        (1, 5, failed),
        (2, 2, full),
        (2, 3, {}),
        (3, 4, failed),
    ]
    pages = [
        make_page(page_id, day(22), search_id=search, page_number=number, **response)
        for page_id, (search, number, response) in enumerate(responses)
    ]
    expected = [
        (1, 2, 0, 1, 1, True),
        (2, 3, 1, 0, 0, False),
        (3, None, 4, 0, 1, False),
    ]
    check(
        fetch.paging_audit, [(day(22), *row) for row in expected], listing_pages=pages
    )


def test_only_the_latest_sighting_of_an_event_counts(check):
    def typed(event_id, name, **more):
        return {
            "id": event_id,
            "classifications": [{"segment": {"name": name}}],
            **more,
        }

    prices = [
        {"currency": "EUR", "min": 5},
        {"currency": "USD", "min": 1, "max": 99},
        {"currency": "EUR", "max": 20},
    ]
    venues = {"venues": [{"name": "Dome"}, {}, {"name": ""}]}
    runs = {
        day(23): [
            {"id": "a"},
            typed("b", "Film"),
            typed("b", "Music", priceRanges=prices, _embedded=venues),
        ],
        day(22): [
            typed("a", "Music"),
            typed("c", "Film"),
            typed("d", ""),
            typed(None, "Film"),
        ],
    }
    pages = [
        make_page(-at.day, at, body=json.dumps({"_embedded": {"events": events}}))
        for at, events in runs.items()
    ]
    enriched = [
        ("b", 5.0, 20.0, 3, "Dome | "),
        *((event_id, None, None, 0, None) for event_id in "acd"),
    ]
    check(
        fetch.enriched_listing,
        enriched,
        "id min_price max_price n_venues venue_names",
        listing_pages=pages,
    )
    types = [
        (None, 1, 0.25, None),
        *((name, 1, 0.25, 1) for name in ("Music", "Film", "")),
    ]
    check(fetch.top_event_types, types, listing_pages=pages)


def test_a_subtotal_counts_an_event_at_two_venues_once(check):
    history = [version(city=None), version(city=None, venue="Dome", promotor_id=None)]
    history += [version("b", venue=""), version(None)]
    venues = [("venue", "Mill Hall", 1, 1), ("venue", "Dome", 1, 0)]
    expected = [
        *venues,
        *((grain, None, 1, 1) for grain in ("city", "country", "total")),
    ]
    check(
        cities.place_rollup,
        expected,
        "grain venue n_events n_promoters",
        event_history=history,
    )


def test_the_weekly_trend_fills_empty_weeks_across_a_new_year(check):
    days = {"a": date(2023, 12, 24), "b": date(2023, 12, 30), "c": date(2024, 1, 7)}
    history = [version(event_id, date=when) for event_id, when in days.items()] * 2
    expected = [
        (days["a"], 2, None, 2.0),
        (date(2023, 12, 31), 0, -2, 1.0),
        (days["c"], 1, 1, 1.0),
    ]
    check(
        cities.city_weekly_trend,
        [("Overdam", *row) for row in expected],
        event_history=history,
    )


def test_an_event_with_two_promoters_counts_for_both(check):
    history = [
        version("a"),
        version("b", venue="Dome"),
        version("c", venue=""),
        version("a", promotor_id="house"),
    ]
    expected = [
        ("Overdam", "House", 3, 2, 0.75, 0.625),
        ("Overdam", "house", 1, 1, 0.25, 0.625),
    ]
    check(
        cities.promoter_share_by_city,
        expected,
        event_history=history + [version("d", promotor_id=None)],
    )
