"""Tests for venue master records, using synthetic typos, renames, relocations and invalid coordinates."""

import random
import string
from datetime import timedelta
from itertools import combinations

import pytest

from showledger.plans.venue_master import (
    trusted_venue_counts,
    venue_master_crosswalk,
    venue_master_records,
)
from showledger.schemas import VENUE_COLUMNS
from showledger.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    run_sql,
    version,
    write_tables,
)


def make_venue_rows(days, venue, number, **overrides):
    """Build one history row per day for a venue, deriving the default location fields from `number`."""
    defaults = {
        "address": f"Quay {number}",
        "postal_code": f"10{number} AB",
        "latitude": 52.5 + number / 1000,
    }
    return [
        version(
            start=day(1) + timedelta(n - 1), venue=venue, **{**defaults, **overrides}
        )
        for n in days
    ]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    history = [
        *make_venue_rows(range(1, 9), "Lantern Theatre", 1),
        *make_venue_rows([3], "Lantren Theatre", 1, address=None),
        *make_venue_rows([9], " LANTERN  theatre", 1, postal_code=None),
        *make_venue_rows([4], "Lantern Theatre, small hall", 1, address="Quay 1a"),
        *make_venue_rows(range(1, 6), "Old Granary", 2),
        *make_venue_rows([7, 8], "Harbour Stage", 2),
        *make_venue_rows(range(1, 6), "Wandering Tent", 3),
        *make_venue_rows([7, 8], "Wandering Tent", 4),
        *make_venue_rows([1, 2], "Mirror Club", 5, latitude=4.25, longitude=52.505),
        *make_venue_rows(
            [3],
            "Mirror Club, attic",
            5,
            latitude=4.25,
            longitude=52.505,
            postal_code=None,
            address=None,
        ),
        *make_venue_rows([1, 2], "Comma Cellar", 6, latitude=525.06),
        *make_venue_rows([1, 2], "Nowhere Barn", 7, latitude=0.0, longitude=0.0),
        *make_venue_rows([1], "Studio 1", 8, address="to be announced"),
        *make_venue_rows([1], "Studio 2", 8, address="to be announced"),
        *make_venue_rows([1], "Lantern Theatre", 9, city="Nederloo"),
        *make_venue_rows([1], " ", 10),
    ]
    rows = collect_rows(
        venue_master_records(
            spark, write_tables(tmp_path_factory.mktemp("town"), event_history=history)
        )
    )
    by_venue_and_city = {(row["venue"], row["city"]): row for row in rows}
    assert len(by_venue_and_city) == len(rows)
    return by_venue_and_city


@pytest.mark.parametrize(
    ("venue", "expected"),
    [
        (
            "Lantern Theatre",
            {
                "n_variants": 4,
                "n_rows": 11,
                "address": "Quay 1",
                "postal_code": "101 AB",
            },
        ),
        ("Harbour Stage", {"former_name": "Old Granary", "former_address": None}),
        (
            "Wandering Tent",
            {"address": "Quay 4", "former_address": "Quay 3", "latitude": 52.504},
        ),
        (
            "Mirror Club",
            {"latitude": 52.505, "longitude": 4.25, "coordinate_source": "swapped"},
        ),
        (
            "Comma Cellar",
            {"latitude": 52.506, "coordinate_source": "latitude rescaled"},
        ),
        ("Nowhere Barn", {"longitude": 4.25, "coordinate_source": "city centre"}),
    ],
)
def test_master_record_has_expected_fields(records, venue, expected):
    assert {
        column: records[venue, "Overdam"][column] for column in expected
    } == expected


def test_does_not_merge_numbered_rooms_or_same_name_in_different_cities(records):
    assert len(records) == 9
    assert {
        ("Studio 1", "Overdam"),
        ("Studio 2", "Overdam"),
        ("Lantern Theatre", "Nederloo"),
    } < records.keys()


@pytest.fixture(scope="module")
def harder_records(spark, tmp_path_factory):
    null_location = {"postal_code": None, "latitude": None, "longitude": None}
    foreign_location = {"country": "Norway", "longitude": 25.0}
    history = [
        *make_venue_rows([1, 50, 90], "Corner Cafe", 1),
        *make_venue_rows([2, 80], "Corner Cafe", 2),
        *make_venue_rows(range(1, 7), "Tram Shed", 3),
        *make_venue_rows(range(10, 15), "Night Market", 3, address="Back Lane 9"),
        *make_venue_rows(
            range(1, 7), "Upper Floor", 4, address="Tower 1", city=" OVERDAM"
        ),
        *make_venue_rows(range(2, 8), "Basement Bar", 4, address="Tower 2"),
        *make_venue_rows([1], "Bell Church", 5),
        *make_venue_rows(
            [2, 3, 4], "Bell Church, crypt", 5, address="Side Door 1", **null_location
        ),
        *make_venue_rows([2, 3, 4], "BELL CHURCH", 5),
        *make_venue_rows([1], "Lost Loft", 6, city=None, country=None),
        *make_venue_rows([1], "Far Farm", 7, city=None, latitude=40.0),
        *make_venue_rows(
            [1], "Stateless Stage", 8, country=None, latitude=4.25, longitude=52.508
        ),
        *(
            row
            for number in (11, 12, 13)
            for row in make_venue_rows(
                [1], f"Fjord {number}", number, **foreign_location
            )
        ),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("harder"), event_history=history)
    return {
        (row["venue"], row["address"]): row
        for row in collect_rows(venue_master_records(spark, data_dir))
    }


@pytest.mark.parametrize(
    ("venue", "address", "expected"),
    [
        ("Corner Cafe", "Quay 1", {"n_rows": 3}),
        ("Corner Cafe", "Quay 2", {"n_rows": 2}),
        (
            "Night Market",
            "Back Lane 9",
            {"former_name": "Tram Shed", "former_address": "Quay 3"},
        ),
        ("Upper Floor", "Tower 1", {"n_variants": 1, "city": "Overdam"}),
        (
            "Bell Church",
            "Quay 5",
            {"n_variants": 3, "former_address": None, "city_source": "listed"},
        ),
        (
            "Lost Loft",
            "Quay 6",
            {
                "city": "Overdam",
                "country": "Netherlands",
                "city_source": "nearest city",
            },
        ),
        ("Far Farm", "Quay 7", {"city": None, "city_source": None}),
        (
            "Stateless Stage",
            "Quay 8",
            {"country": "Netherlands", "coordinate_source": "swapped"},
        ),
        (
            "Fjord 11",
            "Quay 11",
            {"country": "Norway", "longitude": 25.0, "coordinate_source": "listed"},
        ),
    ],
)
def test_resolves_shared_names_renames_and_missing_locations(
    harder_records, venue, address, expected
):
    assert {
        column: harder_records[venue, address][column] for column in expected
    } == expected


def test_trusted_counts_deduplicate_shows_per_master_venue(spark, tmp_path):
    other_location = {
        "city": "Nederloo",
        "postal_code": "9",
        "address": "Dike 2",
        "latitude": 51.0,
    }
    history = [
        *[version("a")] * 2,
        version("a again", venue="MILL HALL"),
        version("b", name="B", url="b", venue="Mill Hal"),
        version("closed", end=day(2), name="C", url="c"),
        version(None),
        version("unnamed", name="D", url="d", venue=""),
        version("e", name="E", url="e", **other_location),
    ]
    counts = trusted_venue_counts(spark, write_tables(tmp_path, event_history=history))
    expected = [
        {
            "venue": "Mill Hall",
            "city": "Overdam",
            "n_shows": 2,
            "n_ids": 3,
            "n_listings": 4,
        },
        {
            "venue": "Mill Hall",
            "city": "Nederloo",
            "n_shows": 1,
            "n_ids": 1,
            "n_listings": 1,
        },
    ]
    assert_same_rows(counts.drop("master_id"), expected)


def test_trusted_counts_reconcile_with_source_listings(spark, tables):
    counts = collect_rows(trusted_venue_counts(spark, tables))
    listings = run_sql(
        "FROM event_history WHERE is_current AND id IS NOT NULL AND trim(venue, ' ') != ''",
        tables,
    )
    assert sum(row["n_listings"] for row in counts) == len(listings)
    assert all(
        0 < row["n_shows"] <= row["n_ids"] <= row["n_listings"] for row in counts
    )


def test_crosswalk_maps_each_named_variant_to_one_master_record(
    spark, tables, work_dir
):
    crosswalk = venue_master_crosswalk(spark, tables, work_dir)
    query = f"SELECT {', '.join(VENUE_COLUMNS)}, count(*) AS n_rows FROM event_history WHERE trim(venue, ' ') != ''"
    assert_same_rows(
        crosswalk.select(*VENUE_COLUMNS, "n_rows"),
        run_sql(f"{query} GROUP BY ALL", tables),
    )
    masters = (
        Warehouse(spark, tables, work_dir).store("venue_master").read("venue_master")
    )
    assert_same_rows(
        masters.selectExpr("master_id", "n_variants AS count"),
        crosswalk.groupBy("master_id").count(),
    )


def test_matching_has_high_precision_and_recall_and_stable_ids_after_new_typo(
    spark, tmp_path
):
    rng, history, true_ids = random.Random(3), [], {}

    def add_variant(venue, days, number, name=None):
        name = (
            name
            or f"{''.join(rng.choices(string.ascii_lowercase[1:], k=9)).title()} Hall"
        )
        true_ids[name] = venue
        history.extend(make_venue_rows(days, name, number))
        return name

    for venue in range(300):
        # The first 200 venues share buildings in consecutive pairs.
        building = venue // 2 if venue < 200 else venue
        name = add_variant(venue, rng.sample(range(1, 30), 5) + [30], building)
        later_days = rng.sample(range(40, 70), 5)
        if venue % 10 == 0:
            add_variant(venue, later_days, building)
        else:
            add_variant(venue, later_days, building + 500 * (venue % 10 == 5), name)
        if venue % 3 == 0:
            add_variant(
                venue, rng.sample(range(1, 30), 2), building, name[:4] + name[5:]
            )
        if venue % 7 == 0:
            add_variant(venue, rng.sample(range(1, 30), 2), building, f"{name}, foyer")

    def resolve_master_ids(subdir):
        crosswalk = venue_master_crosswalk(
            spark, write_tables(tmp_path / subdir, event_history=history)
        )
        return {row.venue: row.master_id for row in crosswalk.collect()}

    ids = resolve_master_ids("before")
    matched, expected = (
        {(a, b) for a, b in combinations(true_ids, 2) if id_map[a] == id_map[b]}
        for id_map in (ids, true_ids)
    )
    assert len(matched & expected) >= 0.99 * len(matched) and len(
        matched & expected
    ) >= 0.99 * len(expected)
    typo = add_variant(299, [80], 299, f"A{name[1:]}")
    assert resolve_master_ids("after") == ids | {typo: ids[name]}
