"""Compare column expressions with results computed in Python. The malformed values are synthetic."""

import json
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from showledger.functions.dates import hours_between, week_of_year, week_start
from showledger.functions.json_keys import extract_key_paths, shape
from showledger.functions.ranges import (
    covering_ranges,
    in_months,
    in_numbers,
    month_number,
)
from showledger.functions.text_forms import parse_listing_column
from showledger.functions.zones import to_local_time
from showledger.sources.drops import parse_record_fields
from showledger.sources.tables import create_local_dataframe
from tests.support import csv_record, listing

CAST_CASES = {
    "date": {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-29 ",
                "2024-02-29\n",
                "0000-01-01",
                "2024",
                "",
            ]
        ),
    },
    "time": {
        "23:59:59": "23:59:59",
        **dict.fromkeys(["24:00:00", "20:00", "8:00:00", "20:00:60", "٢٠:00:00"]),
    },
    "datetime": {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["2024-03-10T02:30:00", "2024-03-10T02:30:00+01:00", "2024-02-30T02:30:00Z"]
        ),
    },
    "latitude": {
        "-052.50": -52.5,
        "700": 700.0,
        **dict.fromkeys(["52.", ".5", "+1", "1e1", "NaN", "52,5", "1d"]),
    },
}


@pytest.mark.parametrize("column", CAST_CASES)
def test_parsing_requires_exact_format(spark, column):
    raw_df = create_local_dataframe(spark, zip(CAST_CASES[column]), f"{column} string")
    assert (
        dict(raw_df.select(column, parse_listing_column(column)).collect())
        == CAST_CASES[column]
    )


def test_weeks_start_on_sunday_across_full_calendar_cycle(spark):
    days = [date(2000, 1, 1) + timedelta(n) for n in range(28 * 366)]
    df = create_local_dataframe(spark, zip(days), "day date").select(
        "day", week_of_year("day"), week_start("day")
    )
    assert sorted(df.collect()) == [
        (day, int(f"{day:%U}"), day - timedelta(day.isoweekday() % 7)) for day in days
    ]


def test_hours_between_ignores_session_timezone_dst(spark):
    rows = [(datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4, 30))]
    df = create_local_dataframe(spark, rows, "since timestamp_ntz, until timestamp_ntz")
    assert df.select(hours_between("since", "until")).first()[0] == 3.5


def test_to_local_time_handles_valid_and_invalid_timezones(spark):
    valid_zones = [
        "Europe/Amsterdam",
        "Asia/Kathmandu",
        "Australia/Lord_Howe",
        "Etc/GMT+5",
        "CET",
        "EST",
        "ROC",
        "UTC",
    ]
    invalid_zones = [
        "europe/amsterdam",
        "Europe/Amsterdam ",
        "+01:00",
        "GMT+1",
        "PST",
        "Z",
        "",
    ]
    timestamps = [
        datetime(2024, 3, 31, 0, 59),
        datetime(2024, 3, 31, 1),
        datetime(2024, 10, 27, 1),
    ]
    df = create_local_dataframe(
        spark,
        [(ts, zone) for ts in timestamps for zone in valid_zones + invalid_zones],
        "at timestamp_ntz, z string",
    )
    for ts, zone, local_ts in df.select(
        "at", "z", to_local_time(spark, "at", "z")
    ).collect():
        expected = zone in valid_zones and ts.replace(
            tzinfo=ZoneInfo("UTC")
        ).astimezone(ZoneInfo(zone))
        assert local_ts == (expected.replace(tzinfo=None) if expected else None)


def test_json_documents_with_same_structure_share_shape_with_all_keys(spark):
    values = ['"fake": 1,', "back\\", "x" * 200_000, '\\"' * 50_000, -1.5e-7, ""]
    documents = [
        json.dumps({"a1": value, 'b"': [{"c": [value, None]}, {"-d": {}}], "e": True})
        for value in values
    ]
    shapes_df = (
        create_local_dataframe(spark, zip(documents), "text string")
        .select(shape("text").alias("shape"))
        .distinct()
    )
    [[paths]] = shapes_df.select(extract_key_paths("shape")).collect()
    assert sorted(paths) == ["a1", 'b"', 'b".-d', 'b".c', "e"]


def test_parses_large_csv_field_with_escaped_quotes(spark):
    name = '"a",\n' * 100_000
    records_df = create_local_dataframe(
        spark, [[csv_record(listing(name=name))]], "record_text string"
    )
    assert tuple(
        parse_record_fields(records_df).select("splits", "name", "promotor_id").first()
    ) == (True, name, "House")


def test_ranges_cover_all_numbers_and_split_at_largest_gaps():
    numbers = [90, 3, 1, 2, 2, 7, -40]
    assert covering_ranges(numbers) == [(-40, -40), (1, 3), (7, 7), (90, 90)]
    assert covering_ranges(numbers, max_ranges=2) == [(-40, 7), (90, 90)]
    assert covering_ranges([]) == []


def test_month_filter_includes_first_and_last_day(spark):
    included = [
        date.min,
        date(2023, 12, 1),
        date(2023, 12, 31),
        date(2024, 2, 29),
        date.max,
    ]
    excluded = [date(2023, 11, 30), date(2024, 1, 1), date(2024, 3, 1), None]
    df = create_local_dataframe(
        spark,
        [(day, day in included) for day in included + excluded],
        "day date, is_wanted boolean",
    )
    months = [
        month
        for (month,) in df.filter("is_wanted").select(month_number("day")).collect()
    ]
    assert [
        row.day for row in df.filter(in_months("day", months)).collect()
    ] == included
    assert spark.range(5).filter(in_numbers("id", [])).isEmpty()
