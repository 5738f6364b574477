"""Tests for the CLI and for dependent jobs that share a working directory."""

import inspect
from datetime import date

import pytest

from showledger.catalog import JOBS
from showledger.cli import parse_arguments, run_command
from tests.support import (
    append_rows,
    assert_same_rows,
    day,
    listing,
    make_page,
    write_tables,
)

VENUE_REPORT = """
SELECT venue, city, count(*) AS n_events FROM fct_events JOIN dim_venue USING (venue_sk)
WHERE venue != '' GROUP BY ALL"""
WEEK_REPORT = """
SELECT week_of_year(date) AS week, count(*) AS n_events FROM fct_events LEFT JOIN dim_event USING (event_sk)
GROUP BY 1"""


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("next_30_days_count", "today", "2025-01-31", date(2025, 1, 31)),
        ("history_rollback", "moment", "2024-03-05T06:00", day(5, 6)),
        ("horizon_filter", "days", "7", 7),
    ],
)
def test_job_parameters_are_parsed_as_typed_options(job, option, text, value):
    assert (
        getattr(
            parse_arguments([job, "--data-dir", "input", f"--{option}", text]), option
        )
        == value
    )


def test_run_day_today_resolves_to_current_utc_date(monkeypatch):
    monkeypatch.setattr("showledger.cli.utc_now", lambda: day(5, 23))
    args = [
        "load_drops_to_history",
        "--data-dir",
        "input",
        "--work-dir",
        "warehouse",
        "--run-day",
        "today",
    ]
    assert parse_arguments(args).run_day == date(2024, 3, 5)


def test_rollback_of_persisted_history_requires_moment_option(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["history_rollback", "--data-dir", "input", "--work-dir", "warehouse"]
        )
    assert "--moment is required" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text and inspect.getdoc(job) for name, job in JOBS.items())


def test_initial_and_incremental_runs_end_to_end(spark, tmp_path, work_dir, capsys):
    initial_page = make_page(1, day(22), [listing("a"), listing(None, venue="Dome")])
    data_dir = write_tables(tmp_path / "data", listing_pages=[initial_page])

    def run_cli(*args):
        output_dir = tmp_path / f"output {len(list(tmp_path.iterdir()))}"
        path_args = [
            "--data-dir",
            data_dir,
            "--work-dir",
            work_dir,
            "--output",
            str(output_dir),
        ]
        run_command(spark, parse_arguments([*args, *path_args]))
        return spark.read.parquet(str(output_dir))

    assert_same_rows(run_cli("pages_to_dashboard"), run_cli("pages_to_dashboard"))
    append_rows(
        data_dir,
        "listing_pages",
        [make_page(2, day(23), [listing("a"), listing("b", date=date(2024, 1, 6))])],
    )
    assert run_cli("daily_run").count() == 3
    dashboard_df = run_cli("dashboard_refresh")

    venues = [
        {"venue": venue, "city": "Overdam", "n_events": n}
        for venue, n in (("Mill Hall", 2), ("Dome", 1))
    ]
    weeks = [{"week": week, "n_events": 1} for week in (None, 0, 13)]
    assert_same_rows(
        dashboard_df.filter("report = 'venue_city'").drop("report", "week"), venues
    )
    assert_same_rows(run_cli("venue_city_counts"), venues)
    assert_same_rows(run_cli("sql", VENUE_REPORT), venues)
    assert_same_rows(run_cli("sql", WEEK_REPORT), weeks)

    capsys.readouterr()
    run_command(spark, parse_arguments(["unused", "--work-dir", work_dir]))
    unused_dirs = capsys.readouterr().out.split()
    active_file = spark.table("fct_events").inputFiles()[0]
    assert any("/star/" in folder for folder in unused_dirs)
    assert not any(folder.rsplit("/", 1)[-1] in active_file for folder in unused_dirs)
