"""Tests for how ingestion jobs manage the landing folder, including crash recovery.

The malformed records and pages in this module are synthetic test data.
"""

import csv
import io
import logging
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from showledger.plans import dashboard, ingest, landing_checks
from showledger.plans.ingest_sql import BACKFILL_DROPS
from showledger.schemas import LISTING_COLUMNS
from showledger.sources import drops, snapshot
from showledger.sources.landing import LandingFolder
from showledger.sources.object_names import encode_object_name, decode_object_name
from showledger.storage.files import FileSystem
from showledger.storage.store import Store
from showledger.streaming.drops import stream_drops_to_history
from showledger.warehouse import Warehouse
from tests.brute_force import merge_sequentially
from tests.support import (
    SimulatedCrash,
    append_rows,
    assert_same_rows,
    csv_record,
    day,
    listing,
    make_page,
    collect_rows,
    run_sql,
    settings,
    inject_crash,
    version,
    list_visible_files,
    write_drop,
    write_tables,
)

HISTORY = [version("a")]
RUNS = [
    (
        day(22),
        [
            listing("a", name="B"),
            listing("b", name='two\nlines, "quoted"'),
            listing(None),
        ],
    ),
    (day(23), [listing("c"), listing("d", date="2024-02-30")]),
    (day(24) + timedelta(seconds=40), [listing("a", name="B"), listing(None)]),
]
HISTORY_AFTER_RUNS = merge_sequentially(HISTORY, [RUNS[0], RUNS[2]])[0]
PROCESSED_FILES = [
    "archive/2024032200H_events.csv",
    "archive/2024032400H_events.csv",
    "rejected/2024032300H_events.csv",
    "rejected/2024032300H_events.csv.reason.txt",
]


@pytest.fixture
def data_dir(tmp_path):
    pages = [make_page(page_id, *run) for page_id, run in enumerate(RUNS)]
    return write_tables(tmp_path / "data", event_history=HISTORY, listing_pages=pages)


@pytest.fixture
def landing(work_dir):
    return Path(work_dir) / "landing"


def test_daily_run_archives_drops_logs_results_and_loads_incrementally(
    spark, data_dir, work_dir, landing, caplog
):
    with caplog.at_level(logging.INFO, "showledger"):
        assert_same_rows(
            ingest.daily_run(spark, data_dir, work_dir), HISTORY_AFTER_RUNS
        )
    assert list_visible_files(landing) == PROCESSED_FILES
    assert (landing / PROCESSED_FILES[-1]).read_text() == "1 record(s) with bad date\n"
    assert "found 3 drop(s)" in caplog.text
    assert (
        "applied 2024032200H_events.csv with 3 row(s): 2 inserted, 1 closed"
        in caplog.text
    )

    same_hour_run = (day(24) + timedelta(minutes=30), [listing("a"), listing(None)])
    append_rows(data_dir, "listing_pages", [make_page(9, *same_hour_run)])
    assert_same_rows(
        ingest.daily_run(spark, data_dir, work_dir),
        merge_sequentially(HISTORY_AFTER_RUNS, [same_hour_run])[0],
    )
    assert list_visible_files(landing) == sorted(
        [*PROCESSED_FILES, "archive/2024032400H_events.2.csv"]
    )


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        pytest.param(FileSystem, "size", 3, id="between landing two drops"),
        pytest.param(LandingFolder, "archive", 1, id="between commit and archive"),
        pytest.param(Store, "commit", 5, id="before the last commit"),
    ],
)
def test_restart_applies_each_drop_exactly_once(
    spark, data_dir, work_dir, monkeypatch, owner, method, call
):
    inject_crash(monkeypatch, owner, method, call)
    with pytest.raises(SimulatedCrash):
        ingest.daily_run(spark, data_dir, work_dir)
    assert_same_rows(ingest.daily_run(spark, data_dir, work_dir), HISTORY_AFTER_RUNS)
    assert [
        obj.name for obj in LandingFolder(spark, f"{work_dir}/landing").objects()
    ] == PROCESSED_FILES


def test_backfilled_drops_are_not_extracted_again(
    spark, data_dir, work_dir, landing, monkeypatch
):
    inject_crash(monkeypatch, ingest, "load_drops", call=1)
    with pytest.raises(SimulatedCrash):
        ingest.daily_run(spark, data_dir, work_dir)
    backfilled = collect_rows(ingest.backfill_drops(spark, data_dir, work_dir))
    assert_same_rows(ingest.daily_run(spark, data_dir, work_dir), backfilled)
    assert list_visible_files(landing) == PROCESSED_FILES


def test_extract_writes_plain_csv_and_overwrites_on_rerun(
    spark, data_dir, work_dir, landing
):
    ingest.extract_to_drops(spark, data_dir, work_dir)
    with open(landing / "2024032200H_events.csv", newline="") as drop_file:
        header, *records = csv.reader(drop_file)
    assert tuple(header) == LISTING_COLUMNS
    assert [record[:2] for record in records] == [
        ["a", "B"],
        ["b", 'two\nlines, "quoted"'],
        ["", "Quiet Quartet"],
    ]

    append_rows(data_dir, "listing_pages", [make_page(9, day(22), [listing("late")])])
    rerun_df = ingest.extract_to_drops(spark, data_dir, work_dir).filter(
        "drop_name = '2024032200H_events.csv'"
    )
    assert_same_rows(
        rerun_df.select("id"),
        [{"id": event_id} for event_id in ("a", "b", None, "late")],
    )


def test_drops_are_published_atomically(
    spark, data_dir, work_dir, landing, monkeypatch
):
    inject_crash(monkeypatch, FileSystem, "move", call=1)
    with pytest.raises(SimulatedCrash):
        ingest.extract_to_drops(spark, data_dir, work_dir)
    assert LandingFolder(spark, str(landing)).objects() == []


def test_multipart_drops_produce_same_history(
    spark, data_dir, work_dir, landing, monkeypatch
):
    monkeypatch.setattr(drops, "RECORDS_PER_PART", 1)
    assert_same_rows(ingest.daily_run(spark, data_dir, work_dir), HISTORY_AFTER_RUNS)
    assert len(list((landing / PROCESSED_FILES[0]).glob("*.csv"))) == 3


def test_multipart_snapshot_backfill_resumes_after_crash(
    spark, awkward_tables, work_dir, monkeypatch
):
    monkeypatch.setattr(snapshot, "RECORDS_PER_PART", 10)
    inject_crash(monkeypatch, LandingFolder, "archive", call=3)
    with pytest.raises(SimulatedCrash):
        ingest.backfill_drops(spark, awkward_tables, work_dir)
    assert_same_rows(
        ingest.backfill_drops(spark, awkward_tables, work_dir),
        run_sql(BACKFILL_DROPS, awkward_tables),
    )


def test_initial_load_takes_only_run_day_drops_and_backfill_loads_the_rest(
    spark, tmp_path
):
    missing_data_dir = str(tmp_path / "nothing")
    work_dir = str(tmp_path / "odd + [name] 100%")
    landing = Path(work_dir) / "landing"
    write_drop(landing, "2024050109H_events.csv", [listing("missed")])
    write_drop(
        landing,
        "2024050200H_events.csv",
        [listing("a")],
        landed_at=datetime(2024, 5, 2, 0, 1),
    )
    write_drop(landing, "2024050201H_events.csv", [listing("b"), "too,short"])
    write_drop(
        landing,
        "2024050202H_events.csv",
        [csv_record(listing("c")).replace("House", '"House')],
    )
    write_drop(
        landing,
        "20240502_by hand+1.csv",
        [listing("d")],
        landed_at=datetime(2024, 5, 2, 9),
    )
    write_drop(landing, "notes.csv", [listing("ignored")])

    history_df = ingest.load_drops_to_history(
        spark, missing_data_dir, work_dir, run_day=date(2024, 5, 2)
    )
    assert_same_rows(
        history_df,
        [
            version("a", datetime(2024, 5, 2, 0, 1)),
            version("d", datetime(2024, 5, 2, 9)),
        ],
    )
    assert [name for name in list_visible_files(landing) if "/" not in name] == [
        "2024050109H_events.csv",
        "notes.csv",
    ]

    log_df = ingest.drop_load_log(spark, missing_data_dir, work_dir)
    assert [
        tuple(row)
        for row in log_df.select("drop_name", "reason", "n_rows", "n_current").collect()
    ] == [
        ("2024050200H_events.csv", None, 1, 1),
        ("2024050201H_events.csv", "1 record(s) with wrong number of fields", 2, 1),
        (
            "2024050202H_events.csv",
            "1 record(s) with a quote that is never closed",
            1,
            1,
        ),
        ("20240502_by hand+1.csv", None, 1, 2),
        ("2024050109H_events.csv", None, 1, 3),
    ]


@pytest.mark.parametrize("job", [ingest.backfill_drops, stream_drops_to_history])
def test_each_redelivery_with_same_name_is_loaded_and_logged(
    spark, tmp_path, work_dir, landing, job
):
    missing_data_dir = str(tmp_path / "nothing")
    name = "2024030200H_events.csv"
    for minute, row in enumerate(
        [listing("a", date="2024-02-30"), listing("a"), listing("b")]
    ):
        write_drop(
            landing,
            name,
            [row, listing(None)],
            landed_at=day(2) + timedelta(minutes=minute),
        )
        job(spark, missing_data_dir, work_dir)
    assert_same_rows(
        job(spark, missing_data_dir, work_dir).select("id"),
        [{"id": event_id} for event_id in ("a", None, "b", None)],
    )
    reports = (
        Warehouse(spark, missing_data_dir, work_dir).history_table().reports().values()
    )
    assert [report.status for report in reports] == ["rejected", "applied", "applied"]
    assert list_visible_files(landing / "archive") == [name, f"{name}.1"]


@pytest.mark.parametrize("job", [ingest.daily_run, dashboard.pages_to_dashboard])
def test_late_arriving_page_is_loaded_once_without_superseded_rows(
    spark, tmp_path, work_dir, job
):
    pages = [
        make_page(5, day(22), [listing(None)]),
        make_page(6, day(23), [listing("b", name="new")]),
    ]
    data_dir = write_tables(tmp_path / "data", listing_pages=pages)
    job(spark, data_dir, work_dir)
    late_page = make_page(
        1, day(22), [listing("late"), listing("b", name="old"), listing(None)]
    )
    append_rows(data_dir, "listing_pages", [late_page])
    job(spark, data_dir, work_dir)
    expected = [
        *(version(event_id, day(22)) for event_id in (None, None, "late")),
        version("b", day(23), name="new"),
    ]
    assert_same_rows(ingest.daily_run(spark, data_dir, work_dir), expected)
    (superseded,) = Store(spark, f"{work_dir}/extracts").read("superseded").collect()
    assert (superseded.page_id, superseded.name, superseded.reason) == (
        1,
        "old",
        "a newer load already lists the event",
    )


def test_daily_run_is_unaffected_by_prior_extract_combining_two_runs(
    spark, tmp_path, work_dir
):
    runs = [
        (day(22, 9) + timedelta(minutes=n), [listing(f"e{n}"), listing(None)])
        for n in (1, 40)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        listing_pages=[make_page(page_id, *run) for page_id, run in enumerate(runs)],
    )
    ingest.extract_to_drops(spark, data_dir, work_dir)
    assert_same_rows(
        ingest.daily_run(spark, data_dir, work_dir), merge_sequentially([], runs)[0]
    )


def test_drop_with_misplaced_quote_is_rejected(spark, tmp_path, work_dir, landing):
    valid_record = csv_record(listing())
    for hour, name in enumerate(['a "b" c', '"a" b', 'a""b', '"a\n""b"",\nc"']):
        write_drop(
            landing,
            f"202405020{hour}H_events.csv",
            [valid_record.replace("Quiet Quartet", name)],
        )
    log_df = ingest.drop_load_log(spark, str(tmp_path / "nothing"), work_dir)
    assert [row.status for row in log_df.collect()] == [
        "rejected",
        "rejected",
        "rejected",
        "applied",
    ]
    assert all(
        "a quote out of place" in row.reason
        for row in log_df.filter("status = 'rejected'").collect()
    )


@pytest.mark.parametrize("block_bytes", ["128m", "97"])
def test_multiline_csv_parsing_is_independent_of_split_size(
    spark, tmp_path, block_bytes
):
    rng = random.Random(5)
    tokens = [
        "a",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\0",
        "\ufeff",
        "\uffff",
        "夜",
    ]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(n))) for _ in LISTING_COLUMNS]
        for n in (2, 6) * 30
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    (tmp_path / "one.csv").write_bytes(
        f'a header with one "\n\n{buffer.getvalue()}'.encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = collect_rows(
            drops.read_drops(spark, str(tmp_path), ["one.csv"])
            .filter("splits")
            .select(*LISTING_COLUMNS)
        )
    assert_same_rows(
        actual,
        [
            {name: field or None for name, field in zip(LISTING_COLUMNS, row)}
            for row in records
        ],
    )


@pytest.mark.parametrize("with_snapshot", [False, True])
def test_discovery_counts_records_in_newly_landed_files(
    spark, awkward_tables, work_dir, landing, with_snapshot
):
    data_dir = awkward_tables if with_snapshot else f"{work_dir}/nothing"
    before = collect_rows(landing_checks.drop_discovery(spark, data_dir, work_dir))
    write_drop(
        landing, "2024032122H_events.csv", [listing(name="two\nlines"), "too,short"]
    )
    write_drop(landing, "archive/2024010100H_events.csv", [listing()] * 3)
    added = [
        {"object_name": "2024032122H_events.csv", "state": "due", "n_records": 2},
        {
            "object_name": "archive/2024010100H_events.csv",
            "state": "archived",
            "n_records": 3,
        },
    ]
    assert_same_rows(
        landing_checks.drop_discovery(spark, data_dir, work_dir), before + added
    )


def test_every_input_record_is_staged_or_quarantined(spark, awkward_tables, work_dir):
    for _ in range(2):
        valid_ids = {
            row["record_id"]
            for row in collect_rows(
                landing_checks.typed_stage_load(spark, awkward_tables, work_dir)
            )
        }
    warehouse = Warehouse(spark, awkward_tables, work_dir)
    quarantine_df = warehouse.store("stage").read("quarantine")
    invalid_rows = [
        row
        for row in collect_rows(warehouse.table("drop_records"))
        if row["record_id"] not in valid_ids
    ]
    assert_same_rows(quarantine_df.drop("reason"), invalid_rows)
    assert {"wrong number of fields", "bad date, bad time"} < {
        row.reason for row in quarantine_df.collect()
    }


def test_retention_sweep_deletes_only_expired_objects_and_is_idempotent(
    spark, awkward_tables
):
    scratch = snapshot.ScratchLandingFolder(spark, awkward_tables)
    fs = FileSystem(spark, scratch.folder.path)
    unpacked = scratch.folder.objects()
    unexpired = {
        obj.name: fs.read_text(obj.path) for obj in unpacked if obj.created_at > day(20)
    }
    assert 0 < len(unexpired) < len(unpacked)
    for _ in range(2):
        scratch.sweep(day(30))
        assert {
            obj.name: fs.read_text(obj.path) for obj in scratch.folder.objects()
        } == unexpired


def test_snapshot_unpacking_prevents_path_traversal(spark, tmp_path, work_dir):
    traversal_object = {
        "object_name": "../../stray.csv",
        "created_at": day(1),
        "header_line": None,
    }
    discovered_df = landing_checks.drop_discovery(
        spark,
        write_tables(tmp_path / "data", landing_objects=[traversal_object]),
        work_dir,
    )
    assert [row.object_name for row in discovered_df.collect()] == ["../../stray.csv"]
    assert [path.parent for path in tmp_path.parent.rglob("*stray.csv")] == [
        Path(work_dir) / "landing"
    ]


@given(
    st.lists(
        st.sampled_from(
            ["archive", "/", ".", "_", "%", "%%2F", ":", "x", "é" * 60, "\n"]
        )
    ).map("".join)
)
def test_object_name_encoding_round_trips(name):
    path = encode_object_name(name, ["archive/"])
    assert decode_object_name(path) == name
    assert all(
        segment and segment[0] not in "._" and len(segment.encode()) < 256
        for segment in path.split("/")
    )


@pytest.mark.parametrize(
    ("name", "hour"),
    [
        ("2024022923H_events.csv", datetime(2024, 2, 29, 23)),
        ("2023022900H_events.csv", None),
        ("2024032124H_events.csv", None),
        ("2024032109H_events.CSV", None),
        ("2024032109H_events.csv\n", None),
        ("archive/2024032109H_events.csv", None),
    ],
)
def test_parse_drop_hour(name, hour):
    assert drops.parse_drop_hour(name) == hour
