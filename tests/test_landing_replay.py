"""Tests for replaying file arrivals into a landing folder. The malformed records are synthetic test data."""

from datetime import timedelta

import pytest

from showledger.plans.landing_replay import landing_lifecycle, replay_landings
from showledger.sources.drops import HEADER
from showledger.sources.landing import LandingFolder
from showledger.sources.snapshot import ScratchLandingFolder
from showledger.storage.history import HistoryTable
from showledger.warehouse import Warehouse
from tests.brute_force import merge_sequentially
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    csv_record,
    day,
    listing,
    queries_run,
    settings,
    inject_crash,
    version,
    write_tables,
)


def write_snapshot(data_dir, objects):
    record_texts = [
        (name, csv_record(row))
        for name, (_, listings) in objects.items()
        for row in listings
    ]
    records = [
        dict(record_id=record_id, object_name=name, record_text=text)
        for record_id, (name, text) in enumerate(record_texts)
    ]
    object_rows = [
        dict(object_name=name, created_at=created_at, header_line=HEADER)
        for name, (created_at, _) in objects.items()
    ]
    return write_tables(
        data_dir,
        event_history=[version("a")],
        landing_objects=object_rows,
        drop_records=records,
    )


def test_rejected_drops_are_repaired_and_replayed_in_order_across_restart(
    spark, tmp_path, work_dir, monkeypatch
):
    second_arrival_ts = day(2) + timedelta(minutes=30)
    objects = {
        "x first": (
            day(2),
            [listing("a", name="B"), listing("a", name="C"), listing(None)],
        ),
        "x second": (
            second_arrival_ts,
            [listing("b"), listing("b", time="late"), listing(None)],
        ),
        "x third": (day(2, 1), [listing("a", name="D")]),
        "y first": (day(2, 2), [listing("b", name="B"), listing(None)]),
    }
    warehouse = Warehouse(spark, write_snapshot(tmp_path / "data", objects), work_dir)

    def run_replay():
        landings_df = warehouse.table("landing_objects").selectExpr(
            "*", "left(object_name, 1) || '.csv' AS lands_as"
        )
        targets = (
            warehouse.landing(start_empty=True),
            warehouse.history_table(),
            warehouse.store("mending"),
        )
        return replay_landings(landings_df, warehouse.table("drop_records"), *targets)

    inject_crash(monkeypatch, LandingFolder, "archive", call=1)
    with pytest.raises(SimulatedCrash):
        run_replay()
    loads = [
        (day(2, 1), [listing("a", name="C"), listing(None)]),
        objects["x third"],
        (second_arrival_ts + timedelta(hours=1), [listing("b"), listing(None)]),
        objects["y first"],
    ]
    for _ in range(2):
        assert_same_rows(run_replay(), merge_sequentially([version("a")], loads)[0])
    quarantined = (
        warehouse.store("mending")
        .read("quarantine")
        .select("record_id", "reason")
        .collect()
    )
    assert sorted(map(tuple, quarantined)) == [
        (0, "a later record has the same id"),
        (4, "bad time"),
    ]
    assert (
        len(warehouse.history_table().reports()) == 6
        and not warehouse.landing(start_empty=True).waiting()
    )


def test_each_drop_is_parsed_repaired_and_merged_once_even_when_deferred(
    spark, tmp_path, monkeypatch
):
    objects = {
        "x bad": (
            day(2),
            [
                listing("a", date="soon"),
                listing("b"),
                listing("b"),
                listing(None),
                listing(None),
            ],
        ),
        "y waits": (day(2, 3), [listing("a", name="B"), listing(None, venue=None)]),
        "z empty": (day(2, 4), []),
        "y again": (day(2, 5), [listing("a", name="C")]),
    }
    parsed = []
    merged = []
    original_read = LandingFolder.read
    original_prepare = HistoryTable.prepare

    def spy_read(folder, names):
        parsed.extend(names)
        return original_read(folder, names)

    def spy_prepare(history, loads, changes, **kwargs):
        merged.extend(load.name for load in loads)
        return original_prepare(history, loads, changes, **kwargs)

    monkeypatch.setattr(LandingFolder, "read", spy_read)
    monkeypatch.setattr(HistoryTable, "prepare", spy_prepare)
    warehouse = Warehouse(spark, write_snapshot(tmp_path, objects))
    landings_df = warehouse.table("landing_objects").selectExpr(
        "*", "left(object_name, 1) || '.csv' AS lands_as"
    )
    targets = (
        warehouse.landing(start_empty=True),
        warehouse.history_table(),
        warehouse.store("mending"),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}), queries_run(
        spark
    ) as plans:
        history_df = replay_landings(
            landings_df, warehouse.table("drop_records"), *targets
        )
    loads = [
        (day(2, 1), [listing("b"), listing(None), listing(None)]),
        objects["y waits"],
        objects["y again"],
    ]
    assert_same_rows(history_df, merge_sequentially([version("a")], loads)[0])
    assert (
        sorted(parsed)
        == sorted(merged)
        == ["x.csv", "x.csv", "y.csv", "y.csv", "z.csv"]
    )
    # One query writes the drops and one repairs the rejected drop.
    assert sum("drop_records.parquet" in plan for plan in plans) == 2


def test_retention_sweeps_delete_objects_in_any_folder_only_after_expiry(
    spark, tmp_path, work_dir, monkeypatch
):
    objects = {
        "2024030100H_events.csv": (day(1), [listing("a", name="B"), listing(None)]),
        "2024030101H_events.csv": (
            day(1) + timedelta(microseconds=1),
            [listing(date="soon")],
        ),
        "2024030102H_events.csv": (day(5), [listing("too late")]),
    }
    remaining_by_sweep = {}
    original_sweep = ScratchLandingFolder.sweep

    def spy_sweep(scratch, now):
        original_sweep(scratch, now)
        remaining_by_sweep[now] = [obj.name for obj in scratch.folder.objects()]

    monkeypatch.setattr(ScratchLandingFolder, "sweep", spy_sweep)
    data_dir, (applied, rejected, not_loaded) = (
        write_snapshot(tmp_path / "data", objects),
        objects,
    )
    for _ in range(2):
        assert sorted(
            map(
                tuple,
                landing_lifecycle(spark, data_dir, work_dir, until=day(14)).collect(),
            )
        ) == [
            (applied, "applied", 1, 1, day(11), 0),
            (rejected, "rejected", 0, 0, day(12), 0),
            (not_loaded, "not_loaded", 0, 0, None, 1),
        ]
        assert remaining_by_sweep == {
            day(11): [
                not_loaded,
                f"rejected/{rejected}",
                f"rejected/{rejected}.reason.txt",
            ],
            day(12): [not_loaded],
        }
