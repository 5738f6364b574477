"""Test that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from showledger.sources.landing import LandingFolder
from showledger.sources.tables import stream_table
from showledger.storage.scratch import materialize
from showledger.storage.store import Store
from showledger.storage.upserts import appended
from showledger.streaming import (
    drops,
    late_rows,
    late_rows_sql,
    pages,
    pages_sql,
    staged,
    staged_sql,
)
from showledger.streaming.runner import run_into_store
from showledger.streaming.transitions import detect_transitions
from tests import support
from tests.awkward import generate_edge_case_rows
from tests.brute_force import merge_sequentially
from tests.support import (
    append_rows,
    assert_same_rows,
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

STREAMS = {
    pages.stream_pages_to_listing: ("listing_pages", pages_sql.STREAM_PAGES_TO_LISTING),
    pages.stream_fetch_health: ("listing_pages", pages_sql.STREAM_FETCH_HEALTH),
    staged.stream_distinct_listings: (
        "staged_events",
        staged_sql.STREAM_DISTINCT_LISTINGS,
    ),
    staged.stream_change_alerts: ("staged_events", staged_sql.STREAM_CHANGE_ALERTS),
    staged.stream_venue_city_counts: (
        "staged_events",
        staged_sql.STREAM_VENUE_CITY_COUNTS,
    ),
    staged.stream_unknown_venues: ("staged_events", staged_sql.STREAM_UNKNOWN_VENUES),
}


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, work_dir, job
):
    table, statement = STREAMS[job]
    tables = generate_edge_case_rows(seed=2)
    rows = tables[table]
    chunk_size = len(tables[table]) // 3
    data_dir = write_tables(tmp_path / "data", **{**tables, table: rows[:chunk_size]})
    job(spark, data_dir, work_dir)

    # The second crash occurs after the batch interrupted by the first crash has been replayed.
    for chunk, call, after in (
        (rows[chunk_size : 2 * chunk_size], 1, False),
        (rows[2 * chunk_size :], 2, True),
    ):
        append_rows(data_dir, table, chunk)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped at commit"
        ):
            inject_crash(patch, Store, "commit", call, after)
            job(spark, data_dir, work_dir)
    assert_same_rows(job(spark, data_dir, work_dir), run_sql(statement, data_dir))


def test_venue_counts_apply_venue_change_and_ignore_late_row(spark, tmp_path, work_dir):
    loads = [
        (day(2), [listing(venue="Dome")]),
        (day(4), [listing(venue="Barn")]),
        (day(3), [listing(venue="Dome")]),
    ]
    for row in support.staged(*loads):
        append_rows(tmp_path, "staged_events", [row])
    store = Store(spark, work_dir)
    counts = staged.track_venue_counts(
        stream_table(spark, str(tmp_path), "staged_events", batch_bytes=1), store
    )
    assert collect_rows(counts) == [{"venue": "Barn", "city": "Overdam", "n_events": 1}]
    assert store.head.notes["batch_id"] == 2


def test_batch_updates_state_only_for_its_own_ids(spark, tmp_path):
    # Synthetic venue name containing special characters.
    special_name = 'a "b"\\ \x00\n😀'
    loads = [
        (day(2), [listing(str(n)) for n in range(50)]),
        (day(3), [listing("7", venue=special_name)] * 900 + [listing("8")]),
    ]
    rows = support.staged(*loads)
    stream_df = stream_table(
        spark, write_tables(tmp_path, staged_events=rows[:50]), "staged_events"
    ).selectExpr(
        "id",
        "array(row_id) AS turn",
        "array(bigint(day(load_ts))) AS rank",
        "struct(venue) AS value",
    )
    batches = []
    writer = (
        detect_transitions(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, _: batches.append(collect_rows(df)))
    )
    query = writer.option("checkpointLocation", f"{tmp_path}/checkpoint").start()
    try:
        query.processAllAvailable()
        append_rows(tmp_path / "draft", "staged_events", rows[50:])
        next((tmp_path / "draft").rglob("part-*")).rename(
            tmp_path / "staged_events.parquet" / "part-001.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert batches[1] == [
        {
            "id": "7",
            "rank": [3],
            "old": {"venue": "Mill Hall"},
            "new": {"venue": special_name},
        }
    ]
    assert [
        progress.stateOperators[0].numRowsUpdated
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [50, 2]


def test_map_in_pandas_uses_only_id_and_one_payload_column(spark, empty_tables, capsys):
    stream_df = stream_table(spark, empty_tables, "staged_events").selectExpr(
        "id",
        "array(row_id) AS turn",
        "array(row_id) AS rank",
        "struct(venue, city) AS value",
    )
    detect_transitions(stream_df).explain()
    [columns] = re.findall(
        r"MapInPandas thin_out\(.*?\).*?\[(.*?)\]", capsys.readouterr().out
    )
    assert len(columns.split(",")) == 2


def test_counts_edge_case_and_duplicate_rows_across_arrow_batch_boundaries(
    spark, tmp_path
):
    # Synthetic venue name containing special characters.
    special_name = 'a "b"\\n\r\n\u2028[1]😀'
    first_load = [
        listing(event_id) for event_id in ("blanked", "cleared", "busy", None)
    ] + [listing("", venue=special_name, city=None)]
    second_load = [
        listing("blanked", venue=""),
        listing("cleared", venue=None, city=None),
        listing("once", city=""),
    ]
    hot_key_rows = [listing("busy", venue=f"Hall {n}") for n in range(20)]
    rows = support.staged(
        (day(2), first_load),
        (day(3), second_load + hot_key_rows),
        (day(1), [listing("once", venue="Barn")]),
    )
    data_dir = write_tables(tmp_path, staged_events=rows + rows[::2])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        counts = staged.stream_venue_city_counts(spark, data_dir).collect()
    assert sorted(map(tuple, counts)) == [
        ("Hall 19", "Overdam", 1),
        ("Mill Hall", "", 1),
        (special_name, None, 1),
    ]


def test_micro_batches_clean_up_scratch_tables_and_keep_folder_count_bounded(
    spark, tmp_path, work_dir
):
    for row in support.staged((day(2), [listing()] * 20)):
        append_rows(tmp_path, "staged_events", [row])
    stream_df = stream_table(
        spark, str(tmp_path), "staged_events", batch_bytes=1
    ).select("row_id")
    store = Store(spark, work_dir)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    n_scratch_tables = []
    store.create({"seen": stream_df.schema})
    run_into_store(
        stream_df,
        store,
        lambda batch: appended(store, "seen", materialize(batch)),
        after_each=lambda: n_scratch_tables.append(len(list(scratch_dir.iterdir()))),
    )
    assert (
        n_scratch_tables == n_scratch_tables[:1] * 20
        and len(store.head.tables["seen"].folders) <= 16
    )
    assert sorted(row.row_id for row in store.read("seen").collect()) == list(range(20))


def test_store_rejects_mismatched_checkpoint(spark, awkward_tables, work_dir):
    Store(spark, f"{work_dir}/fetch_health").commit("batch 5", notes={"batch_id": 5})
    with pytest.raises(StreamingQueryException, match="its checkpoint is at batch 0"):
        pages.stream_fetch_health(spark, awkward_tables, work_dir)


def test_malformed_records_are_quarantined_with_reason(spark, tmp_path, work_dir):
    # The invalid time and the truncated body are synthetic.
    raw_pages = [
        make_page(1, day(22), [listing("a", time="8pm"), listing("b")]),
        make_page(2, day(22), body='{"_embedded":'),
    ]
    valid_df = pages.stream_pages_to_listing(
        spark, write_tables(tmp_path / "data", listing_pages=raw_pages), work_dir
    )
    assert collect_rows(valid_df.select("id", "position")) == [
        {"id": "b", "position": 2}
    ]
    bad_event, bad_page = (
        Store(spark, f"{work_dir}/page_listing")
        .read("quarantine")
        .orderBy("page_id")
        .collect()
    )
    assert (bad_event.position, bad_event.reason) == (
        1,
        "bad time",
    ) and "8pm" in bad_event.content
    assert (bad_page.position, bad_page.reason, bad_page.content) == (
        None,
        "unreadable page",
        '{"_embedded":',
    )


def test_landing_files_are_merged_exactly_once_in_arrival_order_after_crash(
    spark, tmp_path, work_dir, monkeypatch
):
    missing_data_dir = str(tmp_path / "nothing")
    landing_dir = Path(work_dir) / "landing"
    loads_by_file = {
        "2024030500H_events.csv": (day(5), [listing("a"), listing(None)]),
        "2024030100H_events.csv": (day(6), [listing("a", name="B"), listing(None)]),
        "2024030700H_events.csv": (day(7), [listing("a", name="C")]),
        "2024030900H_events.csv": (day(9), []),
    }
    for name in list(loads_by_file)[:3]:
        write_drop(
            landing_dir, name, loads_by_file[name][1], landed_at=loads_by_file[name][0]
        )
    inject_crash(monkeypatch, LandingFolder, "archive", call=2)
    with pytest.raises(StreamingQueryException, match="stopped at archive"):
        drops.stream_drops_to_history(spark, missing_data_dir, work_dir)

    write_drop(
        landing_dir,
        "2024030800H_events.csv",
        [listing("b", latitude="north")],
        landed_at=day(8),
    )
    write_drop(landing_dir, "2024030900H_events.csv", [], landed_at=day(9))
    history = drops.stream_drops_to_history(spark, missing_data_dir, work_dir)
    assert_same_rows(history, merge_sequentially([], loads_by_file.values())[0])
    assert list_visible_files(landing_dir) == [
        *(f"archive/{name}" for name in sorted(loads_by_file)),
        "rejected/2024030800H_events.csv",
        "rejected/2024030800H_events.csv.reason.txt",
    ]


def test_ledger_records_every_late_row_outcome_when_stream_stops_mid_load(
    spark, tmp_path, work_dir
):
    late = [
        listing("newer", name="old"),
        listing("new"),
        listing(None),
        listing("changed", name="B"),
        listing("same"),
    ]
    loads = [(day(3), [listing("first")]), (day(2), late), (day(3), [listing("newer")])]
    rows = support.staged(
        *loads,
        (day(4), [listing("same", name="B")]),
        (day(3), [listing("first", name="B")] * 2),
    )
    data_dir = write_tables(
        tmp_path / "data",
        event_history=map(version, ("changed", "same")),
        staged_events=rows[:4],
    )
    partial_ledger = late_rows.stream_late_row_ledger(spark, data_dir, work_dir)
    assert {row.outcome for row in partial_ledger.collect()} == {"inserted"}
    append_rows(data_dir, "staged_events", rows[4:])
    ledger = late_rows.stream_late_row_ledger(spark, data_dir, work_dir)
    outcomes = [
        "superseded",
        "inserted",
        "inserted",
        "closing",
        "unchanged",
        "rejected",
        "rejected",
    ]
    assert [row.outcome for row in ledger.orderBy("row_id").collect()] == outcomes
    assert_same_rows(ledger, run_sql(late_rows_sql.STREAM_LATE_ROW_LEDGER, data_dir))
