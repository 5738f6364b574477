"""Compare the star schema tables with reference SQL and check their surrogate key invariants."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from showledger.plans import star, star_sql
from showledger.plans.loading import merge_staged
from showledger.plans.star_refresh import (
    IncrementalStarSchema,
    star_incremental_refresh,
)
from showledger.schemas import EVENT_COLUMNS, VENUE_COLUMNS
from showledger.sources.tables import create_local_dataframe
from showledger.storage.store import Store
from showledger.warehouse import Warehouse
from tests.brute_force import merge_sequentially
from tests.support import (
    SimulatedCrash,
    append_rows,
    assert_consecutive,
    assert_valid_surrogate_key,
    assert_same_rows,
    bytes_read,
    day,
    make_dataframe,
    listing,
    queries_run,
    collect_rows,
    run_sql,
    settings,
    staged,
    inject_crash,
    version,
    list_visible_files,
    drop_columns,
    write_tables,
)


def get_distinct_keys(rows, key):
    return {row[key] for row in rows} - {None}


def assert_facts(facts, expected):
    assert_same_rows(
        drop_columns(facts, "fct_event_sk", "event_sk", "venue_sk"), expected
    )
    assert_valid_surrogate_key(facts, "event_sk", EVENT_COLUMNS)
    assert_valid_surrogate_key(facts, "venue_sk", VENUE_COLUMNS)


@pytest.mark.parametrize(
    ("job", "key", "statement"),
    [
        pytest.param(
            star.dim_event, "event_sk", star_sql.DIM_EVENT_WITHOUT_KEYS, id="events"
        ),
        pytest.param(
            star.dim_venue, "venue_sk", star_sql.DIM_VENUE_WITHOUT_KEYS, id="venues"
        ),
    ],
)
def test_dimension_matches_sql_with_consecutive_keys(
    spark, tables, job, key, statement
):
    rows = collect_rows(job(spark, tables))
    assert_same_rows(drop_columns(rows, key), run_sql(statement, tables))
    assert_consecutive(row[key] for row in rows)


def test_star_schema_matches_sql_with_consecutive_keys(spark, tables):
    facts = collect_rows(star.star_schema_build(spark, tables))
    assert_facts(facts, run_sql(star_sql.FACTS_WITHOUT_KEYS, tables))
    assert_consecutive(row["fct_event_sk"] for row in facts)
    assert_consecutive(get_distinct_keys(facts, "event_sk"))
    assert_consecutive(get_distinct_keys(facts, "venue_sk"))


def test_venue_name_with_multiple_dimension_rows_fans_out_facts(spark, tmp_path):
    history = [
        version("a"),
        version("b", city=None),
        version(None, city=""),
        version("c", venue=None),
    ]
    facts = star.fct_events(spark, write_tables(tmp_path, event_history=history))
    expected = [
        {"id": event_id, "venue": "Mill Hall"} for event_id in ("a", "b", None)
    ] * 3
    assert_same_rows(
        facts.select("id", "venue"), [*expected, {"id": "c", "venue": None}]
    )


def test_failed_build_preserves_published_star_schema_and_rerun_replaces_it(
    spark, work_dir, monkeypatch
):
    old_df, new_df = (
        make_dataframe(
            spark, "event_history", [version(name, venue=name) for name in ids]
        )
        for ids in ("ab", "c")
    )
    before = collect_rows(
        star.build_star_schema(old_df, Store(spark, work_dir)).joined()
    )
    inject_crash(monkeypatch, Store, "commit", call=1)
    with pytest.raises(SimulatedCrash):
        star.build_star_schema(new_df, Store(spark, work_dir))
    assert_same_rows(
        star.StarSchema.published_in(Store(spark, work_dir)).joined(), before
    )
    assert [
        table.count()
        for table in star.build_star_schema(new_df, Store(spark, work_dir))
    ] == [1, 1, 1]


def test_key_checks_detect_constraint_violations(spark):
    facts = [(1, 1, 1), (1, 9, 1), (2, 9, 8), (3, None, 1)]
    invalid_star = star.StarSchema(
        create_local_dataframe(
            spark, [(1, "a"), (2, "a")], "event_sk bigint, id string"
        ),
        create_local_dataframe(spark, [(1, "Dome")], "venue_sk bigint, venue string"),
        create_local_dataframe(
            spark, facts, "fct_event_sk bigint, event_sk bigint, venue_sk bigint"
        ),
    )
    assert dict(star.check_star_keys(invalid_star).collect()) == {
        "fct_event_sk_unique": 1,
        "event_sk_exists": 2,
        "venue_sk_exists": 1,
        "event_sk_not_null": 1,
        "venue_sk_not_null": 0,
        "dim_event_id_unique": 1,
        "dim_venue_name_unique": 0,
    }


def test_one_fact_per_event(spark, tables):
    facts = collect_rows(star.fact_without_fanout(spark, tables))
    expected = run_sql(star_sql.ONE_FACT_PER_EVENT_WITHOUT_KEYS, tables)
    assert_same_rows(drop_columns(facts, "fct_event_sk", "venue_sk"), expected)
    assert_consecutive(row["fct_event_sk"] for row in facts)
    assert_consecutive(get_distinct_keys(facts, "venue_sk"))
    assert_valid_surrogate_key(facts, "venue_sk", VENUE_COLUMNS)


def test_venue_refresh_matches_sql_and_is_idempotent(spark, tables, work_dir):
    venues = collect_rows(star.dim_venue_stable_keys(spark, tables, work_dir))
    assert_same_rows(
        drop_columns(venues, "venue_sk"),
        run_sql(star_sql.REFRESHED_VENUES_WITHOUT_KEYS, tables),
    )
    assert_consecutive(row["venue_sk"] for row in venues)
    assert_consecutive(row["venue_sk"] for row in venues if row["status"] != "new")
    assert_same_rows(star.dim_venue_stable_keys(spark, tables, work_dir), venues)


def test_venue_key_is_stable_across_retirement_and_reactivation(spark, work_dir):
    def refresh(*names):
        df = make_dataframe(
            spark, "event_history", [version(venue=name) for name in names]
        )
        venues = star.refresh_venues(df, Store(spark, work_dir))
        return {row.venue: (row.venue_sk, row.status) for row in venues.collect()}

    assert refresh("Z") == {"Z": (1, "kept")}
    assert refresh("A") == {"Z": (1, "retired"), "A": (2, "new")}
    assert refresh("Z", "B") == {"Z": (1, "kept"), "A": (2, "retired"), "B": (3, "new")}


def test_incremental_refresh_matches_rebuild_and_is_idempotent(spark, tables, work_dir):
    facts = collect_rows(star_incremental_refresh(spark, tables, work_dir))
    files = list_visible_files(work_dir)
    assert_facts(facts, run_sql(star_sql.REFRESHED_FACTS_WITHOUT_KEYS, tables))
    assert_same_rows(star_incremental_refresh(spark, tables, work_dir), facts)
    assert list_visible_files(work_dir) == files


def test_incremental_refresh_matches_rebuild_after_each_load_and_rollback(
    spark, tmp_path, work_dir, monkeypatch
):
    initial_rows = [
        version("stays"),
        version("moves", venue="Dome"),
        version(None, venue="Dome", city="Nederloo"),
    ]
    loads = [
        (
            day(2),
            [
                listing("moves"),
                listing("new", address="Quay 2"),
                listing("new", name=None, venue=None),
            ],
        ),
        (
            day(3),
            [
                listing("moves"),
                listing("new", name="B", address=None),
                listing(None, venue="Dome"),
            ],
        ),
    ]
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "data", event_history=initial_rows), work_dir
    )
    history = warehouse.history_table()
    incremental = IncrementalStarSchema(history, warehouse.store("star"))

    def verify_and_get_stable_keys(n_loads):
        """Compare the star schema with a rebuild after `n_loads` loads and return an unchanged row's surrogate keys."""
        rebuild_path = tmp_path / f"rebuild {history.store.head.number} {n_loads}"
        rebuild_dir = write_tables(
            rebuild_path,
            event_history=merge_sequentially(initial_rows, loads[:n_loads])[0],
        )
        facts = collect_rows(incremental.read().joined())
        assert_facts(facts, run_sql(star_sql.FACTS_WITHOUT_KEYS, rebuild_dir))
        assert incremental.read().dim_venue.count() == len(
            get_distinct_keys(facts, "venue_sk")
        )
        [unchanged_row] = (
            row for row in facts if (row["id"], row["address"]) == ("stays", "Quay 1")
        )
        return unchanged_row["event_sk"], unchanged_row["venue_sk"]

    incremental.refresh()
    keys = verify_and_get_stable_keys(0)
    merge_staged(history, make_dataframe(spark, "staged_events", staged(*loads)))
    inject_crash(monkeypatch, Store, "commit", call=2)
    with pytest.raises(SimulatedCrash):
        incremental.refresh()
    assert verify_and_get_stable_keys(1) == keys
    incremental.refresh()
    assert verify_and_get_stable_keys(2) == keys
    history.roll_back(day(2) - timedelta(seconds=1))
    incremental.refresh()
    assert verify_and_get_stable_keys(0) == keys


def test_star_schema_is_refreshed_immediately_after_each_load(
    spark, tmp_path, monkeypatch
):
    labels, original_commit = [], Store.commit

    def commit_spy(store, label, **changes):
        labels.append(label.split()[0])
        original_commit(store, label, **changes)

    monkeypatch.setattr(Store, "commit", commit_spy)
    loads = staged((day(2), [listing("a")]), (day(3), [listing("b")]))
    star_incremental_refresh(spark, write_tables(tmp_path, staged_events=loads))
    assert labels[-5:] == ["refresh", "applied", "refresh", "applied", "refresh"]


def test_refresh_finds_rows_for_changed_id_across_months(spark, tmp_path, work_dir):
    old_date = date(2023, 5, 9)
    initial_rows = [
        version("built", date=old_date),
        version("built"),
        version("vague", date=old_date, name="B"),
    ]
    initial_rows += [
        version("vague", date=None),
        version("past", date=date(2022, 1, 1), venue="Dome"),
    ]
    loads = [
        (
            day(2),
            [listing("loaded", date=date(2023, 8, 1), venue="Barn"), listing("loaded")],
        ),
        (day(3), [listing("built", date=old_date)]),
        (day(4), [listing("vague", date=old_date, name="B")]),
        (
            day(5),
            [
                listing("loaded", date=None, venue="Barn"),
                listing("new", venue="Dome", address="Quay 2"),
            ],
        ),
    ]
    data_dir = write_tables(tmp_path / "data", event_history=initial_rows)
    rows = staged(*loads)
    for load_ts, _ in loads:
        append_rows(
            data_dir,
            "staged_events",
            [row for row in rows if row["load_ts"] == load_ts],
        )
        facts = star_incremental_refresh(spark, data_dir, work_dir)
    rebuild_dir = write_tables(
        tmp_path / "rebuilt", event_history=merge_sequentially(initial_rows, loads)[0]
    )
    assert_facts(collect_rows(facts), run_sql(star_sql.FACTS_WITHOUT_KEYS, rebuild_dir))


@pytest.mark.parametrize("has_several_dates", [True, False])
def test_initial_build_finds_multi_date_ids_without_extra_history_scan(
    spark, tmp_path, has_several_dates
):
    old_date = date(2023, 5, 9)
    default_date = listing()["date"]
    initial_rows = [
        version("renamed"),
        version("renamed", name=None),
        version("undated", date=None),
    ]
    initial_rows += [
        version(None),
        version(None, date=old_date),
        version("moved", end=day(2), date=old_date),
        version("moved"),
    ]
    expected = []
    if has_several_dates:
        initial_rows += [
            version("two", date=old_date),
            version("two", date=old_date),
            version("two", venue=None),
        ]
        initial_rows += [version("", date=None), version("", date=date(1969, 12, 31))]
        expected = [
            ("", date(1969, 12, 31), 1),
            ("two", old_date, 2),
            ("two", default_date, 1),
        ]
    warehouse = Warehouse(spark, write_tables(tmp_path, event_history=initial_rows))
    store = warehouse.store("star")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}), queries_run(
        spark
    ) as plans:
        IncrementalStarSchema(warehouse.history_table(), store).refresh()
    assert sorted(map(tuple, store.read("several_dates").collect())) == expected
    # The two dimensions and the links each read their own columns.
    assert sum("event_history.parquet" in plan for plan in plans) == 3


def test_refresh_reads_similar_bytes_when_history_grows_tenfold(spark, tmp_path):
    load = [listing("0", name="B"), listing("new", venue="Hall 7", address="Quay 2")]

    def measure_refresh_bytes(n_days):
        column_exprs = {
            "id": "string(n)",
            "date": "date - int(n DIV 500)",
            "venue": "'Hall ' || n % 997",
        }
        df = (
            spark.range(500 * n_days)
            .toDF("n")
            .join(make_dataframe(spark, "event_history", [version()]))
        )
        df = df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        ).drop("n")
        df.write.parquet(f"{tmp_path}/{n_days}/event_history.parquet")
        warehouse = Warehouse(spark, f"{tmp_path}/{n_days}")
        history = warehouse.history_table()
        incremental = IncrementalStarSchema(history, warehouse.store("star"))
        incremental.refresh()
        merge_staged(
            history, make_dataframe(spark, "staged_events", staged((day(2), load)))
        )
        before = bytes_read(spark)
        incremental.refresh()
        return bytes_read(spark) - before

    # Give both star schemas the same file count: at this scale, a Parquet footer is as large as the row data read.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        short_history_bytes = measure_refresh_bytes(60)
        long_history_bytes = measure_refresh_bytes(600)
    assert 0 < long_history_bytes < 1.5 * short_history_bytes
