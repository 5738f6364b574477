"""Test that retrying tasks that fail after processing their input does not change rows, counts or keys."""

from showledger.plans import dashboard_sql, history_upkeep_sql, star_sql
from showledger.plans.dashboard import venue_city_report
from showledger.plans.loading import read_load_log, merge_staged
from showledger.plans.star import build_star_schema, check_star_keys
from showledger.warehouse import Warehouse
from tests.support import (
    assert_consecutive,
    assert_same_rows,
    fail_first_attempt,
    run_sql,
)


def test_merge_is_unaffected_by_task_retries(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    history = warehouse.history_table()
    merge_staged(history, fail_first_attempt(warehouse.staged()))
    assert_same_rows(
        history.read(), run_sql(history_upkeep_sql.HISTORY_MERGE, awkward_tables)
    )
    load_log = read_load_log(history).drop("name", "reason")
    assert_same_rows(
        load_log, run_sql(history_upkeep_sql.MERGE_LOAD_METRICS, awkward_tables)
    )


def test_star_schema_build_is_unaffected_by_task_retries(spark, awkward_tables):
    warehouse = Warehouse(spark, awkward_tables)
    star = build_star_schema(
        fail_first_attempt(warehouse.current()), warehouse.store("star")
    )
    for table in star:
        assert_consecutive(row[0] for row in table.select(table.columns[0]).collect())
    assert_same_rows(
        check_star_keys(star), run_sql(star_sql.STAR_KEY_CHECKS, awkward_tables)
    )
    assert_same_rows(
        venue_city_report(star),
        run_sql(dashboard_sql.VENUE_CITY_COUNTS, awkward_tables),
    )
