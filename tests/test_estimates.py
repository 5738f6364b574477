"""Check that approximate aggregations match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from showledger.plans import estimates
from tests.support import run_sql

HISTORY_QUERY = "SELECT id, country, venue, promotor_id, datetime, effective_start_date AS start FROM event_history"


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_events(spark, tables):
    ids_by_group = defaultdict(set, {("total", None, None): set()})
    for row in run_sql(f"{HISTORY_QUERY} WHERE id IS NOT NULL", tables):
        month = row["start"].date().replace(day=1)
        for group in (
            ("month", row["country"], month),
            ("country", row["country"], None),
            ("total", None, None),
        ):
            ids_by_group[group].add(row["id"])
    actual = estimates.approx_distinct_events(spark, tables).collect()
    assert Counter(row[:3] for row in actual) == Counter(ids_by_group.keys())
    for row in actual:
        assert row.approx_events == pytest.approx(
            len(ids_by_group[row[:3]]), rel=0.05, abs=3
        )


def test_lead_time_quantiles(spark, tables):
    first_versions_sql = f"{HISTORY_QUERY} WHERE id IS NOT NULL QUALIFY start = min(start) OVER (PARTITION BY id)"
    lead_times = defaultdict(list)
    for row in run_sql(first_versions_sql, tables):
        if row["datetime"]:
            lead_times[row["promotor_id"]].append(
                (row["datetime"] - row["start"]) // timedelta(hours=1)
            )
    actual = estimates.approx_lead_time_quantiles(spark, tables).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (name, len(hours)) for name, hours in lead_times.items()
    )
    for name, n, *quantiles in actual:
        hours = sorted(lead_times[name])
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            low = max(math.floor((probability - 0.01) * n), 1)
            high = min(math.ceil((probability + 0.01) * n), n)
            assert hours[low - 1] <= estimate <= hours[high - 1]


def assert_frequency_estimates(actual, exact_counts):
    total = exact_counts.total()
    approx_counts = {row.venue: row.approx_rows for row in actual}
    assert len(approx_counts) == len(actual) and all(
        row.total_rows == total for row in actual
    )
    assert approx_counts.keys() >= {
        name for name, n in exact_counts.items() if n >= 0.002 * total
    }
    for name, estimate in approx_counts.items():
        assert exact_counts[name] >= 0.001 * total >= abs(estimate - exact_counts[name])


def test_frequent_venues(spark, tables):
    exact_counts = Counter(
        row["venue"] for row in run_sql(HISTORY_QUERY, tables) if row["venue"]
    )
    assert_frequency_estimates(
        estimates.approx_frequent_venues(spark, tables).collect(), exact_counts
    )


def test_frequent_venues_when_cardinality_exceeds_sketch_capacity(spark):
    # Hall k accounts for about 1 / (2k(k + 1)) of the rows; the remaining half have unique venue names.
    listings_df = spark.range(400_000).selectExpr(
        "if(id % 2 = 0, 'Hall ' || 400000 DIV (id + 1), 'Room ' || id) AS venue"
    )
    exact_counts = Counter(listings_df.toArrow()["venue"].to_pylist())
    assert_frequency_estimates(
        estimates.frequent_venues(listings_df).collect(), exact_counts
    )
