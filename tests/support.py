"""Test helpers for building input tables and comparing results."""

import json
import math
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from showledger.schemas import INPUT_TABLES, LISTING_COLUMNS


def day(day_of_month, hour=0):
    """Return a timestamp in March 2024."""
    return datetime(2024, 3, day_of_month, hour)


def listing(event_id="e1", **changes):
    """Build a fully populated sample listing, with optional field overrides."""
    return {
        "id": event_id,
        "name": "Quiet Quartet",
        "url": "https://listings.example/quiet-quartet",
        "date": date(2024, 4, 2),
        "time": "20:00:00",
        "timezone": "Europe/Amsterdam",
        "datetime": datetime(2024, 4, 2, 18),
        "venue": "Mill Hall",
        "city": "Overdam",
        "country": "Netherlands",
        "postal_code": "0123 AB",
        "latitude": 52.5,
        "longitude": 4.25,
        "address": "Quay 1",
        "promotor_id": "House",
        **changes,
    }


def version(event_id="e1", start=day(1), end=None, **changes):
    """Build a history row, marked as current unless ``end`` is given."""
    validity = {
        "effective_start_date": start,
        "effective_end_date": end,
        "is_current": end is None,
    }
    return {**validity, **listing(event_id, **changes)}


def staged(*loads):
    """Build staged rows with sequential row IDs from (load timestamp, listings) pairs."""
    rows = [
        {"load_ts": load_ts, **row} for load_ts, listings in loads for row in listings
    ]
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def as_text(value):
    if isinstance(value, datetime):
        return f"{value.isoformat()}Z"
    return None if value is None else str(value)


def csv_record(row):
    fields = (as_text(row[name]) or "" for name in LISTING_COLUMNS)
    return ",".join(
        '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
        for text in fields
    )


def json_event(row):
    fields = {name: as_text(row[name]) for name in LISTING_COLUMNS}
    venue = {
        "name": fields["venue"],
        "city": {"name": fields["city"]},
        "country": {"name": fields["country"]},
        "postalCode": fields["postal_code"],
        "location": {"latitude": fields["latitude"], "longitude": fields["longitude"]},
        "address": {"line1": fields["address"]},
    }
    start = {
        "localDate": fields["date"],
        "localTime": fields["time"],
        "dateTime": fields["datetime"],
    }
    return {
        **{name: fields[name] for name in ("id", "name", "url")},
        "dates": {"start": start, "timeZone": fields["timezone"]},
        "promoter": {"name": fields["promotor_id"]},
        "_embedded": {"venues": [venue]},
    }


def make_page(page_id, run_at, listings=(), **changes):
    body = json.dumps({"_embedded": {"events": [json_event(row) for row in listings]}})
    metadata = {"page_id": page_id, "run_at": run_at, "search_id": 1, "page_number": 1}
    return {
        **metadata,
        "fetched_at": run_at,
        "http_status": 200,
        "body": body,
        **changes,
    }


def make_dataframe(spark, table, rows):
    """Create a DataFrame from rows using the schema of the given input table."""
    schema = INPUT_TABLES[table]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_drop(directory, name, listings, landed_at=None):
    """Write a CSV drop as an external producer would. Each listing is a dict or a raw CSV record."""
    records = [row if isinstance(row, str) else csv_record(row) for row in listings]
    path = Path(directory) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(f"{line}\n" for line in [",".join(LISTING_COLUMNS), *records]).encode()
    )
    if landed_at:
        os.utime(path, (0, landed_at.replace(tzinfo=UTC).timestamp()))


def list_visible_files(directory):
    """Recursively list relative file paths, excluding hidden files such as checksums."""
    files = (
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and not path.name.startswith(".")
    )
    return sorted(str(path.relative_to(directory)) for path in files)


def append_rows(data_dir, table, rows):
    """Append a Parquet file to an input table to simulate newly arrived data."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **rows):
    """Write all input tables, empty where no rows are given, and return the data directory."""
    for table in INPUT_TABLES:
        append_rows(data_dir, table, rows.get(table, ()))
    return str(data_dir)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the input tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result):
    """Collect a DataFrame or an iterable of dicts into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def assert_same_rows(actual, expected):
    """Assert multiset equality, treating NaNs as equal and rounding floats to nine decimal places."""

    def normalize(value):
        if isinstance(value, float):
            return "nan" if math.isnan(value) else round(value, 9)
        return value

    actual_counts, expected_counts = (
        Counter(
            tuple((name, normalize(value)) for name, value in sorted(row.items()))
            for row in collect_rows(rows)
        )
        for rows in (actual, expected)
    )
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in collect_rows(rows)
    ]


def great_circle_km(point1, point2):
    """Return the haversine distance in kilometres between two (latitude, longitude) pairs."""
    (lat1, lon1), (lat2, lon2) = map(math.radians, point1), map(math.radians, point2)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def bytes_read(spark):
    """Return the total number of bytes the local session has read from files."""
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@contextmanager
def queries_run(spark):
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""

    def get_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        return reversed(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                store.executionsList()
            )
        )

    plans = []
    last_id = next((execution.executionId() for execution in get_executions()), -1)
    yield plans
    for execution in takewhile(
        lambda execution: execution.executionId() > last_id, get_executions()
    ):
        plans.append(execution.physicalPlanDescription())


def assert_consecutive(values, first=1):
    values = sorted(values)
    assert values == list(range(first, first + len(values)))


def assert_valid_surrogate_key(rows, key, columns):
    """Assert that the key is null exactly when the first column is, and otherwise maps one-to-one to the columns."""
    assert all((row[key] is None) == (row[columns[0]] is None) for row in rows)
    pairs = {
        (row[key], repr([row[name] for name in columns]))
        for row in rows
        if row[key] is not None
    }
    assert (
        len(pairs)
        == len({sk for sk, _ in pairs})
        == len({attributes for _, attributes in pairs})
    )


def fail_first_attempt(rows):
    """Wrap a DataFrame so that every task reading it fails at the end of its first attempt."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail by the test")

    return rows.mapInArrow(yield_then_fail_once, rows.schema)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def inject_crash(monkeypatch, target, method, call, after=False):
    """Raise ``SimulatedCrash`` on the given call (1-based) to a method, before or after the method runs."""
    original, calls = getattr(target, method), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(f"stopped at {method}")

    monkeypatch.setattr(target, method, wrapper)
