"""Daily ingestion: extract pages to CSV drops and merge the drops into the history."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from showledger.functions.dates import utc_now
from showledger.plans.extracts import ExtractRegistry
from showledger.plans.loading import load_drops, read_load_log, load_of
from showledger.schemas import LISTING_COLUMNS
from showledger.sources.drops import parse_drop_hour
from showledger.sources.landing import LandingFolder
from showledger.storage.history import HistoryTable, LoadReport
from showledger.warehouse import Warehouse

RUN_DAY = date(2024, 3, 21)


def daily_run(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the scheduled pipeline: extract landed pages to CSV drops, merge them into the history and archive them.

    Each fetch run is one load, effective at its start time. A value of the wrong type rejects the entire run. Pages
    that arrive after their run was loaded go into a separate drop, excluding events already listed by a newer run.
    Returns the resulting history. Rerunning after an interruption at any point neither reapplies nor loses a drop.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    ingest_pages(
        ExtractRegistry(warehouse.pages(), warehouse.store("extracts")),
        warehouse.landing(start_empty=True),
        history,
    )
    return history.read()


def extract_to_drops(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten all pages to the listing columns and write one CSV drop for each hour that has a fetch run.

    Returns the raw strings read back from the drops, with ``drop_name``. A rerun overwrites each drop.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    pages = warehouse.pages()
    landing = warehouse.landing(start_empty=True)
    extracts = ExtractRegistry(pages, warehouse.store("extracts"))
    landed = extracts.land(extracts.whole_runs(), pages, landing)
    return landing.read({extract.name for extract in landed}).select(
        "drop_name", *LISTING_COLUMNS
    )


def load_drops_to_history(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_day: date = RUN_DAY,
) -> DataFrame:
    """Merge the run day's drops into the history and archive them; a failing drop does not stop the others.

    Returns the resulting history.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    load_due_drops(warehouse.landing(), history, run_day)
    return history.read()


def backfill_drops(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill missed days by merging every unarchived drop in fetch order.

    Returns the resulting history. An interrupted run resumes at the first unfinished drop.
    """
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    load_waiting_drops(warehouse.landing(), history)
    return history.read()


def drop_load_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load all pending drops and return the load log, with each drop's row counts and any rejection reason."""
    warehouse = Warehouse(spark, data_dir, work_dir)
    history = warehouse.history_table()
    load_waiting_drops(warehouse.landing(), history)
    return read_load_log(history).withColumnRenamed("name", "drop_name")


def ingest_pages(
    extracts: ExtractRegistry, landing: LandingFolder, history: HistoryTable
) -> list[LoadReport]:
    """Extract, land and load all pages not yet loaded into the history, oldest run first.

    A pending drop is reused only if the registry shows it contains exactly the required pages, and replaced otherwise.
    """
    required, pages = extracts.unloaded(history)
    required_keys = {(extract.name, extract.serial) for extract in required}
    ready = [
        extract
        for extract in extracts.waiting_in(landing)
        if (extract.name, extract.serial) in required_keys
    ]
    missing = [
        extract
        for extract in required
        if extract.name not in {existing.name for existing in ready}
    ]
    ready += extracts.land(missing, pages, landing, history)
    drops = {drop.name: drop for drop in landing.waiting()}
    loads = [
        replace(
            load_of(drops[extract.name], extract.loaded_at), landed_at=extract.landed_at
        )
        for extract in ready
    ]
    return load_drops(landing, history, sorted(loads, key=lambda load: load.loaded_at))


def load_due_drops(
    landing: LandingFolder, history: HistoryTable, run_day: date | None = None
) -> list[LoadReport]:
    """Load the drops for ``run_day`` (default: today in UTC) in name order, each as of its arrival time."""
    run_day = run_day or utc_now().date()
    return load_drops(
        landing,
        history,
        [load_of(drop) for drop in landing.waiting() if drop.state(run_day) == "due"],
    )


def load_waiting_drops(
    landing: LandingFolder, history: HistoryTable
) -> list[LoadReport]:
    """Load all unarchived drops, regardless of day, in name order, each as of the hour in its name."""
    return load_drops(
        landing,
        history,
        [load_of(drop, parse_drop_hour(drop.name)) for drop in landing.waiting_drops()],
    )
