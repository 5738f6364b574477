"""Input and output locations for jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from showledger.sources.landing import LandingFolder
from showledger.sources.page_files import read_page_files, stream_page_files
from showledger.sources.snapshot import unpack_snapshot
from showledger.sources.tables import (
    BATCH_BYTES,
    has_table,
    read_for_parsing,
    read_table,
    stream_table,
    table_path,
)
from showledger.storage.files import FileSystem
from showledger.storage.history import HistoryTable
from showledger.storage.scratch import scratch_folder
from showledger.storage.store import Store


class Warehouse:
    """An input directory and a working directory, on any file system that Spark supports::

        <data_dir>/<table>.parquet    read-only input tables
        <data_dir>/page_files         optional JSON response files, used instead of the listing_pages table
        <work_dir>/landing            landing folder
        <work_dir>/history            persisted history table
        <work_dir>/<name>             other stores, such as the star schema and reports

    Jobs that share a ``work_dir`` use each other's output and resume where they stopped. Without one, a job is a dry
    run: it starts from the input tables and writes its results to scratch space.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._lasting_dir = work_dir
        self._page_folder = f"{data_dir}/page_files"

    @cached_property
    def work_dir(self) -> str:
        return self._lasting_dir or scratch_folder(self.spark)

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def pages(self, spread: bool = False) -> DataFrame:
        """Read the raw search responses. Set ``spread`` to distribute them across tasks when parsing dominates."""
        if self._has_page_files():
            return read_page_files(self.spark, self._page_folder)
        return (read_for_parsing if spread else read_table)(
            self.spark, self.data_dir, "listing_pages"
        )

    def page_stream(self) -> DataFrame:
        """Read the raw search responses as a stream."""
        if self._has_page_files():
            return stream_page_files(self.spark, self._page_folder)
        return stream_table(self.spark, self.data_dir, "listing_pages")

    def records(self) -> DataFrame:
        """Read the unparsed CSV records from the landing folder snapshot."""
        return read_for_parsing(self.spark, self.data_dir, "drop_records")

    def staged(self) -> DataFrame:
        """Read the typed rows staged for merging."""
        return self.table("staged_events")

    def staged_stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Read the typed staged rows as a stream."""
        return stream_table(self.spark, self.data_dir, "staged_events", batch_bytes)

    def history(self) -> DataFrame:
        """Read all listing versions from the persisted history, falling back to the input table if there is none."""
        return (
            self.history_table().read()
            if self.has_stored_history()
            else self.table("event_history")
        )

    def has_stored_history(self) -> bool:
        return bool(self._lasting_dir) and FileSystem(self.spark, self.work_dir).exists(
            f"{self.work_dir}/history"
        )

    def current(self) -> DataFrame:
        """Return the current history rows, filtering on ``is_current`` only and ignoring the effective dates."""
        return self.history().filter("is_current")

    def history_table(self, start_empty: bool = False) -> HistoryTable:
        """Return the writable history table. If missing, it is initialised from the input table when available."""
        seed_from_input = not start_empty and has_table(
            self.spark, self.data_dir, "event_history"
        )
        seed_path = (
            table_path(self.data_dir, "event_history") if seed_from_input else None
        )
        return HistoryTable(self.spark, f"{self.work_dir}/history", seed_path)

    def landing(self, start_empty: bool = False) -> LandingFolder:
        """Return the landing folder. If missing, it is initialised from the input snapshot when available."""
        path = f"{self.work_dir}/landing"
        if start_empty or not has_table(self.spark, self.data_dir, "landing_objects"):
            return LandingFolder(self.spark, path)
        return unpack_snapshot(self.spark, self.data_dir, path)

    def store(self, name: str) -> Store:
        return Store(self.spark, f"{self.work_dir}/{name}")

    def _has_page_files(self) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self._page_folder)
