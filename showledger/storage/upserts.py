"""Tables whose upserts and appends write only the new rows, with compaction to limit the number of folders."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showledger.operators.grouping import aggregate_by
from showledger.operators.ranking import top_row_per_key
from showledger.storage.files import FileSystem
from showledger.storage.parquet import ParquetTable
from showledger.storage.store import Store

# Tuned for narrow range scans: a scan can skip individual pages, but must read a column's dictionary in full.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "4096",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table in a store.

    An upsert only appends a folder. ``combine`` reduces the stored rows to one per key and must be commutative and
    associative. When ``max_folders`` is exceeded, the newer half of the folders is compacted into one. An older folder
    is included only if it is no larger than all newer ones combined, so most of the data is rarely rewritten.
    Compacted rows are sorted by ``filed_by``, so that a filter on its first column skips most files.
    """

    store: Store
    name: str
    combine: Callable[[DataFrame], DataFrame]
    max_folders: int = 16
    filed_by: Sequence[str] = ()

    @property
    def write_options(self) -> dict[str, str]:
        return _SMALL_PAGE_OPTIONS if self.filed_by else {}

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self.combine(self.store.read(self.name))

    def upserted(self, rows: DataFrame | ParquetTable) -> dict[str, ParquetTable]:
        """Return the table with ``rows`` upserted, ready to publish with ``Store.commit(replace=...)``."""
        new_data = rows if isinstance(rows, ParquetTable) else self.store.write(rows)
        table = self.store.head.tables[self.name].plus(new_data)
        if len(table.folders) > self.max_folders:
            sizes = list(
                map(FileSystem(self.store.spark, self.store.root).size, table.folders)
            )
            n_retained = len(sizes) // 2
            while n_retained and sizes[n_retained - 1] <= sum(sizes[n_retained:]):
                n_retained -= 1
            compacted = self.combine(
                ParquetTable(table.schema, table.folders[n_retained:]).read(
                    self.store.spark
                )
            )
            if self.filed_by:
                compacted = self.in_ranges(compacted).sortWithinPartitions(
                    *self.filed_by
                )
            retained = ParquetTable(table.schema, table.folders[:n_retained])
            table = retained.plus(self.store.write(compacted, self.write_options))
        return {self.name: table}

    def in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition ``rows`` by the table's sort columns, if it has any."""
        return rows.repartitionByRange(*self.filed_by) if self.filed_by else rows


def appended(
    store: Store, table: str, rows: DataFrame | ParquetTable
) -> dict[str, ParquetTable]:
    """Return an unkeyed table with ``rows`` appended, compacting small folders as ``UpsertTable`` does."""
    return UpsertTable(store, table, combine=lambda df: df).upserted(rows)


def keep_greatest(
    keys: Sequence[str], order: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that deduplicates on ``keys``, keeping the row with the highest ``order`` values."""
    return lambda rows: top_row_per_key(rows, keys, order)


def sum_signed_counts(*count_cols: str) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that sums signed counts by all other columns, dropping keys whose first count sums to zero."""

    def combine(rows: DataFrame) -> DataFrame:
        keys = [name for name in rows.columns if name not in count_cols]
        return aggregate_by(
            rows, keys, *(F.sum(name).alias(name) for name in count_cols)
        ).filter(f"{count_cols[0]} != 0")

    return combine
