"""Tables represented as lists of immutable Parquet folders."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from showledger.storage.files import FileSystem, literally

Metrics = dict[str, Any]

# Folders are never read before their write returns, so skip the overhead of creating a _SUCCESS marker.
_NO_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class ParquetTable:
    """Parquet folders read with a shared schema. Columns missing from a folder read as null."""

    schema: StructType
    folders: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        if self.folders:
            return spark.read.schema(self.schema).parquet(*map(literally, self.folders))
        nulls = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return spark.sql(f"SELECT {nulls} WHERE false")

    def plus(self, other: ParquetTable) -> ParquetTable:
        """Return a copy of this table with the rows of ``other`` appended."""
        return ParquetTable(self.schema, self.folders + other.folders)

    def select(self, columns: Sequence[str]) -> ParquetTable:
        """Return a table over the same files, projected to ``columns``."""
        return ParquetTable(
            StructType([self.schema[name] for name in columns]), self.folders
        )


def write_parquet(
    rows: DataFrame, folder: str, options: dict[str, str] | None = None
) -> ParquetTable:
    """Write ``rows`` to a folder that must not exist yet."""
    rows.write.options(**_NO_MARKER, **(options or {})).parquet(folder)
    return ParquetTable(rows.schema, (folder,))


def write_partitioned_parquet(
    rows: DataFrame,
    folder: str,
    partition_column: str,
    options: dict[str, str] | None = None,
) -> defaultdict[str, ParquetTable]:
    """Write ``rows`` in one pass and return a table per partition value. Absent values map to an empty table."""
    rows.write.options(**_NO_MARKER, **(options or {})).partitionBy(
        partition_column
    ).parquet(folder)
    schema = rows.drop(partition_column).schema
    partitions = defaultdict(lambda: ParquetTable(schema))
    for entry in FileSystem(rows.sparkSession, folder).entries(folder):
        if (value := parse_partition_value(entry.path, partition_column)) is not None:
            partitions[value] = ParquetTable(schema, (entry.path,))
    return partitions


def parse_partition_value(folder: str, partition_column: str) -> str | None:
    """Return the partition value in a folder's name, or None if it is not a partition of ``partition_column``."""
    name = folder.rpartition("/")[2]
    return (
        unquote(name.removeprefix(f"{partition_column}="))
        if name.startswith(f"{partition_column}=")
        else None
    )


def union_partitions(partitions: defaultdict[str, ParquetTable]) -> ParquetTable:
    """Union the partitions returned by ``write_partitioned_parquet`` into a single table."""
    return reduce(ParquetTable.plus, partitions.values(), partitions.default_factory())


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregates to ``rows`` that Spark evaluates during the write, avoiding a second pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        observation,
    )
