"""Atomic commits across multiple Parquet tables.

Plain Parquet has no transactions, but a load must be applied to the history atomically, and readers must never
see facts and keys from different builds. Jobs therefore write to new folders first and then publish them by
renaming a small JSON manifest into place::

    <root>/data/<random>/           immutable data files
    <root>/commits/00000007.json    manifest of each table's folders, plus the job's progress metadata (notes)

A job that fails before the rename has no visible effect. Files are never overwritten or deleted, so readers get
snapshot isolation. A store supports one writer at a time; a concurrent writer fails on commit.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from showledger.storage.files import FileSystem
from showledger.storage.parquet import (
    ParquetTable,
    write_parquet,
    write_partitioned_parquet,
)


@dataclass(frozen=True)
class Commit:
    """A published snapshot of all tables. Number 0 is the empty state before the first commit."""

    number: int = 0
    label: str = ""
    tables: Mapping[str, ParquetTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class Store:
    """Tables under ``root`` that are committed together. ``head`` is the latest commit this instance read or wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self.head = (
            self.at(commit_number)
            if (commit_number := self._newest_number())
            else Commit()
        )

    def __contains__(self, table_name: str) -> bool:
        return table_name in self.head.tables

    def read(self, table_name: str) -> DataFrame:
        if table_name not in self:
            raise LookupError(
                f"no table {table_name!r} has been published in {self.root}"
            )
        return self.head.tables[table_name].read(self.spark)

    def at(self, commit_number: int) -> Commit:
        """Load the commit with the given number from its manifest."""
        manifest = json.loads(self._files.read_text(self._commit_path(commit_number)))
        tables = {
            name: ParquetTable(
                StructType.fromJson(table["schema"]),
                tuple(
                    _replace_prefix(folder, "./", f"{self.root}/")
                    for folder in table["folders"]
                ),
            )
            for name, table in manifest["tables"].items()
        }
        return Commit(commit_number, manifest["label"], tables, manifest["notes"])

    def write(
        self, df: DataFrame, options: dict[str, str] | None = None
    ) -> ParquetTable:
        """Write ``df`` to a new folder, which is invisible to readers until a commit references it."""
        return write_parquet(df, self._new_folder(), options)

    def write_split(
        self, df: DataFrame, by: str, options: dict[str, str] | None = None
    ) -> defaultdict[str, ParquetTable]:
        """Like ``write``, but partition on column ``by`` and return one table per partition value."""
        return write_partitioned_parquet(df, self._new_folder(), by, options)

    def commit(
        self,
        label: str,
        *,
        replace: Mapping[str, ParquetTable] | None = None,
        append: Mapping[str, ParquetTable] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace tables, append to tables and update notes. Anything not specified is unchanged."""
        tables = {**self.head.tables, **(replace or {})}
        for name, new_data in (append or {}).items():
            tables[name] = tables[name].plus(new_data) if name in tables else new_data
        commit = Commit(
            self.head.number + 1, label, tables, {**self.head.notes, **(notes or {})}
        )
        self._files.publish_text(self._commit_path(commit.number), self._encode(commit))
        self.head = commit

    def create(self, schemas: Mapping[str, StructType]) -> None:
        """Create an empty table for each entry in ``schemas`` that does not exist yet."""
        if missing := {
            name: ParquetTable(schema)
            for name, schema in schemas.items()
            if name not in self
        }:
            self.commit("create", replace=missing)

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and read it back."""
        self.commit(f"publish {table_name}", replace={table_name: self.write(df)})
        return self.read(table_name)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the latest commit, for storage maintenance."""
        referenced = {
            folder for table in self.head.tables.values() for folder in table.folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        unused = []
        for entry in self._files.entries(f"{self.root}/data"):
            candidates = (
                self._files.entries(entry.path)
                if entry.path in referenced_parents
                else [entry]
            )
            unused += [
                candidate.path
                for candidate in candidates
                if candidate.path not in referenced
            ]
        return unused

    def _newest_number(self) -> int:
        """Find the latest commit number by exponential search, which relies on commit numbers having no gaps."""

        def is_missing(commit_number: int) -> bool:
            return not self._files.exists(self._commit_path(commit_number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _new_folder(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:08d}.json"

    def _encode(self, commit: Commit) -> str:
        # Save folders under the root as relative paths ("./data/..."), so that a store can be copied or moved.
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "folders": [
                    _replace_prefix(folder, f"{self.root}/", "./")
                    for folder in table.folders
                ],
            }
            for name, table in commit.tables.items()
        }
        return json.dumps(
            {"label": commit.label, "notes": commit.notes, "tables": tables}
        )


def _replace_prefix(path: str, old: str, new: str) -> str:
    return new + path.removeprefix(old) if path.startswith(old) else path
