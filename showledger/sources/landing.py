"""The landing folder, where incoming file drops wait to be ingested::

2024032109H_events.csv            pending
archive/2024032100H_events.csv    processed
rejected/2024032106H_events.csv   rejected, with the reason in a sidecar text file
replaced/2024032109H_events.csv   an earlier attempt superseded by a rerun
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from showledger.sources.drops import (
    HEADER,
    parse_drop_hour,
    read_drops,
    write_drop_parts,
)
from showledger.sources.object_names import encode_object_name, decode_object_name
from showledger.storage.files import MILLISECOND, FileSystem

ARCHIVE = "archive/"
REJECTED = "rejected/"
REPLACED = "replaced/"
RETENTION = timedelta(days=10)

_SUBFOLDERS = (ARCHIVE, REJECTED, REPLACED)
_INCOMING = "_incoming/"
# Distinguishes a folder of part files (a single object) from a folder of separate objects.
_PARTS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class LandedObject:
    """A file or a folder of part files. ``name`` is its path relative to the landing folder."""

    name: str
    path: str
    created_at: datetime
    n_bytes: int = 0

    def state(self, run_date: date) -> str:
        """Classify the object for the run on ``run_date`` as archived, due, missed or ignored."""
        if self.name.startswith(ARCHIVE):
            return "archived"
        if self.name.startswith(f"{run_date:%Y%m%d}") and self.name.endswith(".csv"):
            return "due"
        drop_hour = parse_drop_hour(self.name)
        return "missed" if drop_hour and drop_hour.date() < run_date else "ignored"

    def is_expired(self, now: datetime, retention: timedelta = RETENTION) -> bool:
        return self.created_at <= now - retention

    def landed_at(self, timestamp: datetime | None) -> bool:
        """Return whether the object arrived at ``timestamp``, within the millisecond precision of file times."""
        return timestamp is not None and abs(timestamp - self.created_at) < MILLISECOND


class LandingFolder:
    """Lists, writes, archives and rejects the objects under ``path``.

    An object's arrival time is its modification time, unless ``arrivals`` has the same time at higher precision.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        arrivals: Mapping[str, datetime] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.arrivals = arrivals or {}
        self._files = FileSystem(spark, path)
        self._listed_paths: dict[str, str] = {}

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self.path_of(name))

    def path_of(self, name: str) -> str:
        return (
            self._listed_paths.get(name)
            or f"{self.path}/{encode_object_name(name, _SUBFOLDERS)}"
        )

    def objects(self) -> list[LandedObject]:
        """List all objects recursively, sorted by name."""
        return sorted(self._walk(self.path), key=lambda obj: obj.name)

    def waiting(self) -> list[LandedObject]:
        """List pending objects sorted by name, without scanning the archive, rejected or replaced subfolders."""
        return sorted(self._walk(self.path, skip=_SUBFOLDERS), key=lambda obj: obj.name)

    def waiting_drops(self) -> list[LandedObject]:
        """List pending objects that match the drop naming pattern, regardless of date."""
        return [obj for obj in self.waiting() if parse_drop_hour(obj.name)]

    def read(self, names: Collection[str]) -> DataFrame:
        """Read the given CSV objects, with each record's source object name in ``drop_name``."""
        names_by_path = {
            self.path_of(name).removeprefix(f"{self.path}/"): name for name in names
        }
        replacements = {
            path: name for path, name in names_by_path.items() if path != name
        }
        records_df = read_drops(self.spark, self.path, names_by_path)
        return (
            records_df.replace(replacements, subset="drop_name")
            if replacements
            else records_df
        )

    def land(self, listing_df: DataFrame, names: Sequence[str], now: datetime) -> None:
        """Write one drop per name, partitioning rows by ``drop_name``. A name with no rows gets a header-only file."""
        staging_dir = f"{self.path}/{_INCOMING}{uuid.uuid4().hex}"
        self._files.make_temporary_folder(staging_dir)
        write_drop_parts(listing_df, f"{staging_dir}/parts", by="drop_name")
        for name in names:
            self.receive(
                prepare_landing_object(
                    self._files, f"{staging_dir}/parts/drop_name={name}", HEADER
                ),
                name,
                now,
            )
        self._files.remove_temporary(staging_dir)

    def receive(self, staged_path: str, name: str, now: datetime) -> None:
        """Publish ``staged_path`` as ``name`` with a single rename. Any existing object moves to ``replaced/``."""
        expected_size = self._files.size(staged_path)
        self._files.set_modified_at(staged_path, now)
        if name in self:
            self._file_away(name, REPLACED)
        self._files.move(staged_path, self.path_of(name))
        if name not in self or self._files.size(self.path_of(name)) != expected_size:
            raise OSError(f"{name} did not land whole in {self.path}")

    def archive(self, name: str) -> None:
        self._file_away(name, ARCHIVE)

    def reject(self, name: str, reason: str) -> None:
        """Quarantine a drop. Its reason file gets the same modification time, so both expire together."""
        target = self._file_away(name, REJECTED)
        reason_path = self._unused(f"{target}.reason.txt")
        self._files.write_text(reason_path, reason + "\n")
        self._files.set_modified_at(reason_path, self._files.modified_at(target))

    def _file_away(self, name: str, subfolder: str) -> str:
        target = self._unused(self.path_of(subfolder + name))
        self._files.move(self.path_of(name), target)
        return target

    def _unused(self, path: str) -> str:
        candidates = (f"{path}.{suffix}" if suffix else path for suffix in count())
        return next(
            candidate for candidate in candidates if not self._files.exists(candidate)
        )

    def _walk(self, folder: str, skip: Sequence[str] = ()) -> Iterator[LandedObject]:
        for entry in self._files.entries(folder):
            relative_path = entry.path.removeprefix(f"{self.path}/")
            if not entry.is_folder or self._files.exists(
                f"{entry.path}/{_PARTS_MARKER}"
            ):
                name = decode_object_name(relative_path)
                self._listed_paths[name] = entry.path
                arrived_at = self.arrivals.get(name, entry.modified_at)
                created_at = (
                    arrived_at
                    if abs(arrived_at - entry.modified_at) < MILLISECOND
                    else entry.modified_at
                )
                n_bytes = (
                    self._files.size(entry.path) if entry.is_folder else entry.n_bytes
                )
                yield LandedObject(name, entry.path, created_at, n_bytes)
            elif f"{relative_path}/" not in (_INCOMING, *skip):
                yield from self._walk(entry.path)


def prepare_landing_object(fs: FileSystem, parts_dir: str, header: str) -> str:
    """Return the path to publish for new part files: the only file, or else their folder, marked as one object.

    If no parts were written, create a file containing only ``header`` and return its path.
    """
    entries = fs.entries(parts_dir)
    if len(entries) == 1:
        return (
            prepare_landing_object(fs, entries[0].path, header)
            if entries[0].is_folder
            else entries[0].path
        )
    if entries:
        fs.write_text(f"{parts_dir}/{_PARTS_MARKER}", "")
    else:
        fs.write_text(parts_dir, header + "\n")
    return parts_dir
