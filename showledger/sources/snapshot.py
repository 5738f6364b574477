"""Restore a landing folder from a snapshot.

A snapshot consists of two tables: ``landing_objects`` lists the objects and ``drop_records`` holds their CSV records.
Unpacking recreates the files with the same records, so that a past day can be replayed or inspected.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.operators.joins import lookup
from showledger.sources.drops import HEADER, RECORDS_PER_PART
from showledger.sources.landing import (
    RETENTION,
    LandedObject,
    LandingFolder,
    prepare_landing_object,
)
from showledger.sources.tables import read_table
from showledger.storage.files import FileSystem
from showledger.storage.scratch import scratch_path

_FOLDER_KEY = "sha2(object_name, 256) AS folder_key"


def with_record_counts(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``n_records``, the record count for each ``object_name``."""
    counts_df = records.groupBy("object_name").agg(F.count("*").alias("n_records"))
    return objects.join(counts_df, "object_name", "left").fillna(0, ["n_records"])


@contextmanager
def written_objects(
    objects: DataFrame, records: DataFrame, beside: str
) -> Iterator[list[LandedObject]]:
    """Write objects to a staging folder next to the landing folder ``beside``, ready to be moved into it.

    Yields a list of the objects sorted by arrival time, then name. The staging folder is deleted on exit.
    """
    fs = FileSystem(objects.sparkSession, beside)
    staging_dir = f"{beside}.{uuid.uuid4().hex}"
    fs.make_temporary_folder(staging_dir)
    try:
        _write_parts(objects, records, f"{staging_dir}/parts")
        staged_objects = []
        # Collects only one row per file, comparable in size to a directory listing.
        for row in objects.selectExpr("*", _FOLDER_KEY).collect():
            path = prepare_landing_object(
                fs,
                f"{staging_dir}/parts/folder_key={row.folder_key}",
                row.header_line or "",
            )
            staged_objects.append(
                LandedObject(row.object_name, path, row.created_at, fs.size(path))
            )
        yield sorted(staged_objects, key=lambda obj: (obj.created_at, obj.name))
    finally:
        fs.remove_temporary(staging_dir)


def unpack_snapshot(spark: SparkSession, data_dir: str, path: str) -> LandingFolder:
    """Atomically unpack the snapshot in ``data_dir`` to ``path``. If ``path`` already exists, reuse it as is."""
    fs = FileSystem(spark, path)
    objects_df = read_table(spark, data_dir, "landing_objects")
    if fs.exists(path):
        return LandingFolder(
            spark,
            path,
            arrivals=dict(objects_df.select("object_name", "created_at").collect()),
        )
    staging_folder = LandingFolder(spark, f"{path}.{uuid.uuid4().hex}")
    fs.make_temporary_folder(staging_folder.path)
    with written_objects(
        objects_df, read_table(spark, data_dir, "drop_records"), path
    ) as staged_objects:
        for obj in staged_objects:
            staging_folder.receive(obj.path, obj.name, obj.created_at)
    fs.move(staging_folder.path, path)
    return LandingFolder(
        spark, path, arrivals={obj.name: obj.created_at for obj in staged_objects}
    )


class ScratchLandingFolder:
    """A landing folder created by the current job in scratch space, either empty or restored from a snapshot.

    Retention cleanup only ever runs on these folders.
    """

    def __init__(self, spark: SparkSession, snapshot_dir: str | None = None):
        scratch_dir = scratch_path(spark)
        self._files = FileSystem(spark, scratch_dir)
        self._files.make_temporary_folder(scratch_dir)
        path = f"{scratch_dir}/landing"
        self.folder = (
            unpack_snapshot(spark, snapshot_dir, path)
            if snapshot_dir
            else LandingFolder(spark, path)
        )

    def sweep(self, now: datetime, retention: timedelta = RETENTION) -> None:
        """Delete objects whose retention period has expired, including those in subfolders."""
        for obj in self.folder.objects():
            if obj.is_expired(now, retention):
                self._files.remove_temporary(obj.path)


def _write_parts(objects: DataFrame, records: DataFrame, output_dir: str) -> None:
    """Write each object's records as part files of bounded size, each starting with the object's header."""
    objects = with_record_counts(objects, records).selectExpr(
        "object_name",
        "header_line",
        _FOLDER_KEY,
        f"ceil(n_records / {RECORDS_PER_PART}) AS n_parts",
    )
    # The header must be a single line. Empty records are quoted because readers skip blank lines.
    header = F.coalesce(F.translate("header_line", "\n", " "), F.lit(HEADER))
    record = F.expr("""if(record_text = '', '""', record_text)""")
    is_first = (
        F.row_number().over(
            Window.partitionBy("folder_key", "part").orderBy("record_id")
        )
        == 1
    )
    (
        lookup(records, objects, ["object_name"], "inner")
        .withColumn("part", F.expr("pmod(xxhash64(record_id), n_parts)"))
        .select(
            "folder_key",
            "part",
            F.concat_ws("\n", F.when(is_first, header), record).alias("lines"),
        )
        .write.partitionBy("folder_key", "part")
        .option("maxRecordsPerFile", 0)
        .text(output_dir)
    )
