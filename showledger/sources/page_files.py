"""Read raw search responses saved by a fetcher, one JSON file per response::

    <folder>/20240322T000032/7-1.json        run at 2024-03-22 00:00:32 UTC, search 7, page 1
    <folder>/20240322T000032/7-2.429.json    page 2, with HTTP status 429 instead of 200

Rows match the ``listing_pages`` schema, so any job that processes pages can use them. ``fetched_at`` is the file's
modification time. A misnamed file becomes an unreadable page 0 of search -1, with its path in the body; if it is
outside a run folder, it counts as a separate run. Files are opened only when ``body`` is needed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.storage.files import literally

IS_MISNAMED = "search_id = -1 AND page_number = 0"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_RUN_FOLDER_PATTERN = r"/([0-9]{8}T[0-9]{6})/[^/]*\z"
_FILE_NAME_PATTERN = r"\A([0-9]{1,18})-([0-9]{1,9})(?:[.]([0-9]{3}))?[.]json\z"


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the responses saved under ``folder``."""
    return _files_to_pages(
        spark.read.load(literally(folder), "binaryFile", recursiveFileLookup=True)
    )


def stream_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the responses saved under ``folder``. Files must be renamed into place to avoid partial reads."""
    reader = spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)
    return _files_to_pages(
        reader.load(literally(folder), "binaryFile", _BINARY_FILE_SCHEMA)
    )


def _files_to_pages(files_df: DataFrame) -> DataFrame:
    search_id, page_number, status = (
        F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    modified_at = F.expr(
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ'1970-01-01')"
    )
    run_dir = F.regexp_extract("_metadata.file_path", _RUN_FOLDER_PATTERN, 1)
    run_at = F.regexp_replace(
        run_dir, "(....)(..)(..)T(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    is_valid_path = run_at.isNotNull() & (search_id != "")
    # Use only file metadata, so that a filter on run_at can prune the files of other runs.
    fallback_run_at = "timestampadd(SECOND, unix_seconds(_metadata.file_modification_time), TIMESTAMP_NTZ'1970-01-01')"
    return files_df.select(
        F.xxhash64(F.substring_index("_metadata.file_path", "/", -2)).alias("page_id"),
        F.coalesce(run_at, F.expr(fallback_run_at)).alias("run_at"),
        F.when(is_valid_path, search_id.try_cast("bigint"))
        .otherwise(-1)
        .alias("search_id"),
        F.when(is_valid_path, page_number.try_cast("int"))
        .otherwise(0)
        .alias("page_number"),
        modified_at.alias("fetched_at"),
        F.when(is_valid_path, F.coalesce(status.try_cast("int"), F.lit(200))).alias(
            "http_status"
        ),
        F.when(is_valid_path, F.col("content").cast("string"))
        .otherwise(F.expr("'misnamed file ' || path"))
        .alias("body"),
    )
