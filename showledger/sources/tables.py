"""Read the input tables, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from showledger.schemas import INPUT_TABLES
from showledger.storage.files import FileSystem, literally

# Streams process a backlog in micro-batches of this size, which limits the work lost if a query is interrupted.
BATCH_BYTES = 256 << 30
_MIN_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        literally(table_path(data_dir, name))
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table of JSON or CSV text, repartitioning small inputs to use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if its source at ``path`` is too small to yield one split per core.

    Text compresses well and is slow to parse, so even a table Spark would read in one task benefits from parallelism.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    is_small = FileSystem(spark, path).size(path) < n_cores * _MIN_SPLIT_BYTES
    return df.repartition(n_cores, df.columns[0]) if is_small else df


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return FileSystem(spark, data_dir).exists(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream an input table's files, oldest first. If ``batch_bytes`` is None, each micro-batch reads all new files."""
    # By default, the file source ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFileAge", "36500d")
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The file source rejects a single-file path but accepts any glob, so use a glob with one alternative.
    return reader.parquet(table_path(literally(data_dir), f"{{{name}}}"))


def collect_scheduled_times(df: DataFrame, column: str) -> list[datetime]:
    """Collect the sorted distinct run or load times in ``column``: one per scheduled run, regardless of data volume."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame with the given DDL schema from driver-side metadata, such as a file listing.

    Using Arrow gives a table of known size that can be read without a Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
