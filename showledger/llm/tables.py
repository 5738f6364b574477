"""Readers for the corpus tables: ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from showledger.sources.tables import repartition_if_small, table_path
from showledger.storage.files import literally


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(literally(table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"),
        table_path(data_dir, "documents"),
    )
