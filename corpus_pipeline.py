"""From raw documents to training shards: drop toxic, duplicate and contaminated texts, mix the sources, and shard.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_DIR OUTPUT [--work-dir FOLDER]

Each stage consumes the full output of the previous one. See the individual stages for how they handle null, empty and
very long texts, null values, duplicate rows and extra columns. An empty corpus produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showledger.llm.decontamination import decontaminate
from showledger.llm.jaccard_join import JaccardJoin
from showledger.llm.jobs import (
    N_SHARDS,
    SHARD_DIMENSIONS,
    TOXIC_FROM,
    train_toxicity_model,
    plan_training_mix,
)
from showledger.llm.rows import unpack_rows
from showledger.llm.sharding import assign_shards, write_shards
from showledger.llm.stages import run_stages, stage_report
from showledger.llm.steps import SMALL_BATCH_CONF, configure
from showledger.llm.tables import read_corpus_table
from showledger.session import build_session
from showledger.storage.scratch import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity model trained on ``labels``. Null and empty texts are kept."""
    configure(spark, SMALL_BATCH_CONF)
    scored_df = train_toxicity_model(docs, sf_dir).score(
        docs.select("text", F.struct("*").alias("row"))
    )
    return unpack_rows(scored_df.filter(F.col("score") < TOXIC_FROM))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates. Blank texts are not clustered."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap ``benchmark`` by 5% or more. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents for the training mix, each at most twice. Documents with no words are excluded."""
    return plan_training_mix(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``size``, ``shard`` and ``slot`` columns for every row, including duplicates."""
    return assign_shards(
        docs, SHARD_DIMENSIONS, n_shards=N_SHARDS, keep_copies_together=False
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is written as Parquet and read by the next stage.

    If ``work_dir`` is set, the results are kept there and an interrupted run resumes after its last completed stage.
    """
    return run_stages(spark, STAGES, sf_dir, work_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    parser.add_argument(
        "--work-dir",
        help="where to keep each stage's result, so that a stopped run can resume",
    )
    args = parser.parse_args()
    spark = build_session()
    work_dir = args.work_dir or scratch_folder(spark)
    write_shards(run(spark, args.data_dir, work_dir), args.output)
    stage_report(spark, work_dir).show()


if __name__ == "__main__":
    main()
