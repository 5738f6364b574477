"""Benchmark decontamination: detect and drop documents that contain benchmark passages."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showledger.llm.phrase_index import PhraseIndex
from showledger.llm.rows import KEY, to_keyed_rows, unpack_rows
from showledger.llm.steps import run_with_cleanup


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    slop: int = 0,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Measure each indexed row's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A word is a hit if it lies in a match of ``ngram_size`` consecutive words of an item, or of a whole shorter item.
    Returns ``KEY``, ``doc_id``, ``n_words``, ``n_hit``, the sorted distinct matching ``item_ids``, and a
    ``contaminated`` flag, set if the row has hits and their fraction of its words is at least ``min_overlap``.

    Null and blank texts have no words, in both the corpus and the benchmark. An item with a null id produces hits but
    is not listed. Duplicate rows and rows with a null id each get their own result.
    """
    p, q = Fraction(min_overlap).limit_denominator(10**6).as_integer_ratio()
    preceding_rows = (
        Window.partitionBy(*KEY)
        .orderBy("first_word")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.col("end_word") - F.greatest(
        "first_word", F.max("end_word").over(preceding_rows)
    )
    hits_df = (
        index.search(benchmark, ngram_size, slop)
        .withColumn("n_fresh", F.greatest(n_new_hits, F.lit(0)))
        .groupBy(*KEY)
        .agg(
            F.sum("n_fresh").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(hits_df, KEY, "left")
        .selectExpr(
            *KEY,
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .selectExpr("*", f"n_hit > 0 AND {q} * n_hit >= {p} * n_words AS contaminated")
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    slop: int = 0,
    min_overlap: float = 0.05,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``measure_contamination`` flags as contaminated, leaving the rest unchanged."""

    def find_contaminated_keys() -> DataFrame:
        overlap_df = measure_contamination(
            PhraseIndex.build(docs), benchmark, ngram_size, slop, min_overlap
        )
        return overlap_df.filter("contaminated").select(*KEY)

    return unpack_rows(
        to_keyed_rows(docs).join(
            run_with_cleanup(docs.sparkSession, find_contaminated_keys), KEY, "anti"
        )
    )
