"""Jobs that run each operator on its full input table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showledger.llm.decontamination import measure_contamination
from showledger.llm.jaccard_join import JaccardJoin
from showledger.llm.line_chunks import remove_repeated_chunks
from showledger.llm.mixing import MixPlan, plan_mix
from showledger.llm.nearest import nearest_neighbours
from showledger.llm.phrase_index import PhraseIndex
from showledger.llm.quality import fit_quality_model
from showledger.llm.repeated_substrings import remove_repeated_substrings
from showledger.llm.rows import text_or_empty
from showledger.llm.sharding import assign_shards
from showledger.llm.steps import run_with_cleanup
from showledger.llm.tables import read_corpus_table, read_documents
from showledger.llm.text_features import text_features
from showledger.llm.token_counts import tokenize
from showledger.llm.toxicity import ToxicityModel, fit_toxicity_model
from showledger.storage.scratch import materialize

N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
GOOD_FROM = 0.3
TOXIC_FROM = 0.7


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, plus counts of removed lines and chunks."""
    return remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(n_lines) AS n_lines",
        "aggregate(removed, 0L, (total, chunk) -> total + chunk.n_lines) AS n_removed_lines",
        "bigint(size(removed)) AS n_removed_chunks",
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, with a checksum for verifying the written shards."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(docs, SHARD_DIMENSIONS, n_shards=N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the training mix, alongside its source's size and target."""
    return plan_training_mix(read_documents(spark, data_dir)).usage()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("bigint")
    )
    tokenized = tokenize(docs, "piece_bpe_32k.model", tokenizer_dir)
    return tokenized.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on positive labels. One fifth of labels are held out for testing."""
    held_out = _in_fold(0, of=5)
    docs = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", text_features(F.col("text")).alias("features")
        )
    )
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    model = fit_quality_model(docs.join(positive_labels, "doc_id", "semi"), docs)
    return _with_predictions(
        docs.withColumn("score", model.score(F.col("features"))), held_out, GOOD_FROM
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.75 on five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin().groups(docs).select("doc_id", "n_shingles", "component_id")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and hash the remaining text."""
    n_removed = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_substrings(docs).selectExpr(
        "doc_id",
        f"octet_length(kept) + {n_removed} AS n_bytes",
        f"{n_removed} AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One third of labels are held out for testing."""
    docs = read_documents(spark, data_dir)
    return _with_predictions(
        train_toxicity_model(docs, data_dir).score(docs), _in_fold(1, of=3), TOXIC_FROM
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every fiftieth embedding, quantised to steps of 1/256."""
    quantised = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL)) AS embedding"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", quantised
    )
    return nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return run_with_cleanup(
        spark, lambda: measure_contamination(PhraseIndex.build(docs), benchmark)
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, assigning weights 5, 2 and 1 round-robin to sources sorted by name."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return plan_mix(
        docs,
        docs.select("source").distinct().withColumn("weight", weight),
        budget=1.5,
        max_epochs=2,
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_in_fold(1, of=3)))


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of a row's id assigns it to ``fold``. Rows with a null id belong to no fold."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}")


def _with_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
