"""End-to-end tests of each job on a stored corpus, validated against SQL, brute force or held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import cycle

import duckdb
import pyarrow.parquet as pq
import pytest

from showledger.llm import jobs, jobs_sql
from showledger.storage import scratch
from tests.llm.brute_force import (
    BPE_MODEL_FILE,
    compute_capped_targets,
    make_reference_encoder,
    deduplicate_substrings,
)
from tests.llm.corpus import get_physical_plan, read_table_rows
from tests.support import assert_consecutive, assert_same_rows, collect_rows

TABLES = ("documents", "labels", "benchmark", "embeddings")
SCORES_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
EXPECTED_SCHEMAS = {
    jobs.line_chunk_dedup: "doc_id bigint, text string, n_lines bigint, n_removed_lines bigint, "
    "n_removed_chunks bigint",
    jobs.kd_tree_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    jobs.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string",
    jobs.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    jobs.quality_scores: SCORES_SCHEMA,
    jobs.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    jobs.substring_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    jobs.toxicity_scores: SCORES_SCHEMA,
    jobs.similar_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    jobs.benchmark_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
}


@pytest.fixture(scope="module")
def texts(medium_tables):
    return {
        row["doc_id"]: row["text"]
        for row in read_table_rows(medium_tables, "documents")
    }


@pytest.fixture
def without_python(monkeypatch):
    """Return a collector asserting that neither the result nor any earlier scratch write runs Python on executors."""
    plans, original_write = [], scratch.write_parquet

    def spy_write(df, *args):
        plans.append(get_physical_plan(df))
        return original_write(df, *args)

    def collect(result_df):
        assert not [
            plan
            for plan in [*plans, get_physical_plan(result_df)]
            if any(x in plan for x in ("Python", "Arrow", "Pandas"))
        ]
        return collect_rows(result_df)

    monkeypatch.setattr(scratch, "write_parquet", spy_write)
    return collect


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, medium_tables, tmp_path, job
):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{medium_tables}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    result_df = job(spark, str(tmp_path))
    assert (
        ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[job]
        and result_df.collect() == []
    )


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "similar_vectors", "benchmark_contamination"]
)
def test_job_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
            )
        sql_result = connection.sql(getattr(jobs_sql, name.upper()))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(getattr(jobs, name)(spark, medium_tables), expected)


def test_line_chunk_dedup_preserves_distinct_lines_and_empties_duplicates(
    spark, medium_tables, texts, without_python
):
    rows_by_id = {
        row["doc_id"]: row
        for row in without_python(jobs.line_chunk_dedup(spark, medium_tables))
    }
    retained_lines = {
        line for row in rows_by_id.values() for line in row["text"].splitlines()
    }
    assert retained_lines == {
        line for text in texts.values() for line in text.splitlines()
    }
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicates = [
        rows_by_id[doc_id]
        for doc_id, text in texts.items()
        if first_id_by_text[text] != doc_id and "\n" in text
    ]
    assert duplicates and all(
        row["text"] == "" and row["n_removed_lines"] == row["n_lines"]
        for row in duplicates
    )


def test_shards_are_complete_and_balanced(spark, medium_tables, texts, without_python):
    actual = without_python(jobs.kd_tree_shards(spark, medium_tables))
    checksums = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts.items()]
    assert sorted((row["doc_id"], row["text_crc32"]) for row in actual) == sorted(
        checksums
    )
    mean_shard_size = sum(row["size"] for row in actual) / 40
    max_doc_size = max(row["size"] for row in actual)
    for shard in range(40):
        shard_rows = [row for row in actual if row["shard"] == shard]
        assert_consecutive((row["slot"] for row in shard_rows), first=0)
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size) < max_doc_size
        )


def test_source_mix_meets_its_targets(spark, medium_tables, texts, without_python):
    actual = without_python(jobs.source_mix(spark, medium_tables))
    sizes = Counter()
    sampled_sizes = Counter()
    for row in actual:
        assert (
            row["size"] == len(texts[row["doc_id"]].encode().split())
            and row["taken"] <= 2 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = compute_capped_targets(
        sizes, dict(zip(sorted(sizes), cycle((5, 2, 1)))), 1.5 * sizes.total(), 2
    )
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5) and len(
        actual
    ) == len(texts)


def test_token_counts_match_reference_tokenizer(spark, medium_tables, texts):
    counts = dict(
        zip(
            texts,
            map(len, make_reference_encoder(BPE_MODEL_FILE)(list(texts.values()))),
        )
    )
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert sorted(
        map(tuple, jobs.token_counts(spark, medium_tables).collect())
    ) == sorted(expected)


def test_substring_dedup_matches_brute_force(spark, medium_tables, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (doc_id, text), (retained, spans) in deduplicate_substrings(
            texts.items(), 100
        ).items()
    ]
    assert (
        sorted(map(tuple, jobs.substring_dedup(spark, medium_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "job, label, fold, n_folds",
    [(jobs.quality_scores, "quality", 0, 5), (jobs.toxicity_scores, "toxic", 1, 3)],
)
def test_held_out_error_rate_is_low_for_both_classes(
    spark, large_tables, job, label, fold, n_folds
):
    rows_by_id = {row["doc_id"]: row for row in collect_rows(job(spark, large_tables))}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in read_table_rows(large_tables, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    if label == "toxic":
        toxic_doc_predictions = [
            rows_by_id[row["doc_id"]]["predicted"] for row in held_out if row["toxic"]
        ]
        assert sum(toxic_doc_predictions) >= 0.9 * len(toxic_doc_predictions)
        # Exclude low-quality toxic documents: corruption often removes the abusive text but leaves the label.
        held_out = [row for row in held_out if row["quality"] or not row["toxic"]]
    confusion = Counter(
        (row[label], rows_by_id[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert (
        confusion[0, 1] <= 0.03 * confusion[0, 0]
        and confusion[1, 0] <= 0.03 * confusion[1, 1]
    ), confusion
