import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_consecutive, collect_rows

TEXT, NUMBER = pa.string(), pa.int64()


def write_corpus(data_dir, rows, labels=(), benchmark_items=()):
    """Write the input tables as Parquet. All documents share one source, so the mix samples it for 1.5 epochs."""
    columns = {
        "doc_id": NUMBER,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": NUMBER,
    }
    passthrough_values = [f"own {name}" for name in CONFLICTING_COLUMNS]
    tables = {
        "documents": (
            columns | dict.fromkeys(CONFLICTING_COLUMNS, TEXT),
            [
                (
                    doc_id,
                    text,
                    "en",
                    None,
                    None if text is None else len(text),
                    *passthrough_values,
                )
                for doc_id, text in rows
            ],
        ),
        "labels": ({"doc_id": NUMBER, "toxic": pa.int32()}, labels),
        "benchmark": ({"item_id": NUMBER, "text": TEXT}, benchmark_items),
    }
    for name, (schema, values) in tables.items():
        records = [dict(zip(schema, row)) for row in values]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_pipeline_applies_each_filter_and_shards_clean_documents(spark, tmp_path):
    rng = random.Random(14)
    clean_rows = [(doc_id, generate_text(rng, 150)) for doc_id in range(100, 200)]
    question = generate_text(rng, 30)
    # The insult is synthetic. Its document is dropped first, so the near-duplicate with the higher ID is retained.
    rejected_rows = [
        (50, f"{clean_rows[0][1]} . You utter idiot!"),
        (201, clean_rows[1][1]),
        (202, apply_random_edits(rng, clean_rows[2][1], 2)),
        (203, f"{generate_text(rng, 99)} {question}"),
    ]
    data_dir = write_corpus(
        tmp_path,
        clean_rows + rejected_rows + make_edge_case_rows(),
        [(50, 1), (101, 0), (102, 0)],
        [(1, question)],
    )
    actual = collect_rows(corpus_pipeline.run(spark, data_dir))
    retained_edge_cases = {
        (doc_id, text) for doc_id, text in make_edge_case_rows() if (text or "").split()
    } - {(None, dict(make_edge_case_rows())[-7])}
    sample_counts = Counter((row["doc_id"], row["text"]) for row in actual)
    assert set(sample_counts) == {*clean_rows, *retained_edge_cases} and set(
        sample_counts.values()
    ) == {1, 2}
    for shard in range(40):
        assert_consecutive(
            (row["slot"] for row in actual if row["shard"] == shard), first=0
        )
    assert_conflicting_columns_preserved(actual)


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        result_df.columns[-3:] == ["size", "shard", "slot"]
        and result_df.collect() == []
    )
