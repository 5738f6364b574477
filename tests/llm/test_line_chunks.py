import random
from itertools import batched

import pytest
from pyspark.sql import functions as F

from showledger.llm.line_chunks import chunk_lines, remove_repeated_chunks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def generate_lines(rng, n_lines):
    return [generate_text(rng, 6) for _ in range(n_lines)]


def compute_chunks(spark, texts, min_lines=2, window=2):
    chunks_col = chunk_lines(F.split("text", "\n"), min_lines, window)
    rows = documents(spark, texts).select("text", chunks_col).collect()
    return [
        [tuple(text.split("\n")[start : start + n]) for start, n in chunks]
        for text, chunks in rows
    ]


@pytest.mark.parametrize("min_lines, window", [(2, 2), (4, 3)])
def test_chunking_is_lossless_and_shift_resistant(spark, min_lines, window):
    rng = random.Random(1)
    passage = generate_lines(rng, 150)
    texts = ["\n".join(generate_lines(rng, shift) + passage) for shift in range(6)]
    baseline, *shifted = chunked_texts = compute_chunks(spark, texts, min_lines, window)
    assert [
        "\n".join(line for chunk in chunks for line in chunk)
        for chunks in chunked_texts
    ] == texts
    assert all(len(chunk) >= min_lines for chunks in chunked_texts for chunk in chunks)
    assert len(baseline) > 10 and all(
        set(baseline[2:]) <= set(chunks) for chunks in shifted
    )


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    rng = random.Random(2)
    passages = [generate_lines(rng, size) for size in (3, 12, 30)]
    halves = [
        generate_lines(rng, rng.randint(0, 5)) + rng.choice(passages)
        for _ in range(120)
    ]
    texts = ["\n".join(first + second) for first, second in batched(halves, 2)]
    seen, expected = set(), []
    for chunks in compute_chunks(spark, texts):
        retained_lines = []
        for chunk in chunks:
            retained_lines += [] if chunk in seen else chunk
            seen.add(chunk)
        expected.append("\n".join(retained_lines))
    deduplicated_df = remove_repeated_chunks(documents(spark, texts)).orderBy("doc_id")
    assert [row.text for row in deduplicated_df.collect()] == expected
    assert sum(map(len, expected)) < sum(map(len, texts)) * 0.6


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *columns: original_hash(*columns) * 0)
    deduplicated_df = remove_repeated_chunks(
        documents(spark, ["a\nb", "a\nB", "a\nb"])
    ).orderBy("doc_id")
    assert [row.text for row in deduplicated_df.collect()] == ["a\nb", "a\nB", ""]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "one line"),
        (21, "one line"),
        (22, "\n\n"),
        (23, "\n\n"),
    ]
    actual = collect_rows(
        remove_repeated_chunks(with_conflicting_columns(documents(spark, rows)))
    )
    shared_text = dict(rows)[-7]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, shared_text) else text)
        for doc_id, text in rows
    ]
    assert sorted(repr((row["doc_id"], row["text"])) for row in actual) == sorted(
        map(repr, expected)
    )
    assert all(
        row["n_lines"] == (0 if row["text"] is None else 1)
        for row in actual
        if row["doc_id"] in (1, 2)
    )
    assert_conflicting_columns_preserved(actual)
