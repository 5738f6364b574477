import random
from collections import Counter

import pytest

from showledger.llm import token_counts
from showledger.llm.token_counts import tokenize
from tests.llm.brute_force import BPE_MODEL_FILE, make_reference_encoder
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


@pytest.mark.parametrize(
    "vocabulary", [BPE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_tokenization_matches_full_text_encoding(spark, vocabulary):
    rng = random.Random(5)
    fragments = [
        "the",
        " ",
        "   ",
        "\n",
        "'ll",
        "😀",
        "漢字",
        "é",
        "<s>",
        "<|endoftext|>",
        "1234",
        "=" * 9,
        "İ",
        "▁",
    ]
    texts = [generate_text(rng, n) for n in range(20, 400, 19)] + [
        "".join(rng.choices(fragments, k=500)) for _ in range(40)
    ]
    texts += [f"x{pattern * 1500}y" for pattern in ("a", " ", "ab", "\n", "😀", "-")]
    encode = make_reference_encoder(vocabulary)
    actual = collect_rows(
        tokenize(
            documents(spark, texts),
            vocabulary,
            with_ids=True,
            chunk_chars=203,
            overlap_chars=101,
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert row["token_ids"] == encode(row["text"]) and row["n_tokens"] == len(
            row["token_ids"]
        )


def test_reencodes_only_texts_with_misaligned_chunks(spark, monkeypatch):
    passes, original_cut = [], token_counts._cut

    def spy_cut(texts, stride, overlap):
        passes.append((overlap, texts.count()))
        return original_cut(texts, stride, overlap)

    monkeypatch.setattr(token_counts, "_cut", spy_cut)
    texts = [
        generate_text(random.Random(6), 900),
        "-" * 500 + generate_text(random.Random(7), 900),
    ]
    tokenize(
        documents(spark, texts), BPE_MODEL_FILE, chunk_chars=301, overlap_chars=120
    )
    assert passes == [(120, 2), (960, 1)]


def test_handles_edge_case_rows(spark):
    encode = make_reference_encoder(BPE_MODEL_FILE)
    actual = collect_rows(
        tokenize(
            with_conflicting_columns(documents(spark, make_edge_case_rows() * 2)),
            BPE_MODEL_FILE,
        )
    )
    expected = Counter(
        (doc_id, len(encode(text or ""))) for doc_id, text in make_edge_case_rows() * 2
    )
    assert Counter((row["doc_id"], row["n_tokens"]) for row in actual) == expected
    assert_conflicting_columns_preserved(actual)
