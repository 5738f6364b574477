import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from showledger.llm.quality import fit_quality_model
from showledger.llm.text_features import SHARES, text_features
from showledger.storage.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    words,
    with_conflicting_columns,
)
from tests.support import collect_rows

N_GOOD, N_BAD = 700, 300
# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join(token for token in tokens[:9] for _ in range(12)),
    lambda tokens: " ".join(f"<td>{len(token)}0</td>" for token in tokens),
]


def with_text_features(docs):
    return docs.withColumn("features", text_features(F.col("text")))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, rng.randint(30, 200))) + "." for _ in range(N_GOOD)]
    texts += [
        rng.choice(TEXT_CORRUPTIONS)(words(rng, rng.randint(30, 200)))
        for _ in range(N_BAD)
    ]
    return materialize(with_text_features(documents(spark, texts)))


def test_features_are_square_roots_of_ratios(spark):
    (row,) = with_text_features(documents(spark, ["GO go go go now"])).collect()
    ratios = {name: value**2 for name, value in zip(SHARES, row.features) if value}
    expected = {
        "capitals": 2 / 15,
        "spaces": 4 / 15,
        "short_words": 1,
        "brevity": 1 / 5,
    }
    assert ratios == pytest.approx(
        expected
        | {"stutter": 3 / 5, "repeated_words": 3 / 5, "repeated_triples": 1 / 5}
    )


def test_learns_classifier_and_class_prior_without_negative_labels(corpus):
    model = fit_quality_model(corpus.filter("doc_id < 200"), corpus)
    assert 0.62 < model.prior <= N_GOOD / (N_GOOD + N_BAD)
    scores = (
        corpus.filter("doc_id >= 200")
        .select("doc_id", model.score(F.col("features")))
        .collect()
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id < N_GOOD) for doc_id, score in scores])
        > 0.99
    )


@pytest.mark.parametrize("prior", [0.6, 0.85])
def test_fit_minimises_non_negative_risk(corpus, prior):
    """With an overestimated class prior, the unclamped risk would fall far below zero."""
    inputs = np.array(
        [[1, *row.features] for row in corpus.orderBy("doc_id").collect()]
    )

    def compute_risk(weights):
        positive_loss = np.logaddexp(0, -inputs @ weights)
        negative_loss = np.logaddexp(0, inputs @ weights)
        negative_risk = negative_loss.mean() - prior * negative_loss[:200].mean()
        return (
            prior * positive_loss[:200].mean()
            + max(0, negative_risk)
            + 1e-4 * weights @ weights / 2
        )

    fitted = np.array(
        fit_quality_model(
            corpus.filter("doc_id < 200"), corpus, prior, ridge=1e-4
        ).weights
    )
    perturbed = [
        *(fitted + np.random.default_rng(0).normal(0, 0.1, (300, len(fitted)))),
        fitted * 0.9,
        fitted * 1.1,
    ]
    assert compute_risk(fitted) < min(map(compute_risk, perturbed)) + 1e-3


def test_handles_edge_case_rows(spark):
    docs = with_text_features(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    for positives_df in (docs.filter("doc_id = 6"), docs.filter("false")):
        actual = collect_rows(
            docs.withColumn(
                "score", fit_quality_model(positives_df, docs).score(F.col("features"))
            )
        )
        assert len(actual) == len(make_edge_case_rows())
        assert all(
            0 < row["score"] < 1 if (row["text"] or "").strip() else row["score"] == 0
            for row in actual
        )
    assert {row["score"] for row in actual} == {0, 0.5}
    assert_conflicting_columns_preserved(actual)
