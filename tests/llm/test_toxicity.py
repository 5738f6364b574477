"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import random

import pytest

from showledger.llm.toxicity import ToxicityModel, fit_toxicity_model
from showledger.llm.transducers import Transducer
from showledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_rows

TOXIC = [
    "You are an idiot.",
    "You’re such a pathetic LOSER!",
    "What a clown you are",
    "I'll kill you.",
    "We are going to hurt them.",
    "I said you are a moron.",
    "You are not wise but an idiot.",
    "You are an 1d10t.",
    "You are so stuuuupid",
    "I will k1ll you.",
    "He said nothing. You are scum.",
]
HARMLESS = [
    "You are not an idiot.",
    "He isn't a moron.",
    "The witness said that he was an idiot.",
    "I will never hurt you.",
    "Frost will kill the weeds.",
    "These shoes hurt her.",
    "Take out the trash. You may rest then.",
    "You are not a m0r0n.",
    "You need a looser belt and 100m of rope.",
    "Take out the trash.\n" * 8,
]
LABELS = "doc_id bigint, toxic int"


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(11)

    def make_random_transducer():
        return Transducer.from_rule(
            lambda state, symbol: (rng.randrange(4), rng.randrange(3), rng.random()),
            0,
            3,
        )

    first = make_random_transducer()
    second = make_random_transducer()
    symbols = rng.choices(range(3), k=200)
    intermediate, first_weights = first.run(symbols)
    output, second_weights = second.run(intermediate)
    assert first.then(second).run(symbols) == (
        output,
        [a + b for a, b in zip(first_weights, second_weights)],
    )


def test_scores_clauses_rather_than_individual_words(spark):
    rows = collect_rows(ToxicityModel().score(documents(spark, TOXIC + HARMLESS)))
    assert {row["text"] for row in rows if row["score"] >= 0.7} == set(TOXIC)
    (clause,) = next(row["clauses"] for row in rows if row["text"] == TOXIC[-1])
    assert clause == {"text": "you are scum", "strength": pytest.approx(4)}


def test_learns_toxic_stems_in_unknown_language(spark):
    rng = random.Random(12)

    def generate_toxic_text():
        tokens = words(rng, 120)
        for suffix in words(rng, 3):
            tokens.insert(rng.randrange(len(tokens)), f"grü{suffix}.")
        return " ".join(tokens)

    repeated_text = f"{generate_toxic_text()} harmless rarity"
    texts = [
        (
            generate_text(rng, 120)
            if n % 5
            else generate_toxic_text() if n % 25 else f"{repeated_text} {n}"
        )
        for n in range(600)
    ]
    docs = documents(spark, [*texts, "a harmless rarity"])
    model = fit_toxicity_model(
        docs,
        create_local_dataframe(
            spark, [(n, int(n % 5 == 0)) for n in range(400)], LABELS
        ),
    )
    assert list(model.lexicon.stems) == ["grü"]
    flagged_df = model.score(docs).filter("doc_id >= 400 AND score >= 0.7")
    assert sorted(row.doc_id for row in flagged_df.collect()) == list(
        range(400, 600, 5)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, f"{dict(make_edge_case_rows())[4]}. You utter idiot"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    assert (
        fit_toxicity_model(
            docs, create_local_dataframe(spark, [(5, 0), (6, None), (None, 1)], LABELS)
        )
        == ToxicityModel()
    )
    actual = collect_rows(
        fit_toxicity_model(
            docs,
            create_local_dataframe(spark, [(1, 0), (5, 0), (9, 0), (9, 1)], LABELS),
        ).score(docs)
    )
    assert len(actual) == len(rows) and all(0 < row["score"] < 1 for row in actual)
    assert [
        row["doc_id"] for row in actual if row["clauses"] or row["score"] >= 0.7
    ] == [9]
    assert_conflicting_columns_preserved(actual)
