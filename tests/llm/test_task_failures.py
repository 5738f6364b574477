"""Verify that results are unchanged when tasks fail after processing their input and are retried."""

import random

import pytest

from showledger.llm.decontamination import decontaminate
from showledger.llm.jaccard_join import JaccardJoin
from showledger.llm.jobs import plan_training_mix
from showledger.llm.line_chunks import remove_repeated_chunks
from showledger.llm.repeated_substrings import remove_repeated_substrings
from showledger.llm.sharding import assign_shards
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, fail_first_attempt

OPERATORS = {
    "line chunks": lambda docs: remove_repeated_chunks(docs).drop("removed"),
    "shards": lambda docs: assign_shards(docs, ["source"], n_shards=2),
    "mix": lambda docs: plan_training_mix(docs).usage(),
    "near duplicates": JaccardJoin().groups,
    "substrings": lambda docs: remove_repeated_substrings(docs).drop("removed"),
    "index": lambda docs: decontaminate(
        docs, docs.filter("doc_id = 3").withColumnRenamed("doc_id", "item_id")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_operator_output(spark, name):
    rng = random.Random(15)
    originals = ["\n".join(generate_text(rng, 9) for _ in range(9)) for _ in range(20)]
    docs = documents(
        spark,
        [
            apply_random_edits(rng, text, n_edits)
            for text in originals
            for n_edits in (0, 1, 5)
        ],
    )
    docs = docs.selectExpr("*", "string(doc_id % 4) AS source").coalesce(2)
    assert_same_rows(OPERATORS[name](fail_first_attempt(docs)), OPERATORS[name](docs))
