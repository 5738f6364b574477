"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from showledger.sources.tables import create_local_dataframe

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "id",
    "variant",
    "row",
    "offset",
    "node",
    "lot",
    "cell",
    "batch",
    "stream",
    "found",
    "a.b",
]
SYLLABLES = "ka lo mi re tu sha ven dor pé ñu öl qui".split()


def words(rng, n_words):
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng, n_words):
    return " ".join(words(rng, n_words))


def apply_random_edits(rng, text, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = words(
            rng, rng.randint(len(tokens) == 1, 1)
        )
    return " ".join(tokens)


def documents(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text) pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blanks, a very long text, duplicates and an ID shared by two texts."""
    rng = random.Random(0)
    duplicate_text, shared_text = (
        "\n".join(generate_text(rng, 12) for _ in range(8)) for _ in range(2)
    )
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t "),
            (4, "\n".join(generate_text(rng, 30) for _ in range(900))),
        ],
        *[
            (5, duplicate_text),
            (5, duplicate_text),
            (6, generate_text(rng, 40)),
            (6, generate_text(rng, 41)),
        ],
        *[
            (None, shared_text),
            (-7, shared_text),
            (None, None),
            (None, generate_text(rng, 30)),
            (8, "\x00 😀 É"),
        ],
    ]


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'own {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def read_table_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
