import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showledger.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from showledger.llm.repeated_substrings import remove_repeated_substrings
from tests.llm.brute_force import deduplicate_substrings
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def assert_matches_brute_force(actual, input_rows, length):
    expected = deduplicate_substrings(input_rows, length)
    assert len(actual) == len(input_rows)
    for row in actual:
        assert (row["kept"], row["removed"]) == expected[row["doc_id"], row["text"]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=30),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_lcp_array_is_exact_up_to_limit(pattern, repeats, limit):
    block = bytes(pattern) * repeats
    suffix_array = build_suffix_array(block, limit)
    prefixes = [(block * (limit + 1))[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        build_lcp_array(
            np.frombuffer(block, np.uint8)[suffix_array - 1], limit
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(100, 1 << 20), (100, 500), (7, 200), (1, 1 << 20)]
)
def test_removes_exactly_the_repeated_bytes(spark, length, max_anchor_bytes):
    rng = random.Random(length)
    boilerplate = generate_text(rng, 40)
    base_text = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, rng.randint(0, 30))} {boilerplate} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, base_text, n_edits) for n_edits in range(20)]
    texts += [
        generate_text(rng, 5) + pattern * n
        for pattern in ("a", "spam ", generate_text(rng, 9))
        for n in (2, 21, 99, 100, 101)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=900)) for _ in range(10)]
    texts += ["z" * 70_000, "y" * 60, "y" * 60, "x" * 99, "x" * 100, "x" * 100]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_substrings(
        documents(spark, rows), length, max_anchor_bytes
    )
    assert_matches_brute_force(collect_rows(result_df), rows, length)


def test_handles_edge_case_rows(spark):
    actual = collect_rows(
        remove_repeated_substrings(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    assert_matches_brute_force(actual, make_edge_case_rows(), 100)
    assert_conflicting_columns_preserved(actual)
