import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from showledger.llm import jaccard_join, parity_sketches
from showledger.llm.jaccard_join import JaccardJoin
from showledger.llm.parity_sketches import build_shingle_sets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def shingles(text, n_words=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def find_all_similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b)) for (i, a), (j, b) in pairs if a
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def generate_near_duplicates(seed):
    """Generate near-duplicates: varied edit distances, edit chains, size band crossings and boilerplate-heavy texts."""
    rng = random.Random(seed)
    texts = []
    for n_words, n_copies in [(3, 4), (8, 12), (20, 20), (68, 25), (135, 90), (900, 8)]:
        base = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 2 + n_words // 16))
            for _ in range(n_copies)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 22))
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 30))}" for _ in range(40)
    ]
    texts += [generate_text(rng, rng.randint(1, 99)) for _ in range(30)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("spare_blocks", [64, 1])
def test_sketches_have_no_false_negatives(monkeypatch, spare_blocks):
    monkeypatch.setattr(parity_sketches, "_SPARE_BLOCKS", spare_blocks)
    texts = generate_near_duplicates(9)
    shingle_sets = list(map(shingles, texts))
    hashed_sets = build_shingle_sets(pa.array(texts), 5)
    assert hashed_sets.sizes.tolist() == list(map(len, shingle_sets))
    signatures = hashed_sets.signatures(Fraction(3, 4))
    sketches = hashed_sets.folded_sketches().view(np.uint64)
    key_owners = np.repeat(signatures.owners, signatures.counts)
    for i, j in find_all_similar_pairs(shingle_sets, Fraction(3, 4)):
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= len(
            shingle_sets[i] ^ shingle_sets[j]
        )
        match_counts = signatures.n_telling(
            np.isin(signatures.keys, signatures.keys[key_owners == j])
        )
        assert match_counts[signatures.owners == i].max() > 0


@pytest.mark.parametrize(
    "n_words, threshold, n_pivots", [(5, Fraction(3, 4), 64), (2, Fraction(9, 10), 6)]
)
def test_groups_match_connected_components(
    spark, monkeypatch, n_words, threshold, n_pivots
):
    monkeypatch.setattr(jaccard_join, "_PIVOTS", n_pivots)
    monkeypatch.setattr(jaccard_join, "_LANE_MEMBERS", 16)
    texts = generate_near_duplicates(n_words)
    shingle_sets = [shingles(text, n_words) for text in texts]
    component_ids = list(range(len(texts)))
    for i, j in find_all_similar_pairs(shingle_sets, threshold):
        min_id, max_id = sorted((component_ids[i], component_ids[j]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    actual = (
        JaccardJoin(n_words, threshold)
        .groups(documents(spark, texts))
        .drop("text")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (i, len(shingle_set), component_ids[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def test_links_match_all_similar_pairs_of_distinct_sets(spark):
    texts = [
        *generate_near_duplicates(10),
        "a b c d e f g",
        "A  b\tc d e f g h",
        "a b c d e f x",
    ]
    members_df, links_df = JaccardJoin().links(documents(spark, texts))
    set_ids = dict(members_df.collect())
    expected = find_all_similar_pairs(list(map(shingles, texts)), Fraction(3, 4))
    assert expected[len(texts) - 3, len(texts) - 2] == Fraction(3, 4)
    assert {
        frozenset((a, b)): similarity for a, b, similarity in links_df.collect()
    } == {
        frozenset((set_ids[i], set_ids[j])): float(jaccard)
        for (i, j), jaccard in expected.items()
        if jaccard < 1
    }


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    shared_text = dict(make_edge_case_rows())[-7]
    expected = [
        (doc_id, len(shingles(text)), -7 if text == shared_text else doc_id)
        for doc_id, text in make_edge_case_rows()
    ]
    groups_df = (
        JaccardJoin().groups(docs).select("doc_id", "n_shingles", "component_id")
    )
    assert Counter(map(tuple, groups_df.collect())) == Counter(expected)
    deduplicated = collect_rows(JaccardJoin().deduplicate(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        set(make_edge_case_rows()) - {(None, shared_text)}
    )
    assert_conflicting_columns_preserved(deduplicated)
