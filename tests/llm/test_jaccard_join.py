"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import jaccard_join
from loadledger.llm.set_index import SetIndex, TokenSets
from tests.llm.samples import documents, make_edge_case_rows, prose, split_words


def is_similar(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def build_set_index(sets, threshold):
    sizes = np.array([len(tokens) for tokens in sets])
    return SetIndex(
        TokenSets(np.concatenate([sorted(tokens) for tokens in sets]), sizes, sizes),
        len(sets),
        threshold,
    )


@settings(max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_index_finds_all_similar_sets(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    index = build_set_index(sets, threshold)
    for set_id, tokens in enumerate(sets):
        assert index.similar(set_id).tolist() == [
            i for i in range(set_id) if is_similar(tokens, sets[i], threshold)
        ]


def test_index_derives_most_near_duplicate_overlaps_without_intersecting():
    rng = random.Random(0)
    index = build_set_index(
        [set(rng.sample(range(400), 392)) for _ in range(200)], Fraction(9, 10)
    )
    assert [len(index.similar(set_id)) for set_id in range(200)] == list(range(200))
    assert index.derived > 20 * index.intersected


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", f"new{rng.randrange(30)}", "two more"]
        )
    return " ".join(words)


def brute_force_clusters(rows, n, threshold):
    tokenized = [split_words(text) for _, text in rows]
    shingles = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1)) if words}
        for words in tokenized
    ]
    nodes = range(len(shingles))
    neighbors = [
        [b for b in nodes if a != b and is_similar(shingles[a], shingles[b], threshold)]
        for a in nodes
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        component = [row_index]
        for node in component:
            component += set(neighbors[node]).difference(component)
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        yield doc_id, len(shingles[row_index]), min(ids, default=None), len(
            neighbors[row_index]
        )


@pytest.mark.parametrize(
    "n, threshold, count", [(3, "0.9", True), (5, "0.8", True), (5, "0.8", False)]
)
def test_matches_brute_force_for_duplicates_chains_and_boilerplate_across_cells(
    spark, as_if_large, monkeypatch, n, threshold, count
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_CELL", 12)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_SHARD", 20_000)
    base = prose(1, 150)
    boilerplate = prose(2, 80)
    chain = [prose(3, 200)]
    long_text = prose(4, 20_000)
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    unique_words = [f"w{i}" for i in range(10 + n - 1)]
    boundary_texts = [
        " ".join(unique_words[: len(unique_words) - num_dropped])
        for num_dropped in range(4)
    ]
    texts = [
        *[base] * 30,
        base.upper(),
        *(apply_random_edits(base, seed, seed % 5) for seed in range(90)),
        *chain[::-1],
    ]
    texts += [f"{boilerplate} {prose(seed, seed % 30)}" for seed in range(60)] + [
        long_text,
        apply_random_edits(long_text, 0, 50),
        *boundary_texts,
    ]
    rows = [*make_edge_case_rows(*texts), (None, base)]
    result = jaccard_join.link_documents(
        documents(spark, rows, "key", "set_id"), n, float(threshold), count
    )
    expected = [
        row if count else row[:-1]
        for row in brute_force_clusters(rows, n, Fraction(threshold))
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    text_c = prose(3, 200)
    expected = [
        (2, apply_random_edits(text_a, 0, 1)),
        (7, text_b),
        (None, text_c),
        (8, ""),
        (9, ""),
        (10, None),
    ]
    rows = [
        *expected,
        (5, text_a),
        (None, text_a),
        (7, text_b),
        (None, text_c),
        (10, None),
    ]
    result = jaccard_join.drop_near_duplicates(
        documents(spark, rows, "row_key", "surplus_key")
    )
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "own", "own") for row in expected
    )
