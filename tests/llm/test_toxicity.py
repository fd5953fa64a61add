"""Test the positive-unlabeled (PU) toxicity classifier on held-out documents."""

import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from loadledger.llm import toxicity
from tests.llm.samples import documents, make_edge_case_rows, prose

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["Grubnik", "snarfle!", "(vexoid)", "plonkard", "dräbbish"]


def insulting(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(2 + length // 60):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, (prose if seed % 8 else insulting)(seed, 30 + seed % 300))
        for seed in range(1600)
    ]
    duplicates = [(2000 + i, rows[0][1]) for i in range(100)]
    toxic_df = documents(
        spark, rows[::24] + rows[::48] + duplicates + [(None, None), (9999, None)]
    )
    return toxicity.train(
        documents(spark, rows + duplicates + make_edge_case_rows(), "is_toxic"),
        toxic_df,
        prior=1 / 8,
    )


def test_classifies_unseen_documents_of_varying_length(spark, model):
    lengths = dict(enumerate([5, 20, 100, 500, 3000] * 20 + [100_000] * 2, 5000))
    rows = [
        (seed, (insulting if seed % 2 else prose)(seed, length))
        for seed, length in lengths.items()
    ]
    result = (
        model.keep_clean(documents(spark, rows, "score"), threshold=0.3)
        .drop("text")
        .collect()
    )
    assert sorted(map(tuple, result)) == [
        (seed, "own") for seed in lengths if seed % 2 == 0
    ]


def test_edge_case_rows_get_low_scores(spark, model):
    result = model.score(documents(spark, make_edge_case_rows(), "score")).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(
        make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.3 for row in result)


def test_training_removes_duplicates_but_keeps_overlapping_texts(spark, monkeypatch):
    training_labels = []
    original_fit = toxicity.minimize_risk

    def record_labels_and_fit(examples, *args):
        training_labels.extend(examples.is_toxic.tolist())
        return original_fit(examples, *args)

    monkeypatch.setattr(toxicity, "minimize_risk", record_labels_and_fit)
    texts = [
        f"{(insulting if seed < 40 else prose)(seed, 100)} {prose(999, 40)}"
        for seed in range(200)
    ]
    docs = documents(spark, list(enumerate(texts * 2)))
    toxicity.train(docs, docs.filter("doc_id % 200 < 40"), prior=0.2)
    assert Counter(training_labels) == {True: 40, False: 200}


def test_learns_every_term_in_large_lexicon(spark):
    # Synthetic insults that produce 4,400 features in total.
    lexicon = [
        "".join(random.Random(seed).choices(ascii_lowercase, k=10))
        for seed in range(400)
    ]
    toxic = [prose(seed, 30) + f" {term}" * 3 for seed, term in enumerate(lexicon * 4)]
    clean = [prose(seed, 30) for seed in range(2000, 7200)]
    docs = documents(spark, list(enumerate(toxic[400:] + clean[400:])))
    model = toxicity.train(docs, docs.filter("doc_id < 1200"), prior=0.2)
    result = model.keep_clean(
        documents(spark, list(enumerate(toxic[:400] + clean[:400]))), threshold=0.3
    ).collect()
    assert Counter(row.text in clean for row in result) == {True: 400}


def test_scores_are_zero_without_toxic_examples(spark):
    docs = documents(spark, make_edge_case_rows())
    assert {
        row.score
        for row in toxicity.train(docs, docs.limit(0), prior=0.1).score(docs).collect()
    } == {0.0}


@pytest.mark.parametrize(
    "log_odds, is_negative", [([2.0, 2.0, -2.0], False), ([2.0, -2.0, -2.0], True)]
)
def test_risk_gradients_match_finite_differences_with_non_negative_correction(
    log_odds, is_negative
):
    def compute_objective(logits):
        toxic_prob, *unlabeled_probs = 1 / (1 + np.exp(-logits))
        clean_risk = np.mean(unlabeled_probs) - 0.4 * toxic_prob
        assert (clean_risk < 0) == is_negative
        return -clean_risk if is_negative else clean_risk - 0.4 * np.log(toxic_prob)

    logits = np.array(log_odds)
    expected = [
        (compute_objective(logits + eps) - compute_objective(logits - eps)) / 2e-5
        for eps in 1e-5 * np.eye(3)
    ]
    assert toxicity.compute_risk_gradients(
        1 / (1 + np.exp(-logits)), np.arange(3) == 0, 0.4
    ) == pytest.approx(expected)


def test_gradient_does_not_vanish_for_toxic_example_with_near_zero_score():
    assert toxicity.compute_risk_gradients(
        np.array([1e-9, 0.5, 0.5]), np.arange(3) == 0, 0.4
    )[0] == pytest.approx(-0.4)
