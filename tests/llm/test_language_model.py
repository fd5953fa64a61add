"""Test Elias-Fano encoding against NumPy and the sharded language model against a dict-based reference."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadledger.llm import parcels
from loadledger.llm.elias_fano import EliasFano
from loadledger.llm.language_model import LanguageModel
from loadledger.llm.ngram_trie import PROBABILITY_CODEBOOK, quantize
from tests.llm.samples import documents, make_edge_case_rows, prose, split_words

INTEGER_LISTS = st.lists(st.integers(0, 40) | st.integers(0, 5000)) | st.lists(
    st.integers(0, 2**62)
)


@settings(max_examples=200)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_access_and_successor_search(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano.encode(values)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    indices, is_equal = encoded.successors(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_under_three_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert 8 * len(EliasFano.encode(values).data) / len(values) < 8 + 3


@settings(max_examples=100)
@given(st.lists(INTEGER_LISTS.filter(len).map(sorted)))
def test_pack_unpack_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    sizes = np.array([len(group) for group in lists], np.int64)
    assert parcels.unpack(parcels.pack(values, sizes)).tolist() == values.tolist()
    assert (
        parcels.unpack_sorted(parcels.pack_rising(values, sizes), sizes).tolist()
        == values.tolist()
    )


def test_probability_quantization_error_is_bounded():
    exact = np.geomspace(1e-12, 1, 5000)
    error = np.abs(PROBABILITY_CODEBOOK[quantize(exact)] / exact - 1)
    assert error.max() < 0.13 and error[exact > 0.5].max() < 0.02


def build_reference_scorer(texts, order, discount):
    def extract_ngrams(text):
        tokens = ["", *split_words(text), ""]
        return [
            (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def round_to_codebook(probability):
        return (
            PROBABILITY_CODEBOOK[quantize(np.float64(probability))]
            if probability > 0
            else 0.0
        )

    ngram_counts = defaultdict(Counter)
    for context, token in (ngram for text in texts for ngram in extract_ngrams(text)):
        for start in range(len(context) + 1):
            ngram_counts[context[start:]][token] += 1
    totals = {context: counts.total() for context, counts in ngram_counts.items()}
    unigrams = ngram_counts[()]

    def score(text):
        n_known = base_score = total_score = 0
        for context, token in extract_ngrams(text):
            probability = (unigrams[token] + 0.5) / (
                totals.get((), 0) + 0.5 * (len(unigrams) + 1)
            )
            n_known = n_known + (token in unigrams)
            base_score = base_score + log10(probability)
            for suffix in (
                context[start:]
                for start in reversed(range(len(context)))
                if context[start:] in totals
            ):
                counts = ngram_counts[suffix]
                context_total = totals[suffix]
                probability *= round_to_codebook(discount * len(counts) / context_total)
                probability += round_to_codebook(
                    (counts[token] - discount) / context_total
                )
            total_score += log10(probability)
        return len(extract_ngrams(text)), n_known, base_score, total_score

    return score


def assert_scores(result, rows, scorer):
    def sort_key(row):
        return str(row[0]), row[1]

    expected = sorted(((doc_id, *scorer(text)) for doc_id, text in rows), key=sort_key)
    for actual_row, expected_row in zip(
        sorted(map(tuple, result.collect()), key=sort_key), expected, strict=True
    ):
        assert actual_row == pytest.approx(expected_row)


@pytest.mark.parametrize("order, shard_size", [(2, 2000), (3, 400), (5, 1 << 20)])
def test_scores_do_not_depend_on_shards_or_hot_pairs(
    spark, tmp_path, order, shard_size
):
    skewed_text = " ".join(
        f"of the {word}" for word in prose(5, 700, vocabulary=300).split()
    )
    training = make_edge_case_rows(
        skewed_text, "of the", prose(1, 6000, vocabulary=40), prose(2, 300)
    )
    unseen = [
        (100, prose(3, 500, vocabulary=60)),
        (101, "of the unheard of the"),
        (102, "Unheard"),
    ]
    model = LanguageModel.train(
        documents(spark, training), str(tmp_path), order, 0.75, shard_size
    )
    assert (len(model.hot_pairs.hashes) > 0) == (len(model.tries) > 1) == (order < 5)
    result = LanguageModel.open(spark, str(tmp_path)).score(
        documents(spark, training + unseen, "score", "keys")
    )
    assert_scores(
        result,
        training + unseen,
        build_reference_scorer([text for _, text in training], order, 0.75),
    )


def test_empty_model_matches_reference_and_cannot_be_overwritten(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path))
    assert_scores(
        model.score(documents(spark, make_edge_case_rows())),
        make_edge_case_rows(),
        build_reference_scorer([], 3, 0.9),
    )
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents(spark, []), str(tmp_path))
