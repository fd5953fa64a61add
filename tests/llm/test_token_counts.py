"""Test token counts against the tokenizers library."""

import random
import string
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadledger.llm import token_counts
from tests.llm.samples import documents, make_edge_case_rows, prose, get_tokenizer_path

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *"' \n\tstrevmld1.é 　\x85\x1c😀՘",
    "'ll",
    "'re",
    "  ",
    "aaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(Path(TOKENIZER_PATH).read_bytes())


@settings(max_examples=300)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=12,
    )
)
def test_counts_match_reference_for_arbitrary_texts(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == [
        library_count(text) for text in texts
    ]


def test_counts_match_reference_for_edge_cases_and_long_texts(spark, library_count):
    long_word = "".join(random.Random(0).choices(string.ascii_lowercase, k=200_000))
    rows = make_edge_case_rows(long_word, "a" * 300_001, prose(1, 100_000), "short")
    result = token_counts.count_tokens(
        documents(spark, rows, "n_tokens", "ids"), TOKENIZER_PATH
    ).collect()
    expected = [(doc_id, text, library_count(text), "own") for doc_id, text in rows]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )
