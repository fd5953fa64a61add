"""Test whole-text and chunked max-plus encoding against the sentencepiece library."""

import random
import struct
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadledger.llm import segments, sentence_pieces
from loadledger.llm.piece_lattice import Lattice, find_best_states
from tests.llm.samples import documents, make_edge_case_rows, prose, get_tokenizer_path

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
BPE_MODEL = Path(MODEL_PATH).read_bytes()
# Reuse the BPE vocabulary as a unigram model: append a model type field and keep scores within single precision.
UNIGRAM_MODEL = (
    BPE_MODEL.replace(struct.pack("<f", -1e9), struct.pack("<f", -500))
    + b"\x12\x02\x18\x01"
)
TEXT_FRAGMENTS = [
    "the",
    "tion",
    "inter",
    "a",
    "e",
    "s",
    " ",
    "    ",
    "\n",
    "--",
    "é",
    "😀",
    "漢",
    "1",
]
TEXTS = st.text(max_size=150) | st.lists(
    st.sampled_from(TEXT_FRAGMENTS), min_size=30, max_size=120
).map("".join)
TEXTS_WITHOUT_WHITESPACE = st.lists(
    st.sampled_from(TEXT_FRAGMENTS[:6]), min_size=40, max_size=120
).map("".join)


@pytest.fixture(scope="module")
def bpe():
    return Lattice(BPE_MODEL), SentencePieceProcessor(model_proto=BPE_MODEL)


@pytest.fixture(scope="module")
def unigram():
    return Lattice(UNIGRAM_MODEL), SentencePieceProcessor(model_proto=UNIGRAM_MODEL)


def encode_whole_and_chunked(lattice, text, chunk_size):
    normalized = lattice.normalize(text)
    chunks = list(lattice.chunks(normalized, chunk_size))
    states = find_best_states([lattice.transfer_matrix(chunk) for chunk in chunks])
    return (
        lattice.encode([normalized])[0].as_py(),
        lattice.backtrace(chunks, states, states[1:]).flatten().to_pylist(),
    )


@settings(max_examples=150)
@given(TEXTS | TEXTS_WITHOUT_WHITESPACE, st.integers(1, 90))
def test_bpe_ids_match_reference_for_any_chunk_size(bpe, text, chunk_size):
    lattice, reference = bpe
    assert (
        encode_whole_and_chunked(lattice, text, chunk_size)
        == (reference.encode(text),) * 2
    )


@settings(max_examples=100)
@given(TEXTS | TEXTS_WITHOUT_WHITESPACE, st.integers(1, 90))
def test_unigram_path_scores_match_reference(unigram, text, chunk_size):
    lattice, reference = unigram
    expected = reference.encode(text)
    for ids in encode_whole_and_chunked(lattice, text, chunk_size):
        assert reference.decode(ids) == reference.decode(expected)
        assert sum(map(reference.get_score, ids)) == pytest.approx(
            sum(map(reference.get_score, expected))
        )


@pytest.mark.parametrize("run", [" ", "-", "a", "ha"])
def test_encodes_long_runs_without_guaranteed_token_boundary(bpe, run):
    lattice, reference = bpe
    text = f"so {run * 20_001} it ends"
    assert (
        encode_whole_and_chunked(lattice, text, 7000) == (reference.encode(text),) * 2
    )


def test_segment_cache_eviction_does_not_change_ids(bpe, monkeypatch):
    monkeypatch.setattr(segments, "MOST_REMEMBERED_BYTES", 2000)
    lattice, reference = bpe
    for text in (prose(seed, 400, vocabulary=600) for seed in range(4)):
        assert lattice.encode([lattice.normalize(text)])[0].as_py() == reference.encode(
            text
        )


def test_edge_cases_and_long_texts_round_trip(spark, as_if_large, bpe):
    long_word = "".join(random.Random(0).choices(TEXT_FRAGMENTS[:6], k=2000))
    rows = make_edge_case_rows(long_word, prose(1, 30_000))
    encoded = sentence_pieces.encode(
        documents(spark, rows, "digest", "ids", "chunk", "a b.c"),
        MODEL_PATH,
        chunk_chars=500,
    )
    result = sentence_pieces.decode(encoded, MODEL_PATH).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (row.ids, row.decoded) == (bpe[1].encode(row.text or ""), row.text or "")
        assert row.digest == row.chunk == row["a b.c"] == "own"


def test_decoding_edge_case_ids_matches_reference(spark, bpe):
    reference = bpe[1]
    valid = [
        [],
        [1, 2],
        [1, *reference.encode(" two words"), 2],
        [0, 5],
        [3 + 0xFF, 3 + 0x41],
        [3 + 0x20, 272],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*valid, None, [None, -1, 99_999]])),
        "number int, ids array<int>",
    )
    result = [
        row.decoded
        for row in sentence_pieces.decode(ids_df.coalesce(1), MODEL_PATH)
        .orderBy("number")
        .collect()
    ]
    assert result == [
        *(reference.decode(ids) or "" for ids in valid),
        "",
        reference.decode([0, 0, 0]),
    ]
