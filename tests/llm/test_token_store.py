"""Test token store round trips, point lookups and dictionary compression."""

from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from loadledger.llm.token_store import EncodingConfig, TokenStore, write_tokens
from tests.llm.samples import documents, make_edge_case_rows, prose, get_tokenizer_path


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_stored_tokens_match_reference_in_doc_id_order(
    spark, as_if_large, tmp_path, name, by_word, end_id
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = make_edge_case_rows(
        prose(0, 60_000), *(prose(seed, 20) for seed in range(60))
    )[::-1]
    encoding = EncodingConfig.from_file(get_tokenizer_path(name), end_id, by_word)
    write_tokens(
        documents(spark, rows, "tie", "place", "ids"),
        str(tmp_path / "a store"),
        encoding,
    )

    store = TokenStore.open(spark, str(tmp_path / "a store"))
    result = sorted(store.read().collect(), key=lambda row: row.start)
    expected = [
        (key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for key, text in rows
    ]
    assert len(store.shards) > 1
    assert sorted(((row.doc_id, row.ids) for row in result), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in result] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in result] == list(
        accumulate((row.n_tokens for row in result[:-1]), initial=0)
    )
    for doc_id in (0, 3, 40, 999):
        assert sorted(ids.tolist() for ids in store.lookup(doc_id)) == sorted(
            ids for key, ids in expected if key == doc_id
        )


def test_dictionary_compresses_short_documents_and_detects_corruption(spark, tmp_path):
    docs = documents(
        spark,
        [(seed, f"{prose(seed % 5, 30)} {prose(seed, 5)}") for seed in range(600)],
    )
    encoding = EncodingConfig.from_file(
        get_tokenizer_path("word_bpe_49k.json"), 1, by_word=True
    )
    sizes = {}
    for name, sample_size in {"with": 300, "without": 0}.items():
        write_tokens(
            docs, str(tmp_path / name), encoding, sample_size, dictionary_bytes=4096
        )
        sizes[name] = sum(
            path.stat().st_size for path in (tmp_path / name).glob("*.bin")
        )
    assert sizes["with"] < sizes["without"] / 2
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path / "with"), encoding)
    (tmp_path / "with" / "dictionary.zstd").write_bytes(
        b"deliberately corrupted for this test"
    )
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(spark, str(tmp_path / "with")).lookup(1)
