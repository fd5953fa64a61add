"""Test the corpus queries and pipeline on sample tables, edge-case rows and empty tables."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from loadledger.llm import queries
from loadledger.scratch import Scratch
from tests.comparison import assert_matches_sql, get_data_dir
from tests.llm.samples import documents, make_edge_case_rows, prose, get_tokenizer_path

SMALL_SCALE_FACTOR = "sf0.001"


def column(scale_factor, table_name, column_name):
    table = pq.read_table(get_data_dir(scale_factor) / f"{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query, beyond_sql",
    [
        (queries.url_verdicts, ["verdict", "log_ratio", "block_probability"]),
        (queries.quality_verdicts, ["kept", "failed_rules"]),
        (queries.similar_documents, []),
        (queries.nearest_vectors, []),
    ],
)
def test_results_match_reference_sql(spark, query, beyond_sql):
    result = query(spark, str(get_data_dir(SMALL_SCALE_FACTOR))).drop(*beyond_sql)
    assert_matches_sql(
        result,
        get_data_dir(SMALL_SCALE_FACTOR),
        queries.get_expected_sql(query.__name__),
    )


def test_tokenization_queries_match_reference_libraries(spark):
    data_dir = str(get_data_dir(SMALL_SCALE_FACTOR))
    texts = dict(sorted(column(SMALL_SCALE_FACTOR, "documents", "text").items()))
    byte_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    word_tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_TOKENIZER))
    counts = {
        doc_id: len(byte_tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in counts.items()
    ]
    assert (
        sorted(map(tuple, queries.document_token_counts(spark, data_dir).collect()))
        == expected
    )

    encoded = [
        np.array([*word_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(zlib.crc32, encoded),
    )
    assert sorted(
        map(tuple, queries.stored_token_ids(spark, data_dir).collect())
    ) == list(expected)

    piece_ids = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    ).encode(list(texts.values()))
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in zip(texts, piece_ids)]
    assert (
        sorted(map(tuple, queries.sentence_piece_ids(spark, data_dir).collect()))
        == expected
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    labels = column("sf0.1", "labels", "toxic")
    scores = (
        queries.toxicity_scores(spark, str(get_data_dir("sf0.1")))
        .where("held_out")
        .collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] < 0.01 * confusion[0, 0]
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark):
    scores = (
        queries.language_model_scores(spark, str(get_data_dir("sf0.01")))
        .toArrow()
        .to_pandas()
    )
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_pipeline_applies_each_stage_and_preserves_extra_columns(spark):
    clean = [prose(seed, 120) for seed in range(40)]
    # Synthetic examples: a near-duplicate, a low-quality text and a toxic text.
    bad_texts = [
        f"{clean[0]} indeed",
        " | ".join(clean[1].split()),
        f"{prose(99, 80)} you stupid worthless idiot",
    ]
    rows = make_edge_case_rows(*bad_texts[1:], *clean, bad_texts[0])
    docs = documents(spark, rows, "source", "kept", "score", "copy", "rest", "ids")
    stage_outputs = {}
    with Scratch(spark) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            stage_outputs[name] = (
                docs := scratch.stage(stage(spark, docs, str(get_data_dir("sf0.01"))))
            ).collect()
    texts = {
        name: Counter(row.text for row in stage_outputs[name])
        for name in list(stage_outputs)[:-1]
    }
    assert set(texts["quality_rules"]) == {*clean, bad_texts[0], bad_texts[2]}
    assert set(texts["toxicity"]) == {*clean, bad_texts[0]}
    assert texts["near_duplicates"] == Counter(clean)
    assert (
        set(texts["source_mixing"]) < set(clean)
        and max(texts["source_mixing"].values()) > 1
    )
    assert {row[2:] for name in texts for row in stage_outputs[name]} == {("own",) * 6}
    assert Counter(
        row.doc_id for row in stage_outputs["sentence_pieces"] if row.round_trip
    ) == Counter(row.doc_id for row in stage_outputs["source_mixing"])


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no corpus")
    for name in (
        "documents.parquet",
        "labels.parquet",
        "pages.parquet",
        "embeddings.parquet",
    ):
        pq.write_table(
            pq.read_schema(get_data_dir(SMALL_SCALE_FACTOR) / name).empty_table(),
            data_dir / name,
        )
    return data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.similar_documents,
        queries.quality_verdicts,
        queries.mixed_sources,
        queries.nearest_vectors,
        queries.document_token_counts,
        queries.stored_token_ids,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, str(empty_folder)).collect() == []
