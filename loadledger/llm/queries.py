"""Queries that run the operators with production settings, as `(spark, data_dir)` functions over corpus tables.

`data_dir` contains `documents`, `labels`, `pages` and `embeddings`. Tokenizer files are loaded from `TOKENIZER_DIR`.
Where a query's result, or its leading columns, can be expressed in SQL, `sql/<name>.sql` holds the DuckDB equivalent.
"""

import zlib
from collections.abc import Iterator
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32, exists, lit, octet_length, size

from loadledger.llm import (
    jaccard_join,
    mixing,
    pivot_search,
    quality_rules,
    sentence_pieces,
    token_counts,
    token_store,
    toxicity,
    url_filter,
)
from loadledger.llm.columns import null_as_empty
from loadledger.llm.language_model import LanguageModel
from loadledger.scratch import Scratch
from loadledger.sources.folder import TableFolder

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
TOXICITY_THRESHOLD = 0.3
CONTEXT_TOKENS = 1024
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def get_expected_sql(query_name: str) -> str:
    """Return a query's reference SQL, which expects views named after the tables."""
    return (
        files(__package__)
        .joinpath("sql", f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents. Spark's file splits are at least 4 MB, so a small table is repartitioned across all cores."""
    return TableFolder(spark, data_dir).read_spread(
        "documents", ["doc_id"], bytes_per_task=4 << 20
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. Rows with a null id are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, classifying unmatched URLs by similarity to the matched ones."""
    classified = url_filter.filter_urls(
        TableFolder(spark, data_dir).read("pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train with a quarter of the documents held out. Training labels supply the positive examples and class prior."""
    is_train = ~_in_fold(2, 4)
    labels = TableFolder(spark, data_dir).read("labels").filter(is_train)
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0] or 0.0
    return toxicity.train(
        read_documents(spark, data_dir).filter(is_train), labels.filter(is_toxic), prior
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out of training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(2, 4).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained with a fifth of the documents held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 5)
    with Scratch(spark) as scratch:
        model = LanguageModel.train(docs.filter(~is_held_out), scratch.new_path())
        scores = model.score(docs)
    count_cols = (
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
    )
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, SentencePiece `ids`, token count, and whether the ids round-trip to its text."""
    decoded = sentence_pieces.encode(
        docs.select("doc_id", "text"), PIECE_MODEL, and_decode=True
    )
    round_trip_ok = (col("decoded") == null_as_empty("text")).alias("round_trip")
    return decoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), round_trip_ok
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids, with a round-trip check."""
    return encode_and_verify(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at 0.9 Jaccard similarity on three-word shingles."""
    return jaccard_join.link_documents(
        read_documents(spark, data_dir), n=3, threshold=0.9
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and verdict. `base_failed` flags those too short or too repetitive."""
    base_failed = exists(
        "failed_rules", lambda name: name.isin("length", "repeated_words")
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = quality_rules.assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def rebalance_sources(docs: DataFrame) -> DataFrame:
    """Sample one epoch in which each source's share of characters is proportional to the square root of its size."""
    return mixing.mix_sources(
        docs, mixing.compute_temperature_weights(docs, temperature=2.0)
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle all documents, upweighting small sources relative to large ones."""
    return rebalance_sources(read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20.

    Embeddings are first quantized in steps of 1/64.
    """
    embeddings = TableFolder(spark, data_dir).read("embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_search.quantize("embedding", 64).alias("vector")
    )
    return pivot_search.search_top_k(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counted = token_counts.count_tokens(read_documents(spark, data_dir), BYTE_TOKENIZER)
    n_bytes = octet_length(null_as_empty("text")).cast("long").alias("n_bytes")
    return counted.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store in scratch space, and checksum each as it is read back."""
    encoding = token_store.EncodingConfig.from_file(
        WORD_TOKENIZER, end_id=1, by_word=True
    )
    store = token_store.write_tokens(
        read_documents(spark, data_dir), Scratch(spark).new_path(), encoding
    )
    return store.read().mapInArrow(
        _with_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
