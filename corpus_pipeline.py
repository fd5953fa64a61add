"""Corpus preprocessing pipeline: quality and toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All stages but the last
preserve the input columns. The first stage drops null, empty and short texts; for each stage's edge-case handling, see
the operator it calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from loadledger.llm import jaccard_join, quality_rules, queries
from loadledger.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return quality_rules.filter_by_quality(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the documents and labels in `sf_dir`."""
    return queries.train_toxicity_model(spark, sf_dir).keep_clean(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, n=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and shuffle the documents. Repeated documents keep their `doc_id`."""
    # Pack the other columns into a struct so that columns added by mixing can't overwrite them.
    extra_cols = [
        name for name in docs.columns if name not in ("doc_id", "source", "text")
    ]
    packed_df = docs.select(
        "doc_id",
        "source",
        "text",
        struct(*[docs[f"`{name}`"] for name in extra_cols]).alias("rest"),
    )
    mixed_df = queries.rebalance_sources(packed_df)
    return mixed_df.select(
        *[
            col("rest")[name].alias(name) if name in extra_cols else name
            for name in docs.columns
        ]
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each output is kept as Parquet in shared scratch until the next is written."""
    docs = queries.read_documents(spark, sf_dir)
    previous_scratch = Scratch(spark)
    for _, stage in STAGES:
        with previous_scratch:
            current_scratch = Scratch(spark)
            docs = current_scratch.stage(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs
