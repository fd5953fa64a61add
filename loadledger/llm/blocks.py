"""Tokenize a corpus into words once and store it as size-bounded block files, for reuse by multi-pass operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, struct

from loadledger.llm import parcels, ragged, storage
from loadledger.llm.columns import null_as_empty
from loadledger.llm.workers import (
    clear_model_caches,
    ship_library,
    iter_text_chunk_slices,
)
from loadledger.scratch import Scratch

BLOCK_BYTES = 12 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Block:
    """Dictionary-encoded documents: `keys`, word counts (`sizes`) and flat `tokens` indexing a vocabulary (`words`)."""

    keys: pa.StructArray
    sizes: np.ndarray
    tokens: np.ndarray
    words: pa.Array

    @classmethod
    def split(cls, keys: pa.StructArray, texts: pa.Array) -> Self:
        """Lowercase A-Z and split on ASCII whitespace. Frequent words get smaller ids, which take less storage."""
        clear_model_caches()
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        encoded = parts.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        freq_order = np.argsort(-np.bincount(tokens), kind="stable")
        sizes = ragged.segment_sum(is_word, parts.value_lengths().to_numpy())
        return cls(
            keys,
            sizes,
            np.argsort(freq_order).astype(np.int32)[tokens],
            encoded.dictionary.take(freq_order),
        )

    @classmethod
    def load(cls, path: str) -> Self:
        """Read a block written by `save`."""
        clear_model_caches()
        arrays = storage.load_arrays(path)
        tokens = parcels.unpack(arrays["tokens"]).astype(np.int32)
        return cls(arrays["keys"], arrays["sizes"].to_numpy(), tokens, arrays["words"])

    def save(self, path: str) -> None:
        """Write the block, compressed to about 2.5 bytes per token."""
        tokens = parcels.pack(self.tokens, np.array([len(self.tokens)]))
        storage.save_arrays(
            path,
            {
                "keys": self.keys,
                "sizes": self.sizes,
                "tokens": tokens,
                "words": self.words,
            },
            compression="zstd",
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """The 64-bit hash of each vocabulary word, consistent across blocks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.words.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def rows(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Build an Arrow table of the key columns and the given columns, with one row per document."""
        return pa.table(
            {field.name: self.keys.field(field.name) for field in self.keys.type}
            | columns
        )


@dataclass(frozen=True)
class Corpus:
    """A manifest of block paths, with the block `count` and total documents, tokens and block vocabulary entries."""

    blocks: DataFrame
    count: int
    documents: int
    tokens: int
    listed_words: int

    @classmethod
    def write(cls, docs: DataFrame, keys: list[str], scratch: Scratch) -> Self:
        """Tokenize the documents and write them to scratch space with their keys. Null text is treated as empty."""
        ship_library(docs.sparkSession)
        output_dir = storage.to_absolute_uri(docs.sparkSession, scratch.new_path())

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_bytes = batch["text"].nbytes
                for chunk in iter_text_chunk_slices(
                    batch["text"], text_bytes // (text_bytes // BLOCK_BYTES + 1) + 1
                ):
                    block = Block.split(batch["keys"][chunk], batch["text"][chunk])
                    path = f"{output_dir}/{storage.generate_unique_filename('block')}"
                    block.save(path)
                    counts = {
                        "documents": len(block.sizes),
                        "tokens": len(block.tokens),
                        "words": len(block.words),
                    }
                    yield pa.RecordBatch.from_pylist([{"block": path} | counts])

        texts_df = docs.select(
            struct(*keys).alias("keys"), null_as_empty("text").alias("text")
        )
        block_stats_df = texts_df.mapInArrow(
            write_blocks, "block string, documents long, tokens long, words long"
        )
        totals = [
            coalesce(F.sum(name), lit(0)) for name in ("documents", "tokens", "words")
        ]
        manifest_df, totals = scratch.stage_measured(
            block_stats_df, array(F.count("*"), *totals)
        )
        return cls(manifest_df.select("block"), *totals)

    def map_blocks(
        self, function: Callable[[str], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `function` to each block path and return the combined rows."""

        def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                function(path)
                for batch in batches
                for path in batch["block"].to_pylist()
            )

        # Repartition for parallelism: the manifest is tiny, but each row is enough work for a whole task.
        return self.blocks.repartition(max(self.count, 1)).mapInArrow(apply, schema)

    def by_block(self, responses_df: DataFrame) -> GroupedData:
        """Group packed responses by destination block, using as many partitions as there are blocks."""
        return responses_df.repartition(max(self.count, 1), "block").groupBy("block")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Yield scratch space with eager shuffle file cleanup enabled, for jobs that materialize each step's result."""
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
