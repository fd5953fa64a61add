"""Text scoring with a distributed n-gram language model that scales with its training corpus.

No training n-grams are pruned. The model consists of a sharded `Vocabulary` and a sharded `Trie`, and no task holds
more than one shard: texts are scored by sending lookup requests for their distinct n-grams to the shards.

The n-gram starting at each token is partitioned by its first two words. This co-locates its prefixes and the counts
needed for smoothing in one trie, so a single traversal covers every order. Only unigram statistics come from the
vocabulary. A bigram too frequent for one shard is salted by the third word and spread over several (`HotBigrams`).
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, xxhash64

from loadledger.llm import parcels, ragged, storage
from loadledger.llm.blocks import Block, Corpus, workspace
from loadledger.llm.ngram_trie import (
    UNKNOWN_WORD_ID,
    PROBABILITY_CODEBOOK,
    Trie,
    compute_backoff_weights,
    compute_discounted_probs,
)
from loadledger.llm.vocabulary import (
    VocabularyEntries,
    Vocabulary,
    load_block_with_end_tokens,
)
from loadledger.operators.keyed import union_all
from loadledger.scratch import checkpoint

MANIFEST, HOT_PAIRS = "model.json", "hot-pairs"
MAX_HOT_BIGRAMS = 1 << 19
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class HotBigrams(NamedTuple):
    """High-frequency bigrams sorted by hash, with their occurrence, shard and distinct follower counts."""

    hashes: np.ndarray
    counts: np.ndarray
    shards: np.ndarray
    followers: np.ndarray

    @classmethod
    def find(cls, corpus: Corpus, shard_size: int) -> Self:
        """Find all bigrams that would fill more than half a shard, up to a limit of `MAX_HOT_BIGRAMS`.

        Each block reports the bigrams that locally reach half the threshold frequency. This undercounts a hot bigram
        by at most half, so the second pass only needs exact counts for candidates that reach half the threshold.
        """
        num_tokens = corpus.tokens + corpus.documents
        min_count = max(shard_size // 4, num_tokens // MAX_HOT_BIGRAMS) + 1

        def count_bigrams(
            candidates: np.ndarray | None,
        ) -> tuple[np.ndarray, np.ndarray]:
            def count_block(path: str) -> pa.RecordBatch:
                hashes, counts = np.unique(
                    _hash_bigrams(load_block_with_end_tokens(path)), return_counts=True
                )
                mask = (
                    counts >= counts.sum() * (min_count / num_tokens)
                    if candidates is None
                    else np.isin(hashes, candidates)
                )
                return pa.record_batch({"hash": hashes[mask], "count": counts[mask]})

            totals = (
                corpus.map_blocks(count_block, "hash long, count long")
                .groupBy("hash")
                .agg(F.sum("count").alias("n"))
            )
            frequent = totals.filter(col("n") >= min_count).toArrow().sort_by("hash")
            return frequent["hash"].to_numpy(), frequent["n"].to_numpy()

        hashes = counts = np.zeros(0, np.int64)
        if num_tokens >= min_count and len(candidates := count_bigrams(None)[0]):
            hashes, counts = count_bigrams(candidates)
        return cls(hashes, counts, counts // min_count + 1, np.zeros_like(counts))

    def numbers(self, bigram_hashes: np.ndarray) -> np.ndarray:
        """Return the 1-based index of each bigram in `hashes`, or 0 if it is not hot."""
        return (
            pc.index_in(bigram_hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
            + 1
        )


def _hash_bigrams(block: Block) -> np.ndarray:
    """Hash each token with its predecessor. The end token of one text doubles as the start token of the next."""
    hashes = np.roll(ragged.splitmix64(block.word_hashes)[block.tokens], 1)
    hashes += block.word_hashes[block.tokens]
    return hashes.view(np.int64)


class _BlockNgrams(NamedTuple):
    """A block's distinct n-grams in request order, with the target `shards` and `sizes` of the requests.

    Each token is the second word of one n-gram. `examples` maps each n-gram to one such token position, and `numbers`
    maps each token to its n-gram. `hot` is the 1-based index of each n-gram's leading hot bigram, or 0 if it has none.
    """

    words: list[np.ndarray]
    hot: np.ndarray
    examples: np.ndarray
    numbers: np.ndarray
    shards: np.ndarray
    sizes: np.ndarray

    def send(self, path: str, **extra_fields: np.ndarray) -> pa.Table:
        fields = {
            f"word{position}": words for position, words in enumerate(self.words)
        } | extra_fields
        packed = {
            name: (parcels.pack_rising if name == "word0" else parcels.pack)(
                values, self.sizes
            )
            for name, values in fields.items()
        }
        return pa.table(
            parcels.build_request_batch(path, self.shards, self.sizes, **packed)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model stored in `folder`. `tries` holds the file name of each shard, or None for an empty shard."""

    folder: str
    order: int
    discount: float
    train_tokens: int
    vocabulary: Vocabulary
    hot_pairs: HotBigrams
    tries: list[str | None]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        discount: float = 0.9,
        shard_size: int = 1 << 20,
    ) -> Self:
        """Train a model and write it to `folder`, which must be accessible to all executors and not contain a model.

        Texts are tokenized as in `score`, and duplicate rows are all counted. `shard_size` is the number of n-grams per
        build task and does not affect scores. A model trained on no documents scores every token as log10(1).
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "The order must be at least 2 and the discount between 0 and 1"
            )
        spark = docs.sparkSession
        folder = storage.to_absolute_uri(spark, folder)
        if storage.exists(f"{folder}/{MANIFEST}"):
            raise FileExistsError(f"{folder} holds a model already")
        with workspace(spark) as scratch:
            corpus = Corpus.write(docs, ["doc_id"], scratch)
            num_tokens = corpus.tokens + corpus.documents
            vocabulary = Vocabulary.count(
                corpus, storage.to_absolute_uri(spark, scratch.new_path()), shard_size
            )
            hot_bigrams = HotBigrams.find(corpus, shard_size)
            model = cls(
                folder,
                order,
                discount,
                num_tokens,
                vocabulary,
                hot_bigrams,
                [None] * (num_tokens // shard_size + 1),
            )
            entries = scratch.stage(vocabulary.look_up(corpus))
            model = model._complete(scratch.stage(model._build_tries(corpus, entries)))
        model._save()
        return model

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Load a previously trained model from `folder`."""
        folder = storage.to_absolute_uri(spark, folder)
        manifest = json.loads(storage.read_bytes(f"{folder}/{MANIFEST}"))
        hot_bigrams = HotBigrams(
            *(
                array.to_numpy()
                for array in storage.load_arrays(f"{folder}/{HOT_PAIRS}").values()
            )
        )
        vocabulary = Vocabulary(folder, **manifest.pop("vocabulary"))
        return cls(folder, vocabulary=vocabulary, hot_pairs=hot_bigrams, **manifest)

    def score(self, docs: DataFrame, num_passes: int = 3) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row.

        Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended; a null or empty text has
        only the end token. `n_known` counts the tokens seen in training. `score` is the text's log10 probability under
        the full model. `base_score` uses only the unigram model, which applies add-0.5 smoothing and treats all
        out-of-vocabulary words as one. Rows are scored independently, even if their ids are null or duplicated.

        Blocks are scored in up to `num_passes` passes, so shuffle files hold only one pass's n-grams at a time.
        """
        with workspace(docs.sparkSession) as scratch:
            corpus = Corpus.write(
                docs.select(col("doc_id").cast("long"), "text"), ["doc_id"], scratch
            )
            entries = scratch.stage(self.vocabulary.look_up(corpus))
            num_passes = max(
                min(
                    num_passes,
                    corpus.count // docs.sparkSession.sparkContext.defaultParallelism,
                ),
                1,
            )
            splits = (
                entries.filter(pmod(xxhash64("block"), lit(num_passes)) == i)
                for i in range(num_passes)
            )
            return checkpoint(
                union_all(
                    scratch.stage(self._score_blocks(corpus, split)) for split in splits
                )
            )

    def _score_blocks(self, corpus: Corpus, entries: DataFrame) -> DataFrame:
        requests = corpus.by_block(entries).applyInArrow(
            lambda vocab_rows: self._ask(vocab_rows), self._gram_schema()
        )
        responses = parcels.rebalance_by_shard(requests).mapInArrow(
            self._answer, parcels.schema(*self._answer_fields())
        )
        cogrouped = corpus.by_block(entries).cogroup(corpus.by_block(responses))
        return cogrouped.applyInArrow(
            lambda vocab_rows, trie_rows: self._interpolate(vocab_rows, trie_rows),
            SCORES_SCHEMA,
        )

    def _open_block(
        self, vocab_rows: pa.Table
    ) -> tuple[str, Block, VocabularyEntries, _BlockNgrams]:
        path = vocab_rows["block"][0].as_py()
        block = load_block_with_end_tokens(path)
        entries = self.vocabulary.entries(block, vocab_rows)
        return path, block, entries, self._grams(block, entries.ids)

    def _grams(self, block: Block, word_ids: np.ndarray) -> _BlockNgrams:
        token_ids = word_ids.astype(np.min_scalar_type(-int(word_ids.max()) - 1))[
            block.tokens
        ]
        is_end = block.tokens == len(block.words) - 1
        is_past_end = np.zeros(len(token_ids), bool)
        words = [np.roll(token_ids, 1), token_ids]
        for offset in range(1, self.order - 1):
            is_past_end |= np.roll(is_end, 1 - offset)
            words.append(
                np.where(is_past_end, UNKNOWN_WORD_ID, np.roll(token_ids, -offset))
            )
        shard_keys = _hash_bigrams(block)
        hot_ids = self.hot_pairs.numbers(shard_keys)
        hot_rows = np.flatnonzero(hot_ids)
        shard_keys[hot_rows] += (
            words[:3][-1][hot_rows] % self.hot_pairs.shards[hot_ids[hot_rows] - 1]
        )
        shards = (
            ragged.splitmix64(shard_keys.view(np.uint64)) % len(self.tries)
        ).astype(np.int32)
        del shard_keys
        unique_rows, inverse = ragged.factorize_rows([shards, *words])
        starts, sizes = ragged.find_runs(shards[unique_rows])
        words = [column[unique_rows] for column in words]
        return _BlockNgrams(
            words,
            hot_ids[unique_rows],
            unique_rows,
            inverse,
            shards[unique_rows[starts]].astype(np.int64),
            sizes,
        )

    def _gram_schema(self, *extra_fields: str) -> str:
        return parcels.schema(
            *(f"word{position}" for position in range(self.order)), *extra_fields
        )

    def _received(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        first_words = parcels.unpack_sorted(batch["word0"], batch["size"].to_numpy())
        return [
            first_words,
            *(
                parcels.unpack(batch[f"word{position}"])
                for position in range(1, self.order)
            ),
        ]

    def _build_tries(self, corpus: Corpus, entries: DataFrame) -> DataFrame:
        """Build and write the tries. Return each trie's follower counts, with its file name in the `block` column.

        The first row of each trie also lists its `hot` bigrams as (index, first word, follower count).
        """

        def count_ngrams(vocab_rows: pa.Table) -> pa.Table:
            path, block, entries, ngrams = self._open_block(vocab_rows)
            # The count of each first word only needs to be sent once per request.
            is_run_start = ragged.mark_run_starts(
                ragged.sizes_to_row_ids(ngrams.sizes), ngrams.words[0]
            )
            unigram_counts = (
                entries.counts[block.tokens[ngrams.examples - 1]] * is_run_start
            )
            return ngrams.send(
                path,
                count=np.bincount(ngrams.numbers),
                first_count=unigram_counts,
                hot=ngrams.hot,
            )

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield self._build_trie(key[0].as_py(), batches)

        ngram_counts = corpus.by_block(entries).applyInArrow(
            count_ngrams, self._gram_schema("count", "first_count", "hot")
        )
        stats_schema = f"{parcels.schema('places', 'followers')}, trie long, hot array<array<long>>"
        return ngram_counts.groupBy("shard").applyInArrow(build_shard, stats_schema)

    def _build_trie(
        self, shard: int, batches: Iterator[pa.RecordBatch]
    ) -> pa.RecordBatch:
        *words, unigram_counts, hot_ids, counts = self._add_up(batches)
        filename = storage.generate_unique_filename("trie")
        bigram_counts = np.append(0, self.hot_pairs.counts)[hot_ids]
        Trie.build(words, counts, [unigram_counts, bigram_counts], self.discount).save(
            f"{self.folder}/{filename}"
        )

        # Skip hot bigrams, which span several tries. `_complete` counts each once as a follower of its first word.
        starts, sizes = ragged.find_runs(words[0])
        follower_counts = ragged.segment_sum(
            ragged.mark_run_starts(*words[:2]) & (hot_ids == 0), sizes
        )
        stats = self.vocabulary.report_followers(
            filename, words[0][starts], follower_counts
        )
        starts, sizes = ragged.find_runs(hot_ids)
        follower_counts = ragged.segment_sum(
            ragged.mark_run_starts(*words[:3]) & (words[:3][-1] != UNKNOWN_WORD_ID),
            sizes,
        )
        hot_stats = np.stack(
            [hot_ids[starts] - 1, words[0][starts], follower_counts], axis=1
        )[hot_ids[starts] > 0]
        hot_column = pa.array(
            [hot_stats.tolist()] + [None] * (len(stats) - 1),
            pa.list_(pa.list_(pa.int64())),
        )
        return stats.append_column("trie", pa.repeat(shard, len(stats))).append_column(
            "hot", hot_column
        )

    def _add_up(self, batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
        """Aggregate counts incrementally, so that n-grams repeated across blocks do not increase memory usage."""

        def merge_counts(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
            *columns, counts = (np.concatenate(column) for column in zip(*chunks))
            chunks.clear()
            unique_rows, inverse = ragged.factorize_rows(columns[: self.order])
            return [
                *(column[unique_rows] for column in columns),
                np.bincount(inverse, counts).astype(np.int64),
            ]

        chunks, max_buffered_rows = [], 2 * self.train_tokens // len(self.tries)
        for batch in parcels.iter_bounded_batches(batches):
            unigram_counts, hot_ids, counts = (
                parcels.unpack(batch[name]) for name in ("first_count", "hot", "count")
            )
            has_count = unigram_counts > 0
            chunks.append(
                [
                    *self._received(batch),
                    unigram_counts[has_count][np.cumsum(has_count) - 1],
                    hot_ids,
                    counts,
                ]
            )
            if sum(len(chunk[0]) for chunk in chunks[1:]) > max_buffered_rows:
                chunks = [merge_counts(chunks)]
        return merge_counts(chunks)

    def _complete(self, trie_stats: DataFrame) -> Self:
        """Finalize the model by aggregating the distinct follower counts of words and hot bigrams across all tries."""
        shard_summaries = (
            trie_stats.filter(isnotnull("hot")).select("trie", "block", "hot").collect()
        )
        files, (first_words, follower_counts) = {}, np.zeros(
            (2, len(self.hot_pairs.hashes)), np.int64
        )
        for row in shard_summaries:
            files[row.trie] = row.block
            for index, first_word, count in row.hot:
                first_words[index], follower_counts[index] = (
                    first_word,
                    follower_counts[index] + count,
                )
        trie_stats = trie_stats.drop("trie", "hot")
        if len(first_words):
            hot_stats = self.vocabulary.report_followers(
                HOT_PAIRS, *np.unique(first_words, return_counts=True)
            )
            trie_stats = trie_stats.unionByName(
                trie_stats.sparkSession.createDataFrame(pa.table(hot_stats))
            )
        return replace(
            self,
            vocabulary=self.vocabulary.with_followers(trie_stats, self.folder),
            hot_pairs=self.hot_pairs._replace(followers=follower_counts),
            tries=list(map(files.get, range(len(self.tries)))),
        )

    def _save(self) -> None:
        storage.save_arrays(f"{self.folder}/{HOT_PAIRS}", self.hot_pairs._asdict())
        manifest = {
            name: getattr(self, name)
            for name in ("order", "discount", "train_tokens", "tries")
        }
        manifest["vocabulary"] = {
            "files": self.vocabulary.files,
            "size": self.vocabulary.size,
        }
        storage.write_bytes(
            f"{self.folder}/{MANIFEST}", json.dumps(manifest, indent=1).encode()
        )

    def _ask(self, vocab_rows: pa.Table) -> pa.Table:
        path, _, _, ngrams = self._open_block(vocab_rows)
        return ngrams.send(path)

    def _answer_fields(self) -> list[str]:
        positions = range(1, self.order)
        return [f"share{position}" for position in positions] + [
            f"backoff{position}" for position in positions[1:]
        ]

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in parcels.group_by_shard(batches):
            trie = (
                Trie.load(f"{self.folder}/{self.tries[shard]}")
                if self.tries[shard]
                else Trie([])
            )
            for batch in shard_batches:
                discounted_probs, backoffs = trie.walk(self._received(batch))
                offsets = ragged.sizes_to_offsets(batch["size"].to_numpy())
                codes = [
                    ragged.to_binary(row, offsets).cast(pa.binary())
                    for row in (*discounted_probs[1:], *backoffs[2:])
                ]
                yield parcels.build_response_batch(
                    batch, **dict(zip(self._answer_fields(), codes))
                )

    def _interpolate(self, vocab_rows: pa.Table, trie_rows: pa.Table) -> pa.Table:
        _, block, entries, ngrams = self._open_block(vocab_rows)
        trie_rows = trie_rows.sort_by("shard")
        codes = {
            name: ragged.from_binary(trie_rows[name].combine_chunks())[0].copy()
            for name in self._answer_fields()
        }
        first_words = block.tokens[ngrams.examples - 1]
        counts = np.maximum(entries.counts, 1)
        codes["backoff1"] = compute_backoff_weights(
            entries.followers, counts, self.discount
        )[first_words]
        hot_rows = np.flatnonzero(ngrams.hot)
        bigrams = HotBigrams(
            *(column[ngrams.hot[hot_rows] - 1] for column in self.hot_pairs)
        )
        codes["share1"][hot_rows] = compute_discounted_probs(
            bigrams.counts, counts[first_words[hot_rows]], self.discount
        )
        if self.order > 2:
            codes["backoff2"][hot_rows] = compute_backoff_weights(
                bigrams.followers, bigrams.counts, self.discount
            )

        unigram_probs = (entries.counts + 0.5) / (
            self.train_tokens + 0.5 * (self.vocabulary.size + 1)
        )
        probabilities = unigram_probs[block.tokens]
        for position in range(1, self.order):
            # Each token appears at this position in the n-gram of the token `position - 1` steps earlier.
            ngram_indices = np.roll(ngrams.numbers, position - 1)
            probabilities *= PROBABILITY_CODEBOOK[
                codes[f"backoff{position}"][ngram_indices]
            ]
            probabilities += PROBABILITY_CODEBOOK[
                codes[f"share{position}"][ngram_indices]
            ]
        return block.rows(
            n_tokens=block.sizes,
            n_known=ragged.segment_sum((entries.counts > 0)[block.tokens], block.sizes),
            base_score=ragged.segment_sum(
                np.log10(unigram_probs)[block.tokens], block.sizes
            ),
            score=ragged.segment_sum(np.log10(probabilities), block.sizes),
        )
