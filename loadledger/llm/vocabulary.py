"""A language model vocabulary with word ids and counts, sharded by hash so it can scale to any size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadledger.llm import parcels, ragged, storage
from loadledger.llm.blocks import Block, Corpus
from loadledger.llm.ngram_trie import UNKNOWN_WORD_ID

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""


def load_block_with_end_tokens(path: str) -> Block:
    """Load a block and append an end token to each document. The end token is the last entry in the block's words."""
    block = Block.load(path)
    tokens = np.insert(block.tokens, np.cumsum(block.sizes), len(block.words))
    return Block(
        block.keys,
        block.sizes + 1,
        tokens,
        pa.concat_arrays([block.words, pa.array([END_TOKEN])]),
    )


class VocabularyEntries(NamedTuple):
    """Each word's id, training count and number of distinct following words. All are 0 for unknown words."""

    ids: np.ndarray
    counts: np.ndarray
    followers: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """The file name of each shard (None if the shard is empty) and the total vocabulary size.

    Each shard is sorted by descending count and ids are assigned round-robin across shards, so frequent words have
    small ids.
    """

    folder: str
    files: list[str | None]
    size: int = 0

    @classmethod
    def count(cls, corpus: Corpus, folder: str, shard_size: int) -> Self:
        """Count all words in a corpus. Counts are pre-aggregated per block, so frequent words don't cause skew."""
        empty_vocab = cls(folder, [None] * (corpus.listed_words // shard_size + 1))

        def write_shard(group: pa.Table) -> pa.Table:
            encoded = _unpack_words(group).dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(), parcels.unpack(group["counts"])
            ).astype(np.int64)
            shard_data = pa.record_batch(
                {
                    "words": encoded.dictionary,
                    "counts": counts,
                    "followers": np.zeros_like(counts),
                }
            )
            return empty_vocab._save(
                group,
                shard_data.sort_by([("counts", "descending"), ("words", "ascending")]),
            )

        return empty_vocab._write(empty_vocab._send(corpus), write_shard)

    def with_followers(self, followers: DataFrame, folder: str) -> Self:
        """Write the vocabulary to another folder, summing the follower counts from `report_followers`."""
        new_vocab = replace(self, folder=folder)

        def write_shard(group: pa.Table) -> pa.Table:
            shard_data = self._load(group["shard"][0].as_py())
            indices = parcels.unpack_sorted(group["places"], group["size"].to_numpy())
            totals = np.bincount(
                indices, parcels.unpack(group["followers"]), len(shard_data["words"])
            ).astype(np.int64)
            return new_vocab._save(
                group, pa.record_batch(shard_data | {"followers": totals})
            )

        return new_vocab._write(followers, write_shard)

    def report_followers(
        self, sender: str, ids: np.ndarray, followers: np.ndarray
    ) -> pa.RecordBatch:
        """Build per-shard requests with the fields `places` and `followers`. `ids` must be in ascending order."""
        indices, shards = np.divmod(ids - 1, len(self.files))
        order = np.argsort(shards, kind="stable")
        starts, sizes = ragged.find_runs(shards[order])
        indices = parcels.pack_rising(indices[order], sizes)
        followers = parcels.pack(followers[order], sizes)
        return parcels.build_request_batch(
            sender, shards[order[starts]], sizes, places=indices, followers=followers
        )

    def look_up(self, corpus: Corpus) -> DataFrame:
        """Look up the words of every block. Group the responses by `block` and pass each group to `entries`."""

        def handle_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, shard_requests in parcels.group_by_shard(batches):
                shard_data = self._load(shard)
                shard_data["ids"] = pa.array(
                    UNKNOWN_WORD_ID
                    + 1
                    + shard
                    + len(self.files) * np.arange(len(shard_data["words"]))
                )
                for batch in shard_requests:
                    indices, sizes = (
                        pc.index_in(_unpack_words(batch), shard_data["words"]),
                        batch["size"].to_numpy(),
                    )
                    entries = {
                        name: shard_data[name].take(indices).fill_null(0).to_numpy()
                        for name in VocabularyEntries._fields
                    }
                    yield parcels.build_response_batch(
                        batch,
                        **{
                            name: parcels.pack(values, sizes)
                            for name, values in entries.items()
                        },
                    )

        requests = parcels.rebalance_by_shard(self._send(corpus).drop("counts"))
        return requests.mapInArrow(
            handle_requests, parcels.schema(*VocabularyEntries._fields)
        )

    def entries(self, block: Block, responses: pa.Table) -> VocabularyEntries:
        """Return the entries for a block's words, given all of that block's responses from `look_up`."""
        responses, inverse_order = responses.sort_by("shard"), np.argsort(
            self._route(block)[0]
        )
        return VocabularyEntries(
            *(
                parcels.unpack(responses[name])[inverse_order]
                for name in VocabularyEntries._fields
            )
        )

    def _route(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the permutation that sorts a block's words by shard, and their shard ids in that order."""
        shards = (block.word_hashes % len(self.files)).astype(
            np.min_scalar_type(len(self.files))
        )
        order = np.argsort(shards, kind="stable")
        return order, shards[order].astype(np.int64)

    def _send(self, corpus: Corpus) -> DataFrame:
        def build_requests(path: str) -> pa.RecordBatch:
            block = load_block_with_end_tokens(path)
            order, shards = self._route(block)
            starts, sizes = ragged.find_runs(shards)
            words = pc.binary_join(
                ragged.to_list_array(block.words.take(order), sizes), b" "
            )
            counts = parcels.pack(np.bincount(block.tokens)[order], sizes)
            return parcels.build_request_batch(
                path, shards[starts], sizes, words=words, counts=counts
            )

        return corpus.map_blocks(build_requests, parcels.schema("words", "counts"))

    def _write(
        self, requests: DataFrame, write_shard: Callable[[pa.Table], pa.Table]
    ) -> Self:
        shard_metadata = (
            requests.groupBy("shard")
            .applyInArrow(write_shard, "shard long, file string, size long")
            .collect()
        )
        files = {row.shard: row.file for row in shard_metadata}
        return replace(
            self,
            files=list(map(files.get, range(len(self.files)))),
            size=sum(row.size for row in shard_metadata),
        )

    def _save(self, group: pa.Table, shard_data: pa.RecordBatch) -> pa.Table:
        filename = storage.generate_unique_filename("words")
        storage.save_arrays(
            f"{self.folder}/{filename}",
            dict(zip(shard_data.schema.names, shard_data.columns)),
            "zstd",
        )
        return pa.table(
            {"shard": group["shard"][:1], "file": [filename], "size": [len(shard_data)]}
        )

    def _load(self, shard: int) -> dict[str, pa.Array]:
        if self.files[shard]:
            return storage.load_arrays(f"{self.folder}/{self.files[shard]}")
        empty_counts = pa.array([], pa.int64())
        return {
            "words": pa.array([], pa.binary()),
            "counts": empty_counts,
            "followers": empty_counts,
        }


def _unpack_words(requests: pa.Table | pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(
        pa.chunked_array(requests["words"]).combine_chunks(), " "
    ).flatten()
