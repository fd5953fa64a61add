"""One shard of an n-gram model: a trie whose levels are Elias-Fano sequences in a memory-mapped file.

Level d holds the n-grams of d words in sorted order. A node's children form a contiguous range of the next level, so
child pointers are non-decreasing. Word ids are made non-decreasing too, by adding to each the last value before its
range (Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets", 2017).

Smoothing is interpolated absolute discounting: P(word | context) = share + backoff * P(word | shorter context). A node
stores one byte for its discounted probability as an n-gram (`share`) and one for its `backoff` weight as a context.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from loadledger.llm import ragged, storage
from loadledger.llm.elias_fano import EliasFano

# Sentinel id for out-of-vocabulary words and for padding past the end of a text.
UNKNOWN_WORD_ID = 0
# Maps each one-byte code to a probability. Steps are finest near 1, where quantization error shifts the most mass.
PROBABILITY_CODEBOOK = np.append(np.exp(-30 * np.linspace(0, 1, 255) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantize(probabilities: np.ndarray) -> np.ndarray:
    """Return the index of the nearest `PROBABILITY_CODEBOOK` entry for each positive probability."""
    scaled_log_probs = np.log(probabilities) / np.log(
        PROBABILITY_CODEBOOK[IMPOSSIBLE - 1]
    )
    return np.rint(np.sqrt(np.clip(scaled_log_probs, 0, 1)) * (IMPOSSIBLE - 1)).astype(
        np.uint8
    )


def compute_discounted_probs(
    counts: np.ndarray, context_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return the quantized n-gram probabilities after absolute discounting."""
    return quantize((counts - discount) / context_counts)


def compute_backoff_weights(
    follower_counts: np.ndarray, context_counts: np.ndarray, discount: float
) -> np.ndarray:
    """Return each context's quantized backoff weight: the probability mass discounted from its distinct followers."""
    return quantize(
        np.where(follower_counts > 0, discount * follower_counts / context_counts, 1.0)
    )


@dataclass(frozen=True)
class TrieLevel:
    """The nodes at one depth, with their word `ids` (after a leading 0) and discounted probabilities (`shares`).

    For each node of the parent level, `ranges` holds the offset of its first child and `backoffs` its backoff weight.
    """

    ranges: EliasFano
    ids: EliasFano
    shares: np.ndarray
    backoffs: np.ndarray

    def find(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index for each (parent, word) pair, and a mask of which children exist."""
        # Queries arrive in sorted runs, so consecutive ones can share most of the lookup work.
        query_starts, query_repeats = ragged.find_runs(parents, words)
        parent_starts, parent_repeats = ragged.find_runs(parents[query_starts])
        contexts = parents[query_starts[parent_starts]]
        bases = self.ids[self.ranges[contexts]]
        ends = self.ranges[contexts + 1]
        positions, is_equal = self.ids.successors(
            np.repeat(bases, parent_repeats) + words[query_starts]
        )
        exists = (
            is_equal
            & (positions <= np.repeat(ends, parent_repeats))
            & (words[query_starts] != UNKNOWN_WORD_ID)
        )
        return np.repeat(positions - 1, query_repeats), np.repeat(exists, query_repeats)


@dataclass(frozen=True)
class Trie:
    """An n-gram trie with one level per order. The unigram level has no probabilities because words span shards."""

    levels: list[TrieLevel]

    @classmethod
    def build(
        cls,
        ngrams: list[np.ndarray],
        counts: np.ndarray,
        global_counts: list[np.ndarray],
        discount: float,
    ) -> Self:
        """Build a trie from sorted, distinct n-grams, given as one column of word ids per position.

        `global_counts` holds the corpus-wide counts of each n-gram's leading unigram and bigram. A count may be 0 if
        all n-grams with that prefix are in this shard.
        """
        levels, empty = [], np.zeros(0, np.uint8)
        parents = np.zeros(len(counts), np.int64)
        parent_counts = np.ones(1, np.int64)
        is_new_prefix = np.zeros(len(counts), bool)
        for depth, words in enumerate(ngrams):
            is_new_prefix |= ragged.mark_run_starts(words)
            is_node = is_new_prefix & (words != UNKNOWN_WORD_ID)
            starts = np.flatnonzero(is_new_prefix)
            node_counts = np.add.reduceat(counts, starts)[is_node[starts]]
            if depth < len(global_counts):
                node_counts = np.maximum(node_counts, global_counts[depth][is_node])
            node_parents = parents[is_node]
            word_ids = words[is_node]
            follower_counts = np.bincount(node_parents, minlength=len(parent_counts))
            id_deltas = np.where(
                ragged.mark_run_starts(node_parents),
                word_ids,
                np.diff(word_ids, prepend=0),
            )
            discounted_probs = (
                compute_discounted_probs(
                    node_counts, parent_counts[node_parents], discount
                )
                if depth > 0
                else empty
            )
            backoffs = (
                compute_backoff_weights(follower_counts, parent_counts, discount)
                if depth > 1
                else empty
            )
            encoded = (
                EliasFano.encode(ragged.sizes_to_offsets(deltas))
                for deltas in (follower_counts, id_deltas)
            )
            levels.append(TrieLevel(*encoded, discounted_probs, backoffs))
            parents = np.cumsum(is_node) - 1
            parent_counts = node_counts
        return cls(levels)

    def save(self, path: str) -> None:
        """Write all levels to one file."""
        arrays = {}
        for depth, level in enumerate(self.levels):
            arrays |= {
                f"ranges{depth}": level.ranges.data,
                f"ids{depth}": level.ids.data,
            }
            arrays |= {
                f"shares{depth}": level.shares,
                f"backoffs{depth}": level.backoffs,
            }
        storage.save_arrays(path, arrays)

    @classmethod
    def load(cls, path: str) -> Self:
        """Memory-map a saved trie."""
        arrays = iter(array.to_numpy() for array in storage.load_arrays(path).values())
        return cls(
            [
                TrieLevel(EliasFano(ranges), EliasFano(ids), *codes)
                for ranges, ids, *codes in zip(*[arrays] * 4)
            ]
        )

    def walk(self, ngrams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie along the longest matching prefix of each n-gram.

        Returns two quantized arrays with a row per position: the discounted probability of the prefix ending there, and
        the backoff weight of its context. Unseen n-grams get probability 0, and unseen contexts get backoff weight 1.
        """
        shape = len(ngrams), len(ngrams[0])
        discounted_probs = np.full(shape, IMPOSSIBLE, np.uint8)
        backoffs = np.full(shape, CERTAIN, np.uint8)
        active_indices = np.arange(shape[1])
        nodes = np.zeros(shape[1], np.int64)
        for depth, (level, words) in enumerate(zip(self.levels, ngrams)):
            if len(level.backoffs):
                backoffs[depth, active_indices] = level.backoffs[nodes]
            nodes, exists = level.find(nodes, words[active_indices])
            active_indices = active_indices[exists]
            nodes = nodes[exists]
            if len(level.shares):
                discounted_probs[depth, active_indices] = level.shares[nodes]
        return discounted_probs, backoffs
