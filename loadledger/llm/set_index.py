"""Exact Jaccard similarity search within a single task, using set relations to avoid redundant work.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Each token's posting list is partitioned into blocks by set size, each sorted by the token's position in its set.
  Once an entry's position is too high to reach the required overlap, the rest of its block is skipped.
- When a query set differs only slightly from the previous one, the cached overlaps are updated incrementally from
  the differing tokens instead of being recomputed by intersecting with each candidate.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from loadledger.llm import ragged


def compute_min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens that a set of each size must share with any similar set."""
    return -(-sizes * threshold.numerator // threshold.denominator)


@dataclass(frozen=True)
class TokenSets:
    """Token sets in a shared global token order, with full set `sizes` and `counts` of the tokens stored per set.

    Omitted tokens are unique to their set and are treated as sorting first.
    """

    tokens: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each set in `tokens`."""
        return ragged.sizes_to_offsets(self.counts)[:-1]

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[
            self.starts[number] : self.starts[number] + self.counts[number]
        ]

    def prefix_counts(self, threshold: Fraction) -> np.ndarray:
        """Return the number of stored tokens in each set's prefix. Similar sets share at least one prefix token."""
        return np.maximum(
            self.counts - compute_min_overlap(self.sizes, threshold) + 1, 0
        )


class SetIndex:
    """An inverted index over the first `num_indexed` sets that can be queried with any set in `sets`.

    `intersected` counts overlaps computed by full intersection; `derived` counts those updated from the previous query.
    """

    def __init__(self, sets: TokenSets, num_indexed: int, threshold: Fraction):
        unique_tokens, tokens = np.unique(sets.tokens, return_inverse=True)
        self._sets = TokenSets(tokens, sets.counts, sets.sizes)
        self._threshold = threshold
        self._prefix_counts = sets.prefix_counts(threshold)
        self._index_prefixes(num_indexed)
        set_ids = ragged.sizes_to_row_ids(sets.counts[:num_indexed])
        self._holders = set_ids[np.argsort(tokens[: len(set_ids)])]
        self._holder_counts = np.bincount(
            tokens[: len(set_ids)], minlength=len(unique_tokens)
        )
        self._holder_starts = ragged.sizes_to_offsets(self._holder_counts)
        self._last = tokens[:0]
        self._is_in_last = np.zeros(len(unique_tokens), bool)
        self._overlaps = np.zeros(num_indexed, np.int64)
        self._is_known = np.zeros(num_indexed, bool)
        self.intersected = self.derived = 0

    def _index_prefixes(self, num_indexed: int) -> None:
        sets = self._sets
        counts = self._prefix_counts[:num_indexed]
        token_indices = ragged.concat_ranges(sets.starts[:num_indexed], counts)
        set_ids = ragged.sizes_to_row_ids(counts)
        tokens = sets.tokens[token_indices]
        sizes = sets.sizes[set_ids]
        positions = token_indices - sets.starts[set_ids] + sizes - sets.counts[set_ids]
        order = np.lexsort((positions, sizes, tokens))
        block_keys = (tokens << 32 | sizes)[order]
        self._block_starts, block_counts = ragged.find_runs(block_keys)
        self._blocks = block_keys[self._block_starts]
        self._entries, self._entry_sets = (
            ragged.sizes_to_row_ids(block_counts) << 32 | positions[order],
            set_ids[order],
        )

    def similar(self, number: int) -> np.ndarray:
        """Return the ids of earlier indexed sets similar to set `number`. Consecutive similar queries are fastest."""
        candidates = self._candidates(number)
        if not len(candidates):
            return candidates
        self._move_to(self._sets[number], candidates)
        uncached = candidates[~self._is_known[candidates]]
        counts = self._sets.counts[uncached]
        is_shared = self._is_in_last[
            self._sets.tokens[ragged.concat_ranges(self._sets.starts[uncached], counts)]
        ]
        self._overlaps[uncached], self._is_known[uncached] = (
            ragged.segment_sum(is_shared, counts),
            True,
        )
        self.intersected += len(uncached)
        self.derived += len(candidates) - len(uncached)
        min_overlaps = self._needed(
            self._sets.sizes[number], self._sets.sizes[candidates]
        )
        return candidates[self._overlaps[candidates] >= min_overlaps]

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return compute_min_overlap(
            size + other_sizes, self._threshold / (1 + self._threshold)
        )

    def _candidates(self, number: int) -> np.ndarray:
        size = self._sets.sizes[number]
        threshold = self._threshold
        prefix = self._sets[number][: self._prefix_counts[number]]
        min_size = compute_min_overlap(size, threshold)
        max_size = size * threshold.denominator // threshold.numerator
        first_block_ids = np.searchsorted(self._blocks, prefix << 32 | min_size)
        counts = (
            np.searchsorted(
                self._blocks, prefix << 32 | min(max_size, 0xFFFFFFFF), side="right"
            )
            - first_block_ids
        )
        block_ids = ragged.concat_ranges(first_block_ids, counts)
        sizes = self._blocks[block_ids] & 0xFFFFFFFF
        min_overlaps = self._needed(size, sizes)
        # Positional filter: from their first shared token on, both sets need enough tokens to reach the overlap.
        can_reach_overlap = (
            self._sets.counts[number] - ragged.sizes_to_row_ids(counts) >= min_overlaps
        )
        starts = self._block_starts[block_ids[can_reach_overlap]]
        ends = np.searchsorted(
            self._entries,
            (block_ids << 32 | sizes - min_overlaps)[can_reach_overlap],
            side="right",
        )
        is_candidate = np.zeros(len(self._overlaps), bool)
        is_candidate[self._entry_sets[ragged.concat_ranges(starts, ends - starts)]] = (
            True
        )
        return np.flatnonzero(is_candidate[:number])

    def _move_to(self, tokens: np.ndarray, candidates: np.ndarray) -> None:
        """Update cached overlaps for a new query set if cheaper than recomputing them; otherwise invalidate them."""
        added = tokens[~self._is_in_last[tokens]]
        self._is_in_last[self._last], self._is_in_last[tokens] = False, True
        removed, self._last = self._last[~self._is_in_last[self._last]], tokens
        recompute_cost = self._sets.counts[candidates[self._is_known[candidates]]].sum()
        if (
            self._holder_counts[added].sum() + self._holder_counts[removed].sum()
            < recompute_cost
        ):
            self._overlaps += self._count_holders(added) - self._count_holders(removed)
        else:
            self._is_known[:] = False

    def _count_holders(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            ragged.concat_ranges(
                self._holder_starts[tokens], self._holder_counts[tokens]
            )
        ]
        return np.bincount(set_ids, minlength=len(self._overlaps))
