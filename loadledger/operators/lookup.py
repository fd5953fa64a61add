"""Filter a large, wide table by a relatively small set of keys without shuffling the whole table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loadledger.functions.states import null_as_false
from loadledger.operators.keyed import join_lookup
from loadledger.scratch import Scratch

# Maximum Bloom filter size in 64-bit words, which caps the broadcast size regardless of the key count.
MAX_BLOOM_WORDS = 1 << 22
KEYS_PER_WORD = 4
BITS_PER_KEY = 3
# Below this range Spark broadcasts the lookup directly; above it the Bloom filter would be saturated.
FILTERED_SIZES = range(250_000, 24 * MAX_BLOOM_WORDS)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key. Joins are null-safe, and the row count picks the strategy.

    Spark has accurate size statistics for materialized data, so it broadcasts a small lookup before any shuffle. For a
    larger lookup, a broadcast Bloom filter prefilters the table ahead of the exact join. For a very large one, all rows
    are joined, with skew handled as described in `join_lookup`. The filter is also skipped if the lookup isn't
    `selective`, meaning it is known to match so much of the table that prefiltering would remove little.
    """

    rows: DataFrame
    keys: Sequence[str]
    size: int
    selective: bool = True

    @classmethod
    def stage(cls, scratch: Scratch, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Create a lookup by materializing and counting the rows."""
        staged, row_count = scratch.stage_counted(rows)
        return cls(staged, keys, row_count)

    def attach_to(self, table: DataFrame) -> DataFrame:
        """Inner join `table` to the lookup, adding the lookup's non-key columns."""
        return self._join(self._split(table)[0], "inner")

    def matching(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is in the lookup (semi-join)."""
        return self._join(self._split(table)[0], "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` whose key is not in the lookup (anti-join)."""
        candidates, unmatched = self._split(table)
        return self._join(candidates, "left_anti").unionByName(unmatched)

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        return join_lookup(table, self.rows, self.keys, how, null_safe=True)

    def _split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `table` into possible matches and definite non-matches, using a Bloom filter where worthwhile."""
        if self.size not in FILTERED_SIZES or not self.selective:
            return table, table.limit(0)
        # Equal numbers of different types hash differently, so cast both sides to the lookup's key types.
        key_hash = xxhash64(
            *[col(key).try_cast(self.rows.schema[key].dataType) for key in self.keys]
        )
        num_words = min(self.size // KEYS_PER_WORD + 1, MAX_BLOOM_WORDS)
        word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), lit(num_words))
        mask = reduce(
            Column.bitwiseOR,
            [_bit_mask(shiftright(key_hash, 6 * i)) for i in range(BITS_PER_KEY)],
        )
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        probed = table.join(broadcast(bloom_filter), word_index == col("_word"), "left")
        might_match = null_as_false(col("_bits").bitwiseAND(mask) == mask)
        return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
            ~might_match
        ).drop("_word", "_bits")


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of `number`."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
