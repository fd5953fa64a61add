"""Compute row numbers and running aggregates without moving a whole table or group into a single partition.

Rows are range-partitioned into *slices* of roughly equal size, so a large group spans many of them. Each slice is
processed independently and then combined with a small carry-over from the preceding slices. Spark determines range
boundaries by sampling, so the partitioned rows are checkpointed to keep the slices stable across passes and retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from loadledger.scratch import checkpoint

SLICE_COLUMN = "_slice"


def add_row_numbers(
    df: DataFrame, order: Sequence[str], column_name: str, first: int = 1
) -> DataFrame:
    """Add a column that numbers the rows consecutively in the given order, starting at `first`."""
    sliced = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                column_name: monotonically_increasing_id(),
            }
        )
    )
    # Collects only one row per shuffle partition. IDs are already consecutive within a slice and just need an offset.
    slice_stats = sorted(
        sliced.groupBy(SLICE_COLUMN)
        .agg(count("*").alias("size"), F.min(column_name).alias("lowest"))
        .collect()
    )
    if not slice_stats:
        return sliced.drop(SLICE_COLUMN)
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1)
    for stats, start in zip(
        slice_stats, accumulate((stats.size for stats in slice_stats), initial=first)
    ):
        offsets[stats[SLICE_COLUMN]] = start - stats.lowest
    slice_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE_COLUMN}]"
    )
    return sliced.withColumn(column_name, col(column_name) + slice_offset).drop(
        SLICE_COLUMN
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding the current row, with a function that combines two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str


def sum_before(value: Column | str) -> RunningAggregate:
    """Return a running sum over the group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
        value,
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Return a running minimum over the group's preceding rows, which is null if they have no non-null value."""
    return RunningAggregate(F.min, least, value)


def max_before(value: Column | str) -> RunningAggregate:
    """Return a running maximum over the group's preceding rows, which is null if they have no non-null value."""
    return RunningAggregate(F.max, greatest, value)


@dataclass(frozen=True)
class OrderedRows:
    """Rows with a fixed order within each group, for computing running aggregates. Null is a valid group key."""

    sliced: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
    ) -> Self:
        """Range-partition `df` into slices. `order` must be unique within a group, as ties can't span slices."""
        sliced = df.repartitionByRange(*by, *order).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
        return cls(checkpoint(sliced), by, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all running aggregate columns added so far."""
        return self.sliced.drop(SLICE_COLUMN)

    def running(self, **aggregates: RunningAggregate) -> Self:
        """Add running aggregate columns. Chained calls can reference them and reuse the same slices."""
        slice_window = (
            Window.partitionBy(SLICE_COLUMN, *self.by)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        join_conditions = [
            col(key).eqNullSafe(col(f"_carry.{key}"))
            for key in (SLICE_COLUMN, *self.by)
        ]
        # Only a slice's first group can start in an earlier slice, so at most one row per shuffle partition is broadcast.
        joined = self.sliced.join(
            broadcast(self._carries(aggregates)), join_conditions, "left"
        )
        running_columns = {
            name: agg.combine(
                agg.aggregate(agg.value).over(slice_window), col(f"_carry.{name}")
            )
            for name, agg in aggregates.items()
        }
        return replace(self, sliced=joined.withColumns(running_columns).drop("_carry"))

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        slice_totals = self.sliced.groupBy(SLICE_COLUMN, *self.by).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        prior_slices = (
            Window.partitionBy(*self.by)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_columns = [
            agg.aggregate(name).over(prior_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            slice_totals.withColumns(
                {
                    "_carry": struct(SLICE_COLUMN, *self.by, *carry_columns),
                    "_seen": count("*").over(prior_slices),
                }
            )
            .filter(col("_seen") > 0)
            .select("_carry")
        )
