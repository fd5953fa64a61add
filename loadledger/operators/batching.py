"""Group pending items into batches and look up the source rows of a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, isnull, lit

from loadledger.functions.states import in_batch, is_pending, is_queued
from loadledger.operators.keyed import count_per_key, join_lookup, union_all
from loadledger.operators.ordered import OrderedRows, add_row_numbers, sum_before
from loadledger.operators.transitions import update_where
from loadledger.schemas import ITEM


def get_max_batch_no(*tables: DataFrame) -> int:
    """Return the highest batch number across the tables, or 0 if there is none.

    Pass the target as well as the ledger: retention may have purged a batch whose rows are still in the target.
    """
    return (
        union_all(table.select("batch_no") for table in tables)
        .agg(F.max("batch_no"))
        .first()[0]
        or 0
    )


def get_queued_batches(ledger: DataFrame) -> DataFrame:
    """Return the batches that have pending rows, with the pending row count as `item_count`."""
    return (
        ledger.filter(is_queued())
        .groupBy("batch_no")
        .agg(count("*").alias("item_count"))
    )


def get_item_batches(ledger: DataFrame) -> DataFrame:
    """Return each pending item with the batch that loads it: the lowest `batch_no` of its pending rows, or null."""
    return (
        ledger.filter(is_pending())
        .groupBy(ITEM)
        .agg(F.min("batch_no").alias("batch_no"))
    )


def get_batch_rows(
    source: DataFrame, ledger: DataFrame, batch_no: int | None = None
) -> DataFrame:
    """Return each source row of the pending, batched items once, with its `batch_no` from the ledger."""
    batches = get_item_batches(ledger.filter(is_queued())).filter(in_batch(batch_no))
    return join_lookup(source.drop("batch_no"), batches, ITEM)


def get_replay_rows(
    source: DataFrame, ledger: DataFrame, batches: DataFrame
) -> DataFrame:
    """Return the source rows of every item ever registered in the given batches, once per batch it belongs to."""
    batch_items = (
        join_lookup(ledger, batches, "batch_no", "left_semi")
        .select(ITEM, "batch_no")
        .distinct()
    )
    return join_lookup(source.drop("batch_no"), batch_items, ITEM)


def plan_batches(ledger: DataFrame, batch_size: int, after: int = 0) -> DataFrame:
    """Plan a batch for every pending item. Unbatched items fill new batches numbered above `after`, in item order."""
    return fill_batches(get_item_batches(ledger), batch_size, after).drop("position")


def fill_batches(items: DataFrame, batch_size: int, after: int = 0) -> DataFrame:
    """Assign the distinct items without a `batch_no` to new batches above `after`, by zero-based `position`."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    unbatched = add_row_numbers(
        items.filter(isnull("batch_no")), [ITEM], "position", first=0
    )
    planned = unbatched.withColumn(
        "batch_no", _whole(col("position"), batch_size) + after + 1
    )
    return items.filter(isnotnull("batch_no")).unionByName(
        planned, allowMissingColumns=True
    )


def assign_batches(
    ledger: DataFrame, plan: DataFrame, move_repeats: bool = False
) -> DataFrame:
    """Assign each unbatched pending row to the batch planned for its item.

    With `move_repeats`, also reassign pending rows in other batches, so that all rows of an item share one outcome.
    """
    planned = join_lookup(
        ledger, plan.select(ITEM, col("batch_no").alias("_planned")), ITEM, "left"
    )
    is_assignable = (
        is_pending() & isnotnull("_planned") & (lit(move_repeats) | isnull("batch_no"))
    )
    return update_where(planned, is_assignable, batch_no=col("_planned")).drop(
        "_planned"
    )


def plan_batches_by_volume(
    ledger: DataFrame, source: DataFrame, rows_per_batch: int
) -> DataFrame:
    """Group all pending items into batches of about `rows_per_batch` source rows, in item order.

    Items are never split. An item that takes the running total to or past a multiple of `rows_per_batch` closes its
    batch, so batch numbers stay consecutive however large the item is.
    """
    if rows_per_batch < 1:
        raise ValueError(f"rows_per_batch must be at least 1, not {rows_per_batch}")
    counts = count_per_key(
        ITEM, pending=ledger.filter(is_pending()), source_count=source
    )
    item_sizes = counts.filter(col("pending") > 0).drop("pending")
    rows_before = col("rows_before")
    closes_batch = _whole(rows_before + col("source_count"), rows_per_batch) > _whole(
        rows_before, rows_per_batch
    )
    planned = (
        OrderedRows.of(item_sizes, order=[ITEM])
        .running(rows_before=sum_before("source_count"))
        .running(batches_before=sum_before(closes_batch.cast("long")))
        .rows
    )
    return planned.select(
        ITEM,
        "source_count",
        "rows_before",
        (col("batches_before") + 1).alias("planned_batch"),
    )


def _whole(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
