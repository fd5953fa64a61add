"""Select work items to register and build their ledger rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadledger.functions.states import (
    FINISHED,
    PENDING,
    null_as_false,
    in_batch,
    is_pending,
)
from loadledger.operators.ordered import add_row_numbers
from loadledger.operators.requests import apply_request_defaults
from loadledger.schemas import ITEM, LEDGER

# Predicate on the output of `get_item_states` that matches items still to be loaded.
IS_OPEN = "is_new OR pending"


def get_pending_records(ledger: DataFrame, batch_no: int | None = None) -> DataFrame:
    """Return the pending rows that finalization would mark as finished, optionally for one batch."""
    return ledger.filter(is_pending() & in_batch(batch_no)).drop(
        "error_message", "create_ts", "update_ts"
    )


def get_item_ids(df: DataFrame) -> DataFrame:
    """Return the distinct item IDs of any table, including null."""
    return df.select(ITEM).distinct()


def get_pending_item_ids(ledger: DataFrame, batch_no: int | None = None) -> DataFrame:
    """Return the distinct IDs of items with a pending row, optionally for one batch."""
    return get_item_ids(get_pending_records(ledger, batch_no))


def select_work_items(source: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the source items to requeue: the pending ones, or all of them if the ledger has no pending rows."""
    items = get_item_ids(source.filter(isnotnull(ITEM)))
    if get_pending_records(ledger).isEmpty():
        return items
    return items.join(get_pending_item_ids(ledger), ITEM, "left_semi")


def new_work_items(source: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the source items that are not in the ledger."""
    return get_item_ids(source.filter(isnotnull(ITEM))).join(
        get_item_ids(ledger), ITEM, "left_anti"
    )


def get_item_states(
    source: DataFrame, ledger: DataFrame, counted: bool = False
) -> DataFrame:
    """Return one row per item in either table, with `pending` and `is_new` (not in the ledger) flags.

    Each row also has the item's `source_count`, its `last_audit_id` and the lowest `batch_no` of its pending rows, if
    any. Both tables are scanned once and aggregated together, which takes one shuffle of partial aggregates and no
    join. Set `counted` if the source is pre-aggregated to one row per item with a `source_count` column.
    """
    pending = null_as_false(is_pending())
    pending_batch = when(pending, col("batch_no"))
    registered = ledger.select(
        ITEM, "audit_id", pending.alias("pending"), pending_batch.alias("batch_no")
    )
    return (
        source.filter(isnotnull(ITEM))
        .select(ITEM, "source_count" if counted else lit(1).alias("source_count"))
        .unionByName(registered, allowMissingColumns=True)
        .groupBy(ITEM)
        .agg(
            F.min("batch_no").alias("batch_no"),
            coalesce(F.sum("source_count"), lit(0)).alias("source_count"),
            (count("pending") == 0).alias("is_new"),
            null_as_false(bool_or("pending")).alias("pending"),
            F.max("audit_id").alias("last_audit_id"),
        )
    )


def filter_open_items(item_states: DataFrame) -> DataFrame:
    """Filter `get_item_states` output to pending or new items, with their `batch_no`, `source_count` and `is_new`."""
    return item_states.filter(IS_OPEN).drop("pending", "last_audit_id")


def make_pending_rows(
    items: DataFrame,
    now: datetime,
    create_ts: datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a pending, unbatched ledger row for each item, preserving any audit_id and the columns in `keep`."""
    defaults = {
        "processed_flag": PENDING,
        "error_count": 0,
        "create_ts": create_ts,
        "update_ts": now,
    }
    fields = [field for field in LEDGER if field.name not in ("audit_id", ITEM, *keep)]
    return items.withColumns(
        {
            field.name: lit(defaults.get(field.name)).cast(field.dataType)
            for field in fields
        }
    )


def get_max_audit_id(ledger: DataFrame) -> int:
    """Return the maximum audit_id, or 0 if the ledger is empty."""
    return ledger.agg(F.max("audit_id")).first()[0] or 0


def assign_audit_ids(
    df: DataFrame, offset: int = 0, order: Sequence[str] = (ITEM,)
) -> DataFrame:
    """Assign deterministic, consecutive audit IDs starting at `offset + 1`."""
    df = df.drop("audit_id")
    return add_row_numbers(df, order, "audit_id", offset + 1).select(
        "audit_id", *df.columns
    )


def validate_ledger_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Build a ledger row for each request, with a rejection `reason` if it is invalid. A null flag is allowed."""
    defaults = {
        "processed_flag": PENDING,
        "error_count": 0,
        "create_ts": now,
        "update_ts": now,
    }
    reason = when(isnull(ITEM), "missing_item").when(
        ~col("processed_flag").isin(FINISHED, PENDING), "bad_flag"
    )
    return apply_request_defaults(requests, LEDGER, defaults).withColumn(
        "reason", reason
    )
