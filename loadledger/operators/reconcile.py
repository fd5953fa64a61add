"""Reconciliation checks between a source table, its ledger and its target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from loadledger.functions.fingerprints import fingerprint
from loadledger.functions.quoting import quote_part
from loadledger.functions.states import SUCCESS, has_status, is_finished, is_pending
from loadledger.operators.keyed import count_per_key, join_lookup
from loadledger.operators.registration import get_pending_item_ids
from loadledger.schemas import ITEM


def target_count(
    target: DataFrame, ledger: DataFrame, batch_no: int | None = None
) -> DataFrame:
    """Return a single-row DataFrame with the target row count for pending items, optionally limited to one batch."""
    pending_counts = (
        target.groupBy(ITEM)
        .count()
        .join(get_pending_item_ids(ledger, batch_no), ITEM, "left_semi")
    )
    return pending_counts.agg(coalesce(F.sum("count"), lit(0)).alias("target_count"))


def with_row_count(items: DataFrame, df: DataFrame, column_name: str) -> DataFrame:
    """Add a column with each item's row count in `df`, or 0 if it has no rows. `items` must be distinct.

    If `items` is small enough to broadcast, Spark applies the semi-join during the scan and counts only matching rows.
    """
    counts = (
        df.groupBy(ITEM)
        .agg(count("*").alias(column_name))
        .join(items.select(ITEM), ITEM, "left_semi")
    )
    return items.join(counts, ITEM, "left").fillna({column_name: 0})


def reconcile_counts(
    source: DataFrame, target: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each pending item's source and target row counts and their `difference` (source minus target)."""
    counts = count_per_key(
        ITEM,
        pending=ledger.filter(is_pending()),
        source_count=source,
        target_count=target,
    )
    difference = col("source_count") - col("target_count")
    return (
        counts.filter(col("pending") > 0)
        .drop("pending")
        .withColumn("difference", difference)
    )


def check_item_coverage(
    source: DataFrame, target: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the items that are inconsistent across source, ledger and target, each with its most severe `finding`."""
    counts = count_per_key(
        ITEM,
        source_rows=source,
        ledger_rows=ledger,
        target_rows=target,
        pending=ledger.filter(is_pending()),
        succeeded=ledger.filter(is_finished() & has_status(SUCCESS)),
    )
    in_source, in_ledger, in_target = (
        col(name) > 0 for name in ("source_rows", "ledger_rows", "target_rows")
    )
    finding = (
        when(in_target & ~in_ledger, "unaudited")
        .when(~in_ledger, "unregistered")
        .when((col("pending") > 0) & ~in_source, "source_gone")
        .when((col("succeeded") > 0) & in_source & ~in_target, "never_loaded")
    )
    return (
        counts.withColumn("finding", finding)
        .dropna(subset=[ITEM, "finding"])
        .drop("pending", "succeeded")
    )


def get_finished_items(ledger: DataFrame) -> DataFrame:
    """Return items with finished but no pending ledger rows, with their latest load's start time and batch, if known."""
    load = when(
        isnotnull("job_start_time"), struct("job_start_time", "audit_id", "batch_no")
    )
    return (
        ledger.filter(is_pending() | is_finished())
        .groupBy(ITEM)
        .agg(bool_or(is_pending()).alias("pending"), F.max(load).alias("last"))
        .filter(~col("pending"))
        .select(ITEM, col("last.job_start_time").alias("loaded_at"), "last.batch_no")
    )


def reconcile_rows(
    source: DataFrame, target: DataFrame, ledger: DataFrame, record_key: str
) -> DataFrame:
    """Find finished items' records that are 'missing', 'extra' or 'changed' in the target, or differ in count ('copies').

    Rows are compared on all source columns by fingerprint, so no payload is shuffled. Identical rows from both tables
    are grouped rather than joined, which avoids fan-out on duplicates. A group with rows from only one table is a record
    version that is missing from the other.
    """
    columns = [quote_part(name) for name in source.columns]
    combined = source.withColumn("_in_source", lit(True)).unionByName(
        target.select(columns).withColumn("_in_source", lit(False))
    )
    versions = (
        combined.filter(isnotnull(ITEM))
        .groupBy(
            ITEM,
            record_key,
            *fingerprint(combined.drop(ITEM, record_key, "_in_source").schema)
        )
        .agg(
            count_if("_in_source").alias("_source"),
            count_if(~col("_in_source")).alias("_target"),
        )
    )
    records = versions.groupBy(ITEM, record_key).agg(
        F.sum("_source").alias("source_rows"),
        F.sum("_target").alias("target_rows"),
        bool_or(least("_source", "_target") == 0).alias("differs"),
    )
    finding = (
        when(col("target_rows") == 0, "missing")
        .when(col("source_rows") == 0, "extra")
        .when(col("differs"), "changed")
        .when(col("source_rows") != col("target_rows"), "copies")
    )
    mismatches = (
        records.withColumn("finding", finding)
        .filter(isnotnull("finding"))
        .drop("differs")
    )
    return join_lookup(
        mismatches, get_finished_items(ledger).select(ITEM), ITEM, "left_semi"
    )


def find_late_records(
    source: DataFrame,
    target: DataFrame,
    ledger: DataFrame,
    record_key: str,
    arrival_column: str,
) -> DataFrame:
    """Find records that arrived after their item's latest load started and are missing from the target.

    The result includes that load's `batch_no` and its start time as `loaded_at`. Payload columns are not read.
    """
    keys = [ITEM, record_key]
    combined = source.select(*keys, arrival_column).unionByName(
        target.select(*keys, lit(True).alias("_loaded")), allowMissingColumns=True
    )
    records = combined.groupBy(keys).agg(
        F.max(arrival_column).alias(arrival_column), count("_loaded").alias("_copies")
    )
    missing_records = join_lookup(
        records.filter(col("_copies") == 0), get_finished_items(ledger), ITEM
    )
    return missing_records.filter(col(arrival_column) > col("loaded_at")).select(
        *keys, "batch_no", "loaded_at"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys, including null keys, with the number of rows beyond the first as `surplus_rows`."""
    return (
        df.groupBy(*keys)
        .agg((count("*") - 1).alias("surplus_rows"))
        .filter(col("surplus_rows") > 0)
    )
