"""Ledger state transitions. Each transition takes ledger rows and returns all of them, with matching rows updated."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from loadledger.functions.states import (
    FAILED,
    FINISHED,
    PENDING,
    RUNNING,
    final_status,
    has_status,
    null_as_false,
    in_batch,
    is_finished,
    is_pending,
    is_queued,
    loaded_status,
)
from loadledger.operators.keyed import greatest_per_key, join_lookup
from loadledger.schemas import ITEM, MAX_ERROR_MESSAGE_LENGTH

BATCH_TIMEOUT_SECONDS = 3600
RETENTION_DAYS = 30


def update_where(df: DataFrame, condition: Column, **values: object) -> DataFrame:
    """Set columns where the condition is true, like SQL UPDATE. All expressions are evaluated on the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def get_idle_batches(ledger: DataFrame) -> DataFrame:
    """Return the batches that can be started: those with pending rows, none of which is running."""
    batches = (
        ledger.filter(is_queued())
        .groupBy("batch_no")
        .agg(count_if(has_status(RUNNING)).alias("running"))
    )
    return batches.filter(col("running") == 0).select("batch_no")


def start(
    ledger: DataFrame, where: Column, now: datetime, step_name: str | None
) -> DataFrame:
    """Mark the matching rows as running, starting a new attempt."""
    return update_where(
        ledger,
        where,
        run_status=RUNNING,
        notebook_name=step_name,
        job_start_time=now,
        update_ts=now,
    )


def mark_running(
    ledger: DataFrame, batches: DataFrame, now: datetime, step_name: str | None
) -> DataFrame:
    """Mark the pending rows of the given batches as running. `batches` must be unique on `batch_no`."""
    joined = join_lookup(
        ledger,
        batches.select("batch_no", lit(True).alias("_starts")),
        "batch_no",
        "left",
    )
    return start(joined, is_pending() & col("_starts"), now, step_name).drop("_starts")


def get_latest_failures(results: DataFrame) -> DataFrame:
    """Return each batch's latest result across runs, if it is a failure. Failures take precedence in a tie."""
    latest = greatest_per_key(
        results, ["batch_no"], ["finished_ts", "run_id", ~col("success"), "result_text"]
    )
    return latest.filter(~col("success"))


def update_counts(ledger: DataFrame, counts: DataFrame, now: datetime) -> DataFrame:
    """Update source_count and target_count on each item's pending rows."""
    item_counts = counts.select(
        ITEM, struct("source_count", "target_count").alias("_counts")
    )
    return update_where(
        join_lookup(ledger, item_counts, ITEM, "left"),
        is_pending() & isnotnull("_counts"),
        source_count=col("_counts.source_count"),
        target_count=col("_counts.target_count"),
        update_ts=now,
    ).drop("_counts")


def finalize(
    ledger: DataFrame, now: datetime, batch_no: int | None = None
) -> DataFrame:
    """Mark pending rows as finished, optionally for one batch, deriving their status from the ledger alone."""
    return _mark_finished(
        ledger, is_pending() & in_batch(batch_no), final_status(), now
    )


def mark_loaded(ledger: DataFrame, where: Column, now: datetime) -> DataFrame:
    """Mark the matching rows as finished and loaded, regardless of the outcome of earlier attempts."""
    return _mark_finished(ledger, where, loaded_status(), now)


def apply_batch_results(
    ledger: DataFrame, results: DataFrame, now: datetime
) -> DataFrame:
    """Apply one result per batch, marking its pending rows as loaded on success or as failed (for retry) on failure."""
    message = substring("result_text", 1, MAX_ERROR_MESSAGE_LENGTH)
    batch_results = results.select(
        "batch_no", col("success").alias("_success"), message.alias("_message")
    )
    joined = join_lookup(ledger, batch_results, "batch_no", "left")
    with_failures = _mark_failed(
        joined, is_pending() & ~col("_success"), col("_message"), now
    )
    return mark_loaded(with_failures, is_pending() & col("_success"), now).select(
        ledger.columns
    )


def has_timed_out(
    now: datetime, timeout_seconds: int = BATCH_TIMEOUT_SECONDS
) -> Column:
    """True for pending rows that have been running for longer than the timeout."""
    return (
        is_pending()
        & has_status(RUNNING)
        & (col("job_start_time") < now - timedelta(seconds=timeout_seconds))
    )


def fail_timed_out(
    ledger: DataFrame, now: datetime, timeout_seconds: int = BATCH_TIMEOUT_SECONDS
) -> DataFrame:
    """Mark timed-out rows as failed, assuming their run crashed, so that their batches can be retried."""
    message = f"Still running after the timeout of {timeout_seconds} seconds"
    return _mark_failed(ledger, has_timed_out(now, timeout_seconds), lit(message), now)


def reopen(ledger: DataFrame, where: Column | None = None) -> DataFrame:
    """Reset all finished rows, or the matching ones, to pending, preserving their status, counts and timestamps."""
    return update_where(
        ledger,
        is_finished() if where is None else is_finished() & where,
        processed_flag=PENDING,
    )


def has_expired(now: datetime, retention_days: int = RETENTION_DAYS) -> Column:
    """True for finished rows last updated more than `retention_days` days ago."""
    if retention_days < 0:
        raise ValueError(
            f"retention_days must not be negative, but is {retention_days}"
        )
    return is_finished() & (col("update_ts") < now - timedelta(days=retention_days))


def select_pending_survivors(ledger: DataFrame) -> DataFrame:
    """Return the `audit_id` to keep for each pending item, and its number of duplicate pending rows.

    The row with the lowest batch number is kept because a run loads that one. Ties are broken by lowest `audit_id`.
    """
    survivor = F.min(
        struct(isnull("batch_no").alias("unbatched"), "batch_no", "audit_id")
    )
    return (
        ledger.filter(is_pending())
        .groupBy(ITEM)
        .agg(
            survivor["audit_id"].alias("audit_id"),
            (count("*") - 1).alias("removed_rows"),
        )
    )


def deduplicate_pending(ledger: DataFrame, survivors: DataFrame) -> DataFrame:
    """Deduplicate the given items' pending rows, keeping those in `survivors`. Finished rows are kept as history."""
    joined = join_lookup(
        ledger, survivors.select(ITEM, col("audit_id").alias("_keeper")), ITEM, "left"
    )
    return joined.filter(
        ~null_as_false(is_pending() & (col("audit_id") != col("_keeper")))
    ).drop("_keeper")


def _mark_failed(
    ledger: DataFrame, where: Column, message: Column, now: datetime
) -> DataFrame:
    num_errors = coalesce("error_count", lit(0)) + 1
    return update_where(
        ledger,
        where,
        run_status=FAILED,
        error_count=num_errors,
        error_message=message,
        update_ts=now,
    )


def _mark_finished(
    ledger: DataFrame, where: Column, status: Column, now: datetime
) -> DataFrame:
    return update_where(
        ledger,
        where,
        processed_flag=FINISHED,
        run_status=status,
        job_end_time=now,
        update_ts=now,
    )
