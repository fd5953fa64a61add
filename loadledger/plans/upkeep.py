"""Standalone operations on the ledger table: the stages of a manual load, and maintenance jobs.

Unless noted otherwise, each job returns the number of ledger rows that it updated or deleted.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from loadledger.functions.states import is_finished, is_pending, is_queued
from loadledger.functions.times import resolve_run_time
from loadledger.operators import batching, transitions
from loadledger.operators.keyed import join_lookup
from loadledger.operators.reconcile import reconcile_counts
from loadledger.operators.transitions import BATCH_TIMEOUT_SECONDS, RETENTION_DAYS
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch, checkpoint
from loadledger.sources.database import Database


def assign_batches(db: Database, batch_size: int, target: str | None = None) -> int:
    """Assign a batch to every unbatched pending row. Pass `target` to avoid reusing batch numbers already in it."""
    ledger = db.ledger()
    max_batch_no = batching.get_max_batch_no(
        ledger.read(), *([db.read(target)] if target else [])
    )
    batch_plan = batching.plan_batches(ledger.read(), batch_size, after=max_batch_no)
    return ledger.update_matching(
        is_pending() & isnull("batch_no"),
        lambda df: batching.assign_batches(df, batch_plan),
    )


def mark_running(db: Database, step_name: str, now: datetime | None = None) -> int:
    """Mark pending batches as running, skipping those that already are."""
    ledger = db.ledger()
    with Scratch(db.spark) as scratch:
        idle_batches_df = scratch.stage(transitions.get_idle_batches(ledger.read()))
        affected_df = join_lookup(
            ledger.read().filter(is_queued()), idle_batches_df, "batch_no", "left_semi"
        )
        return ledger.rewrite(
            affected_df,
            lambda df: transitions.mark_running(
                df, idle_batches_df, resolve_run_time(now), step_name
            ),
        )


def record_failures(
    db: Database, results_df: DataFrame, now: datetime | None = None
) -> int:
    """Record a failed attempt on the pending rows of each batch whose latest result is a failure."""
    ledger = db.ledger()
    failures_df = transitions.get_latest_failures(results_df)
    affected_df = join_lookup(
        ledger.read().filter(is_queued()), failures_df, "batch_no", "left_semi"
    )
    return ledger.rewrite(
        affected_df,
        lambda df: transitions.apply_batch_results(
            df, failures_df, resolve_run_time(now)
        ),
    )


def record_counts(
    db: Database, source: str, target: str, now: datetime | None = None
) -> int:
    """Update pending ledger rows with their item's source and target row counts."""
    ledger = db.ledger()
    counts_df = reconcile_counts(db.read(source), db.read(target), ledger.read())
    return ledger.update_matching(
        is_pending(),
        lambda df: transitions.update_counts(df, counts_df, resolve_run_time(now)),
    )


def reset_processed(db: Database) -> int:
    """Reset all finished rows to pending, so that the next run performs a full reload."""
    return db.ledger().update(is_finished(), transitions.reopen)


def fail_timed_out(
    db: Database,
    timeout_seconds: int = BATCH_TIMEOUT_SECONDS,
    now: datetime | None = None,
) -> int:
    """Mark rows that have been running longer than the timeout as failed. They stay pending."""
    now = resolve_run_time(now)
    timed_out = transitions.has_timed_out(now, timeout_seconds)
    return db.ledger().update(
        timed_out, lambda df: transitions.fail_timed_out(df, now, timeout_seconds)
    )


def deduplicate_pending_rows(db: Database) -> DataFrame:
    """Keep one pending row per item. Return the items that had duplicates, with the retained ID and `removed_rows`."""
    ledger = db.ledger()
    survivors_df = checkpoint(
        transitions.select_pending_survivors(ledger.read()).filter(
            col("removed_rows") > 0
        )
    )
    duplicates_df = join_lookup(
        ledger.read().filter(is_pending()), survivors_df, ITEM, "left_semi"
    )
    ledger.rewrite(
        duplicates_df, lambda df: transitions.deduplicate_pending(df, survivors_df)
    )
    return survivors_df


def purge_expired(
    db: Database, retention_days: int = RETENTION_DAYS, now: datetime | None = None
) -> int:
    """Delete finished rows last updated more than `retention_days` ago.

    Incremental registration treats a purged item as new, so ledger retention should exceed source retention.
    """
    return db.ledger().delete(
        transitions.has_expired(resolve_run_time(now), retention_days)
    )


def compact_ledger(db: Database) -> None:
    """Compact the ledger, sorting by item so that item lookups can skip most files."""
    db.ledger().compact([ITEM, "audit_id"])
