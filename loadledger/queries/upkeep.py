"""Queries for individual ledger maintenance operations and ledger history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadledger.functions.states import is_pending
from loadledger.functions.times import seconds_between
from loadledger.operators.change_feed import diff_snapshots, version_history
from loadledger.operators.transitions import has_timed_out
from loadledger.plans import history, upkeep
from loadledger.queries.stock import (
    BACKUP,
    CHANGE_FEED,
    FINAL,
    NOW,
    RESULTS,
    SOURCE,
    STEP_NAME,
    create_sandbox,
    tables,
)
from loadledger.schemas import ITEM
from loadledger.sources.database import LEDGER_TABLE

RESTORE_POINT = datetime(2025, 3, 1, 4, 30, tzinfo=UTC)


def mark_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark pending batches as running, skipping those already running, and return the ledger."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.mark_running(db, STEP_NAME, NOW)
    return db.read(LEDGER_TABLE)


def record_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the logged batch failures in the ledger and return it."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.record_failures(db, db.read(RESULTS), NOW)
    return db.read(LEDGER_TABLE)


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update pending rows with their items' source and target counts and return the ledger."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.record_counts(db, SOURCE, FINAL, NOW)
    return db.read(LEDGER_TABLE)


def reset_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset all finished rows to pending and return the ledger."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.reset_processed(db)
    return db.read(LEDGER_TABLE)


def purge_expired_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete finished rows older than 30 days and return the ledger."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.purge_expired(db, now=NOW)
    return db.read(LEDGER_TABLE)


def fail_timed_out_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark rows running for over an hour as failed, and return the updated rows with their elapsed time."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.fail_timed_out(db, now=NOW)
    timed_out = db.folder.read(LEDGER_TABLE).filter(has_timed_out(NOW))
    return (
        db.read(LEDGER_TABLE)
        .join(timed_out, "audit_id", "left_semi")
        .select(
            "audit_id",
            ITEM,
            "batch_no",
            "processed_flag",
            "run_status",
            "error_count",
            "error_message",
            "update_ts",
            seconds_between("job_start_time", lit(NOW)).alias("running_seconds"),
        )
    )


def collapse_pending_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending rows by item, and return each remaining row with its removed duplicate count."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    removed = upkeep.deduplicate_pending_rows(db).drop(ITEM)
    deduped = (
        db.read(LEDGER_TABLE)
        .filter(is_pending())
        .join(removed, "audit_id", "left")
        .fillna({"removed_rows": 0})
    )
    return deduped.select(ITEM, "audit_id", "batch_no", "run_status", "removed_rows")


def diff_ledger_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level changes between the ledger backup and the current ledger."""
    folder = tables(spark, data_dir)
    return diff_snapshots(folder.read(BACKUP), folder.read(LEDGER_TABLE), ["audit_id"])


def ledger_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger as of 04:30 UTC on 1 March 2025, restored from its backup and change feed."""
    db = create_sandbox(spark, data_dir)
    restored_table = "restored_ledger"
    history.restore_ledger(db, BACKUP, CHANGE_FEED, RESTORE_POINT, restored_table)
    return db.read(restored_table)


def publish_ledger_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the change feed, which is a day behind, with the current ledger and return the appended changes."""
    db = create_sandbox(spark, data_dir, CHANGE_FEED)
    result = history.publish_changes(db, BACKUP, CHANGE_FEED, NOW)
    return db.read(CHANGE_FEED).filter(col("commit_version") == result.commit_version)


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each committed ledger version, latest first, to help choose a restore point."""
    return version_history(tables(spark, data_dir).read(CHANGE_FEED))
