"""Monitoring reports for the ledger and batch runs."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import reports
from loadledger.operators.tallies import DAILY_SUMMARY
from loadledger.plans import summaries
from loadledger.plans.setup import SUMMARY_VIEW
from loadledger.queries.stock import (
    BACKUP,
    CHANGE_FEED,
    NOW,
    RESULTS,
    STAGED,
    read_ledger,
    create_sandbox,
    tables,
)
from loadledger.sources.database import CONFIG_TABLE


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and item range of each batch that has pending items."""
    return reports.pending_batches(read_ledger(spark, data_dir))


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count finished and pending rows per batch."""
    return reports.batch_progress(read_ledger(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by processed flag."""
    return reports.flag_counts(read_ledger(spark, data_dir))


def processing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger row counts and record totals by processed flag and status."""
    return reports.processing_summary(read_ledger(spark, data_dir))


def status_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ledger rows and their age by status: in progress, completed, failed or unknown."""
    return reports.status_dashboard(read_ledger(spark, data_dir))


def ledger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ledger's total, finished and pending row counts, and its latest registration."""
    return reports.ledger_health(read_ledger(spark, data_dir))


def config_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the control table's row count and latest entry."""
    return reports.config_health(tables(spark, data_dir).read(CONFIG_TABLE))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that staging cleanup would remove (dry run)."""
    return reports.row_count(tables(spark, data_dir).read(STAGED))


def verify_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the staging target is empty, as it should be between runs."""
    return reports.verify_empty(tables(spark, data_dir).read(STAGED))


def recent_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by status for rows finished in the last hour, with a count of those finished in the last minute."""
    return reports.recent_status_summary(read_ledger(spark, data_dir), NOW)


def recently_finalized_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows finalized in the last minute."""
    return reports.count_recently_finalized(read_ledger(spark, data_dir), NOW)


def expired_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the retention policy would delete (dry run)."""
    return reports.count_expired(read_ledger(spark, data_dir), NOW)


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum processing time."""
    return reports.duration_stats(read_ledger(spark, data_dir))


def failed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed ledger rows with their errors, ordered by start time descending."""
    return reports.failed_items(read_ledger(spark, data_dir))


def latest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent pending ledger rows."""
    return reports.latest_pending(read_ledger(spark, data_dir))


def latest_audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent ledger rows."""
    return reports.latest_audit_records(read_ledger(spark, data_dir))


def top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent error messages."""
    return reports.top_errors(read_ledger(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batches, failures, items and outcome of each logged run."""
    return reports.run_summary(tables(spark, data_dir).read(RESULTS))


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed batches of every logged run, with their errors."""
    return reports.batch_outcomes(
        tables(spark, data_dir).read(RESULTS), failed_only=True
    )


def daily_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger totals by registration date, flag and status, and register them as a temp view of the same name."""
    reports.daily_audit_summary(read_ledger(spark, data_dir)).createOrReplaceTempView(
        SUMMARY_VIEW
    )
    return spark.table(SUMMARY_VIEW)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily summary table from the ledger backup, merge in the change feed and return the result."""
    db = create_sandbox(spark, data_dir)
    table_name = "daily_summary"
    summaries.create_summary_table(db, table_name, DAILY_SUMMARY, db.read(BACKUP))
    summaries.refresh_summary_table(db, table_name, DAILY_SUMMARY, db.read(CHANGE_FEED))
    return summaries.read_summary_table(db, table_name)
