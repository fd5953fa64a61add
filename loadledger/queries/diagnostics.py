"""Diagnostic queries for load failures, latency and source volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import diagnostics, volume
from loadledger.operators.change_feed import state_transitions
from loadledger.queries.stock import (
    ARRIVAL_COLUMN,
    CHANGE_FEED,
    FIRST_DAY,
    NOW,
    SOURCE,
    read_ledger,
    tables,
)


def acceptance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each item's latest registration as passed, failed, pending or inconclusive."""
    return diagnostics.acceptance_check(read_ledger(spark, data_dir))


def error_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processing step's daily failure rate and its seven-day trend."""
    return diagnostics.error_trends(read_ledger(spark, data_dir))


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group error messages after normalizing numbers, case and whitespace."""
    return diagnostics.error_signatures(read_ledger(spark, data_dir))


def time_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed registration, return the item's next successful load and the time to recovery."""
    return diagnostics.time_to_recovery(read_ledger(spark, data_dir))


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and outstanding registrations for each day since loading began."""
    return diagnostics.daily_backlog(
        read_ledger(spark, data_dir), FIRST_DAY, NOW.date()
    )


def notebook_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and tail durations, throughput and peak concurrency for each processing step."""
    return diagnostics.notebook_performance(read_ledger(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per processing step and week."""
    return diagnostics.approx_duration_percentiles(read_ledger(spark, data_dir))


def state_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state transitions in the ledger's change feed and whether the lifecycle allows each one."""
    return state_transitions(tables(spark, data_dir).read(CHANGE_FEED))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: items that account for at least 1% of source rows and would skew their batch."""
    return volume.find_heavy_hitters(tables(spark, data_dir).read(SOURCE))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each depot's daily row count for the last 28 full days against its day-of-week baseline."""
    start_date = NOW.date() - timedelta(days=28)
    end_date = NOW.date() - timedelta(days=1)
    return volume.detect_volume_anomalies(
        tables(spark, data_dir).read(SOURCE),
        "depot",
        ARRIVAL_COLUMN,
        start_date,
        end_date,
    )


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items and stock positions per arrival day, and positions over a rolling seven-day window."""
    estimates_df = volume.approx_daily_distinct(
        tables(spark, data_dir).read(SOURCE), "stock_id", ARRIVAL_COLUMN
    )
    return estimates_df.withColumnsRenamed(
        {"key_count": "stock_count", "key_count_7d": "stock_count_7d"}
    )
