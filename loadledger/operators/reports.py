"""Operational reports on the ledger, the control table and the batch result log.

Null grouping keys form their own group, and a sum over no values is null rather than 0.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    when,
)

from loadledger.functions.states import (
    FAILED,
    PARTIAL_SUCCESS,
    SUCCESS,
    dashboard_status,
    has_errors,
    has_status,
    null_as_false,
    in_batch,
    is_finished,
    is_pending,
    is_queued,
)
from loadledger.functions.times import seconds_between, utc_date_sql
from loadledger.operators.transitions import RETENTION_DAYS, has_expired
from loadledger.schemas import ITEM

# Maps each report column to the ledger column that it sums.
RECORD_TOTALS = {
    "total_source_records": "source_count",
    "total_target_records": "target_count",
    "total_errors": "error_count",
}


def _record_count() -> Column:
    return F.count("*").alias("record_count")


def _finished_since(cutoff: datetime) -> Column:
    return is_finished() & (col("update_ts") >= cutoff)


def row_count(df: DataFrame) -> DataFrame:
    """Return one row with the table's `record_count`."""
    return df.agg(_record_count())


def verify_empty(df: DataFrame) -> DataFrame:
    """Return one row with an `is_empty` flag for the table."""
    return df.limit(1).agg((F.count("*") == 0).alias("is_empty"))


def config_health(config: DataFrame) -> DataFrame:
    """Return one row with the control table's row count and latest `create_ts`."""
    return config.agg(_record_count(), F.max("create_ts").alias("latest_record"))


def ledger_health(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's total, finished and pending row counts and latest `create_ts`."""
    return ledger.agg(
        _record_count(),
        F.sum(null_as_false(is_finished()).cast("long")).alias("processed_count"),
        F.sum(null_as_false(is_pending()).cast("long")).alias("pending_count"),
        F.max("create_ts").alias("latest_record"),
    )


def flag_counts(ledger: DataFrame) -> DataFrame:
    """Count rows per `processed_flag`, as a quick check for remaining work."""
    return ledger.groupBy("processed_flag").agg(_record_count())


def processing_summary(ledger: DataFrame) -> DataFrame:
    """Return row counts and source and target totals per flag and status."""
    return ledger.groupBy("processed_flag", "run_status").agg(
        _record_count(),
        F.sum("source_count").alias("total_source"),
        F.sum("target_count").alias("total_target"),
    )


def status_dashboard(ledger: DataFrame) -> DataFrame:
    """Return the row count and timestamp range per flag and status. Several groups may share a status label."""
    return ledger.groupBy("processed_flag", "run_status").agg(
        dashboard_status().alias("status"),
        _record_count(),
        F.min("create_ts").alias("oldest"),
        F.max("update_ts").alias("newest"),
    )


def daily_summary_sql(ledger: str) -> str:
    """Build the daily summary SQL for the named relation, so that a view and a DataFrame share one definition."""
    columns = [
        f"{utc_date_sql('create_ts')} AS audit_date, processed_flag, run_status, count(*) AS record_count",
        *(f"sum({column}) AS {alias}" for alias, column in RECORD_TOTALS.items()),
        "min(job_start_time) AS earliest_start, max(job_end_time) AS latest_end",
    ]
    return (
        f"SELECT {', '.join(columns)} FROM {ledger} GROUP BY ALL ORDER BY 1 DESC, 2, 3"
    )


def daily_audit_summary(ledger: DataFrame) -> DataFrame:
    """Return row counts, totals and run time ranges per UTC registration date, flag and status, latest date first."""
    return ledger.sparkSession.sql(daily_summary_sql("{ledger}"), ledger=ledger)


def pending_batches(ledger: DataFrame) -> DataFrame:
    """Return the pending row count and item ID range of each batch with pending rows."""
    return (
        ledger.filter(is_queued())
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("item_count"),
            F.min(ITEM).alias("first_item_id"),
            F.max(ITEM).alias("last_item_id"),
        )
        .orderBy("batch_no")
    )


def batch_progress(ledger: DataFrame) -> DataFrame:
    """Count finished and pending rows per batch, listing unbatched rows first."""
    return (
        ledger.groupBy("batch_no")
        .agg(
            F.count("*").alias("total_items"),
            count_if(is_finished()).alias("processed"),
            count_if(is_pending()).alias("pending"),
            F.max("update_ts").alias("last_update"),
        )
        .orderBy("batch_no")
    )


def count_recently_finalized(ledger: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the number of finished rows updated in the last minute."""
    return ledger.filter(_finished_since(now - timedelta(minutes=1))).agg(
        F.count("*").alias("updated_count")
    )


def recent_status_summary(
    ledger: DataFrame, now: datetime, batch_no: int | None = None
) -> DataFrame:
    """Return totals per status for finished rows updated in the last hour, optionally for one batch."""
    return (
        ledger.filter(_finished_since(now - timedelta(hours=1)) & in_batch(batch_no))
        .groupBy("run_status")
        .agg(
            _record_count(),
            *[F.sum(column).alias(alias) for alias, column in RECORD_TOTALS.items()],
            count_if(_finished_since(now - timedelta(minutes=1))).alias(
                "last_minute_count"
            ),
        )
    )


def count_expired(
    ledger: DataFrame, now: datetime, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Return one row with the number of rows that the retention policy would delete."""
    return ledger.filter(has_expired(now, retention_days)).agg(
        F.count("*").alias("old_count")
    )


def duration_stats(ledger: DataFrame) -> DataFrame:
    """Return one row with the average, minimum and maximum of the job durations, each measured in whole seconds."""
    return ledger.select(
        seconds_between("job_start_time", "job_end_time").alias("seconds")
    ).agg(
        avg("seconds").alias("avg_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def failed_items(ledger: DataFrame) -> DataFrame:
    """Return all failed rows, pending or finished, most recently started first."""
    return (
        ledger.filter(has_status(FAILED))
        .select(
            "audit_id",
            ITEM,
            "run_status",
            "error_count",
            "error_message",
            "job_start_time",
            "job_end_time",
        )
        .orderBy(desc_nulls_last("job_start_time"), desc("audit_id"))
    )


def _get_latest_rows(ledger: DataFrame, count: int) -> DataFrame:
    return ledger.orderBy(desc_nulls_last("create_ts"), desc("audit_id")).limit(count)


def latest_pending(ledger: DataFrame, count: int = 10) -> DataFrame:
    """Return the most recently registered pending rows."""
    return _get_latest_rows(ledger.filter(is_pending()), count)


def latest_audit_records(ledger: DataFrame, count: int = 20) -> DataFrame:
    """Return the status, job times and counts of the most recently registered rows."""
    return _get_latest_rows(ledger, count).drop(
        "error_message", "batch_no", "notebook_name", "create_ts", "update_ts"
    )


def top_errors(ledger: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent messages among rows with errors, and when each last occurred."""
    return (
        ledger.filter(has_errors())
        .groupBy("error_message")
        .agg(
            F.count("*").alias("occurrence_count"),
            F.max("update_ts").alias("last_occurrence"),
        )
        .orderBy(desc("occurrence_count"), asc_nulls_first("error_message"))
        .limit(count)
    )


def run_summary_aggregates() -> list[Column]:
    """Return aggregates over batch results. The status is PARTIAL_SUCCESS if any failed, else SUCCESS even if empty."""
    failed_count = count_if(~col("success"))
    return [
        F.count("*").alias("total_batches"),
        count_if("success").alias("successful_batches"),
        failed_count.alias("failed_batches"),
        coalesce(F.sum("item_count"), lit(0)).alias("total_items"),
        when(failed_count > 0, PARTIAL_SUCCESS).otherwise(SUCCESS).alias("status"),
    ]


def run_summary(results: DataFrame) -> DataFrame:
    """Return batch counts, item totals and status per run, ignoring duplicate results."""
    return results.distinct().groupBy("run_id").agg(*run_summary_aggregates())


def batch_outcomes(results: DataFrame, failed_only: bool = False) -> DataFrame:
    """Return the distinct batch results, optionally only failures, ordered by run and batch."""
    filtered = results.filter(~col("success")) if failed_only else results
    return filtered.distinct().orderBy("run_id", "batch_no")
