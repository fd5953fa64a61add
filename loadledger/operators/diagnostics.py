"""Ledger diagnostics for failures, delays and backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from loadledger.functions.states import (
    FAILED,
    SUCCESS,
    has_status,
    is_finished,
    is_pending,
    has_failed_or_retried,
)
from loadledger.functions.text import error_signature
from loadledger.functions.times import (
    explode_date_range,
    seconds_between,
    utc_date,
    utc_week_start,
)
from loadledger.operators.keyed import greatest_per_key, join_lookup
from loadledger.operators.ordered import OrderedRows, min_before, sum_before
from loadledger.operators.registration import get_item_ids
from loadledger.schemas import ITEM

# The rank error of an approximate percentile is at most 1/2000 of the group's row count.
PERCENTILE_ACCURACY = 2000


def acceptance_check(ledger: DataFrame) -> DataFrame:
    """Return an acceptance verdict for each item, based on its latest registration.

    An item is 'passed' only if it finished successfully with no errors and both counts recorded. A finished row that
    neither meets these criteria nor shows any sign of failure is 'unproven'.
    """
    has_counts = isnotnull("source_count") & isnotnull("target_count")
    verdict = (
        when(has_failed_or_retried() | (col("error_message") != ""), "failed")
        .when(is_pending(), "pending")
        .when(
            is_finished()
            & has_status(SUCCESS)
            & (col("error_count") == 0)
            & has_counts,
            "passed",
        )
        .otherwise("unproven")
    )
    difference = col("source_count") - col("target_count")
    verdicts = ledger.select(
        ITEM, "audit_id", verdict.alias("verdict"), difference.alias("count_difference")
    )
    latest = greatest_per_key(verdicts, [ITEM], ["audit_id"], count_as="registrations")
    return latest.select(
        ITEM, "audit_id", "registrations", "verdict", "count_difference"
    )


def error_trends(ledger: DataFrame) -> DataFrame:
    """Compute each step's failure rate by UTC start date, daily and over a rolling window of seven calendar days."""
    daily = (
        ledger.filter(isnotnull("job_start_time"))
        .groupBy("notebook_name", utc_date("job_start_time").alias("run_date"))
        .agg(
            count("*").alias("started_rows"),
            count_if(has_failed_or_retried()).alias("failed_rows"),
        )
    )
    window_7d = (
        Window.partitionBy("notebook_name")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumns(
        {
            "failure_rate": col("failed_rows") / col("started_rows"),
            "failure_rate_7d": F.sum("failed_rows").over(window_7d)
            / F.sum("started_rows").over(window_7d),
        }
    )


def error_signatures(ledger: DataFrame) -> DataFrame:
    """Count rows, messages and items per error signature, ignoring differences in numbers, case and whitespace."""
    return (
        ledger.filter(isnotnull("error_message"))
        .withColumn("signature", error_signature("error_message"))
        .groupBy("signature")
        .agg(
            count("*").alias("occurrence_count"),
            count_distinct("error_message").alias("message_count"),
            count_distinct(ITEM).alias("item_count"),
            F.max("update_ts").alias("last_occurrence"),
        )
    )


def time_to_recovery(ledger: DataFrame) -> DataFrame:
    """For each registration that finished as failed, return its item's next successful load and the recovery time."""
    finished = ledger.filter(
        is_finished() & isnotnull("job_end_time") & has_status(FAILED, SUCCESS)
    )
    outcomes = finished.select(
        "audit_id", ITEM, "job_end_time", has_status(SUCCESS).alias("loaded")
    )
    failed_item_outcomes = join_lookup(
        outcomes, get_item_ids(finished.filter(has_status(FAILED))), ITEM, "left_semi"
    )
    # Sort newest first, with failures before successes on ties, so only strictly later successes precede a failure.
    newest_first = OrderedRows.of(
        failed_item_outcomes,
        by=[ITEM],
        order=[desc("job_end_time"), "loaded", "audit_id"],
    )
    matched = newest_first.running(
        recovery=min_before(when(col("loaded"), struct("job_end_time", "audit_id")))
    ).rows
    return matched.filter(~col("loaded")).select(
        "audit_id",
        ITEM,
        col("job_end_time").alias("failed_ts"),
        col("recovery.audit_id").alias("recovery_audit_id"),
        seconds_between("job_end_time", "recovery.job_end_time").alias(
            "recovery_seconds"
        ),
    )


def daily_backlog(ledger: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count opened, closed and outstanding registrations per UTC day in a range, including days with no activity."""
    open_date = coalesce(
        utc_date("create_ts"), utc_date("job_start_time"), utc_date("update_ts")
    )
    close_date = when(is_finished(), greatest(utc_date("job_end_time"), open_date))
    spans = (
        ledger.filter(
            (is_pending() | (is_finished() & isnotnull("job_end_time")))
            & open_date.isNotNull()
        )
        .groupBy(open_date.alias("opens"), close_date.alias("closes"))
        .count()
    )
    deltas = spans.selectExpr(
        "stack(2, opens, count, 0L, closes, 0L, count) AS (backlog_date, opened, closed)"
    )
    date_spine = ledger.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date), lit(0), lit(0)
    )
    daily = (
        deltas.filter(col("backlog_date") <= end_date)
        .union(date_spine)
        .groupBy("backlog_date")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # The unpartitioned window only processes one row per calendar day, regardless of ledger size.
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("backlog_date"))
    return daily.withColumn("backlog", backlog).filter(
        col("backlog_date") >= start_date
    )


def _duration() -> Column:
    return seconds_between("job_start_time", "job_end_time")


def notebook_performance(ledger: DataFrame) -> DataFrame:
    """Compute the exact median and p95 duration, throughput and peak concurrency of each processing step."""
    runs = ledger.filter(col("job_end_time") > col("job_start_time"))
    return join_lookup(
        _compute_step_performance(runs),
        _compute_peak_concurrency(runs),
        "notebook_name",
        null_safe=True,
    )


def _compute_step_performance(runs: DataFrame) -> DataFrame:
    histogram = runs.groupBy("notebook_name", _duration().alias("seconds")).agg(
        count("*").alias("runs"),
        count("source_count").alias("counted_runs"),
        F.sum("source_count").alias("rows"),
    )
    # The window processes one row per distinct duration in whole seconds, not one per run.
    cumulative_window = Window.partitionBy("notebook_name").orderBy("seconds")
    step_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_count = F.sum("runs")
    ranked = histogram.withColumns(
        {
            "reached": run_count.over(cumulative_window),
            "total": run_count.over(step_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("total") * percent, col("seconds"))
        )

    return ranked.groupBy("notebook_name").agg(
        run_count.alias("run_count"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        try_divide(F.sum("rows"), F.sum(col("seconds") * col("counted_runs"))).alias(
            "rows_per_second"
        ),
    )


def _compute_peak_concurrency(runs: DataFrame) -> DataFrame:
    deltas = (
        runs.selectExpr(
            "notebook_name",
            "stack(2, job_start_time, 1, job_end_time, -1) AS (moment, move)",
        )
        .groupBy("notebook_name", "moment")
        .agg(F.sum("move").alias("move"))
    )
    concurrency = (
        OrderedRows.of(deltas, by=["notebook_name"], order=["moment"])
        .running(busy=sum_before("move"))
        .rows
    )
    return concurrency.groupBy("notebook_name").agg(
        F.max(col("busy") + col("move")).alias("peak_parallel")
    )


def approx_duration_percentiles(ledger: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per step and UTC week, using sketches pre-aggregated within each task."""
    estimates = percentile_approx(_duration(), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        ledger.filter(col("job_end_time") >= col("job_start_time"))
        .groupBy("notebook_name", utc_week_start("job_start_time").alias("week_start"))
        .agg(
            count("*").alias("run_count"),
            estimates[0].alias("p50_seconds"),
            estimates[1].alias("p90_seconds"),
            estimates[2].alias("p99_seconds"),
        )
    )
