"""Build the ledger's change feed from two snapshots, and derive state and history from a feed.

A feed may contain duplicate and out-of-order changes. Rows with the same `CHANGE_KEY` are duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from loadledger.functions.states import (
    COMPLETED_WITH_ERRORS,
    FAILED,
    FINISHED,
    PENDING,
    RUNNING,
    SUCCESS,
    has_status,
    null_as_false,
    is_pending,
)
from loadledger.functions.times import exceeds_duration, period_start
from loadledger.operators.keyed import greatest_per_key
from loadledger.operators.ordered import OrderedRows, min_before
from loadledger.schemas import ITEM

# Values of change_type.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

CHANGE_KEY = ["audit_id", "commit_version", "change_type"]


def has_change_type(*change_types: str) -> Column:
    """Return a predicate that matches changes of the given types."""
    return col("change_type").isin(*change_types)


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the change feed between two snapshots of a table. Keys must be unique and non-null."""
    columns = before.columns
    old, new = col("_old"), col("_new")
    joined = before.select(*keys, struct(*columns).alias("_old")).join(
        after.select(*keys, struct(*columns).alias("_new")), list(keys), "full"
    )

    def build_change(row: Column, change_type: str) -> Column:
        return struct(row.alias("row"), lit(change_type).alias("change_type"))

    row_changes = (
        when(old.isNull(), array(build_change(new, INSERT)))
        .when(new.isNull(), array(build_change(old, DELETE)))
        .otherwise(array(build_change(old, PREIMAGE), build_change(new, POSTIMAGE)))
    )
    return (
        joined.filter(~old.eqNullSafe(new))
        .select(inline(row_changes))
        .select("row.*", "change_type")
    )


def get_latest_row_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each row. Within a version, the precedence is delete, then update, then insert."""
    precedence = [INSERT, POSTIMAGE, DELETE]
    order = ["commit_version", array_position(lit(precedence), col("change_type"))]
    return greatest_per_key(
        changes.filter(has_change_type(*precedence)), ["audit_id"], order
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to a snapshot. Changes may refer to rows that are not in the snapshot."""
    latest_changes = get_latest_row_changes(changes)
    upserts = latest_changes.filter(~has_change_type(DELETE)).select(snapshot.columns)
    return snapshot.join(latest_changes, "audit_id", "left_anti").unionByName(upserts)


def version_history(changes: DataFrame) -> DataFrame:
    """Count the rows inserted, updated and deleted in each ledger version, latest version first."""
    return (
        changes.select(*CHANGE_KEY, "commit_ts")
        .distinct()
        .groupBy("commit_version")
        .agg(
            F.max("commit_ts").alias("commit_ts"),
            count_if(has_change_type(INSERT)).alias("inserted_rows"),
            count_if(has_change_type(POSTIMAGE)).alias("updated_rows"),
            count_if(has_change_type(DELETE)).alias("deleted_rows"),
        )
        .orderBy(desc("commit_version"))
    )


def state_transitions(changes: DataFrame) -> DataFrame:
    """Count updates per state transition and flag the transitions that the documented lifecycle allows."""
    state = struct(
        col("processed_flag").alias("flag"), col("run_status").alias("status")
    )
    updates = (
        changes.filter(has_change_type(PREIMAGE, POSTIMAGE))
        .groupBy("audit_id", "commit_version")
        .agg(
            F.max(when(has_change_type(PREIMAGE), state)).alias("old"),
            F.max(when(has_change_type(POSTIMAGE), state)).alias("new"),
            F.max(when(has_change_type(POSTIMAGE), col(ITEM))).alias(ITEM),
        )
        .filter(isnotnull("old") & isnotnull("new"))
    )
    return (
        updates.groupBy(
            col("old.flag").alias("from_flag"),
            col("old.status").alias("from_status"),
            col("new.flag").alias("to_flag"),
            col("new.status").alias("to_status"),
        )
        .agg(count("*").alias("update_count"), count_distinct(ITEM).alias("item_count"))
        .withColumn("documented", _is_valid_transition())
    )


def _is_valid_transition() -> Column:
    from_status = col("from_status")
    to_status = col("to_status")
    was_pending = col("from_flag") == PENDING
    now_pending = col("to_flag") == PENDING
    is_start = (
        now_pending
        & (from_status.isNull() | (from_status == FAILED))
        & (to_status == RUNNING)
    )
    is_failure = now_pending & (from_status == RUNNING) & (to_status == FAILED)
    is_end = from_status.isin(RUNNING, FAILED) & to_status.isin(
        SUCCESS, FAILED, COMPLETED_WITH_ERRORS
    )
    is_reopen = (col("from_flag") == FINISHED) & now_pending
    return null_as_false(
        (
            was_pending
            & (is_start | is_failure | (is_end & (col("to_flag") == FINISHED)))
        )
        | is_reopen
    )


def filter_failure_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that leave a row failed and pending retry."""
    failures = changes.filter(
        has_change_type(INSERT, POSTIMAGE) & is_pending() & has_status(FAILED)
    )
    return failures.select(*CHANGE_KEY, ITEM, "notebook_name", "commit_ts")


def alert_hour() -> Column:
    """Return the commit timestamp truncated to the UTC hour."""
    return period_start("commit_ts", 3600).alias("window_start")


def aggregate_hourly_alerts(failures: DataFrame) -> DataFrame:
    """Aggregate already deduplicated failures by hour and processing step."""
    return failures.groupBy(alert_hour(), "notebook_name").agg(
        count("*").alias("failure_count"),
        count_distinct(ITEM).alias("item_count"),
        F.min("commit_ts").alias("first_failure_ts"),
        F.max("commit_ts").alias("last_failure_ts"),
    )


def extract_attempt_events(changes: DataFrame) -> DataFrame:
    """Extract the events where a row started running (`is_start`) or was observed to be no longer running."""
    is_start = null_as_false(has_change_type(INSERT, POSTIMAGE) & has_status(RUNNING))
    events = changes.filter(is_start | has_change_type(POSTIMAGE, DELETE))
    return events.select("audit_id", "commit_ts", is_start.alias("is_start"))


def find_timed_out_attempts(
    events: DataFrame, feed_time: Column, timeout_seconds: int
) -> DataFrame:
    """Find attempts that ended after their timeout, or are still running past it as of `feed_time`."""
    # Sort newest first, with ends before starts on ties, so each start is preceded by all ends at or after it.
    newest_first = OrderedRows.of(
        events.distinct(), by=["audit_id"], order=[desc("commit_ts"), "is_start"]
    )
    matched = newest_first.running(
        ended_ts=min_before(when(~col("is_start"), col("commit_ts")))
    ).rows
    attempts = matched.filter("is_start").select(
        "audit_id", col("commit_ts").alias("started_ts"), "ended_ts"
    )
    return attempts.filter(
        exceeds_duration("started_ts", coalesce("ended_ts", feed_time), timeout_seconds)
    )
