"""Streaming jobs that consume the ledger's change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from loadledger.functions.quoting import quote_value
from loadledger.operators import change_feed
from loadledger.operators.change_feed import DELETE, INSERT, PREIMAGE
from loadledger.operators.keyed import join_lookup
from loadledger.operators.tallies import BATCH_STATUS, SummarySpec
from loadledger.operators.transitions import BATCH_TIMEOUT_SECONDS
from loadledger.plans.summaries import (
    MICRO_BATCH_COLUMN,
    SEEN_SUFFIX,
    merge_summary_deltas,
    create_summary_table,
    record_unseen_changes,
)
from loadledger.schemas import LEDGER, OVERDUE_ATTEMPTS
from loadledger.scratch import Scratch
from loadledger.sources.database import Database
from loadledger.sources.layouts import by_id_block, by_period
from loadledger.sources.table import Table
from loadledger.streaming.runner import for_each_batch

LATEST_SUFFIX = "_latest"
MARKS_SUFFIX = "_marks"
CLOCK_SUFFIX = "_clock"


def replicate_ledger(
    db: Database, changes: DataFrame, snapshot: DataFrame, replica_name: str
) -> DataStreamWriter:
    """Maintain a replica of the ledger by applying changes to an initial snapshot.

    `<replica_name>_latest` stores the latest change for each row. Deletes are retained as tombstones so that an older
    change can't restore a row, and the `replica_name` view filters them out. Snapshot rows have a null commit version,
    so any change supersedes them.
    """
    table_name = replica_name + LATEST_SUFFIX
    initial_state = snapshot.withColumns(
        {"change_type": lit(INSERT), "commit_version": lit(None).cast("long")}
    )
    latest_table = db.table(table_name).create_from(
        initial_state, by_id_block("audit_id", db.partitions)
    )
    not_deleted = f"change_type != {quote_value(DELETE)}"
    db.create_view(
        replica_name,
        f"SELECT {', '.join(LEDGER.names)} FROM {latest_table.sql_name} WHERE {not_deleted}",
    )

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        db.table(table_name).rewrite(
            batch_df,
            lambda existing: change_feed.get_latest_row_changes(
                existing.unionByName(batch_df)
            ),
        )

    return for_each_batch(
        db,
        changes.filter(~change_feed.has_change_type(PREIMAGE)).drop("commit_ts"),
        process_batch,
    )


def maintain_summary_table(
    db: Database,
    changes: DataFrame,
    snapshot: DataFrame,
    name: str,
    spec: SummarySpec = BATCH_STATUS,
) -> DataStreamWriter:
    """Incrementally maintain a ledger summary table, by default row counts per batch and dashboard status."""
    create_summary_table(db, name, spec, snapshot)
    deltas = spec.deltas(changes)
    return for_each_batch(
        db,
        deltas,
        lambda db, batch_df, batch_id: merge_summary_deltas(
            db, name, spec, batch_df, batch_id
        ),
    )


def alert_on_failures(
    db: Database, changes: DataFrame, alerts_name: str
) -> DataStreamWriter:
    """Maintain a table of failures per hour and step, recomputing each hourly window that receives a new failure."""
    schema = change_feed.aggregate_hourly_alerts(
        db.spark.createDataFrame([], changes.schema)
    ).schema
    db.table(alerts_name).create(schema, by_period("window_start", days=7))

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = db.table(alerts_name + SEEN_SUFFIX)
        windows = (
            record_unseen_changes(seen_table, batch_df, batch_id)
            .select(change_feed.alert_hour())
            .distinct()
        )
        recent_failures = seen_table.read().filter(
            col("commit_ts") >= windows.agg(F.min("window_start")).scalar()
        )
        recomputed = change_feed.aggregate_hourly_alerts(recent_failures).join(
            windows, "window_start", "left_semi"
        )
        db.table(alerts_name).rewrite(
            windows,
            lambda existing: existing.join(
                windows, "window_start", "left_anti"
            ).unionByName(recomputed),
        )

    return for_each_batch(
        db, change_feed.filter_failure_changes(changes), process_batch
    )


def monitor_overdue_attempts(
    db: Database,
    changes: DataFrame,
    overdue_name: str,
    timeout_seconds: int = BATCH_TIMEOUT_SECONDS,
) -> DataStreamWriter:
    """Maintain a table of timed-out attempts, using the feed's latest commit timestamp as the current time.

    Each micro-batch re-evaluates the ledger rows for which it has a start or end event. This retracts an attempt that
    finished on time but whose end event arrived late. It also re-evaluates the rows whose timeout expires between the
    previous feed time and the new one.
    """

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        new_events = change_feed.extract_attempt_events(batch_df).distinct()
        events_table = db.table(overdue_name + MARKS_SUFFIX).create(
            new_events.schema, by_id_block("audit_id", db.partitions)
        )
        events_table.append(new_events)
        previous_ts, current_ts = _advance_clock(
            db.table(overdue_name + CLOCK_SUFFIX), batch_df, batch_id
        )
        timeout = make_dt_interval(secs=lit(timeout_seconds))
        start_ts = col("commit_ts")
        newly_due = events_table.read().filter(
            col("is_start")
            & start_ts.between(previous_ts - timeout, current_ts - timeout)
        )
        with Scratch(db.spark) as scratch:
            ids = scratch.stage(
                new_events.unionByName(newly_due).select("audit_id").distinct()
            )
            history = join_lookup(
                events_table.read_near(ids), ids, "audit_id", "left_semi"
            )
            timed_out = change_feed.find_timed_out_attempts(
                history, current_ts, timeout_seconds
            )
            db.table(overdue_name).rewrite(
                ids,
                lambda existing: join_lookup(
                    existing, ids, "audit_id", "left_anti"
                ).unionByName(timed_out),
            )

    db.table(overdue_name).create(
        OVERDUE_ATTEMPTS, by_id_block("audit_id", db.partitions)
    )
    return for_each_batch(
        db,
        changes.select("audit_id", "run_status", "change_type", "commit_ts"),
        process_batch,
    )


def _advance_clock(
    clock_table: Table, changes: DataFrame, batch_id: int
) -> tuple[Column, Column]:
    """Record a micro-batch's latest commit timestamp and return the feed time before and after that micro-batch."""
    batch_time_df = changes.agg(
        lit(batch_id).cast("long").alias(MICRO_BATCH_COLUMN),
        F.max("commit_ts").alias("feed_time"),
    )
    clock_table.create(batch_time_df.schema).append(batch_time_df)
    micros = unix_micros("feed_time")
    before, after = (
        clock_table.read()
        .agg(F.max(when(col(MICRO_BATCH_COLUMN) < batch_id, micros)), F.max(micros))
        .first()
    )
    return timestamp_micros(lit(before).cast("long")), timestamp_micros(
        lit(after).cast("long")
    )
