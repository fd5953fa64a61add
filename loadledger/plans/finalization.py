"""The finalization job: mark pending ledger rows as finished and verify the result."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from loadledger.functions.states import SUCCESS, has_errors
from loadledger.functions.times import resolve_run_time
from loadledger.operators.reconcile import target_count
from loadledger.operators.registration import get_pending_records
from loadledger.operators.reports import recent_status_summary
from loadledger.operators.transitions import finalize
from loadledger.scratch import checkpoint
from loadledger.sources.database import Database
from loadledger.sources.table import (
    PARTITION_COLUMN,
    collect_partition_values,
    to_partition_set,
)


@dataclass(frozen=True)
class FinalizationResult:
    """The result of a finalization run.

    `pending_before` is a snapshot of the finalized rows before the update, and `target_rows` is the target table's row
    count for their items. `recent_summary` aggregates the rows finished within the last hour by status.
    """

    status: str
    finalized_rows: int
    finalized_with_errors: int
    target_rows: int | None
    pending_before: DataFrame
    recent_summary: DataFrame


def finalize_run(
    db: Database,
    batch_no: int | None = None,
    target: str | None = None,
    now: datetime | None = None,
) -> FinalizationResult:
    """Mark all pending rows, or those of one batch, as finished, whether or not they were loaded.

    Succeeds even if no rows are pending. The target row count is informational and does not affect any status.
    """
    now = resolve_run_time(now)
    ledger = db.ledger()
    to_finalize = get_pending_records(
        ledger.read().select("*", ledger.partition_name()), batch_no
    )
    observation = Observation()
    metrics = {
        "rows": count("*"),
        "with_errors": count_if(has_errors()),
        "partitions": collect_partition_values(),
    }
    pending = checkpoint(
        to_finalize.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ).drop(PARTITION_COLUMN)
    )
    finalized_rows, rows_with_errors, partitions = map(observation.get.get, metrics)
    target_rows = target_count(db.read(target), pending).first()[0] if target else None
    if finalized_rows:
        ledger.rewrite_partitions(
            to_partition_set(partitions), lambda df: finalize(df, now, batch_no)
        )
    summary = recent_status_summary(ledger.read(), now, batch_no)
    return FinalizationResult(
        SUCCESS, finalized_rows, rows_with_errors, target_rows, pending, summary
    )
