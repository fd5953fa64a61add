"""Idempotent jobs that repair a permanent target after failures, late-arriving data and duplicate loads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadledger.functions.states import (
    FAILED,
    PERMANENT,
    SKIPPED,
    SUCCESS,
    has_status,
    is_finished,
    is_pending,
)
from loadledger.functions.times import resolve_run_time, seconds_between
from loadledger.operators import transitions
from loadledger.operators.batching import get_queued_batches, get_replay_rows
from loadledger.operators.keyed import greatest_per_key, join_lookup
from loadledger.operators.lookup import Lookup
from loadledger.operators.reconcile import (
    find_late_records,
    find_duplicate_keys,
    with_row_count,
)
from loadledger.plans.steps import Step, apply_step_or_raise, describe_error
from loadledger.plans.targets import require_no_column_conflict, prepare_target
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch, checkpoint
from loadledger.sources.database import Database
from loadledger.sources.layouts import BY_BATCH

COPIES_SUFFIX = "_copies"


@dataclass(frozen=True)
class ReloadResult:
    """The number of failed ledger rows that were reset, and how many of those were reloaded."""

    reset_rows: int = 0
    reloaded_rows: int = 0


@dataclass(frozen=True)
class CompactionResult:
    """The outcome of a compaction, with the number of non-empty files before and after, where available."""

    status: str
    files_before: int | None = None
    files_after: int | None = None
    message: str = ""


def reset_and_reload(
    db: Database,
    source: str,
    target: str,
    step: Step | None = None,
    now: datetime | None = None,
) -> ReloadResult:
    """Reset the ledger rows that finished as failed and reload only their items, regardless of batch.

    If an item is no longer in the source, its ledger rows stay pending and failed, and its target rows are kept. If
    the job is interrupted, the reset rows remain pending and the next audited load picks them up.
    """
    now = resolve_run_time(now)
    ledger = db.ledger()
    target_table = db.table(target)
    source_df = require_no_column_conflict(db.read(source))
    is_terminal_failure = is_finished() & has_status(FAILED)
    with Scratch(db.spark) as scratch:
        failed_df, reset_count = scratch.stage_counted(
            ledger.read().filter(is_terminal_failure)
        )
        if not reset_count:
            return ReloadResult()
        ledger.rewrite(
            failed_df, lambda df: transitions.reopen(df, is_terminal_failure)
        )

        item_batches_df = failed_df.groupBy(ITEM).agg(
            F.min("batch_no").alias("batch_no")
        )
        items_df, item_count = scratch.stage_counted(
            with_row_count(item_batches_df, source_df, "source_count").filter(
                "source_count > 0"
            )
        )
        output_df = apply_step_or_raise(
            step,
            Lookup(items_df.select(ITEM, "batch_no"), [ITEM], item_count).attach_to(
                source_df
            ),
        )
        target_table.replace(
            items_df.select(ITEM),
            scratch.stage(prepare_target(db, target_table, PERMANENT, output_df, now)),
        )

        counts_df = with_row_count(items_df, target_table.read(), "target_count")
        reloaded_df = transitions.reopen(
            join_lookup(failed_df, items_df, ITEM, "left_semi")
        )
        reconciled_df = transitions.update_counts(reloaded_df, counts_df, now)
        updates = Lookup.stage(
            scratch,
            transitions.mark_loaded(reconciled_df, is_pending(), now),
            ["audit_id"],
        )
        ledger.rewrite(
            updates.rows, lambda df: updates.others(df).unionByName(updates.rows)
        )
        return ReloadResult(reset_count, updates.size)


def replay_batches(
    db: Database,
    source: str,
    target: str,
    step: Step | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Reload all items of every batch that has a pending ledger row, and return those batches.

    A replayed batch replaces all target rows with its batch number, even if it is now empty. Partitions without a
    replayed batch are not rewritten.
    """
    ledger_df = db.read_settled(db.ledger_name)
    target_table = db.table(target)
    batches_df = checkpoint(get_queued_batches(ledger_df).select("batch_no"))
    output_df = apply_step_or_raise(
        step,
        get_replay_rows(
            require_no_column_conflict(db.read(source)), ledger_df, batches_df
        ),
    )
    output_df = prepare_target(
        db, target_table, PERMANENT, output_df, resolve_run_time(now)
    )
    if target_table.layout == BY_BATCH:
        target_table.overwrite_partitions(batches_df, output_df)
    else:
        with Scratch(db.spark) as scratch:
            target_table.replace(batches_df, scratch.stage(output_df))
    return batches_df


def load_late_rows(
    db: Database,
    source: str,
    target: str,
    record_key: str,
    arrival: str,
    step: Step | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Append the source rows that arrived after their item was loaded, and return them with `late_seconds`.

    `record_key` identifies a record within an item, and `arrival` is the source's arrival timestamp column.
    """
    target_table = db.table(target)
    source_df = require_no_column_conflict(db.read(source))
    with Scratch(db.spark) as scratch:
        late_keys_df = find_late_records(
            source_df,
            target_table.read(),
            db.read_settled(db.ledger_name),
            record_key,
            arrival,
        )
        late_lookup = Lookup.stage(scratch, late_keys_df, [ITEM, record_key])
        late_df = checkpoint(
            late_lookup.attach_to(source_df).filter(col(arrival) > col("loaded_at"))
        )
        if late_lookup.size:
            target_table.append(
                prepare_target(
                    db,
                    target_table,
                    PERMANENT,
                    apply_step_or_raise(step, late_df.drop("loaded_at")),
                    resolve_run_time(now),
                )
            )
    return late_df.withColumn(
        "late_seconds", seconds_between("loaded_at", arrival)
    ).drop("loaded_at")


def dedupe_target(
    db: Database, target: str, record_key: str, newest_by: Sequence[str] = ("load_ts",)
) -> int:
    """Deduplicate by item and record key, keeping the latest row by `newest_by`. Return the number of rows removed.

    `<target>_copies` is overwritten with the duplicate keys and their `surplus_rows`. Detection reads only the key
    columns. Full rows are compared only for duplicates, and only the affected partitions are rewritten.
    """
    target_table = db.table(target)
    key_columns = [ITEM, record_key]
    duplicate_keys_df = find_duplicate_keys(target_table.read(), key_columns)
    duplicates_table = db.table(target + COPIES_SUFFIX).create(duplicate_keys_df.schema)
    key_count = duplicates_table.overwrite(duplicate_keys_df)
    duplicates = Lookup(duplicates_table.read(), key_columns, key_count)

    def deduplicate(df: DataFrame) -> DataFrame:
        return duplicates.others(df).unionByName(
            greatest_per_key(duplicates.matching(df), key_columns, newest_by)
        )

    return (
        target_table.rewrite(duplicates.matching(target_table.read()), deduplicate)
        - duplicates.size
    )


def compact_target(db: Database, target: str) -> CompactionResult:
    """Compact the files of a permanent or staging target, sorting by batch and item.

    The data, schema and partition layout are preserved. A failure causes no data loss: either nothing has changed, or
    the next writer completes the rewrite.
    """
    target_table = db.table(target)
    files_before = None
    if not target_table.exists():
        return CompactionResult(SKIPPED, message=f"{target} doesn't exist")
    try:
        files_before = target_table.file_count()
        target_table.compact(["batch_no", ITEM])
        return CompactionResult(SUCCESS, files_before, target_table.file_count())
    except (PySparkException, Py4JJavaError, ValueError) as error:
        return CompactionResult(FAILED, files_before, message=describe_error(error))
