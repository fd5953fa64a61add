"""Jobs that build downstream serving tables from loaded changes."""

from pyspark.sql import DataFrame

from loadledger.functions.states import null_as_false, is_finished
from loadledger.operators.merging import (
    ChangeColumns,
    build_scd2_history,
    get_latest_changes,
    merge_changes,
)
from loadledger.scratch import Scratch
from loadledger.sources.database import Database


def merge_staged_changes(
    db: Database, staged: DataFrame, current_table: str, columns: ChangeColumns
) -> None:
    """Merge unprocessed staged changes into a keyed table. The merge is idempotent.

    To run it within a load, pass `lambda staged: merge_staged_changes(db, staged, ...)` as the consumer.
    """
    with Scratch(db.spark) as scratch:
        latest = scratch.stage(
            get_latest_changes(staged.filter(~null_as_false(is_finished())), columns)
        )
        table = db.table(current_table).create(
            latest.select(columns.state).schema, db.keyed_layout(columns.key)
        )
        table.merge(
            latest,
            columns.key,
            lambda existing: merge_changes(existing, latest, columns),
        )


def write_history_table(
    db: Database, target_table: str, history_table: str, columns: ChangeColumns
) -> int:
    """Overwrite an SCD Type 2 history table from the changes in a permanent target, and return its row count."""
    versions = build_scd2_history(db.read(target_table), columns)
    return db.table(history_table).create(versions.schema).overwrite(versions)
