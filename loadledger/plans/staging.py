"""Clean up staging tables by removing all rows or only the processed ones."""

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from loadledger.functions.states import FAILED, REFUSED, SKIPPED, SUCCESS, is_finished
from loadledger.operators.config import is_staging_target
from loadledger.plans.steps import describe_error
from loadledger.sources.database import CONFIG_TABLE, Database
from loadledger.sources.table import Table

CLEANUP_MODES = {"DELETE": Table.clear, "TRUNCATE": Table.truncate}


@dataclass(frozen=True)
class CleanupResult:
    """The outcome of a cleanup. A count is None if the table is missing or couldn't be counted."""

    status: str
    records_before: int | None = None
    records_after: int | None = None
    message: str = ""


def cleanup_staging(db: Database, table: str, mode: str = "DELETE") -> CleanupResult:
    """Remove all rows from a table that the control table lists as a staging target, preserving its schema.

    A missing table is SKIPPED. A non-staging table is REFUSED, so a wrong argument can't empty a permanent target.
    """
    target_table = db.table(table)
    if not target_table.exists():
        return CleanupResult(SKIPPED, message=f"{table} doesn't exist")
    if not is_staging_target(db.read(CONFIG_TABLE), table):
        row_count = target_table.read().count()
        return CleanupResult(
            REFUSED,
            row_count,
            row_count,
            f"No control row lists {table} as a staging target",
        )
    return empty_table(target_table, mode)


def empty_table(table: Table, mode: str = "DELETE") -> CleanupResult:
    """Count a table's rows, remove them and verify that the table is empty.

    `mode` is DELETE or TRUNCATE (case-insensitive); Spark can only truncate managed tables. A failed count is
    reported as FAILED, never treated as an empty table.
    """
    count_before = None
    try:
        count_before = table.read().count()
        if mode.upper() not in CLEANUP_MODES:
            return CleanupResult(
                FAILED,
                count_before,
                count_before,
                f"The mode must be {' or '.join(CLEANUP_MODES)}, not {mode}",
            )
        CLEANUP_MODES[mode.upper()](table)
        count_after = table.read().count()
    except (PySparkException, Py4JJavaError) as error:
        return CleanupResult(FAILED, count_before, message=describe_error(error))
    return (
        CleanupResult(FAILED, count_before, count_after, f"{count_after} rows are left")
        if count_after
        else CleanupResult(SUCCESS, count_before, count_after)
    )


def delete_processed(db: Database, table: str) -> int:
    """Delete the staging rows that a consumer has flagged as processed, and return the number deleted."""
    return db.table(table).delete(is_finished())
