"""Constants and predicates for the ledger row lifecycle.

A row is registered as pending, runs, may fail and be retried, and is finalized once. String comparisons are exact.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Values of processed_flag.
PENDING = "N"
FINISHED = "Y"

# Values of run_status.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
COMPLETED_WITH_ERRORS = "COMPLETED_WITH_ERRORS"

# Job result statuses, in addition to SUCCESS and FAILED.
PARTIAL_SUCCESS = "PARTIAL_SUCCESS"
SKIPPED = "SKIPPED"
REFUSED = "REFUSED"

# Target types, as stored in chg_final.
STAGING = "CHG"
PERMANENT = "FINAL"

# Value of active_flag for enabled jobs.
ACTIVE = "Y"


def null_as_false(condition: Column) -> Column:
    """Coalesce a condition to false, so that negating it keeps the rows where it was null."""
    return coalesce(condition, lit(False))


def is_active() -> Column:
    """True for the control table rows of enabled jobs."""
    return col("active_flag") == ACTIVE


def in_batch(batch_no: int | None) -> Column:
    """True for rows in the given batch, or for all rows if `batch_no` is None. Zero is a valid batch number."""
    return lit(True) if batch_no is None else col("batch_no") == batch_no


def is_pending() -> Column:
    """True for rows that are not yet finalized, including running and failed rows."""
    return col("processed_flag") == PENDING


def is_queued() -> Column:
    """True for pending rows that are assigned to a batch, and so are eligible for processing."""
    return is_pending() & col("batch_no").isNotNull()


def is_finished() -> Column:
    """True for finalized rows, regardless of run status."""
    return col("processed_flag") == FINISHED


def has_status(*statuses: str) -> Column:
    """True for rows with one of the given run statuses."""
    return col("run_status").isin(*statuses)


def has_errors() -> Column:
    """True for rows with at least one failed attempt."""
    return col("error_count") > 0


def has_failed_or_retried() -> Column:
    """True for rows that failed or needed a retry. Never null."""
    return null_as_false(has_status(FAILED) | has_errors())


def final_status() -> Column:
    """Return the status to set when finalizing a pending row. Recorded errors take precedence over FAILED."""
    return (
        when(has_errors(), COMPLETED_WITH_ERRORS)
        .when(has_status(FAILED), FAILED)
        .otherwise(SUCCESS)
    )


def loaded_status() -> Column:
    """Return the final status for a row whose item is known to have been loaded."""
    return when(has_errors(), COMPLETED_WITH_ERRORS).otherwise(SUCCESS)


def dashboard_status() -> Column:
    """Return the status label shown on dashboards."""
    return (
        when(is_pending(), "In Progress")
        .when(is_finished() & has_status(SUCCESS), "Completed")
        .when(is_finished() & has_status(FAILED), "Failed")
        .otherwise("Unknown")
    )
