"""Check load preconditions and prepare target tables and rows for writing."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from loadledger.functions.states import (
    PENDING,
    PERMANENT,
    STAGING,
    null_as_false,
    is_active,
)
from loadledger.operators.config import get_job_by_name
from loadledger.plans.steps import STEP_ERROR
from loadledger.scratch import compute_aggregates
from loadledger.sources.database import CONFIG_TABLE, Database
from loadledger.sources.table import Table

ADDED_COLUMNS = ("batch_no", "load_ts", STEP_ERROR)


@dataclass(frozen=True)
class LoadCheckResult:
    """The target's `kind` and the matching job, if any, or the `problem` that blocks the load."""

    kind: str = PERMANENT
    job_name: str = ""
    problem: str | None = None


def validate_target_kind(kind: str | None) -> None:
    """Reject an unknown target kind, so that a typo can't switch between append and overwrite."""
    if kind not in (PERMANENT, STAGING, None):
        raise ValueError(f"kind must be {PERMANENT} or {STAGING}, not {kind!r}")


def check_load_preconditions(
    db: Database,
    source: str,
    target: str,
    kind: str | None,
    job_name: str | None = None,
) -> LoadCheckResult:
    """Check the preconditions that every load must meet before its first write.

    An active control row (for `job_name`, if given) must map the source to the target, and `kind`, if given, must
    match the configured kind. The caller's arguments are trusted only if the database has no control table.
    """
    validate_target_kind(kind)
    if job_name is None and not db.has_table(CONFIG_TABLE):
        return LoadCheckResult(
            kind or PERMANENT, problem=find_column_conflict(db.read(source))
        )
    config_df = (
        db.read(CONFIG_TABLE)
        if job_name is None
        else get_job_by_name(db.read(CONFIG_TABLE), job_name)
    )
    matched_df = config_df.filter(
        is_active() & (col("src_table1") == source) & (col("target_table") == target)
    )
    all_staging_expr = count_if(~null_as_false(col("chg_final") == STAGING)) == 0
    matched_job, is_staging = compute_aggregates(
        matched_df.select("job_name", "chg_final"), F.min("job_name"), all_staging_expr
    )
    if matched_job is None:
        message_prefix = "There is" if job_name is None else f"Job {job_name} has"
        return LoadCheckResult(
            problem=f"{message_prefix} no active control row from {source} to {target}"
        )
    configured_kind = STAGING if is_staging else PERMANENT
    if kind not in (None, configured_kind):
        return LoadCheckResult(
            problem=f"The control table lists {target} as {configured_kind}, not as {kind}"
        )
    return LoadCheckResult(
        configured_kind, matched_job, find_column_conflict(db.read(source))
    )


def find_column_conflict(source_df: DataFrame) -> str | None:
    """Return an error message if a load would overwrite any source column, otherwise None."""
    if conflicts := [
        name for name in source_df.columns if name.lower() in ADDED_COLUMNS
    ]:
        return f"A load adds its own {' and '.join(conflicts)}; read the source through a view that renames them"
    return None


def require_no_column_conflict(source_df: DataFrame) -> DataFrame:
    """Return the source unchanged, or raise on a column conflict. For jobs that raise instead of returning FAILED."""
    if message := find_column_conflict(source_df):
        raise ValueError(message)
    return source_df


def prepare_target(
    db: Database,
    target: Table,
    kind: str,
    df: DataFrame,
    now: datetime,
    batch_size: int | None = None,
) -> DataFrame:
    """Create the target if it doesn't exist, and return `df` with the load metadata columns added.

    Every target has `load_ts`. A staging target also has `processed_flag`, which its consumer sets on processed rows.
    """
    df = df.withColumn("load_ts", lit(now))
    needs_processed_flag = (
        "processed_flag" in target.read().columns
        if target.exists()
        else kind == STAGING
    )
    if needs_processed_flag and "processed_flag" not in map(str.lower, df.columns):
        df = df.withColumn("processed_flag", lit(PENDING))
    target.create(df.schema, None if kind == STAGING else db.target_layout(batch_size))
    return df
