"""Load pending batches into targets without updating the ledger.

These jobs append to a permanent target without deduplicating, so rerunning one before finalization writes its rows
twice. The jobs in `loads` keep the target and ledger in sync and are idempotent.
"""

import json
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from loadledger.functions.states import (
    FAILED,
    PARTIAL_SUCCESS,
    SKIPPED,
    STAGING,
    is_queued,
)
from loadledger.functions.times import resolve_run_time
from loadledger.operators.batching import get_item_batches, get_queued_batches
from loadledger.operators.config import get_job_targets
from loadledger.operators.lookup import Lookup
from loadledger.operators.reconcile import with_row_count
from loadledger.operators.reports import run_summary_aggregates
from loadledger.operators.transitions import update_where
from loadledger.plans.setup import create_batch_log
from loadledger.plans.steps import ReportingStep, ValidationStep, Step, run_step
from loadledger.plans.targets import (
    check_load_preconditions,
    find_column_conflict,
    prepare_target,
)
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch, compute_aggregates
from loadledger.sources.database import CONFIG_TABLE, Database

AnyStep = Step | ReportingStep | None

LOADED = "Loaded"


@dataclass(frozen=True)
class BatchRunResult:
    """Summary of one pass over the pending batches. Per-batch results are in `batch_log`, under `run_id`."""

    status: str
    run_id: int | None = None
    total_batches: int = 0
    successful_batches: int = 0
    failed_batches: int = 0
    total_items: int = 0
    rows_written: int = 0
    message: str = ""


@dataclass(frozen=True)
class ProcessedBatches:
    """The pending batches after the step has run, before anything is written to a target.

    Attributes:
        items: every batched pending item, with its batch_no and source_count.
        rows: the step's output for successful batches; None if it raised on every batch, leaving its schema unknown.
        results: every batch's item_count, success, result_text and rows_written.
        succeeded: a predicate that is true for rows whose batch_no belongs to a successful batch.
        totals: the results aggregated over all batches.
    """

    items: Lookup
    rows: DataFrame | None
    results: DataFrame
    succeeded: Column
    totals: BatchRunResult

    def all_failed(self, error: str) -> Self:
        """Return a copy with every successful batch marked as failed with the given error."""
        results = update_where(
            self.results, col("success"), success=False, result_text=error
        )
        previous_totals = self.totals
        totals = replace(
            previous_totals,
            status=PARTIAL_SUCCESS,
            successful_batches=0,
            failed_batches=previous_totals.total_batches,
        )
        return replace(self, results=results, succeeded=lit(False), totals=totals)


@dataclass(frozen=True)
class TargetLoadResult:
    """The write mode and row counts for one of a job's targets."""

    target_table: str
    write_mode: str
    rows_before: int
    rows_written: int
    rows_after: int


@dataclass(frozen=True)
class JobLoadResult:
    """The result of loading the pending batches into all targets of a job."""

    status: str
    batches: BatchRunResult = BatchRunResult(SKIPPED)
    targets: list[TargetLoadResult] = field(default_factory=list)
    message: str = ""


def process_batches(
    db: Database,
    source: str,
    target: str,
    step: AnyStep = None,
    kind: str | None = None,
    now: datetime | None = None,
) -> BatchRunResult:
    """Run the step on every pending batch and write the output of the successful batches.

    A permanent target is appended to. A staging target is overwritten once per run, even if there are no rows. Returns
    FAILED before any write if the control table doesn't allow the target or kind.
    """
    precheck = check_load_preconditions(db, source, target, kind)
    if precheck.problem:
        return BatchRunResult(FAILED, message=precheck.problem)
    return write_batches(db, source, target, step, precheck.kind, resolve_run_time(now))


def write_batches(
    db: Database, source: str, target: str, step: AnyStep, kind: str, now: datetime
) -> BatchRunResult:
    """Like `process_batches`, for callers that have already checked the load preconditions."""
    with Scratch(db.spark) as scratch:
        processed = run_pending_batches(db, db.read(source), step, scratch)
        write_rows(db, target, kind, processed.rows, now)
        return log_run(db, processed, now)


def answer_batches(
    db: Database,
    source: str,
    step: AnyStep,
    log: str | None = None,
    now: datetime | None = None,
) -> BatchRunResult:
    """Run a step that needs no target on every pending batch, and append its results and errors to the batch log."""
    if error := find_column_conflict(db.read(source)):
        return BatchRunResult(FAILED, message=error)
    with Scratch(db.spark) as scratch:
        return log_run(
            db,
            run_pending_batches(db, db.read(source), step, scratch),
            resolve_run_time(now),
            log,
        )


def load_job_targets(
    db: Database,
    job_name: str,
    source: str,
    step: AnyStep = None,
    now: datetime | None = None,
) -> JobLoadResult:
    """Load the pending batches into each active target of a job according to its kind, running the step only once.

    A job without an active target returns FAILED before any write.
    """
    now = resolve_run_time(now)
    targets = get_active_targets(db, job_name, source)
    if not targets:
        return JobLoadResult(
            FAILED,
            message=f"Job {job_name} has no active control row for source {source}",
        )
    if error := find_column_conflict(db.read(source)):
        return JobLoadResult(FAILED, message=error)

    def count_rows(table_name: str) -> int:
        table = db.table(table_name)
        return table.read().count() if table.exists() else 0

    target_results = []
    with Scratch(db.spark) as scratch:
        # Stage even pass-through rows to avoid rereading the source for every target.
        staged_step = (
            step.function
            if isinstance(step, ValidationStep)
            else step or (lambda df: df)
        )
        processed = run_pending_batches(db, db.read(source), staged_step, scratch)
        for target, kind in targets.items():
            rows_before = count_rows(target)
            rows_written = write_rows(db, target, kind, processed.rows, now)
            mode = "overwrite" if kind == STAGING else "append"
            target_results.append(
                TargetLoadResult(
                    target, mode, rows_before, rows_written, count_rows(target)
                )
            )
        batches = log_run(db, processed, now)
    return JobLoadResult(batches.status, batches, target_results)


def get_active_targets(db: Database, job_name: str, source: str) -> dict[str, str]:
    """Map each active target of a job and source to its kind, sorted by target name."""
    return dict(
        sorted(get_job_targets(db.read(CONFIG_TABLE), job_name, source).collect())
    )


def run_pending_batches(
    db: Database, source: DataFrame, step: AnyStep, scratch: Scratch
) -> ProcessedBatches:
    """Run the step on the source rows of the batches that are pending in the ledger table."""
    queued = db.read_settled(db.ledger_name).filter(is_queued())
    items = Lookup.stage(
        scratch,
        with_row_count(get_item_batches(queued), source, "source_count"),
        [ITEM],
    )
    return run_step_on_items(db, select_item_rows(source, items), items, step, scratch)


def select_item_rows(source: DataFrame, items: Lookup) -> DataFrame:
    """Return the source rows for the given items, joined with each item's batch_no."""
    return replace(items, rows=items.rows.select(ITEM, "batch_no")).attach_to(
        source.filter(isnotnull(ITEM))
    )


def stage_increment(
    source: DataFrame, items: Lookup, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the `select_item_rows` output and the rows with a null item, both staged in a single source scan."""
    null_key = scratch.spark.sql("VALUES (NULL, NULL)")
    lookup_df = (
        items.rows.select(ITEM, "batch_no").filter(isnotnull(ITEM)).union(null_key)
    )
    staged = scratch.stage(replace(items, rows=lookup_df).attach_to(source))
    return staged.filter(isnotnull(ITEM)), staged.filter(isnull(ITEM)).drop("batch_no")


def run_step_on_items(
    db: Database, item_rows: DataFrame, items: Lookup, step: AnyStep, scratch: Scratch
) -> ProcessedBatches:
    """Run the step on the `select_item_rows` output and compute the result of each pending batch.

    `items` must have batch_no and source_count. With no step or a validation step, rows pass through without staging.
    """
    queued = db.read(db.ledger_name).filter(is_queued())
    output = item_rows
    batches = get_queued_batches(queued).withColumn("database_name", lit(db.name))
    outcomes = items.rows.selectExpr(
        "batch_no", "source_count AS row_count", "NULL AS answer", "NULL AS error"
    )
    if isinstance(step, ValidationStep):
        violations, validation_outcomes = run_step(
            output, batches, step.objections, scratch
        )
        output = None if violations is None else output
        outcomes = outcomes.unionByName(validation_outcomes)
    elif step:
        output, outcomes = run_step(output, batches, step, scratch)
    outcomes = outcomes.unionByName(
        queued.selectExpr("batch_no", "1 AS entry"), allowMissingColumns=True
    )
    success = count("error") == 0
    results = outcomes.groupBy("batch_no").agg(
        count("entry").alias("item_count"),
        success.alias("success"),
        coalesce(F.min("error"), F.min("answer"), lit(LOADED)).alias("result_text"),
        coalesce(when(success, F.sum("row_count")), lit(0)).alias("rows_written"),
    )
    results, (totals_json, failed_batch_nos) = scratch.stage_measures(
        results.filter("item_count > 0"),
        to_json(
            struct(
                *run_summary_aggregates(),
                coalesce(F.sum("rows_written"), lit(0)).alias("rows_written"),
            )
        ),
        concat_ws(
            ", ", collect_list(when(~col("success"), col("batch_no").cast("string")))
        ),
    )
    # The failed batch numbers are cheap to collect, and a literal filter is pushed down to the scans without a join.
    succeeded = (
        expr(f"batch_no NOT IN ({failed_batch_nos})") if failed_batch_nos else lit(True)
    )
    successful_df = None if output is None else output.filter(succeeded)
    if isinstance(step, ValidationStep) and successful_df is not None:
        successful_df = step.let_through(successful_df)
    return ProcessedBatches(
        items,
        successful_df,
        results,
        succeeded,
        BatchRunResult(**json.loads(totals_json)),
    )


def write_rows(
    db: Database, target: str, kind: str, df: DataFrame | None, now: datetime
) -> int:
    """Append to a permanent target or overwrite a staging target, and return the number of rows written."""
    table = db.table(target)
    if df is None:
        if kind == STAGING and table.exists():
            table.clear()
        return 0
    df = prepare_target(db, table, kind, df, now)
    return table.overwrite(df) if kind == STAGING else table.append(df)


def log_run(
    db: Database,
    processed: ProcessedBatches,
    now: datetime,
    log_name: str | None = None,
) -> BatchRunResult:
    """Append a run's full batch results to `log_name` (default: the ledger's batch log) under the next run id."""
    log = create_batch_log(db, log_name)
    if not processed.totals.total_batches:
        return processed.totals
    run_id = (
        compute_aggregates(log.read().select("run_id"), F.max("run_id"))[0] or 0
    ) + 1
    error_message = format_string(
        "ERROR processing batch %d: %s", "batch_no", "result_text"
    )
    entries = update_where(
        processed.results, ~col("success"), result_text=error_message
    )
    log.append(
        entries.withColumns({"run_id": lit(run_id), "finished_ts": lit(now)}).select(
            log.read().columns
        )
    )
    return replace(processed.totals, run_id=run_id)
