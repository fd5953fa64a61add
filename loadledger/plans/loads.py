"""End-to-end job runs, from registration to ledger finalization."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from loadledger.functions.states import (
    FAILED,
    PARTIAL_SUCCESS,
    PERMANENT,
    SKIPPED,
    STAGING,
    SUCCESS,
    null_as_false,
    is_pending,
    is_queued,
)
from loadledger.functions.times import resolve_run_time
from loadledger.operators import transitions
from loadledger.operators.batching import assign_batches
from loadledger.operators.lookup import Lookup
from loadledger.operators.registration import get_item_states, make_pending_rows
from loadledger.plans.finalization import FinalizationResult, finalize_run
from loadledger.plans.planning import SharedSourceCache, plan_items
from loadledger.plans.processing import (
    AnyStep,
    BatchRunResult,
    ProcessedBatches,
    get_active_targets,
    select_item_rows,
    log_run,
    run_step_on_items,
    run_pending_batches,
    stage_increment,
    write_batches,
    write_rows,
)
from loadledger.plans.registration import (
    REQUEUE,
    RegistrationResult,
    register_items,
    set_aside_rows,
)
from loadledger.plans.setup import create_batch_log, create_ledger
from loadledger.plans.staging import CleanupResult, empty_table
from loadledger.plans.steps import ValidationStep, describe_user_error_or_raise
from loadledger.plans.targets import (
    validate_target_kind,
    check_load_preconditions,
    find_column_conflict,
    prepare_target,
)
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch, compute_aggregates
from loadledger.session import tuned_for_loading
from loadledger.sources.database import Database
from loadledger.sources.table import (
    PARTITION_COLUMN,
    Table,
    collect_partition_values,
    to_partition_set,
    transform_where,
)

Consumer = Callable[[DataFrame], object]

DEFAULT_BATCH_SIZE = 1_000_000
# Staging a load's rows costs an extra write and read, which pays off only if it filters out most of the source.
MAX_STAGED_FRACTION = 0.5


@dataclass(frozen=True)
class Load:
    """Configuration for an audited load.

    Attributes:
        source: the table to read, which must have the item column.
        target: the table to write, which is created if absent.
        kind: FINAL or CHG, which must match the control table. Without a control table the default is FINAL.
        batch_size: items per new batch. A batch is the unit of failure and retry.
        step: transforms source rows into target rows (see `steps`). By default rows are copied unchanged.
        step_name: the name of the step in the ledger.
        consumer: called with the run's rows once they are written; no batch counts as loaded unless it succeeds.
            Rows may be redelivered after an interruption. A staging target is truncated only if there is a consumer.
    """

    source: str
    target: str
    kind: str | None = None
    batch_size: int = DEFAULT_BATCH_SIZE
    step: AnyStep = None
    step_name: str | None = None
    consumer: Consumer | None = None

    def __post_init__(self) -> None:
        validate_target_kind(self.kind)
        if self.batch_size < 1:
            raise ValueError(f"batch_size must be at least 1, not {self.batch_size}")


@dataclass(frozen=True)
class Run:
    """A run's overall status, the result of each stage and the name of its `ledger`."""

    status: str
    registration: RegistrationResult = RegistrationResult(SKIPPED)
    batches: BatchRunResult = BatchRunResult(SKIPPED)
    finalization: FinalizationResult | None = None
    cleanup: CleanupResult | None = None
    message: str = ""
    ledger: str | None = None


@dataclass(frozen=True)
class JobRunResult:
    """The result of loading all targets of a job, with each run keyed by target name."""

    status: str
    targets: dict[str, Run] = field(default_factory=dict)
    message: str = ""


def audited_load(
    db: Database, job_name: str, load: Load, now: datetime | None = None
) -> Run:
    """Register a source's new items for a job's target, batch all pending items and load them as `load_pending` does.

    Returns FAILED without writing unless the job has an active control row matching the source, target and kind.
    The first target loaded uses `audit_ledger`; every other target gets its own ledger.
    """
    return _run_if_allowed(
        _register_and_load, db, load, resolve_run_time(now), job_name
    )


def load_source(db: Database, load: Load, now: datetime | None = None) -> Run:
    """Like `audited_load`, but infer the job from the target. Also works without a control table."""
    return _run_if_allowed(_register_and_load, db, load, resolve_run_time(now))


def load_pending(
    db: Database, load: Load, now: datetime | None = None, job_name: str | None = None
) -> Run:
    """Load the pending batches in the target's ledger, whether new, failed or interrupted.

    Batches are marked as running, then the target is written, and only then are counts and results recorded. In a
    permanent target an item's new rows replace its existing ones, so a run can be restarted safely from any point.
    Failed batches stay pending, with their error, for the next run. Pass `job_name` if several jobs write to the target.
    """
    return _run_if_allowed(_resume_load, db, load, resolve_run_time(now), job_name)


def audited_load_all(
    db: Database,
    job_name: str,
    source: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    step: AnyStep = None,
    step_name: str | None = None,
    consumer: Consumer | None = None,
    now: datetime | None = None,
) -> JobRunResult:
    """Run an audited load into every active target of a job, each with its own ledger. Safe to rerun if interrupted.

    The consumer is called only for staging targets. The status is the targets' common status, or PARTIAL_SUCCESS if
    they differ. A job without an active target returns FAILED before any write. Source items are counted once for
    all targets, so items that arrive mid-run are picked up by the next run.
    """
    now = resolve_run_time(now)
    targets = get_active_targets(db, job_name, source)
    if not targets:
        return JobRunResult(
            FAILED,
            message=f"Job {job_name} has no active control row for source {source}",
        )
    source_df = db.read(source)
    if error := find_column_conflict(source_df):
        return JobRunResult(FAILED, message=error)
    runs = {}
    with tuned_for_loading(db.spark), Scratch(db.spark) as scratch:
        shared = (
            SharedSourceCache(source_df, batch_size, scratch)
            if len(targets) > 1
            else None
        )
        for target, kind in targets.items():
            load = Load(
                source,
                target,
                kind,
                batch_size,
                step,
                step_name,
                consumer if kind == STAGING else None,
            )
            runs[target] = _register_and_load(
                db.for_target(job_name, target), load, source_df, now, shared
            )
    statuses = {run.status for run in runs.values()}
    return JobRunResult(statuses.pop() if len(statuses) == 1 else PARTIAL_SUCCESS, runs)


def orchestrated_run(
    db: Database,
    job_name: str,
    source: str,
    target: str,
    kind: str = PERMANENT,
    step: AnyStep = None,
    now: datetime | None = None,
) -> Run:
    """Chain the four standalone jobs: requeue, process, finalize all pending rows, and truncate a staging target.

    This finalizes unbatched rows and rows of failed batches even though they weren't loaded. It exists for schedules
    that rely on that behavior; `audited_load` finalizes only what it loaded.
    """
    if error := check_load_preconditions(db, source, target, kind, job_name).problem:
        return Run(FAILED, message=error)
    db = _with_target_ledger(db, job_name, target)
    now = resolve_run_time(now)
    registration = register_items(db, job_name, source, REQUEUE, now)
    batches = write_batches(db, source, target, step, kind, now)
    target_table = db.table(target)
    finalization = finalize_run(
        db, target=target if target_table.exists() else None, now=now
    )
    run = Run(
        batches.status, registration, batches, finalization, ledger=db.ledger_name
    )
    return (
        _with_cleanup_result(run, empty_table(target_table))
        if kind == STAGING and target_table.exists()
        else run
    )


def _run_if_allowed(
    load_fn: Callable[..., Run],
    db: Database,
    load: Load,
    now: datetime,
    job_name: str | None = None,
) -> Run:
    """Call `load_fn` with the target's kind and ledger if the load preconditions are met."""
    precheck = check_load_preconditions(
        db, load.source, load.target, load.kind, job_name
    )
    if precheck.problem:
        return Run(FAILED, message=precheck.problem)
    target_db = _with_target_ledger(db, precheck.job_name, load.target)
    with tuned_for_loading(db.spark):
        return load_fn(
            target_db, replace(load, kind=precheck.kind), db.read(load.source), now
        )


def _with_target_ledger(db: Database, job_name: str, target: str) -> Database:
    create_ledger(db)
    target_db = db.for_target(job_name, target, claim=True)
    create_ledger(target_db)
    return target_db


def _register_and_load(
    db: Database,
    load: Load,
    source: DataFrame,
    now: datetime,
    shared: SharedSourceCache | None = None,
) -> Run:
    """Register new items and load all pending ones, reusing one source count for registration, batching and auditing."""
    ledger = create_ledger(db)
    target = db.table(load.target)
    ledger_count, max_audit_id, max_batch_no, pending_partitions = (
        _collect_ledger_stats(ledger, target)
    )

    def mark_running(df: DataFrame) -> DataFrame:
        return transitions.start(df, is_queued(), now, load.step_name)

    with Scratch(db.spark) as scratch:
        if shared:
            plan = shared.plan(ledger.read(), ledger_count, max_batch_no, scratch)
        else:
            plan = plan_items(
                get_item_states(source, ledger.read()),
                load.batch_size,
                max_batch_no,
                scratch,
            )
        planned = plan.items
        new_item_count = plan.new_items
        # Only items in the ledger can be skipped, so a plan with more items than ledger rows covers most of the source.
        items = Lookup(planned, [ITEM], plan.size, selective=plan.size < ledger_count)
        if (
            plan.share
            and plan.share <= MAX_STAGED_FRACTION
            and _rereads_rows(load, target)
        ):
            item_rows, untracked = stage_increment(source, items, scratch)
        else:
            item_rows, untracked = select_item_rows(source, items), source
        null_item_count = set_aside_rows(
            db, shared.untracked(untracked) if shared else untracked
        )
        if pending_partitions:
            batch_and_start = transform_where(
                is_pending(),
                lambda df: mark_running(assign_batches(df, planned, move_repeats=True)),
            )
            ledger.rewrite_partitions(pending_partitions, batch_and_start)
        if new_item_count:
            new_items = planned.filter("is_new").select(
                (col("position") + max_audit_id + 1).alias("audit_id"), ITEM, "batch_no"
            )
            pending_partitions |= ledger.append_locating(
                mark_running(
                    make_pending_rows(new_items, now, create_ts=now, keep=["batch_no"])
                )
            )
        processed = run_step_on_items(db, item_rows, items, load.step, scratch)
        run = _complete(db, load, processed, pending_partitions, scratch, now)
    return replace(
        run, registration=RegistrationResult(SUCCESS, new_item_count, null_item_count)
    )


def _rereads_rows(load: Load, target: Table) -> bool:
    """Return whether the load rescans unstaged rows: once to count them, then once or twice to replace existing rows."""
    return (
        load.kind == PERMANENT
        and target.exists()
        and (load.step is None or isinstance(load.step, ValidationStep))
    )


def _collect_ledger_stats(ledger: Table, target: Table) -> tuple[int, int, int, set]:
    """Return the ledger row count, max audit id, max batch number in either table, and partitions with pending rows."""
    ledger_df = ledger.read().select(
        "audit_id", "batch_no", "processed_flag", ledger.partition_name()
    )
    ledger_count, max_audit_id, max_batch_no, pending_partitions = compute_aggregates(
        ledger_df,
        count("*"),
        F.max("audit_id"),
        F.max("batch_no"),
        collect_partition_values(is_pending()),
    )
    batch_maxima = max_batch_no, (
        target.greatest("batch_no") if target.exists() else None
    )
    return (
        ledger_count,
        max_audit_id or 0,
        max((n for n in batch_maxima if n is not None), default=0),
        to_partition_set(pending_partitions),
    )


def _resume_load(db: Database, load: Load, source: DataFrame, now: datetime) -> Run:
    ledger = db.ledger()
    create_batch_log(db)
    pending_partitions = ledger.partitions_of(ledger.read().filter(is_queued()))
    if not pending_partitions:
        return Run(SUCCESS, batches=BatchRunResult(SUCCESS), ledger=db.ledger_name)
    ledger.rewrite_partitions(
        pending_partitions,
        lambda df: transitions.start(df, is_queued(), now, load.step_name),
    )
    with Scratch(db.spark) as scratch:
        return _complete(
            db,
            load,
            run_pending_batches(db, source, load.step, scratch),
            pending_partitions,
            scratch,
            now,
        )


def _complete(
    db: Database,
    load: Load,
    processed: ProcessedBatches,
    pending_partitions: set,
    scratch: Scratch,
    now: datetime,
) -> Run:
    """Write the target, call the consumer, and only then record the results in the ledger's `pending_partitions`."""
    written_df, counts = _write_to_target(db, load, processed, scratch, now)
    error = (
        _run_consumer(load.consumer, written_df)
        if load.consumer and written_df is not None
        else None
    )
    if error is not None:
        processed = processed.all_failed(error)
    run = Run(
        processed.totals.status,
        batches=log_run(db, processed, now),
        ledger=db.ledger_name,
    )

    def apply_results(df: DataFrame) -> DataFrame:
        return transitions.apply_batch_results(
            transitions.update_counts(df, counts, now), processed.results, now
        )

    if pending_partitions:
        db.ledger().rewrite_partitions(
            pending_partitions, transform_where(is_queued(), apply_results)
        )
    if error is not None:
        return replace(run, status=FAILED, message=error)
    if load.kind == STAGING and load.consumer and written_df is not None:
        return _with_cleanup_result(run, empty_table(db.table(load.target)))
    return run


def _write_to_target(
    db: Database,
    load: Load,
    processed: ProcessedBatches,
    scratch: Scratch,
    now: datetime,
) -> tuple[DataFrame | None, DataFrame]:
    """Write the step's output to the target, and return it with each item's source_count and target_count."""
    target = db.table(load.target)
    if load.kind == PERMANENT and target.exists():
        return _replace_items(db, target, processed, scratch, now)
    if load.kind == STAGING:
        write_rows(db, load.target, STAGING, processed.rows, now)
    elif processed.rows is not None:
        output_df = prepare_target(
            db, target, PERMANENT, processed.rows, now, load.batch_size
        )
        target.append(output_df, target.needs_gathering("batch_no", processed.results))
    # The target contains only this run's rows, so count them directly from it.
    written_df = target.read() if target.exists() else None
    return written_df, scratch.stage(
        _compute_item_counts(replace(processed, rows=written_df), None)
    )


def _replace_items(
    db: Database,
    target: Table,
    processed: ProcessedBatches,
    scratch: Scratch,
    now: datetime,
) -> tuple[DataFrame | None, DataFrame]:
    """Like `_write_to_target`, for a permanent target that may already contain rows for the items.

    If those match the new rows, as after a crash before the ledger write, they are kept with their original `load_ts`.
    """
    is_stale = col("is_stale")
    aggregates = (
        count_if(is_stale),
        F.sum(when(is_stale, col("target_count"))),
        collect_partition_values(is_stale),
    )
    all_counts, (stale_key_count, stale_row_count, partition_values) = (
        scratch.stage_measures(_compute_item_counts(processed, target), *aggregates)
    )
    counts = all_counts.filter(~is_stale)
    if processed.rows is None:
        return None, counts
    output_df = prepare_target(db, target, PERMANENT, processed.rows, now)
    stale_partitions = to_partition_set(partition_values)
    stale_keys = Lookup(all_counts.filter(is_stale), [ITEM], stale_key_count)
    already_written = (
        stale_row_count == processed.totals.rows_written
        and target.has_replaced(stale_partitions, stale_keys, output_df, "load_ts")
    )
    if processed.totals.successful_batches and not already_written:
        target.replace_within(
            stale_partitions,
            stale_keys,
            output_df,
            target.needs_gathering("batch_no", processed.results),
        )
    return output_df, counts


def _compute_item_counts(
    processed: ProcessedBatches, target: Table | None
) -> DataFrame:
    """Return each item's post-load counts, plus an `is_stale` row per item and partition with rows to be replaced.

    This is the run's only full scan of the target, and it reads just the item and batch columns. An item keeps its
    existing rows if its batch failed or it has no source rows. The aggregates are numeric because collecting a set
    per item would make Spark sort all the rows.
    """
    items = processed.items
    should_replace = null_as_false(processed.succeeded & (col("source_count") > 0))
    non_stale_columns = {
        "is_stale": lit(False),
        PARTITION_COLUMN: lit(None).cast("string"),
    }
    combined = items.rows.select(ITEM, "source_count")
    if processed.rows is not None:
        combined = combined.unionByName(
            processed.rows.select(ITEM), allowMissingColumns=True
        )
    combined = combined.withColumns(non_stale_columns)
    if target and items.size:
        stale_flags = Lookup(
            items.rows.select(ITEM, should_replace.alias("is_stale")),
            [ITEM],
            items.size,
        )
        existing = stale_flags.attach_to(
            target.read().select(ITEM, target.partition_name())
        )
        existing = existing.withColumn(
            PARTITION_COLUMN, when(col("is_stale"), col(PARTITION_COLUMN))
        )
        combined = combined.unionByName(existing, allowMissingColumns=True)
    return combined.groupBy(ITEM, *non_stale_columns).agg(
        F.max("source_count").alias("source_count"),
        count_if(isnull("source_count")).alias("target_count"),
    )


def _run_consumer(consumer: Consumer, df: DataFrame) -> str | None:
    """Call the consumer with `df` and return an error message, or None on success."""
    try:
        consumer(df)
    except Exception as error:
        return f"The consumer failed with {describe_user_error_or_raise(error)}"
    return None


def _with_cleanup_result(run: Run, cleanup: CleanupResult) -> Run:
    status = run.status if cleanup.status == SUCCESS else FAILED
    return replace(run, status=status, cleanup=cleanup, message=cleanup.message)
