"""End-to-end and single-stage runs of the stock job. Batches with a negative quantity fail unless stated otherwise."""

from dataclasses import astuple, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from loadledger.functions.states import (
    PERMANENT,
    STAGING,
    null_as_false,
    is_pending,
    is_queued,
)
from loadledger.operators.config import is_staging_target
from loadledger.operators.keyed import greatest_per_key, join_lookup, union_all
from loadledger.operators.reports import recent_status_summary
from loadledger.plans import finalization, loads, processing, staging
from loadledger.plans.loads import Load
from loadledger.plans.steps import ReportingStep
from loadledger.queries.stock import (
    BATCH_SIZE,
    FINAL,
    JOB,
    NOW,
    RESULTS,
    SOURCE,
    STAGED,
    STEP_NAME,
    answer_stock_batches,
    check_stock_levels,
    create_sandbox,
    tables,
)
from loadledger.schemas import ITEM
from loadledger.sources.database import BATCH_LOG_TABLE, CONFIG_TABLE, LEDGER_TABLE

STOCK_LOAD = Load(SOURCE, FINAL, PERMANENT, BATCH_SIZE, check_stock_levels, STEP_NAME)
FIRST_BATCH_SIZE = 1000

# (table, mode) pairs that together cover every outcome of the cleanup job.
CLEANUP_REQUESTS = (
    ("absent_table", "DELETE"),
    (FINAL, "DELETE"),
    (STAGED, "drop"),
    (STAGED, "truncate"),
    (STAGED, "DELETE"),
)


def process_batches_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending batches, append the successful ones to the permanent target and return each batch's result."""
    db = create_sandbox(spark, data_dir, FINAL)
    processing.process_batches(db, SOURCE, FINAL, check_stock_levels, PERMANENT, NOW)
    results = _with_count(
        db.read(BATCH_LOG_TABLE), db.read(FINAL), "batch_no", "target_rows"
    )
    return results.select(
        "batch_no",
        "item_count",
        "success",
        "rows_written",
        "target_rows",
        "result_text",
    )


def process_batches_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending batches, overwrite the staging target with the successful ones and return its rows."""
    db = create_sandbox(spark, data_dir, STAGED)
    processing.process_batches(db, SOURCE, STAGED, check_stock_levels, STAGING, NOW)
    return db.read(STAGED)


def log_batch_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a step that reports a custom result for each pending batch, and return the newly logged results."""
    db = create_sandbox(spark, data_dir, RESULTS)
    run = processing.answer_batches(
        db, SOURCE, ReportingStep(answer_stock_batches), RESULTS, NOW
    )
    return db.read(RESULTS).filter(col("run_id") == run.run_id)


def load_all_job_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending batches into all of the job's active targets without validation, and return per-target counts."""
    db = create_sandbox(spark, data_dir, FINAL, STAGED)
    target_results = processing.load_job_targets(db, JOB, SOURCE, now=NOW).targets
    schema = "target_table string, write_mode string, rows_before long, rows_written long, rows_after long"
    return spark.createDataFrame([astuple(result) for result in target_results], schema)


def finalize_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize all pending rows and return the ledger."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    finalization.finalize_run(db, target=FINAL, now=NOW)
    return db.read(LEDGER_TABLE)


def finalize_one_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize only the lowest-numbered pending batch, and return totals by status with its target row count."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    ledger = db.read(LEDGER_TABLE)
    batch_no = ledger.filter(is_pending()).agg(F.min("batch_no")).first()[0]
    if batch_no is None:
        summary = recent_status_summary(ledger, NOW).limit(0)
        target_rows = None
    else:
        result = finalization.finalize_run(db, batch_no, FINAL, NOW)
        summary = result.recent_summary
        target_rows = result.target_rows
    return summary.drop("last_minute_count").select(
        lit(batch_no).cast("long").alias("batch_no"),
        "*",
        lit(target_rows).cast("long").alias("target_rows"),
    )


def cleanup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a series of cleanup requests and return their results. Only valid requests for staging remove rows."""
    # The permanent target needs a copy only if the control table would allow a cleanup to empty it.
    final_is_staging = is_staging_target(
        tables(spark, data_dir).read(CONFIG_TABLE), FINAL
    )
    db = create_sandbox(spark, data_dir, STAGED, *([FINAL] if final_is_staging else []))
    if not final_is_staging:
        db.link(FINAL)
    results = []
    for request_no, (table, mode) in enumerate(CLEANUP_REQUESTS, start=1):
        result = staging.cleanup_staging(db, table, mode)
        results.append(
            (
                request_no,
                table,
                mode,
                result.status,
                result.records_before,
                result.records_after,
            )
        )
    return spark.createDataFrame(
        results,
        "request_no int, table_name string, cleanup_mode string, status string, "
        "records_before long, records_after long",
    )


def orchestrated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue, process and finalize all pending items in one run, and return the run's counts and status."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, FINAL)
    run = loads.orchestrated_run(
        db, JOB, SOURCE, FINAL, PERMANENT, check_stock_levels, NOW
    )
    finalize_result = run.finalization
    counts = {
        "registered_items": run.registration.inserted_rows,
        "total_batches": run.batches.total_batches,
        "failed_batches": run.batches.failed_batches,
        "rows_appended": run.batches.rows_written,
        "target_count": finalize_result.target_rows if finalize_result else 0,
        "finalized_rows": finalize_result.finalized_rows if finalize_result else 0,
        "finalized_with_errors": (
            finalize_result.finalized_with_errors if finalize_result else 0
        ),
    }
    return spark.createDataFrame([(*counts.values(), run.status)], [*counts, "status"])


def audited_load_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full audited load into the permanent target and return the state of each pending or new item."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, FINAL)
    run = loads.audited_load(db, JOB, STOCK_LOAD, NOW)
    history = db.folder.read(LEDGER_TABLE).filter(~null_as_false(is_pending()))
    run_rows = (
        db.read(LEDGER_TABLE)
        .filter(lit(run.batches.total_batches > 0))
        .join(history, "audit_id", "left_anti")
    )
    columns = [
        ITEM,
        "batch_no",
        "processed_flag",
        "run_status",
        "source_count",
        "target_count",
    ]
    return greatest_per_key(
        run_rows.select(*columns, "error_count"), [ITEM], ["error_count"]
    ).select(columns)


def audited_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full audited load through staging, and return each batch's consumed totals and remaining row count."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, STAGED)

    def summarize_batches(df: DataFrame) -> DataFrame:
        return df.groupBy("batch_no").agg(
            count_distinct(ITEM).alias("item_count"),
            count("*").alias("row_count"),
            F.sum("amount").alias("total_amount"),
        )

    totals = db.table("staging_receipts").create(
        summarize_batches(db.read(STAGED)).schema
    )
    spec = replace(
        STOCK_LOAD,
        target=STAGED,
        kind=STAGING,
        consumer=lambda df: totals.append(summarize_batches(df)),
    )
    loads.audited_load(db, JOB, spec, NOW)
    return _with_count(totals.read(), db.read(STAGED), "batch_no", "rows_left")


def audited_load_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full audited load of all active targets and return each pending or new item's ledger state per target."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, FINAL, STAGED)
    db.for_target(JOB, FINAL, claim=True)
    result = loads.audited_load_all(
        db,
        JOB,
        SOURCE,
        BATCH_SIZE,
        check_stock_levels,
        STEP_NAME,
        consumer=lambda df: df.count(),
        now=NOW,
    )
    history = db.folder.read(LEDGER_TABLE).filter(~null_as_false(is_pending()))
    columns = [ITEM, "batch_no", "processed_flag", "source_count", "target_count"]
    states = [history.limit(0).select(lit(FINAL).alias("target_table"), *columns)]
    for target, run in result.targets.items():
        run_rows = db.read(run.ledger)
        if target == FINAL:
            run_rows = (
                run_rows.join(history, "audit_id", "left_anti")
                .select(columns)
                .distinct()
            )
        states.append(run_rows.select(lit(target).alias("target_table"), *columns))
    return union_all(states)


def first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial full load of the source with no existing ledger or target, and return the ledger."""
    db = create_sandbox(spark, data_dir)
    loads.load_source(
        db, replace(STOCK_LOAD, batch_size=FIRST_BATCH_SIZE, step=None), NOW
    )
    return db.read(LEDGER_TABLE).select(
        "audit_id",
        ITEM,
        "batch_no",
        "processed_flag",
        "run_status",
        "source_count",
        "target_count",
        "error_count",
    )


def retry_failed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending batches, retry an hour later allowing negative quantities, and return their ledger rows."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, FINAL)
    loads.load_pending(db, STOCK_LOAD, NOW)
    loads.load_pending(db, replace(STOCK_LOAD, step=None), NOW + timedelta(hours=1))
    run_rows = db.read(LEDGER_TABLE).join(
        db.folder.read(LEDGER_TABLE).filter(is_queued()), "audit_id", "left_semi"
    )
    states = run_rows.select(
        "audit_id",
        ITEM,
        "batch_no",
        "processed_flag",
        "run_status",
        "error_count",
        "job_end_time",
    )
    with_attempts = _with_count(
        states, db.read(BATCH_LOG_TABLE), "batch_no", "attempts"
    )
    with_target_count = _with_count(with_attempts, db.read(FINAL), ITEM, "target_count")
    return with_target_count.withColumn("attempts", col("attempts").cast("int"))


def _with_count(rows: DataFrame, counted: DataFrame, key: str, name: str) -> DataFrame:
    return join_lookup(
        rows, counted.groupBy(key).agg(count("*").alias(name)), key, "left"
    ).fillna({name: 0})
