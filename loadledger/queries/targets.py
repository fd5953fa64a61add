"""Queries that validate, reconcile, repair and consume source and target data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from loadledger.functions.states import FAILED, has_status, is_finished
from loadledger.operators import reconcile
from loadledger.operators.keyed import count_per_key, join_lookup
from loadledger.plans import consumers, repairs, staging, validation
from loadledger.queries.stock import (
    ARRIVAL_COLUMN,
    CURRENT,
    FINAL,
    NEGATIVE_QUANTITY,
    NOW,
    RECORD_KEY,
    SOURCE,
    SOURCE_COLUMNS,
    STAGED,
    STOCK_CHANGES,
    create_sandbox,
    tables,
)
from loadledger.schemas import ITEM
from loadledger.sources.database import LEDGER_TABLE
from loadledger.sources.folder import Sandbox, TableFolder
from loadledger.sources.layouts import BY_BATCH

SOURCE_RULES = {
    "missing_item": f"{ITEM} IS NULL OR {ITEM} = ''",
    "long_item": f"length({ITEM}) > 255",
    "missing_key": "stock_id IS NULL OR event_ts IS NULL",
    "bad_op": "op IS NULL OR op NOT IN ('I', 'U', 'D')",
    "negative_quantity": NEGATIVE_QUANTITY,
}
DEDUP_ORDER_COLUMNS = ("load_ts", ARRIVAL_COLUMN, "batch_no", "quantity", "amount")


def validate_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source and return the quarantined rows with their rejection reasons."""
    # Read without a declared schema so that validation sees the files' actual columns.
    db = Sandbox(TableFolder(spark, data_dir))
    expected_schema = StructType.fromDDL(SOURCE_COLUMNS)
    result = validation.validate_source(
        db, SOURCE, expected_schema, SOURCE_RULES, "accepted_rows", "quarantine"
    )
    if result.status == FAILED:
        raise ValueError(f"{SOURCE} can't be loaded: {result.message}")
    return db.read("quarantine").select(
        RECORD_KEY, ITEM, "stock_id", "op", "event_ts", "quantity", "reason"
    )


def target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows already in the permanent target for pending items."""
    folder = tables(spark, data_dir)
    return reconcile.target_count(folder.read(FINAL), folder.read(LEDGER_TABLE))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending item's row counts in the source and permanent target, and their difference."""
    folder = tables(spark, data_dir)
    return reconcile.reconcile_counts(
        folder.read(SOURCE), folder.read(FINAL), folder.read(LEDGER_TABLE)
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of finished items that are missing, extra, modified or duplicated in the permanent target."""
    folder = tables(spark, data_dir)
    return reconcile.reconcile_rows(
        folder.read(SOURCE), folder.read(FINAL), folder.read(LEDGER_TABLE), RECORD_KEY
    )


def item_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that are inconsistent across the source, ledger and permanent target."""
    folder = tables(spark, data_dir)
    return reconcile.check_item_coverage(
        folder.read(SOURCE), folder.read(FINAL), folder.read(LEDGER_TABLE)
    )


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the items finalized as failed, and return the reset ledger rows with target counts before and after."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE, FINAL)
    repairs.reset_and_reload(db, SOURCE, FINAL, now=NOW)
    failed_rows = db.folder.read(LEDGER_TABLE).filter(
        is_finished() & has_status(FAILED)
    )
    reset_rows = db.read(LEDGER_TABLE).join(failed_rows, "audit_id", "left_semi")
    counts = count_per_key(
        ITEM,
        resets=failed_rows,
        rows_before=db.folder.read(FINAL),
        rows_after=db.read(FINAL),
    )
    return join_lookup(reset_rows, counts.filter(col("resets") > 0), ITEM).select(
        "audit_id", ITEM, "processed_flag", "run_status", "rows_before", "rows_after"
    )


def replay_final_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay unfinished batches into the permanent target and return every batch's row count before and after."""
    db = create_sandbox(spark, data_dir)
    db.copy(FINAL, BY_BATCH)
    replayed = repairs.replay_batches(db, SOURCE, FINAL, now=NOW)
    before = count_per_key(
        "batch_no", replayed=replayed, rows_before=db.folder.read(FINAL)
    )
    agg_exprs = [count("*").alias("rows_after"), F.sum("amount").alias("amount_after")]
    joined = join_lookup(
        before,
        db.read(FINAL).groupBy("batch_no").agg(*agg_exprs),
        "batch_no",
        "left",
        null_safe=True,
    )
    return joined.fillna({"rows_after": 0}).withColumn("replayed", col("replayed") > 0)


def load_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows that arrived after their item's load to the permanent target, and return them."""
    db = create_sandbox(spark, data_dir, FINAL)
    late_rows = repairs.load_late_rows(
        db, SOURCE, FINAL, RECORD_KEY, ARRIVAL_COLUMN, now=NOW
    )
    return late_rows.select(
        RECORD_KEY,
        ITEM,
        "stock_id",
        ARRIVAL_COLUMN,
        "amount",
        "batch_no",
        "late_seconds",
    )


def dedupe_final_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the permanent target by item and record, and return each row with its removed duplicate count."""
    db = create_sandbox(spark, data_dir, FINAL)
    repairs.dedupe_target(db, FINAL, RECORD_KEY, DEDUP_ORDER_COLUMNS)
    duplicate_counts = db.read(FINAL + repairs.COPIES_SUFFIX)
    deduped = join_lookup(
        db.read(FINAL), duplicate_counts, [ITEM, RECORD_KEY], "left", null_safe=True
    )
    return deduped.select(
        ITEM,
        RECORD_KEY,
        *DEDUP_ORDER_COLUMNS,
        coalesce("surplus_rows", lit(0)).alias("removed_rows"),
    )


def delete_processed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows that a consumer has processed from the staging target and return the remaining rows."""
    db = create_sandbox(spark, data_dir, STAGED)
    staging.delete_processed(db, STAGED)
    return db.read(STAGED)


def merge_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged inserts, updates and deletes into the current stock table and return it."""
    db = create_sandbox(spark, data_dir, CURRENT)
    consumers.merge_staged_changes(db, db.read(STAGED), CURRENT, STOCK_CHANGES)
    return db.read(CURRENT)


def build_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each stock position in the permanent target with its validity period (SCD Type 2)."""
    db = create_sandbox(spark, data_dir)
    consumers.write_history_table(db, FINAL, "stock_history", STOCK_CHANGES)
    return db.read("stock_history")
