"""Queries for work item discovery, registration and batch assignment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadledger.operators import batching, registration
from loadledger.plans import upkeep
from loadledger.plans.registration import INCREMENTAL, REQUEUE, register_items
from loadledger.queries.stock import (
    BATCH_SIZE,
    FINAL,
    JOB,
    NOW,
    SOURCE,
    read_ledger,
    create_sandbox,
    tables,
)
from loadledger.schemas import ITEM
from loadledger.sources.database import LEDGER_TABLE

ROWS_PER_BATCH = 500


def register_items_requeue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requeue the pending source items, or all source items if none are pending, and return the new ledger rows."""
    return _register_and_read_new_rows(spark, data_dir, REQUEUE)


def register_items_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the source items that are not yet in the ledger and return the new ledger rows."""
    return _register_and_read_new_rows(spark, data_dir, INCREMENTAL)


def source_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct item IDs in the source, including null."""
    return registration.get_item_ids(tables(spark, data_dir).read(SOURCE))


def pending_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct IDs of items that have a pending ledger row."""
    return registration.get_pending_item_ids(read_ledger(spark, data_dir))


def pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending ledger rows that finalization would update."""
    return registration.get_pending_records(read_ledger(spark, data_dir))


def select_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that requeueing would register (dry run)."""
    folder = tables(spark, data_dir)
    return registration.select_work_items(
        folder.read(SOURCE), folder.read(LEDGER_TABLE)
    )


def new_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that incremental registration would register (dry run)."""
    folder = tables(spark, data_dir)
    return registration.new_work_items(folder.read(SOURCE), folder.read(LEDGER_TABLE))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign unbatched pending items to batches of 100 and return every ledger row's batch number."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    upkeep.assign_batches(db, BATCH_SIZE, FINAL)
    return db.read(LEDGER_TABLE).select("audit_id", ITEM, "processed_flag", "batch_no")


def assign_batches_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plan that assigns all pending items to batches of about 500 source rows."""
    folder = tables(spark, data_dir)
    return batching.plan_batches_by_volume(
        folder.read(LEDGER_TABLE), folder.read(SOURCE), ROWS_PER_BATCH
    )


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processing step's input: the source rows of the pending batches, with their batch numbers."""
    folder = tables(spark, data_dir)
    return batching.get_batch_rows(folder.read(SOURCE), folder.read(LEDGER_TABLE))


def _register_and_read_new_rows(
    spark: SparkSession, data_dir: str, mode: str
) -> DataFrame:
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    register_items(db, JOB, SOURCE, mode, NOW)
    return db.read(LEDGER_TABLE).filter(
        col("audit_id") > registration.get_max_audit_id(db.folder.read(LEDGER_TABLE))
    )
