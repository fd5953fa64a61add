"""Queries that run the streaming jobs until all available input files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from loadledger.operators.registration import get_max_audit_id
from loadledger.plans.summaries import read_summary_table
from loadledger.queries.stock import (
    ARRIVAL_COLUMN,
    BACKUP,
    CHANGE_FEED,
    NEGATIVE_QUANTITY,
    NOW,
    SCHEMAS,
    SOURCE,
    STOCK_CHANGES,
    create_sandbox,
)
from loadledger.schemas import ITEM
from loadledger.sources.database import LEDGER_TABLE
from loadledger.sources.folder import Sandbox
from loadledger.streaming import ledger_jobs, source_jobs
from loadledger.streaming.runner import run_available_now, read_file_stream


def stream_register_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new items as their source rows arrive and return the new ledger rows."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    _run_stream_to_completion(
        db, source_jobs.register_items(db, _read_stream(db, SOURCE), NOW)
    )
    new_rows = db.read(LEDGER_TABLE).filter(
        col("audit_id") > get_max_audit_id(db.folder.read(LEDGER_TABLE))
    )
    return new_rows.select(
        "audit_id", ITEM, "processed_flag", "run_status", "error_count", "batch_no"
    )


def stream_audited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source into an empty target, quarantining negative quantities, and return per-item audit counts."""
    db = create_sandbox(spark, data_dir)
    audit_table = "item_audit"
    writer = source_jobs.load_with_audit(
        db,
        _read_stream(db, SOURCE),
        target="streamed_target",
        quarantine="quarantine",
        audit=audit_table,
        rules={"negative_quantity": NEGATIVE_QUANTITY},
        totals={"total_amount": "amount"},
        now=NOW,
    )
    _run_stream_to_completion(db, writer)
    return db.read(audit_table).drop(source_jobs.FIRST_BATCH_COLUMN)


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of source changes into an empty table and return the current stock."""
    db = create_sandbox(spark, data_dir)
    stock_table = "live_stock"
    _run_stream_to_completion(
        db,
        source_jobs.merge_changes(
            db, _read_stream(db, SOURCE), stock_table, STOCK_CHANGES
        ),
    )
    return db.read(stock_table)


def stream_item_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each item's incoming rows into deliveries, splitting on gaps of more than 30 minutes."""
    db = create_sandbox(spark, data_dir)
    deliveries = "deliveries"
    _run_stream_to_completion(
        db,
        source_jobs.track_deliveries(
            db, _read_stream(db, SOURCE), deliveries, ARRIVAL_COLUMN
        ),
    )
    return db.read(deliveries)


def stream_ledger_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a copy of the ledger backup and return the replica."""
    db = create_sandbox(spark, data_dir)
    replica = "ledger_replica"
    _run_stream_to_completion(
        db,
        ledger_jobs.replicate_ledger(
            db, _read_stream(db, CHANGE_FEED), db.read(BACKUP), replica
        ),
    )
    return db.read(replica)


def stream_status_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count in-progress, completed and failed rows per batch, seeded from the backup and updated by the change feed."""
    db = create_sandbox(spark, data_dir)
    dashboard = "batch_status"
    _run_stream_to_completion(
        db,
        ledger_jobs.maintain_summary_table(
            db, _read_stream(db, CHANGE_FEED), db.read(BACKUP), dashboard
        ),
    )
    return read_summary_table(db, dashboard)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the failures in the change feed by hour and processing step."""
    db = create_sandbox(spark, data_dir)
    alerts_table = "failure_alerts"
    _run_stream_to_completion(
        db,
        ledger_jobs.alert_on_failures(db, _read_stream(db, CHANGE_FEED), alerts_table),
    )
    return db.read(alerts_table)


def stream_overdue_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempts in the change feed that didn't finish within the one-hour batch timeout."""
    db = create_sandbox(spark, data_dir)
    overdue_table = "overdue_attempts"
    _run_stream_to_completion(
        db,
        ledger_jobs.monitor_overdue_attempts(
            db, _read_stream(db, CHANGE_FEED), overdue_table
        ),
    )
    return db.read(overdue_table)


def _read_stream(db: Sandbox, name: str) -> DataFrame:
    return read_file_stream(db.spark, db.folder.glob(name), SCHEMAS[name])


def _run_stream_to_completion(db: Sandbox, writer: DataStreamWriter) -> None:
    run_available_now(writer, db.scratch.new_path())
