"""Queries that set up, update and validate the control table and the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadledger.operators import config, quality
from loadledger.operators.keyed import union_all
from loadledger.plans import inserts, setup
from loadledger.queries.stock import (
    FINAL,
    JOB,
    NOW,
    SOURCE,
    STAGED,
    create_sandbox,
    tables,
)
from loadledger.schemas import LEDGER
from loadledger.sources.database import CONFIG_TABLE, LEDGER_TABLE


def setup_control_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed both control tables, define the summary view, and report the row counts."""
    db = create_sandbox(spark, data_dir)
    return setup.setup_control_tables(
        db, db.folder.read(CONFIG_TABLE), db.folder.read(LEDGER_TABLE)
    )


def insert_job_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending requests to the control table and return the updated table."""
    db = create_sandbox(spark, data_dir, CONFIG_TABLE)
    inserts.insert_job_config(db, db.read("config_inserts"), NOW)
    return db.read(CONFIG_TABLE)


def upsert_job_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending requests into the control table by job and target, and return the updated table."""
    db = create_sandbox(spark, data_dir, CONFIG_TABLE)
    inserts.upsert_job_config(db, db.read("config_inserts"), NOW)
    return db.read(CONFIG_TABLE)


def config_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending requests to the control table in order and return a change feed of every row version."""
    db = create_sandbox(spark, data_dir, CONFIG_TABLE)
    feed_name = "config_changes"
    inserts.apply_job_config_changes(db, db.read("config_inserts"), feed_name, NOW)
    return db.read(feed_name)


def insert_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the pending manual requests into the ledger and return the new rows with their request IDs."""
    db = create_sandbox(spark, data_dir, LEDGER_TABLE)
    insert_result = inserts.insert_ledger_rows(db, db.read("ledger_inserts"), NOW)
    return (
        db.read(LEDGER_TABLE)
        .join(insert_result.audit_ids, "audit_id")
        .select("request_id", *LEDGER.names)
    )


def job_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all control rows for the stock job, including inactive ones."""
    return config.get_job_by_name(tables(spark, data_dir).read(CONFIG_TABLE), JOB)


def lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active control rows for the stock job and its source."""
    return config.lookup_job(tables(spark, data_dir).read(CONFIG_TABLE), JOB, SOURCE)


def inspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and null counts per column of the job's tables, including an example of a missing table."""
    db = create_sandbox(spark, data_dir)
    for name in (CONFIG_TABLE, LEDGER_TABLE, SOURCE, FINAL, STAGED):
        db.link(name)
    return setup.inspect_tables(
        db, [CONFIG_TABLE, LEDGER_TABLE, SOURCE, "absent_table"], pattern="*_target"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each constraint declared on the ledger and the control table."""
    input_tables = tables(spark, data_dir)
    constraints_by_table = {
        LEDGER_TABLE: quality.LEDGER_CONSTRAINTS,
        CONFIG_TABLE: quality.CONFIG_CONSTRAINTS,
    }
    return union_all(
        quality.check_constraints(input_tables.read(name), constraints).select(
            lit(name).alias("table_name"), "*"
        )
        for name, constraints in constraints_by_table.items()
    )
