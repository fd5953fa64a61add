"""Create a job's control tables and inspect its tables before a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from loadledger.operators import reports
from loadledger.operators.keyed import union_all
from loadledger.operators.quality import profile_columns
from loadledger.schemas import BATCH_LOG, JOB_CONFIG, LEDGER
from loadledger.sources.database import BATCH_LOG_TABLE, CONFIG_TABLE, Database
from loadledger.sources.layouts import PartitionLayout
from loadledger.sources.table import Table

SUMMARY_VIEW = "daily_audit_summary"


def create_job_config(db: Database, seed_df: DataFrame | None = None) -> Table:
    """Create the control table if it doesn't exist, optionally with seed rows."""
    return _create_if_not_exists(
        db.table(CONFIG_TABLE),
        JOB_CONFIG,
        seed_df,
        None,
        "Jobs, with their sources and targets",
    )


def create_ledger(
    db: Database, seed_df: DataFrame | None = None, name: str | None = None
) -> Table:
    """Create a ledger partitioned by registration date if it doesn't exist, optionally with seed rows."""
    table = db.table(name or db.ledger_name)
    return _create_if_not_exists(
        table,
        LEDGER,
        seed_df,
        db.ledger_layout(),
        "One row per registration of a work item",
    )


def create_batch_log(db: Database, name: str | None = None) -> Table:
    """Create the table that logs the result of each batch attempt, if it doesn't exist."""
    table = db.table(name or db.beside_ledger(BATCH_LOG_TABLE))
    return table.create(BATCH_LOG, comment="One row per attempt at a batch")


def setup_control_tables(
    db: Database, config: DataFrame | None = None, ledger: DataFrame | None = None
) -> DataFrame:
    """Create the database, its control tables and the summary view where missing, and return a health report."""
    db.create()
    create_job_config(db, config)
    create_batch_log(db)
    ledger_table = create_ledger(db, ledger)
    db.create_view(
        db.beside_ledger(SUMMARY_VIEW), reports.daily_summary_sql(ledger_table.sql_name)
    )
    return control_table_health(db)


def control_table_health(db: Database) -> DataFrame:
    """Return the size and freshness of the ledger and the control table, one row per table."""
    ledger_health_df = reports.ledger_health(db.read(db.ledger_name)).select(
        lit(db.ledger_name).alias("table_name"), "*"
    )
    config_health_df = reports.config_health(db.read(CONFIG_TABLE)).withColumn(
        "table_name", lit(CONFIG_TABLE)
    )
    return ledger_health_df.unionByName(config_health_df, allowMissingColumns=True)


def inspect_tables(
    db: Database, names: Sequence[str] = (), pattern: str | None = None
) -> DataFrame:
    """Profile the columns of the tables listed in `names` or matching `pattern`. A missing table yields one row."""

    def profile_table(name: str) -> DataFrame:
        exists = db.has_table(name)
        profile_df = profile_columns(db.read(name) if exists else db.spark.range(0))
        stat_columns = [
            when(lit(exists), col(column)).alias(column)
            for column in profile_df.columns
        ]
        return profile_df.select(
            lit(name).alias("table_name"),
            lit(exists).alias("table_exists"),
            *stat_columns,
        )

    table_names = dict.fromkeys([*names, *(db.list_tables(pattern) if pattern else [])])
    if not table_names:
        raise ValueError(
            f"No table was named, and none in {db.name} matches {pattern!r}"
        )
    return union_all(profile_table(name) for name in table_names)


def _create_if_not_exists(
    table: Table,
    schema: StructType,
    seed_df: DataFrame | None,
    layout: PartitionLayout | None,
    comment: str,
) -> Table:
    if seed_df is None:
        table.create(schema, layout, comment)
    else:
        columns = [
            col(field.name)
            .cast(field.dataType)
            .alias(field.name, metadata=field.metadata)
            for field in schema
        ]
        table.create_from(seed_df.select(columns), layout, comment)
    return table
