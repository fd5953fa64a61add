"""Test helpers for building input data and injecting failures partway through a job."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from unittest.mock import patch

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger import ITEM, Database
from loadledger.plans.setup import create_job_config, create_ledger
from loadledger.plans.steps import fail_batch_where
from loadledger.schemas import JOB_CONFIG, LEDGER
from loadledger.sources.table import Table

NOW = datetime(2025, 3, 3, 6, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def entry(item: str, flag: str | None = "N", **values: object) -> dict:
    """Build a ledger row."""
    return {ITEM: item, "processed_flag": flag, "error_count": 0, **values}


def make_ledger_df(spark: SparkSession, *entries: dict) -> DataFrame:
    """Build a ledger DataFrame with sequential audit ids starting at 1."""
    return make_df(
        spark,
        LEDGER,
        [{"audit_id": audit_id} | row for audit_id, row in enumerate(entries, start=1)],
    )


def make_source_df(spark: SparkSession, *rows: tuple[str | None, int]) -> DataFrame:
    """Build a source DataFrame from (item, amount) tuples."""
    return make_df(spark, f"{ITEM} string, amount int", list(rows))


def set_up_job(
    db: Database, source_rows: list[tuple[str | None, int]], *entries: dict
) -> None:
    """Set up job 'job', which loads table 'source' into a permanent target 'final' and a staging target 'staged'."""
    job = {"job_name": "job", "src_table1": "source", "active_flag": "Y"}
    config = [
        job | {"target_table": "final", "chg_final": "FINAL"},
        job | {"target_table": "staged", "chg_final": "CHG"},
        job | {"target_table": "retired", "chg_final": "FINAL", "active_flag": "N"},
        job | {"job_name": "paused", "target_table": "final", "active_flag": "N"},
    ]
    create_job_config(db, make_df(db.spark, JOB_CONFIG, config))
    create_ledger(db, make_ledger_df(db.spark, *entries))
    db.table("source").create_from(make_source_df(db.spark, *source_rows))


def mark_negatives(rows: DataFrame) -> DataFrame:
    """Fail any batch that contains a negative amount. Used as a job step."""
    return fail_batch_where(rows, rows.amount < 0, "below zero")


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Timestamps are converted to UTC."""
    selected_df = rows.select(*columns) if columns else rows
    records = [tuple(map(_to_utc, row)) for row in selected_df.collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(selected_df.columns) == 1 else records


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def list_data_files(db: Database, table_name: str) -> set[str]:
    """Return the paths of the data files that contain a table's rows."""
    db.spark.catalog.refreshTable(db.qualify(table_name))
    return set(
        values(
            db.spark.table(db.qualify(table_name))
            .select("_metadata.file_path")
            .distinct()
        )
    )


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def track_rows_read(db: Database, table_name: str) -> Accumulator:
    """Patch `db.read` to count the rows subsequently read from a table, and return the accumulator."""
    rows_read = db.spark.sparkContext.accumulator(0)
    read = db.read

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    db.read = lambda name: (
        read(name).mapInArrow(count_rows, read(name).schema)
        if name == table_name
        else read(name)
    )
    return rows_read


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends `BaseException` so that jobs don't catch it."""


@dataclass
class WriteLimit:
    """The number of table writes remaining before the injected failure."""

    writes_left: int

    @property
    def happened(self) -> bool:
        return self.writes_left <= 0


@contextmanager
def stopping_after(
    writes: int, error: type[BaseException] = SimulatedCrash
) -> Iterator[WriteLimit]:
    """Interrupt the job in the block by raising `error` right after the given number of table writes."""
    limit = WriteLimit(writes)
    original_write = Table._write

    def write_and_count(*args: object, **kwargs: object) -> int:
        row_count = original_write(*args, **kwargs)
        limit.writes_left -= 1
        if limit.happened:
            raise error
        return row_count

    with patch.object(Table, "_write", write_and_count), suppress(SimulatedCrash):
        yield limit
