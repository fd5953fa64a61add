"""The database containing a job's control table, its ledger and any table referenced by an unqualified name."""

import copy
import json
import re
from hashlib import sha256
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loadledger.functions.quoting import quote_name, quote_value
from loadledger.sources.layouts import (
    PartitionLayout,
    by_creation_date,
    by_key_hash,
    by_range,
)
from loadledger.sources.table import Table

CONFIG_TABLE = "job_config"
LEDGER_TABLE = "audit_ledger"
BATCH_LOG_TABLE = "batch_log"
OWNER_PROPERTY = "loadledger.job_and_target"


def to_safe_table_name(text: str) -> str:
    """Sanitize text into a table name valid in any catalog, with a hash suffix to avoid collisions."""
    slug = re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")[:40]
    return f"{slug}_{sha256(text.encode()).hexdigest()[:16]}"


class Database:
    """A Spark catalog namespace (`schema` or `catalog.schema`) and the ledger that its jobs use.

    The sizing options apply to tables created by jobs. Changes rewrite whole partitions, so aim for a few
    gigabytes per partition.

    Attributes:
        partitions: Number of hash buckets for a table that is merged by key.
        batches_per_partition: Number of consecutive batches per target partition.
        ids_per_partition: Number of consecutive audit ids per partition, for ledger rows without a creation time.
        items_per_partition: Item count up to which an audited load packs additional small batches into a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partitions: int = 32,
        batches_per_partition: int = 32,
        ids_per_partition: int = 1 << 15,
        items_per_partition: int = 1 << 21,
    ):
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self.batches_per_partition = batches_per_partition
        self.ids_per_partition = ids_per_partition
        self.items_per_partition = items_per_partition
        self.ledger_name = LEDGER_TABLE

    def create(self, location: str | None = None) -> Self:
        """Create the database if it doesn't exist."""
        location_clause = f"LOCATION {quote_value(location)}" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.name)} {location_clause}"
        )
        return self

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_name(self.qualify(name))} AS {query}"
        )

    def keyed_layout(self, key: str) -> PartitionLayout:
        """Return the partition layout for a new table that is merged on `key`."""
        return by_key_hash(key, self.partitions)

    def target_layout(self, batch_size: int | None = None) -> PartitionLayout:
        """Return the layout for a new permanent target. Pass `batch_size` (in items) to avoid many tiny partitions."""
        batches_to_fill = self.items_per_partition // batch_size if batch_size else 0
        return by_range("batch_no", max(self.batches_per_partition, batches_to_fill))

    def ledger_layout(self) -> PartitionLayout:
        """Return the partition layout for a new ledger."""
        return by_creation_date(self.ids_per_partition)

    def with_ledger(self, name: str) -> Self:
        """Return a copy of this instance that uses the given ledger."""
        database = copy.copy(self)
        database.ledger_name = name
        return database

    def for_target(self, job_name: str, target: str, claim: bool = False) -> Self:
        """Return this database bound to the ledger for the given job and target.

        A ledger has no job or target column, so each pair needs its own. The first pair to claim `audit_ledger` owns
        it, and every other pair gets a ledger named after that pair. A ledger set by `with_ledger` takes precedence.
        """
        if self.ledger_name != LEDGER_TABLE:
            return self
        owner_id = to_safe_table_name(json.dumps([job_name, target]))
        default_ledger = Table(self.spark, self.qualify(LEDGER_TABLE))
        scoped_db = self.with_ledger(f"{LEDGER_TABLE}_{owner_id}")
        if self.has_table(scoped_db.ledger_name) or not default_ledger.exists():
            return scoped_db
        if claim and not default_ledger.get_property(OWNER_PROPERTY):
            default_ledger.set_properties({OWNER_PROPERTY: owner_id})
        return (
            self
            if default_ledger.get_property(OWNER_PROPERTY) == owner_id
            else scoped_db
        )

    def beside_ledger(self, name: str) -> str:
        """Return the name of a per-ledger table, such as the batch log."""
        return (
            name if self.ledger_name == LEDGER_TABLE else f"{self.ledger_name}_{name}"
        )

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy of this instance bound to another session, such as a micro-batch's."""
        database = copy.copy(self)
        database.spark = spark
        return database

    def qualify(self, name: str) -> str:
        """Return the qualified table name. Names that are already qualified are returned unchanged."""
        return name if "." in name else f"{self.name}.{name}"

    def has_table(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return Table(self.spark, self.qualify(name)).exists()

    def list_tables(self, pattern: str = "*") -> list[str]:
        """List the table and view names matching a pattern, where `*` is a wildcard and `|` separates alternatives."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_name(self.name)} LIKE {quote_value(pattern)}"
        ).collect()
        return sorted(row.tableName for row in tables if not row.isTemporary)

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table. This never writes, so it is safe to call while a job is running."""
        table = Table(self.spark, self.qualify(name))
        self.spark.catalog.refreshTable(table.sql_name)
        return table.read()

    def read_settled(self, name: str) -> DataFrame:
        """Read a table owned by the job, after recovering any interrupted rewrite."""
        self.table(name)
        return self.read(name)

    def table(self, name: str) -> Table:
        """Open a table for writing, first recovering any interrupted rewrite."""
        table = Table(self.spark, self.qualify(name))
        if table.exists():
            # The cached file listing may be stale if another session, such as a stream's, wrote to the table.
            self.spark.catalog.refreshTable(table.sql_name)
            table.recover()
        return table

    def ledger(self) -> Table:
        """Open the ledger for writing."""
        return self.table(self.ledger_name)
