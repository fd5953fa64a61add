"""A folder of Parquet tables, and a temporary sandbox database for trying out jobs against it."""

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadledger.functions.quoting import quote_name, quote_part
from loadledger.paths import resolve_hadoop_path, get_size_bytes
from loadledger.scratch import Scratch
from loadledger.sources.database import Database, to_safe_table_name
from loadledger.sources.layouts import PartitionLayout
from loadledger.sources.table import MAX_FILES_PER_TASK, Table

BYTES_PER_TASK = 1 << 27


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as `<path>/<name>.parquet` files or directories. Declaring a schema skips schema inference."""

    spark: SparkSession
    path: str
    schemas: Mapping[str, StructType | str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the absolute path of a table."""
        return resolve_hadoop_path(self.spark, f"{self.path}/{name}.parquet")[
            1
        ].toString()

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if there is one."""
        reader = (
            self.spark.read.schema(self.schemas[name])
            if name in self.schemas
            else self.spark.read
        )
        return reader.parquet(f"{self.path}/{name}.parquet")

    def read_spread(
        self,
        name: str,
        key_columns: Sequence[str],
        bytes_per_task: int = BYTES_PER_TASK,
    ) -> DataFrame:
        """Read a table, repartitioning it by a unique key if its files are too small to use all cores.

        Intended for text search, which needs far more CPU than the compressed input size suggests.
        """
        cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            get_size_bytes(self.spark, self.location(name)) < cores * bytes_per_task
        )
        return (
            self.read(name).repartition(cores, *key_columns)
            if is_small
            else self.read(name)
        )

    def glob(self, name: str) -> str:
        """Return a glob matching only this table. Unlike a plain path, it also lets a stream read a single file."""
        return f"{self.path}/{{{name}.parquet}}"


class Sandbox(Database):
    """A temporary database in shared scratch space that falls back to the folder for tables it doesn't contain.

    All names, qualified or not, resolve inside the sandbox, so jobs cannot write outside it. Use `copy` first if a
    job needs to modify one of the folder's tables.
    """

    _open: ClassVar[list["Sandbox"]] = []

    def __init__(self, folder: TableFolder):
        super().__init__(folder.spark, f"loadledger_{uuid.uuid4().hex}")
        self.folder = folder
        self.scratch = Scratch(self.spark)
        self.create(self.scratch.new_path())
        self._open.append(self)

    @classmethod
    def drop_all(cls) -> None:
        """Drop all sandboxes created by this process. Call this after their results have been read."""
        while cls._open:
            sandbox = cls._open.pop()
            sandbox.spark.sql(
                f"DROP DATABASE IF EXISTS {quote_name(sandbox.name)} CASCADE"
            )
            sandbox.scratch.remove()

    def qualify(self, name: str) -> str:
        """Qualify a name within the sandbox. Invalid or ambiguous names are sanitized and given a hash suffix."""
        if not re.fullmatch(r"[a-z0-9_]{1,100}", name):
            name = f"t_{to_safe_table_name(name)}"
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from the sandbox, falling back to the folder."""
        return super().read(name) if self.has_table(name) else self.folder.read(name)

    def copy(self, name: str, layout: PartitionLayout | None = None) -> Table:
        """Create a writable copy of a table from the folder, skipping the shuffle if it has few partitions."""
        df = self.folder.read(name)
        num_partitions = (
            df.selectExpr(layout.expression or quote_part(layout.column))
            .distinct()
            .count()
            if layout
            else 1
        )
        return self.table(name).create_from(
            df, layout, gather=num_partitions > MAX_FILES_PER_TASK
        )

    def link(self, name: str) -> None:
        """Register a table from the folder as a read-only view in the catalog."""
        self.create_view(
            name, f"SELECT * FROM parquet.{quote_part(self.folder.location(name))}"
        )
