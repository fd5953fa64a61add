"""Appends, updates and deletes on plain Parquet tables in the Spark catalog.

Parquet has no UPDATE or DELETE, so a change rewrites the affected partitions. Their new contents are first staged in
a redo table in the same database, `<name>__redo`, and then copied to the target. If the run fails before the redo
table is committed, the target is unchanged; if it fails afterwards, `recover` completes the copy. Concurrent writers
are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    collect_set,
    expr,
    flatten,
    lit,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadledger.functions.fingerprints import has_same_rows
from loadledger.functions.quoting import quote_name, quote_part, quote_value
from loadledger.functions.states import null_as_false
from loadledger.operators.keyed import join_lookup
from loadledger.operators.lookup import Lookup
from loadledger.scratch import Scratch, compute_aggregates, observe_write
from loadledger.sources.layouts import PartitionLayout

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

REDO_SUFFIX = "__redo"
LAYOUT_PROPERTY = "loadledger.partition_expression"
MAX_PARTITIONS_PROPERTY = "loadledger.most_partitions"
MONOTONIC_COLUMN_PROPERTY = "loadledger.rises_with"
LAST_MICRO_BATCH_PROPERTY = "loadledger.last_portion"
REDO_OF_PROPERTY = "loadledger.redo_of"
REDO_PROPERTY = "loadledger.redo"
# Partition values are strings, as in the catalog. An unpartitioned table is treated as one partition with this value.
WHOLE_TABLE = "all"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_COLUMN = "_partition"

# A task that writes to only a few partitions keeps a file open for each, instead of sorting its rows by partition.
MAX_FILES_PER_TASK = 16
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_FILES_PER_TASK)}
# Avoid coalescing many small partitions into one task, because opening their files costs more than writing the data.
COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


@dataclass
class _RedoMetadata:
    """Metadata that `recover` needs to replay a rewrite. Storing it as a table property commits the redo table."""

    rows: int
    portion: int | None
    cluster_by: Sequence[str]
    emptied: Sequence = ()
    scattered: bool = False
    overwrite_mode: str = "dynamic"


class CorruptRedoTableError(RuntimeError):
    """Raised when an interrupted rewrite can't be recovered because its redo table is no longer intact."""


class Table:
    """A catalog table with at most one partition column, addressed by its one-, two- or three-part name."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.sql_name = quote_name(name)

    def exists(self) -> bool:
        """Return whether a table or view with this name exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def describe(self) -> dict[str, Any]:
        """Return the table's catalog metadata: columns, comments, location, partitioning and properties."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.sql_name} AS JSON"
            ).collect()[0][0]
        )

    @cached_property
    def layout(self) -> PartitionLayout | None:
        """The partition layout, or None if the table is unpartitioned."""
        columns = self._definition.get("partition_columns", [])
        if len(columns) > 1:
            raise ValueError(
                f"{self.name} can't be written: it has more than one partition column"
            )
        names = LAYOUT_PROPERTY, MAX_PARTITIONS_PROPERTY, MONOTONIC_COLUMN_PROPERTY
        expression, limit, monotonic_column = (
            _get_table_property(self._definition, name) for name in names
        )
        return (
            PartitionLayout(
                columns[0], expression, limit and int(limit), monotonic_column
            )
            if columns
            else None
        )

    def get_property(self, name: str) -> str | None:
        """Fetch the current value of a table property from the catalog."""
        return _get_table_property(self.describe(), name)

    def set_properties(self, properties: dict[str, object]) -> None:
        """Set table properties, storing the values as strings."""
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} SET {_build_properties_clause(properties)}"
        )

    def partitions(self) -> list[str | None]:
        """List the table's partition values from the catalog."""
        if not self.layout:
            return [WHOLE_TABLE]
        values = (
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        )
        return [None if value == NULL_PARTITION else unquote(value) for value in values]

    def partition_name(self) -> Column:
        """Return each row's partition value as a string column aliased to `PARTITION_COLUMN`."""
        return self._partition_value().cast("string").alias(PARTITION_COLUMN)

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values of `rows`."""
        return set(self._count_by_partition(rows))

    def needs_gathering(self, column: str, values_df: DataFrame) -> bool:
        """Return whether rows with these `column` values may span more than `MAX_FILES_PER_TASK` partitions."""
        if not self._rises_with(column):
            return True
        (partitions_json,) = compute_aggregates(
            values_df.select(self.partition_name()), collect_partition_values()
        )
        return len(to_partition_set(partitions_json)) > MAX_FILES_PER_TASK

    def greatest(self, column: str) -> int | None:
        """Return a column's maximum. If the table is partitioned by it, only the last non-empty partition is read."""
        if not self._rises_with(column):
            return self.read().agg(F.max(column)).first()[0]
        for partition in sorted(filter(None, self.partitions()), key=int, reverse=True):
            (max_value,) = compute_aggregates(
                self._read_partitions([partition]).select(column), F.max(column)
            )
            if max_value is not None:
                return max_value
        return None

    def file_count(self) -> int:
        """Count the table's non-empty data files."""
        return (
            self.spark.table(self.sql_name)
            .select("_metadata.file_path")
            .distinct()
            .count()
        )

    def last_portion(self) -> int:
        """Return the id of the last micro-batch that `rewrite` merged into the table, or -1 if there is none."""
        return int(self.get_property(LAST_MICRO_BATCH_PROPERTY) or -1)

    def has_portion(self, portion: int) -> bool:
        """Return whether a micro-batch has already been merged. Only the latest can be replayed after a restart."""
        last_id = self.last_portion()
        if portion < last_id:
            raise ValueError(
                f"{self.name} is at portion {last_id}, so {portion} must stem from another checkpoint"
            )
        return portion == last_id

    def read(self) -> DataFrame:
        """Read the table, excluding any derived partition column."""
        return self.spark.table(self.sql_name).drop(*self._hidden_columns)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that `rows` map to."""
        return self._read_partitions(self.partitions_of(rows))

    def read_number(self, column: str, value: int) -> DataFrame:
        """Read rows where `column` equals `value`, pruning to one partition if the table is partitioned by `column`."""
        df = self.read()
        if self._rises_with(column):
            value_df = self.spark.sql(
                f"VALUES ({int(value)}L) AS example({quote_part(column)})"
            )
            df = self._read_partitions(
                list(value_df.select(self.partition_name()).first())
            )
        return df.filter(col(column) == value)

    def create(
        self,
        schema: StructType,
        layout: PartitionLayout | None = None,
        comment: str | None = None,
    ) -> Self:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            columns = (
                _with_partition_column(self.spark.createDataFrame([], schema), layout)
                .schema.toNullable()
                .toDDL()
            )
            self.spark.sql(
                f"CREATE TABLE {self.sql_name} ({columns}) {_build_table_clauses(layout, comment)}"
            )
        return self

    def create_from(
        self,
        rows: DataFrame,
        layout: PartitionLayout | None = None,
        comment: str | None = None,
        gather: bool = True,
    ) -> Self:
        """Create the table from `rows` if it doesn't exist. It appears in the catalog once the write completes."""
        if not self.exists():
            statement = f"CREATE TABLE {self.sql_name} {_build_table_clauses(layout, comment)} AS"
            self._write(
                statement,
                _with_partition_column(rows, layout),
                layout if gather else None,
            )
        return self

    def append(self, rows: DataFrame, gather: bool = True) -> int:
        """Append rows, matching columns by name, and return the number written.

        If the rows span only a few partitions, pass `gather=False` to skip the rebalance shuffle.
        """
        return self._write(
            f"INSERT INTO {self.sql_name}",
            self._as_stored(rows),
            self.layout if gather else None,
        )

    def append_locating(self, rows: DataFrame) -> set[str | None]:
        """Append rows that span only a few partitions, and return their partition values."""
        tagged_df = rows.select("*", self.partition_name())
        (partitions_json,) = observe_write(
            tagged_df,
            [collect_partition_values()],
            lambda df: self.append(df.drop(PARTITION_COLUMN), False),
        )
        return to_partition_set(partitions_json)

    def overwrite(self, rows: DataFrame) -> int:
        """Overwrite the table and return the new row count. `rows` must not read from this table."""
        return self._write(
            self._overwrite_statement("static"), self._as_stored(rows), self.layout
        )

    def overwrite_partition(self, value: object, rows: DataFrame) -> None:
        """Overwrite a single partition with rows that omit the partition column."""
        columns = [
            quote_part(name)
            for name in self.spark.table(self.sql_name).columns
            if name != self.layout.column
        ]
        self._write(
            f"{self._overwrite_statement('static')} {self._partition_spec(value)}",
            rows.select(columns),
        )

    def overwrite_partitions(self, affected_df: DataFrame, rows: DataFrame) -> None:
        """Overwrite the partitions spanned by `affected_df` or `rows` with `rows`, which must not read from this table.

        No existing data is retained, so the rows are written only once. After a failure, retry the call to recover.
        """
        aligned_df = self._as_stored(rows)
        if emptied_partitions := self.partitions_of(affected_df) - self.partitions_of(
            rows
        ):
            self.rewrite_partitions(emptied_partitions, lambda df: df.limit(0))
        self._write(self._overwrite_statement("dynamic"), aligned_df, self.layout)

    def clear(self) -> None:
        """Remove all rows by overwriting the table with an empty DataFrame, preserving the schema."""
        self.overwrite(self._no_rows())

    def truncate(self) -> None:
        """Truncate a managed table, preserving the schema."""
        self.spark.sql(f"TRUNCATE TABLE {self.sql_name}")

    def update(self, condition: Column, transform: Transform) -> int:
        """Apply `transform` to all partitions containing a matching row, and return the number of matching rows."""
        return self.rewrite(self.read().filter(condition), transform)

    def update_matching(self, condition: Column, transform: Transform) -> int:
        """Like `update`, but pass only matching rows to `transform`, so that a join in it doesn't shuffle the rest."""
        return self.update(condition, transform_where(condition, transform))

    def delete(self, condition: Column) -> int:
        """Delete rows where `condition` is true and return their count. Rows where it is null are kept."""
        return self.update(
            condition, lambda rows: rows.filter(~null_as_false(condition))
        )

    def rewrite(
        self, affected_df: DataFrame, transform: Transform, portion: int | None = None
    ) -> int:
        """Apply `transform` to the partitions spanned by `affected_df` in an all-or-nothing rewrite.

        Returns the number of affected rows, and skips the write if there are none. The micro-batch id `portion` is
        committed with the change, so that non-idempotent callers can detect a replay.
        """
        counts = self._count_by_partition(affected_df)
        if counts:
            self.rewrite_partitions(counts, transform, portion)
        return sum(counts.values())

    def rewrite_all(self, transform: Transform, portion: int | None = None) -> None:
        """Like `rewrite`, but apply `transform` to the whole table, even if it is empty."""
        self.rewrite_partitions(self.partitions(), transform, portion)

    def merge(
        self,
        rows: DataFrame,
        key: str,
        transform: Transform,
        portion: int | None = None,
    ) -> None:
        """Like `rewrite`, for a transform that merges in `rows` and needs every partition containing their keys."""
        existing_df = self.read()
        matched_df = join_lookup(
            existing_df, rows.select(key).distinct(), key, "left_semi"
        )
        self.rewrite_partitions(
            [] if existing_df.isEmpty() else self.partitions_of(matched_df),
            transform,
            portion,
        )

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Replace the existing rows that match `keys_df` with `rows`. Keys must be distinct; matching is null-safe."""
        with Scratch(self.spark) as scratch:
            key_partitions_df = (
                self.read().select(*keys_df.columns, self.partition_name()).distinct()
            )
            matched_df = join_lookup(
                key_partitions_df, keys_df, keys_df.columns, "left_semi", null_safe=True
            )
            staged_df, (count, partitions_json) = scratch.stage_measures(
                matched_df, F.count("*"), collect_partition_values()
            )
            self.replace_within(
                to_partition_set(partitions_json),
                Lookup(staged_df, keys_df.columns, count),
                rows,
            )

    def replace_within(
        self,
        stale_partitions: Collection,
        keys: Lookup,
        rows: DataFrame,
        gather: bool = True,
    ) -> None:
        """Like `replace`, when the partitions containing existing rows for `keys` are already known.

        Rows for other partitions are appended before the rewrite, so a failure can leave duplicates until the call is
        retried, but never loses data.
        """
        needs_rewrite = null_as_false(
            _isin_null_safe(self._partition_value(), stale_partitions)
        )
        self.append(rows.filter(~needs_rewrite), gather)
        if stale_partitions:
            self.rewrite_partitions(
                stale_partitions,
                lambda df: keys.others(df).unionByName(rows.filter(needs_rewrite)),
            )

    def has_replaced(
        self,
        stale_partitions: Collection,
        keys: Lookup,
        rows: DataFrame,
        ignored_column: str,
    ) -> bool:
        """Return whether the existing rows for `keys` already equal `rows`, excluding `ignored_column`."""
        existing_df = self._as_stored(
            keys.matching(self._read_partitions(stale_partitions))
        )
        return has_same_rows(
            existing_df.drop(ignored_column), self._as_stored(rows).drop(ignored_column)
        )

    def compact(self, cluster_by: Sequence[str]) -> None:
        """Compact the table into a few files, range-partitioned and sorted by the `cluster_by` columns."""
        if unknown_columns := set(cluster_by).difference(self.read().columns):
            raise ValueError(
                f"{self.name} can't be ordered by {', '.join(sorted(unknown_columns))}"
            )
        self.rewrite_partitions(
            self.partitions(), lambda rows: rows, cluster_by=cluster_by
        )

    def rewrite_partitions(
        self,
        partitions: Collection,
        transform: Transform,
        portion: int | None = None,
        cluster_by: Sequence[str] = (),
    ) -> None:
        """Like `rewrite`, for explicitly listed partition values."""
        self.recover()
        partitions, redo = (
            partitions if self.layout else [WHOLE_TABLE]
        ), self._redo_table()
        df = self._as_stored(transform(self._read_partitions(partitions)))
        properties = _build_properties_clause({REDO_OF_PROPERTY: self.name})
        self.spark.sql(
            f"CREATE TABLE {redo.sql_name} ({df.schema.toNullable().toDDL()}) USING parquet {properties}"
        )
        count, output_partitions, needs_rebalance = self._save(df)
        metadata = _RedoMetadata(count, portion, cluster_by)
        if self.layout:
            metadata.emptied = [
                value for value in partitions if value not in output_partitions
            ]
            metadata.scattered = needs_rebalance and not cluster_by
            if None in metadata.emptied and self._is_external():
                # Spark can only clear the null partition by overwriting the whole table.
                output_partitions, metadata.emptied, metadata.overwrite_mode = (
                    set(self.partitions()),
                    [],
                    "static",
                )
            # These partitions are also overwritten, e.g. when rows move into them, so preserve their existing rows.
            extra_partitions = output_partitions.difference(partitions)
            if extra_partitions and not extra_partitions.isdisjoint(self.partitions()):
                metadata.rows += self._save(
                    self._as_stored(self._read_partitions(extra_partitions))
                )[0]
        redo.set_properties({REDO_PROPERTY: json.dumps(vars(metadata))})
        self._copy_back(metadata)

    def recover(self) -> None:
        """Complete a rewrite that was committed but not fully applied. Only the table's writer may call this.

        If the redo table has since lost rows, this raises `CorruptRedoTableError` and leaves the target unchanged.
        """
        redo = self._redo_table()
        if not redo.exists():
            return
        if not redo.get_property(REDO_OF_PROPERTY):
            raise ValueError(
                f"{redo.name} is not a saved copy of {self.name}, but has the name of one"
            )
        if not (metadata_json := redo.get_property(REDO_PROPERTY)):
            self.spark.sql(f"DROP TABLE {redo.sql_name}")
            return
        metadata = _RedoMetadata(**json.loads(metadata_json))
        self.spark.catalog.refreshTable(redo.sql_name)
        if (actual_count := redo.read().count()) != metadata.rows:
            raise CorruptRedoTableError(
                f"{redo.name} has {actual_count} of its {metadata.rows} rows, so {self.name} is left as it is, perhaps half "
                "rewritten. Bring the copy's files back, or check the table and drop the copy."
            )
        self._copy_back(metadata)

    def _redo_table(self) -> "Table":
        return Table(self.spark, self.name + REDO_SUFFIX)

    def _save(self, rows: DataFrame) -> tuple[int, set, bool]:
        """Append rows to the redo table. Return their count, their partition values and whether they need rebalancing.

        A transform without a shuffle keeps each partition's rows co-located, so copying them back needs none either.
        """
        value = col(quote_part(self.layout.column)) if self.layout else lit(WHOLE_TABLE)
        tagged_df = rows.select(
            struct("*").alias("row"),
            value.alias("value"),
            spark_partition_id().alias("task"),
        )
        # Observed metrics are evaluated row by row without codegen, so aggregate over precomputed columns.
        partitions_agg = to_json(collect_set("value").cast("array<string>"))
        exceeds_file_limit = null_as_false(
            approx_count_distinct("file") > MAX_FILES_PER_TASK * (F.max("task") + 1)
        )
        count, non_null_count, partitions_json, needs_rebalance = observe_write(
            tagged_df.withColumn("file", xxhash64("value", "task")),
            [F.count("*"), F.count("value"), partitions_agg, exceeds_file_limit],
            lambda observed: observed.select("row.*").write.insertInto(
                self._redo_table().sql_name
            ),
        )
        return (
            count,
            to_partition_set(partitions_json)
            | ({None} if non_null_count < count else set()),
            needs_rebalance,
        )

    def _copy_back(self, metadata: _RedoMetadata) -> None:
        redo = self._redo_table()
        df = self.spark.table(redo.sql_name)
        if metadata.cluster_by:
            sort_keys = [
                *([self.layout.column] if self.layout else []),
                *metadata.cluster_by,
            ]
            # Salt with each row's position in the redo files so that a skewed key can be split across ranges.
            salted_df = df.select(
                "*",
                xxhash64("_metadata.file_path", "_metadata.row_index").alias(
                    "_saved_at"
                ),
            )
            df = (
                salted_df.repartitionByRange(*sort_keys, "_saved_at")
                .drop("_saved_at")
                .sortWithinPartitions(*sort_keys)
            )
        rebalance_by = self.layout if metadata.scattered else None
        self._write(
            self._overwrite_statement(metadata.overwrite_mode),
            df,
            rebalance_by,
            ordered=bool(metadata.cluster_by),
        )
        if metadata.emptied:
            self._drop_partitions(metadata.emptied)
        if metadata.portion is not None:
            self.set_properties({LAST_MICRO_BATCH_PROPERTY: metadata.portion})
        self.spark.sql(f"DROP TABLE {redo.sql_name}")

    @cached_property
    def _definition(self) -> dict[str, Any]:
        """Cached catalog metadata. Use it only for fields that writes never change."""
        return self.describe()

    @property
    def _hidden_columns(self) -> list[str]:
        return (
            self._definition["partition_columns"]
            if _get_table_property(self._definition, LAYOUT_PROPERTY)
            else []
        )

    def _is_external(self) -> bool:
        return self._definition["type"] == "EXTERNAL"

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.read().schema).limit(0)

    def _partition_value(self) -> Column:
        if not self.layout:
            return lit(WHOLE_TABLE)
        return expr(self.layout.expression or quote_part(self.layout.column))

    def _count_by_partition(self, rows: DataFrame) -> dict[str | None, int]:
        """Count rows per partition. The driver collects one count per partition, no more than the catalog tracks."""
        counts_df = rows.groupBy(self._partition_value().alias("value")).count()
        return dict(counts_df.select(col("value").cast("string"), "count").collect())

    def _rises_with(self, column: str) -> bool:
        return self.layout is not None and column in (
            self.layout.column,
            self.layout.rises_with,
        )

    def _read_partitions(self, values: Collection) -> DataFrame:
        partition_col = col(self.layout.column) if self.layout else lit(WHOLE_TABLE)
        return (
            self.spark.table(self.sql_name)
            .filter(_isin_null_safe(partition_col, values))
            .drop(*self._hidden_columns)
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        rows = _with_partition_column(rows, self.layout)
        schema = self.spark.table(self.sql_name).schema
        if mismatched := {name.lower() for name in rows.columns} ^ {
            name.lower() for name in schema.names
        }:
            raise ValueError(
                f"The rows and {self.name} differ in these columns: {', '.join(sorted(mismatched))}"
            )
        return rows.to(schema.toNullable())

    def _overwrite_statement(self, mode: str) -> str:
        return f"INSERT OVERWRITE {self.sql_name} WITH ('partitionOverwriteMode' = '{mode}')"

    def _partition_spec(self, value: object) -> str:
        return f"PARTITION ({quote_part(self.layout.column)} = {quote_value(value)})"

    def _drop_partitions(self, values: Collection) -> None:
        if self._is_external():
            # Dropping an external table's partition leaves its files behind, and a later append would expose them again.
            for value in values:
                self.overwrite_partition(value, self._no_rows())
        specs = ", ".join(self._partition_spec(value) for value in values)
        self.spark.sql(f"ALTER TABLE {self.sql_name} DROP IF EXISTS {specs}")

    def _write(
        self,
        statement: str,
        rows: DataFrame,
        rebalance_by: PartitionLayout | None = None,
        ordered: bool = False,
    ) -> int:
        """Run an INSERT or CTAS statement over `rows`, counting them in the final stage so retries can't double-count.

        Rebalancing sends each partition's rows to the same task, which avoids a small file per task and partition.
        Spark splits partitions that are too large for one task. Tables with only a few partitions skip this shuffle.
        Set `ordered` to preserve the input's sort order and range partitioning.
        """
        rebalance = rebalance_by and rebalance_by.may_exceed(MAX_FILES_PER_TASK)
        if rebalance:
            rows = rows.hint("rebalance", rebalance_by.column)
        template = (
            statement.replace("{", "{{").replace("}", "}}") + " SELECT * FROM {rows}"
        )
        with _with_settings(
            self.spark,
            (
                {}
                if ordered
                else WRITE_SETTINGS | (COALESCE_SETTINGS if rebalance else {})
            ),
        ):
            (count,) = observe_write(
                rows,
                [F.count("*")],
                lambda observed: self.spark.sql(template, rows=observed),
            )
        log.info("Wrote %d rows to %s", count, self.name)
        return count


def transform_where(condition: Column, transform: Transform) -> Transform:
    """Wrap `transform` so that it applies only to matching rows and leaves the rest unchanged."""
    return lambda rows: rows.filter(~null_as_false(condition)).unionByName(
        transform(rows.filter(condition))
    )


def collect_partition_values(condition: Column | bool = True) -> Column:
    """Aggregate matching rows' distinct `PARTITION_COLUMN` values, including null, as JSON for `to_partition_set`."""
    return to_json(flatten(collect_set(when(lit(condition), array(PARTITION_COLUMN)))))


def to_partition_set(partitions_json: str) -> set[str | None]:
    """Parse the result of `collect_partition_values` into a set of partition values."""
    return set(json.loads(partitions_json))


@contextmanager
def _with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def _isin_null_safe(column: Column, values: Collection) -> Column:
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def _with_partition_column(
    rows: DataFrame, layout: PartitionLayout | None
) -> DataFrame:
    if not (layout and layout.expression):
        return rows
    if layout.column in map(str.lower, rows.columns):
        raise ValueError(
            f"The column name {layout.column} is taken by the table's layout"
        )
    return rows.withColumn(layout.column, expr(layout.expression))


def _get_table_property(description: dict[str, Any], name: str) -> str | None:
    return description.get("table_properties", {}).get(name)


def _build_properties_clause(properties: dict[str, object]) -> str:
    pairs = [
        f"{quote_value(name)} = {quote_value(value)}"
        for name, value in properties.items()
        if value is not None
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _build_table_clauses(layout: PartitionLayout | None, comment: str | None) -> str:
    clauses = ["USING parquet"]
    if comment:
        clauses.append(f"COMMENT {quote_value(comment)}")
    if layout:
        clauses.append(f"PARTITIONED BY ({quote_part(layout.column)})")
    if layout and layout.expression:
        properties = {
            MAX_PARTITIONS_PROPERTY: layout.most_partitions,
            MONOTONIC_COLUMN_PROPERTY: layout.rises_with,
        }
        clauses.append(
            _build_properties_clause({LAYOUT_PROPERTY: layout.expression} | properties)
        )
    return " ".join(clauses)
