"""Apply change data capture (CDC) inserts, updates and deletes to build current-state and SCD Type 2 tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, isnull, lag, struct, when

from loadledger.functions.quoting import quote_part
from loadledger.functions.states import null_as_false
from loadledger.operators.keyed import greatest_per_key, split_hot_keys
from loadledger.operators.ordered import OrderedRows, min_before

# Values of the operation column.
INSERT, UPDATE, DELETE = "I", "U", "D"


@dataclass(frozen=True)
class ChangeColumns:
    """Column mapping for a CDC table.

    The change with the latest `time` takes precedence. Ties are broken by `tie_breakers`, then by the operation and the
    values, so the result doesn't depend on arrival order.
    """

    key: str
    time: str
    operation: str
    values: Sequence[str]
    tie_breakers: Sequence[str] = ()

    @property
    def order(self) -> list[str]:
        """The sort columns that determine the latest change."""
        return [self.time, *self.tie_breakers, self.operation, *self.values]

    @property
    def state(self) -> list[str]:
        """The columns of the current-state table."""
        return [self.key, *self.values, self.time]

    def is_delete(self) -> Column:
        """Return a condition that is true for delete operations."""
        return col(self.operation) == DELETE


def filter_valid_changes(changes: DataFrame, columns: ChangeColumns) -> DataFrame:
    """Keep changes with a non-null key and time and a valid operation, selecting only the mapped columns."""
    is_valid_op = col(columns.operation).isin(INSERT, UPDATE, DELETE)
    return changes.filter(
        isnotnull(columns.key) & isnotnull(columns.time) & is_valid_op
    ).select(columns.key, *columns.order)


def get_latest_changes(changes: DataFrame, columns: ChangeColumns) -> DataFrame:
    """Return the latest valid change for each key, including deletes."""
    return greatest_per_key(
        filter_valid_changes(changes, columns), [columns.key], columns.order
    )


def latest_changes_sql(changes_table: str, columns: ChangeColumns) -> str:
    """Return the SQL equivalent of `get_latest_changes` over a table of valid changes, for use in a view."""
    key = quote_part(columns.key)
    order = ", ".join(map(quote_part, columns.order))
    return f"SELECT {key}, _best.* FROM (SELECT {key}, max(struct({order})) AS _best FROM {changes_table} GROUP BY {key})"


def merge_changes(
    current: DataFrame, latest_changes: DataFrame, columns: ChangeColumns
) -> DataFrame:
    """Apply one upsert or delete per key to the current-state table, ignoring changes older than the existing row."""
    change = struct(
        *columns.values, columns.time, columns.is_delete().alias("_deletes")
    )
    joined = current.join(
        latest_changes.select(columns.key, change.alias("_change")), columns.key, "full"
    )
    should_apply = isnotnull("_change") & ~null_as_false(
        col(columns.time) > col("_change")[columns.time]
    )
    merged_columns = {
        name: when(should_apply, col("_change")[name]).otherwise(col(name))
        for name in (*columns.values, columns.time)
    }
    return (
        joined.filter(~(should_apply & col("_change._deletes")))
        .withColumns(merged_columns)
        .select(current.columns)
    )


def build_scd2_history(changes: DataFrame, columns: ChangeColumns) -> DataFrame:
    """Build SCD Type 2 history: one row per version of a key, valid until the next change, which may be a delete.

    Regular keys need a single shuffle and a window. Hot keys are range-partitioned across many tasks instead.
    """
    regular_changes, hot_key_changes = split_hot_keys(
        filter_valid_changes(changes, columns), columns.key
    )
    periods = _build_periods_by_window(regular_changes, columns)
    if hot_key_changes is not None:
        periods = periods.unionByName(
            _build_periods_by_slices(hot_key_changes, columns)
        )
    return periods.filter(~columns.is_delete()).select(
        columns.key,
        col(columns.time).alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *columns.values,
    )


def _build_periods_by_window(changes: DataFrame, columns: ChangeColumns) -> DataFrame:
    """Compute `valid_to` and deduplicate changes by key and time with a single window.

    In descending order, a row with the same time as the preceding row is superseded by it and is dropped.
    """
    descending_window = Window.partitionBy(columns.key).orderBy(
        *map(desc, columns.order)
    )
    periods = changes.withColumn("valid_to", lag(columns.time).over(descending_window))
    return periods.filter(~col("valid_to").eqNullSafe(col(columns.time))).drop(
        *columns.tie_breakers
    )


def _build_periods_by_slices(changes: DataFrame, columns: ChangeColumns) -> DataFrame:
    versions = greatest_per_key(changes, [columns.key, columns.time], columns.order)
    latest_first = OrderedRows.of(
        versions.drop(*columns.tie_breakers),
        by=[columns.key],
        order=[desc(columns.time)],
    )
    return latest_first.running(valid_to=min_before(columns.time)).rows
