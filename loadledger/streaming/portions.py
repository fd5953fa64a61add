"""Tables that a stream appends to one micro-batch at a time, at a cost independent of the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from loadledger.sources.database import Database
from loadledger.sources.layouts import by_range
from loadledger.sources.table import Table

PARTS_SUFFIX = "_parts"
MICRO_BATCH_COLUMN = "_portion"
STARTED_BATCH_PROPERTY = "loadledger.begun_portion"
FOLDED_PROPERTY = "loadledger.folded_rows"
UNFOLDED_PROPERTY = "loadledger.unfolded_rows"
# Compact at least once per this many micro-batches, however small they are.
MAX_UNCOMPACTED_BATCHES = 1024


def begin_micro_batch(table: Table, batch_column: str, batch_id: int) -> None:
    """Mark a micro-batch as started and delete any rows from a previous attempt, identified by `batch_column`."""
    last_started_id = int(table.get_property(STARTED_BATCH_PROPERTY) or -1)
    if batch_id < last_started_id:
        raise ValueError(
            f"{table.name} is at portion {last_started_id}, so {batch_id} must stem from another checkpoint"
        )
    if batch_id == last_started_id:
        table.rewrite(
            table.read_number(batch_column, batch_id),
            lambda df: df.filter(~col(batch_column).eqNullSafe(batch_id)),
        )
    table.set_properties({STARTED_BATCH_PROPERTY: batch_id})


def store_batch(
    db: Database, table_name: str, df: DataFrame, batch_id: int
) -> DataFrame:
    """Write a micro-batch with its id as `batch_no` and return the stored rows. A replay replaces the earlier write."""
    df = df.withColumn("batch_no", lit(batch_id).cast("long"))
    table = db.table(table_name).create(df.schema, db.target_layout())
    begin_micro_batch(table, "batch_no", batch_id)
    table.append(df, gather=False)
    return table.read_number("batch_no", batch_id)


@dataclass(frozen=True)
class IncrementalAggregateTable:
    """A per-key aggregate exposed as a view over partial aggregates, which micro-batches append to `<name>_parts`.

    `combine` takes a table name and returns SQL that merges its partial aggregates into fewer rows with the same
    columns. That SQL also compacts the parts table whenever it doubles in size, which keeps the rewrite cost
    proportional to the incoming data.
    """

    name: str
    combine: Callable[[str], str]

    def create(
        self, db: Database, schema: StructType, shown: str = "*", where: str = "true"
    ) -> None:
        """Create the parts table if it doesn't exist, and the view that projects and filters the merged rows."""
        parts_table = db.table(self.name + PARTS_SUFFIX)
        parts_table.create(
            StructType(schema.fields[:]).add(MICRO_BATCH_COLUMN, "long"),
            by_range(MICRO_BATCH_COLUMN, db.batches_per_partition),
        )
        db.create_view(
            self.name,
            f"SELECT {shown} FROM ({self.combine(parts_table.sql_name)}) WHERE {where}",
        )

    def add(self, db: Database, partial_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial aggregates. Idempotent for the latest micro-batch."""
        parts_table = db.table(self.name + PARTS_SUFFIX)
        begin_micro_batch(parts_table, MICRO_BATCH_COLUMN, batch_id)
        compacted, uncompacted = (
            int(parts_table.get_property(key) or 0)
            for key in (FOLDED_PROPERTY, UNFOLDED_PROPERTY)
        )
        # Compaction is safe here: all earlier micro-batches are committed, so none will need to be rolled back.
        if uncompacted > compacted or (
            uncompacted and batch_id % MAX_UNCOMPACTED_BATCHES == 0
        ):
            merged_df = db.spark.sql(self.combine(parts_table.sql_name))
            parts_table.rewrite_all(
                lambda _: merged_df.withColumn(
                    MICRO_BATCH_COLUMN, lit(None).cast("long")
                )
            )
            compacted = parts_table.read().count()
            uncompacted = 0
        appended = parts_table.append(
            partial_df.withColumn(MICRO_BATCH_COLUMN, lit(batch_id)), gather=False
        )
        parts_table.set_properties(
            {
                FOLDED_PROPERTY: compacted or appended,
                UNFOLDED_PROPERTY: uncompacted + appended if compacted else 0,
            }
        )
