"""Stored tallies of the ledger, kept current from its change feed one portion at a time.

Adding a change twice would spoil a tally for good. Two things prevent it: `<name>_seen` remembers the changes of every
portion, which catches repeated deliveries, and the tally remembers its last portion, which catches repeated runs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadledger.operators.change_feed import CHANGE_KEY
from loadledger.operators.tallies import SummarySpec
from loadledger.sources.database import Database
from loadledger.sources.layouts import by_range
from loadledger.sources.table import Table

SEEN_SUFFIX = "_seen"
MICRO_BATCH_COLUMN = "portion"
MICRO_BATCHES_PER_PARTITION = 256


def create_summary_table(
    db: Database, name: str, tally: SummarySpec, snapshot: DataFrame
) -> None:
    """Store the tally of the snapshot at which the feed begins, unless the table exists."""
    db.table(name).create_from(tally.of_snapshot(snapshot))


def refresh_summary_table(
    db: Database,
    name: str,
    tally: SummarySpec,
    changes: DataFrame,
    portion: int | None = None,
) -> None:
    """Merge the changes not seen before into a stored tally, as the given or else the next portion."""
    merge_summary_deltas(db, name, tally, tally.deltas(changes), portion)


def merge_summary_deltas(
    db: Database,
    name: str,
    tally: SummarySpec,
    deltas: DataFrame,
    portion: int | None = None,
) -> None:
    """Like `refresh_tally`, for changes that have been cut down to the tally's `deltas` already."""
    table = db.table(name)
    if portion is None:
        portion = table.last_portion() + 1
    elif table.has_portion(portion):
        return
    fresh = record_unseen_changes(db.table(name + SEEN_SUFFIX), deltas, portion).drop(
        *CHANGE_KEY
    )
    table.rewrite_all(lambda stored: tally.add_up(stored.unionByName(fresh)), portion)


def read_summary_table(db: Database, name: str) -> DataFrame:
    """The groups of a stored tally that have rows."""
    return db.read(name).filter(col("record_count") != 0)


def record_unseen_changes(log: Table, changes: DataFrame, portion: int) -> DataFrame:
    """Log under this portion, and return, the distinct changes that no earlier portion held. Safe to repeat.

    Only versions from the portion's lowest on can be repeats, so the log's older files are skipped by their statistics.
    """
    numbered = changes.distinct().withColumn(
        MICRO_BATCH_COLUMN, lit(portion).cast("long")
    )
    log.create(
        numbered.schema, by_range(MICRO_BATCH_COLUMN, MICRO_BATCHES_PER_PARTITION)
    )
    logged = log.read().filter(
        col("commit_version") >= changes.agg(F.min("commit_version")).scalar()
    )
    log.append(numbered.join(logged, CHANGE_KEY, "left_anti"), gather=False)
    return log.read_number(MICRO_BATCH_COLUMN, portion).drop(MICRO_BATCH_COLUMN)
