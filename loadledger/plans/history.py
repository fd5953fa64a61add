"""Ledger history: a backup, a feed of changes since that backup, and point-in-time restores from the two.

Parquet tables have no built-in change tracking. Take a backup once and publish changes after every run. The feed then
supports restores as well as the replica, dashboard and alerts in `streaming.ledger_jobs`.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadledger.functions.times import resolve_run_time
from loadledger.operators.change_feed import apply_changes, diff_snapshots
from loadledger.plans.setup import create_ledger
from loadledger.schemas import LEDGER_CHANGES
from loadledger.sources.database import Database


@dataclass(frozen=True)
class PublishResult:
    """The commit version appended to the change feed (None if nothing changed) and its row count."""

    commit_version: int | None = None
    change_rows: int = 0


def back_up_ledger(db: Database, into: str) -> int:
    """Snapshot the current ledger to a new table and return its row count."""
    _require_table_absent(db, into)
    return create_ledger(db, db.read_settled(db.ledger_name), name=into).read().count()


def publish_changes(
    db: Database, backup: str, changes: str, now: datetime | None = None
) -> PublishResult:
    """Diff the ledger against the backup plus published changes, and append the diff as the feed's next version.

    Multiple updates to a row between runs collapse into one change. The feed itself records what has been published,
    so the next run catches up after an interrupted one. Don't run this while the ledger is being written.
    """
    feed = db.table(changes).create(
        LEDGER_CHANGES, comment="Changes to the ledger since its backup"
    )
    version = (feed.read().agg(F.max("commit_version")).first()[0] or 0) + 1
    published = apply_changes(db.read(backup), feed.read())
    diff = diff_snapshots(published, db.read_settled(db.ledger_name), ["audit_id"])
    row_count = feed.append(
        diff.withColumns(
            {"commit_version": lit(version), "commit_ts": lit(resolve_run_time(now))}
        )
    )
    return PublishResult(version, row_count) if row_count else PublishResult()


def restore_ledger(
    db: Database, backup: str, changes: str, moment: datetime, into: str
) -> int:
    """Restore the ledger as of `moment` to a new table and return its row count."""
    _require_table_absent(db, into)
    restored = apply_changes(
        db.read(backup), db.read(changes).filter(col("commit_ts") <= moment)
    )
    return create_ledger(db, restored, name=into).read().count()


def _require_table_absent(db: Database, name: str) -> None:
    if db.has_table(name):
        raise ValueError(
            f"{name} exists already; a backup or restore never replaces a table"
        )
