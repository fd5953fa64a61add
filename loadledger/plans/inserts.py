"""Apply manually submitted requests to the control table and the ledger.

Rejected requests are stored with their rejection reason in `<table>_refused`, once per request id.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadledger.functions.times import resolve_run_time
from loadledger.operators.config import (
    apply_config_changes,
    build_config_change_feed,
    validate_config_requests,
    upsert_config,
)
from loadledger.operators.ordered import add_row_numbers
from loadledger.operators.registration import (
    assign_audit_ids,
    validate_ledger_requests,
    get_max_audit_id,
)
from loadledger.operators.requests import filter_accepted, filter_rejected
from loadledger.schemas import CONFIG_CHANGES, JOB_CONFIG, LEDGER
from loadledger.sources.database import CONFIG_TABLE, Database

REJECTED_SUFFIX = "_refused"


@dataclass(frozen=True)
class LedgerInsertResult:
    """The number of rows appended and the `audit_id` assigned to each accepted `request_id`."""

    inserted_rows: int
    audit_ids: DataFrame


def insert_job_config(
    db: Database, requests: DataFrame, now: datetime | None = None
) -> int:
    """Append a control row per valid request, even if its job and target already exist, and return the row count."""
    validated = validate_config_requests(requests, resolve_run_time(now))
    _save_rejected_requests(db, CONFIG_TABLE, validated)
    return db.table(CONFIG_TABLE).append(
        filter_accepted(validated).select(JOB_CONFIG.names)
    )


def upsert_job_config(
    db: Database, requests: DataFrame, now: datetime | None = None
) -> None:
    """Upsert the requests into the control table, leaving one row per job and target. Idempotent."""
    now = resolve_run_time(now)
    _save_rejected_requests(db, CONFIG_TABLE, validate_config_requests(requests, now))
    db.table(CONFIG_TABLE).rewrite_all(
        lambda config: upsert_config(config, requests, now)
    )


def apply_job_config_changes(
    db: Database, requests: DataFrame, feed_table: str, now: datetime | None = None
) -> int:
    """Apply requests to the control table in order, one change feed version each; return the new feed row count.

    `feed_table` is written first, and the control table records the last version applied. A rerun therefore skips
    requests already in the feed, and applies any changes that an interrupted run published but did not apply.
    """
    config = db.table(CONFIG_TABLE)
    feed = db.table(feed_table).create(
        CONFIG_CHANGES, comment="Every version of the control table's rows"
    )

    def apply_pending_changes() -> int:
        feed_version = feed.greatest("commit_version") or 0
        applied_version = max(config.last_portion(), 0)
        if feed_version > applied_version:
            unapplied = feed.read().filter(col("commit_version") > applied_version)
            config.rewrite_all(
                lambda df: apply_config_changes(df, unapplied), portion=feed_version
            )
        return max(feed_version, applied_version)

    validated = validate_config_requests(requests, resolve_run_time(now))
    _save_rejected_requests(db, CONFIG_TABLE, validated)
    unpublished = filter_accepted(validated).join(
        feed.read().select("request_id").distinct(), "request_id", "left_anti"
    )
    versioned = add_row_numbers(
        unpublished, ["request_id"], "commit_version", first=apply_pending_changes() + 1
    )
    published_count = feed.append(build_config_change_feed(config.read(), versioned))
    apply_pending_changes()
    return published_count


def insert_ledger_rows(
    db: Database, requests: DataFrame, now: datetime | None = None
) -> LedgerInsertResult:
    """Append a ledger row per valid request, assigning audit ids in `request_id` order."""
    ledger = db.ledger()
    validated = validate_ledger_requests(requests, resolve_run_time(now))
    _save_rejected_requests(db, db.ledger_name, validated)
    with_ids = assign_audit_ids(
        filter_accepted(validated),
        get_max_audit_id(ledger.read()),
        order=["request_id"],
    )
    return LedgerInsertResult(
        ledger.append(with_ids.select(LEDGER.names)),
        with_ids.select("request_id", "audit_id"),
    )


def _save_rejected_requests(
    db: Database, table_name: str, validated: DataFrame
) -> None:
    rejected = filter_rejected(validated)
    rejected_table = db.table(table_name + REJECTED_SUFFIX)
    if rejected_table.exists():
        rejected_table.append(
            rejected.join(rejected_table.read(), "request_id", "left_anti")
        )
    else:
        rejected_table.create_from(rejected)
