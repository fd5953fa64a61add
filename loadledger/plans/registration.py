"""The registration job: find a source's work items and append them to the ledger as pending."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull

from loadledger.functions.states import FAILED, SUCCESS
from loadledger.functions.times import resolve_run_time
from loadledger.operators.config import lookup_job
from loadledger.operators.registration import (
    assign_audit_ids,
    get_item_states,
    make_pending_rows,
)
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch
from loadledger.sources.database import CONFIG_TABLE, Database
from loadledger.sources.table import Table

INCREMENTAL = "incremental"
REQUEUE = "requeue"
# Per-mode filter on the `get_item_states` output that selects the items eligible for registration.
MODES = {INCREMENTAL: "is_new", REQUEUE: "source_count > 0"}
NULL_ITEM_TABLE = "rows_without_item"


@dataclass(frozen=True)
class RegistrationResult:
    """The result of a registration. `register_items` also reports how many items were already pending."""

    status: str
    inserted_rows: int = 0
    set_aside_rows: int = 0
    pending_items: int | None = None
    message: str = ""


def get_job_config_error(db: Database, job_name: str, source: str) -> str | None:
    """Return an error message if the job has no active control row for this source, otherwise None."""
    if lookup_job(db.read(CONFIG_TABLE), job_name, source).isEmpty():
        return f"Job {job_name} has no active control row for source {source}"
    return None


def register_items(
    db: Database,
    job_name: str,
    source: str,
    mode: str = INCREMENTAL,
    now: datetime | None = None,
) -> RegistrationResult:
    """Register the items of a job's source. A job without an active control row returns FAILED and writes nothing.

    Mode 'incremental' adds the items not yet in the ledger and is idempotent. Mode 'requeue' adds the pending
    items again, or every item if none is pending. New rows have no batch number or creation timestamp.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if error := get_job_config_error(db, job_name, source):
        return RegistrationResult(FAILED, message=error)
    source_df, ledger = db.read(source), db.ledger()
    null_item_count = set_aside_rows(db, source_df)
    with Scratch(db.spark) as scratch:
        items, (pending_count, max_audit_id) = scratch.stage_measures(
            get_item_states(source_df, ledger.read()),
            count_if("pending"),
            F.max("last_audit_id"),
            keep=MODES[mode],
        )
        if mode == REQUEUE and pending_count:
            items = items.filter("pending")
        inserted_count = append_pending(
            ledger, items.select(ITEM), max_audit_id or 0, resolve_run_time(now)
        )
    return RegistrationResult(SUCCESS, inserted_count, null_item_count, pending_count)


def set_aside_rows(db: Database, source: DataFrame) -> int:
    """Overwrite `rows_without_item` with the null-item source rows, which can't be tracked, and return the row count."""
    table = db.table(db.beside_ledger(NULL_ITEM_TABLE))
    return table.create(source.schema).overwrite(source.filter(isnull(ITEM)))


def append_pending(
    ledger: Table,
    items: DataFrame,
    max_audit_id: int,
    now: datetime,
    create_ts: datetime | None = None,
) -> int:
    """Append a pending row per item, if any, with audit ids starting after `max_audit_id`, and return the row count."""
    with_ids = assign_audit_ids(items, max_audit_id)
    return (
        0
        if with_ids.isEmpty()
        else ledger.append(make_pending_rows(with_ids, now, create_ts), gather=False)
    )
