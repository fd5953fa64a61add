"""Streaming jobs that consume source rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from loadledger.functions.quoting import quote_part, quote_value
from loadledger.functions.states import COMPLETED_WITH_ERRORS, SUCCESS
from loadledger.functions.times import resolve_run_time
from loadledger.operators.deliveries import compute_arrival_spans, merge_spans_sql
from loadledger.operators.lookup import Lookup
from loadledger.operators.merging import (
    DELETE,
    ChangeColumns,
    get_latest_changes,
    latest_changes_sql,
    filter_valid_changes,
)
from loadledger.operators.quality import apply_validation_rules, get_reason_column_name
from loadledger.operators.registration import get_max_audit_id, new_work_items
from loadledger.operators.requests import filter_accepted, filter_rejected
from loadledger.plans.registration import append_pending
from loadledger.plans.setup import create_ledger
from loadledger.plans.targets import require_no_column_conflict
from loadledger.schemas import ITEM
from loadledger.scratch import Scratch
from loadledger.sources.database import Database
from loadledger.streaming.portions import IncrementalAggregateTable, store_batch
from loadledger.streaming.runner import for_each_batch

NULL_ITEM_QUARANTINE_TABLE = "streamed_rows_without_item"
DELIVERY_GAP_SECONDS = 1800
FIRST_BATCH_COLUMN = "first_batch_no"


def register_items(
    db: Database, source: DataFrame, now: datetime | None = None
) -> DataStreamWriter:
    """Append a pending ledger row for each new item and quarantine rows with a null item.

    Items are deduplicated in Spark's state store. Only first occurrences are looked up in the ledger, and files whose
    min/max item range can't match are skipped. The stream must be the ledger's only writer while it runs.
    """
    null_item_df = require_no_column_conflict(source).filter(isnull(ITEM))
    create_ledger(db)
    # Caches the max audit id as of the last completed micro-batch. It is reloaded from the ledger after a restart.
    max_id_by_batch: dict[int, int | None] = {}

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        run_time = resolve_run_time(now)
        ledger = db.ledger()
        max_id = max_id_by_batch.pop(batch_id - 1, None)
        with Scratch(db.spark) as scratch:
            batch_df, (item_count, min_item, max_item) = scratch.stage_measures(
                batch_df, count(ITEM), F.min(ITEM), F.max(ITEM)
            )
            store_batch(
                db, NULL_ITEM_QUARANTINE_TABLE, batch_df.filter(isnull(ITEM)), batch_id
            )
            if item_count:
                incoming = Lookup(batch_df.select(ITEM).dropna(), [ITEM], item_count)
                existing = incoming.matching(
                    ledger.read()
                    .select(ITEM)
                    .filter(col(ITEM).between(min_item, max_item))
                )
                max_id = get_max_audit_id(ledger.read()) if max_id is None else max_id
                max_id += append_pending(
                    ledger,
                    new_work_items(incoming.rows, existing),
                    max_id,
                    run_time,
                    run_time,
                )
        max_id_by_batch[batch_id] = max_id

    distinct_items = source.select(ITEM).filter(isnotnull(ITEM)).distinct()
    return for_each_batch(
        db,
        null_item_df.unionByName(distinct_items, allowMissingColumns=True),
        process_batch,
    )


def load_with_audit(
    db: Database,
    source: DataFrame,
    target: str,
    quarantine: str,
    audit: str,
    rules: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Stream rows into a permanent target and maintain one `audit` row per item in an `IncrementalAggregateTable`.

    Rows that have a null item or match any of the `rules` (rejection reason to SQL condition) are quarantined. Each
    micro-batch is written as one batch of the target and quarantine tables, so both must be absent or empty when a new
    stream starts. `totals` maps additional audit columns to the loaded columns they sum.
    """
    rules, reason_column = {
        "missing_item": f"{ITEM} IS NULL",
        **(rules or {}),
    }, get_reason_column_name(require_no_column_conflict(source))
    if not db.has_table(audit):
        for name in (target, quarantine):
            if db.has_table(name) and not db.read(name).isEmpty():
                raise ValueError(
                    f"{name} has rows, which the batches of a new stream would overwrite"
                )

    def compute_audit_metrics(validated_df: DataFrame, batch_id: int) -> DataFrame:
        is_valid = isnull(reason_column)
        by_item = validated_df.filter(isnotnull(ITEM)).groupBy(ITEM)
        return by_item.agg(
            count("*").alias("source_count"),
            count_if(is_valid).alias("target_count"),
            count_if(~is_valid).alias("error_count"),
            *[
                F.sum(when(is_valid, col(column))).alias(alias)
                for alias, column in (totals or {}).items()
            ],
            lit(batch_id).cast("long").alias(FIRST_BATCH_COLUMN),
        )

    schema = compute_audit_metrics(apply_validation_rules(source, rules), 0).schema

    def build_merge_sql(parts_table: str) -> str:
        column_types = {
            quote_part(field.name): field.dataType.simpleString()
            for field in schema.fields[1:-1]
        }
        sums = ", ".join(
            f"cast(sum({name}) AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        )
        return f"SELECT {ITEM}, {sums}, min({FIRST_BATCH_COLUMN}) AS {FIRST_BATCH_COLUMN} FROM {parts_table} GROUP BY {ITEM}"

    audit_table = IncrementalAggregateTable(audit, build_merge_sql)
    audit_table.create(
        db,
        schema,
        shown=f"*, if(error_count > 0, '{COMPLETED_WITH_ERRORS}', '{SUCCESS}') AS run_status",
    )

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = apply_validation_rules(batch_df, rules).withColumn(
            "load_ts", lit(resolve_run_time(now))
        )
        observation = Observation()
        observed_df = validated_df.observe(
            observation, count(reason_column).alias("refused")
        )
        loaded_df = store_batch(
            db, target, filter_accepted(observed_df, reason_column), batch_id
        )
        # Scan the micro-batch a second time only if it has rows to quarantine.
        rejected_df = (
            filter_rejected(validated_df, reason_column)
            if observation.get["refused"]
            else validated_df.limit(0)
        )
        quarantined_df = store_batch(db, quarantine, rejected_df, batch_id)
        # Aggregating the stored rows verifies the write and reads only the few columns that the audit needs.
        audit_table.add(
            db,
            compute_audit_metrics(
                loaded_df.unionByName(quarantined_df, allowMissingColumns=True),
                batch_id,
            ),
            batch_id,
        )

    return for_each_batch(db, source, process_batch)


def merge_changes(
    db: Database, source: DataFrame, view_name: str, columns: ChangeColumns
) -> DataStreamWriter:
    """Maintain each key's current state in an `IncrementalAggregateTable`. Changes may arrive out of order.

    The parts table stores each micro-batch's latest insert, update or delete per key. Deletes are retained as
    tombstones so that an older change can't restore a key, and the `view_name` view filters them out.
    """
    changes = filter_valid_changes(source, columns)
    latest_table = IncrementalAggregateTable(
        view_name, lambda parts_table: latest_changes_sql(parts_table, columns)
    )
    not_deleted = f"{quote_part(columns.operation)} != {quote_value(DELETE)}"
    latest_table.create(
        db,
        changes.schema,
        shown=", ".join(map(quote_part, columns.state)),
        where=not_deleted,
    )

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        latest_table.add(db, get_latest_changes(batch_df, columns), batch_id)

    return for_each_batch(db, changes, process_batch)


def track_deliveries(
    db: Database,
    source: DataFrame,
    view_name: str,
    arrival_column: str,
    gap_seconds: int = DELIVERY_GAP_SECONDS,
) -> DataStreamWriter:
    """Sessionize each item's rows into deliveries, including open ones, in an `IncrementalAggregateTable`.

    A late row may extend a delivery or merge two.
    """
    deliveries = IncrementalAggregateTable(
        view_name, lambda parts_table: merge_spans_sql(parts_table, gap_seconds)
    )
    deliveries.create(
        db, compute_arrival_spans(source, arrival_column, gap_seconds).schema
    )

    def process_batch(db: Database, batch_df: DataFrame, batch_id: int) -> None:
        deliveries.add(
            db, compute_arrival_spans(batch_df, arrival_column, gap_seconds), batch_id
        )

    return for_each_batch(db, source.select(ITEM, arrival_column), process_batch)
