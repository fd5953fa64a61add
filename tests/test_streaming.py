"""Test that streaming jobs match batch results despite out-of-order input, micro-batching and restarts."""

import random
from contextlib import suppress
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_seconds

from loadledger import ITEM
from loadledger.plans.setup import create_ledger
from loadledger.queries import expected_sql
from loadledger.queries.stock import (
    BACKUP,
    CHANGE_FEED,
    SCHEMAS,
    SOURCE,
    STOCK_CHANGES,
    tables,
)
from loadledger.streaming import ledger_jobs, source_jobs
from loadledger.streaming.runner import run_available_now, read_file_stream
from tests.builders import (
    NOW,
    list_data_files,
    make_df,
    make_source_df,
    stopping_after,
    values,
)
from tests.comparison import assert_matches_sql, get_data_dir

NUM_MICRO_BATCHES = 3

SOURCE_JOBS = {
    "stream_audited_load": lambda db, df: source_jobs.load_with_audit(
        db,
        df,
        "target",
        "quarantine",
        "result",
        {"negative": "quantity < 0"},
        {"total_amount": "amount"},
    ),
    "stream_merge_changes": lambda db, df: source_jobs.merge_changes(
        db, df, "result", STOCK_CHANGES
    ),
    "stream_item_deliveries": lambda db, df: source_jobs.track_deliveries(
        db, df, "result", "ingest_ts"
    ),
}
LEDGER_JOBS = {
    "stream_ledger_replica": lambda db, df, backup_df: ledger_jobs.replicate_ledger(
        db, df, backup_df, "result"
    ),
    "stream_status_dashboard": lambda db, df, backup_df: ledger_jobs.maintain_summary_table(
        db, df, backup_df, "result"
    ),
    "stream_failure_alerts": lambda db, df, backup_df: ledger_jobs.alert_on_failures(
        db, df, "result"
    ),
    "stream_overdue_attempts": lambda db, df, backup_df: ledger_jobs.monitor_overdue_attempts(
        db, df, "result"
    ),
}


def read_shuffled_rows(path):
    table = pq.read_table(path)
    return table.take(random.Random(0).sample(range(len(table)), len(table)))


def run_micro_batches_with_restarts(spark, rows, schema, work_dir, build_writer):
    """Stream the rows one file at a time, interrupting the nth file's run after its nth write and restarting it."""
    input_dir = work_dir / "inbox"
    batch_size = len(rows) // NUM_MICRO_BATCHES + 1
    input_dir.mkdir()
    for batch_index in range(NUM_MICRO_BATCHES):
        pq.write_table(
            rows.slice(batch_index * batch_size, batch_size),
            input_dir / f"{batch_index}.parquet",
        )
        writer = build_writer(read_file_stream(spark, str(input_dir), schema))
        # Only Exception subclasses propagate from a micro-batch to the streaming query.
        with stopping_after(writes=batch_index + 1, error=InterruptedError), suppress(
            StreamingQueryException
        ):
            run_available_now(writer, str(work_dir / "progress"))
        run_available_now(
            build_writer(read_file_stream(spark, str(input_dir), schema)),
            str(work_dir / "progress"),
        )


@pytest.mark.parametrize("name", SOURCE_JOBS)
def test_source_jobs_match_batch_results_despite_reordering_and_restarts(
    spark, db, awkward_folder, tmp_path, name
):
    rows = read_shuffled_rows(awkward_folder / f"{SOURCE}.parquet")
    run_micro_batches_with_restarts(
        spark, rows, SCHEMAS[SOURCE], tmp_path, lambda df: SOURCE_JOBS[name](db, df)
    )
    assert_matches_sql(
        db.read("result").drop(source_jobs.FIRST_BATCH_COLUMN),
        awkward_folder,
        expected_sql()[name],
    )
    if name == "stream_audited_load":
        written_df = (
            db.read("target")
            .unionByName(db.read("quarantine").drop("reason"))
            .drop("batch_no", "load_ts")
        )
        assert_matches_sql(written_df, awkward_folder, "SELECT * FROM source_records")


@pytest.mark.parametrize("amount, reads, rejected", [(2, 1, []), (-2, 2, [-2])])
def test_micro_batch_without_invalid_rows_is_read_once(
    spark, db, tmp_path, amount, reads, rejected
):
    source_df = make_source_df(spark, ("a", 1), ("b", amount))
    rows_read = spark.sparkContext.accumulator(0)
    source_df.write.parquet(f"{tmp_path}/inbox")

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stream_df = read_file_stream(
        spark, f"{tmp_path}/inbox", source_df.schema
    ).mapInArrow(count_rows, source_df.schema)
    writer = source_jobs.load_with_audit(
        db, stream_df, "target", "quarantine", "audit", {"negative": "amount < 0"}
    )
    run_available_now(writer, f"{tmp_path}/progress")
    assert (rows_read.value, values(db.read("quarantine"), "amount")) == (
        2 * reads,
        rejected,
    )
    assert values(db.read("audit"), ITEM, "source_count", "error_count") == [
        ("a", 1, 0),
        ("b", 1, len(rejected)),
    ]


def test_attempts_become_overdue_as_event_time_advances(spark, db, tmp_path):
    data_dir = get_data_dir("sf0.01")
    rows = pq.read_table(data_dir / f"{CHANGE_FEED}.parquet").sort_by("commit_ts")
    run_micro_batches_with_restarts(
        spark,
        rows,
        SCHEMAS[CHANGE_FEED],
        tmp_path,
        lambda df: ledger_jobs.monitor_overdue_attempts(db, df, "result"),
    )
    assert_matches_sql(
        db.read("result"), data_dir, expected_sql()["stream_overdue_attempts"]
    )


def test_overdue_alert_fires_on_timeout_and_is_retracted_by_late_completion(
    spark, db, tmp_path
):
    def process_change(audit_id, change_type, status, offset_seconds):
        change = {
            "audit_id": audit_id,
            "change_type": change_type,
            "run_status": status,
        }
        change_df = make_df(
            spark,
            SCHEMAS[CHANGE_FEED],
            [change | {"commit_ts": NOW + timedelta(seconds=offset_seconds)}],
        )
        change_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", SCHEMAS[CHANGE_FEED])
        run_available_now(
            ledger_jobs.monitor_overdue_attempts(
                db, stream_df, "overdue", timeout_seconds=60
            ),
            f"{tmp_path}/progress",
        )
        return values(db.read("overdue"), "audit_id")

    assert process_change(1, "insert", "RUNNING", 0) == []
    assert process_change(2, "insert", None, 60) == []
    assert process_change(3, "insert", None, 61) == [1]
    assert process_change(1, "update_postimage", "SUCCESS", 60) == []


def test_each_new_item_is_registered_exactly_once(spark, db, awkward_folder, tmp_path):
    inputs = tables(spark, str(awkward_folder))
    create_ledger(db, inputs.read("audit_ledger"))
    rows = read_shuffled_rows(awkward_folder / f"{SOURCE}.parquet")
    run_micro_batches_with_restarts(
        spark,
        rows,
        SCHEMAS[SOURCE],
        tmp_path,
        lambda df: source_jobs.register_items(db, df),
    )

    ids = values(db.read("audit_ledger"), "audit_id")
    appended_df = db.read("audit_ledger").filter(
        col("audit_id") > max(values(inputs.read("audit_ledger"), "audit_id"))
    )
    assert (
        len(set(ids))
        == len(ids)
        == inputs.read("audit_ledger").count() + appended_df.count()
    )
    assert_matches_sql(
        appended_df.select(ITEM), awkward_folder, expected_sql()["new_work_items"]
    )
    quarantined_df = db.read(source_jobs.NULL_ITEM_QUARANTINE_TABLE).drop("batch_no")
    assert_matches_sql(
        quarantined_df,
        awkward_folder,
        f"SELECT * FROM source_records WHERE {ITEM} IS NULL",
    )


def test_view_reflects_each_new_micro_batch(spark, db, tmp_path):
    schema = SCHEMAS[SOURCE]
    for epoch_seconds, operation, expected in [
        (2, "I", [7]),
        (3, "D", []),
        (1, "U", []),
    ]:
        change_df = spark.sql(
            f"SELECT 7L AS stock_id, '{operation}' AS op, timestamp_seconds({epoch_seconds}) AS event_ts"
        )
        change_df.write.mode("append").parquet(f"{tmp_path}/inbox")
        stream_df = read_file_stream(spark, f"{tmp_path}/inbox", schema)
        run_available_now(
            source_jobs.merge_changes(db, stream_df, "stock", STOCK_CHANGES),
            f"{tmp_path}/progress",
        )
        assert values(db.read("stock"), "stock_id") == expected


def test_small_micro_batches_do_not_read_or_rewrite_large_table(spark, db, tmp_path):
    def make_changes_df(start_id, end_id, epoch_seconds):
        ids_df = spark.range(start_id, end_id, numPartitions=1)
        return ids_df.selectExpr(
            "id AS stock_id",
            "'U' AS op",
            f"timestamp_seconds({epoch_seconds}) AS event_ts",
        )

    def merge_available_changes():
        stream_df = read_file_stream(
            spark, f"{tmp_path}/inbox", SCHEMAS[SOURCE], bytes_per_portion=1
        )
        run_available_now(
            source_jobs.merge_changes(db, stream_df, "stock", STOCK_CHANGES),
            f"{tmp_path}/progress",
        )

    make_changes_df(0, 50_000, epoch_seconds=1).write.parquet(f"{tmp_path}/inbox")
    merge_available_changes()
    original_files = {
        path: path.read_bytes()
        for path in (
            Path(urlparse(uri).path) for uri in list_data_files(db, "stock_parts")
        )
    }
    for path in original_files:
        path.write_bytes(
            b"deliberately corrupted for this test, so that any read fails"
        )
    make_changes_df(0, 200, epoch_seconds=2).write.option("maxRecordsPerFile", 10).mode(
        "append"
    ).parquet(f"{tmp_path}/inbox")
    merge_available_changes()
    for path, content in original_files.items():
        path.write_bytes(content)

    assert (
        db.table("stock_parts").greatest("_portion") == 20
        and len(db.table("stock_parts").partitions()) == 1
    )
    assert values(db.read("stock").groupBy(unix_seconds("event_ts")).count()) == [
        (1, 49_800),
        (2, 200),
    ]


def test_audit_counts_survive_compaction_and_source_reason_column_is_preserved(
    spark, db, tmp_path
):
    source_df = make_df(
        spark,
        f"{ITEM} string, amount int, reason string",
        [("a", amount, "own") for amount in range(-1, 5)],
    )
    source_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/inbox"
    )
    stream_df = read_file_stream(
        spark, f"{tmp_path}/inbox", source_df.schema, bytes_per_portion=1
    )
    writer = source_jobs.load_with_audit(
        db,
        stream_df,
        "target",
        "bad",
        "audit",
        {"negative": "amount < 0"},
        {"sum": "amount"},
    )
    run_available_now(writer, f"{tmp_path}/progress")
    assert values(db.read("audit")) == [("a", 6, 5, 1, 10, 0, "COMPLETED_WITH_ERRORS")]
    assert db.read("audit_parts").count() < 4
    assert values(db.read("target"), "reason") == ["own"] * 5
    assert values(db.read("bad"), "reason", "_reason") == [("own", "negative")]


def test_stream_rejects_source_with_reserved_column(spark, db, tmp_path):
    stream_df = read_file_stream(spark, str(tmp_path), f"{ITEM} string, batch_no int")
    with pytest.raises(ValueError, match="its own batch_no"):
        source_jobs.load_with_audit(db, stream_df, "target", "bad", "audit")
    assert not db.list_tables()


def test_new_stream_rejects_non_empty_target(spark, db, tmp_path):
    target = db.table("target").create_from(make_source_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="would overwrite"):
        source_jobs.load_with_audit(
            db,
            read_file_stream(spark, str(tmp_path), target.read().schema),
            "target",
            "bad",
            "audit",
        )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("stream_merge_changes", "note"),
        ("stream_item_deliveries", "amount"),
        ("stream_status_dashboard", "error_message"),
        ("stream_failure_alerts", "error_message"),
        ("stream_overdue_attempts", "error_message"),
    ],
)
def test_stream_prunes_unused_columns(
    spark, db, configure, awkward_folder, tmp_path, capsys, name, unread
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    inputs = tables(spark, str(awkward_folder))
    table = SOURCE if name in SOURCE_JOBS else CHANGE_FEED
    stream_df = read_file_stream(spark, inputs.glob(table), SCHEMAS[table])
    writer = (
        SOURCE_JOBS[name](db, stream_df)
        if table == SOURCE
        else LEDGER_JOBS[name](db, stream_df, inputs.read(BACKUP))
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    )
    query.awaitTermination()
    query.explain()
    _, read_schema = capsys.readouterr().out.split("ReadSchema: ")
    assert f"{unread}:" not in read_schema
