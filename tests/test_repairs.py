"""Test that repairs modify only the affected data and are idempotent."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import timestamp_seconds

from loadledger import ITEM
from loadledger.plans import repairs
from loadledger.plans.repairs import CompactionResult, ReloadResult
from loadledger.sources.layouts import BY_BATCH, by_range
from tests.builders import (
    NOW,
    entry,
    list_data_files,
    make_df,
    mark_negatives,
    set_up_job,
    stopping_after,
    values,
)

HOUR = timedelta(hours=1)


def create_target(db, *rows, layout=BY_BATCH):
    target_df = make_df(
        db.spark, f"{ITEM} string, amount int, batch_no long", list(rows)
    )
    db.table("final").create_from(
        target_df.withColumn("load_ts", timestamp_seconds("batch_no")), layout
    )


def test_reloads_only_failed_items_still_in_source(db):
    failed = {"run_status": "FAILED", "batch_no": 1}
    ledger = [
        entry("a", "Y", **failed),
        entry("a", "Y", **failed, error_count=2),
        entry("gone", "Y", **failed),
    ]
    set_up_job(
        db, [("a", 1), ("a", 1), ("waiting", 2)], *ledger, entry("waiting", **failed)
    )
    create_target(db, ("a", 9, 0), ("gone", 9, 1), ("waiting", 9, 1))

    assert repairs.reset_and_reload(db, "source", "final", now=NOW) == ReloadResult(
        reset_rows=3, reloaded_rows=2
    )
    assert values(db.read("final"), ITEM, "amount") == [
        ("a", 1),
        ("a", 1),
        ("gone", 9),
        ("waiting", 9),
    ]
    ledger_df = db.read("audit_ledger")
    assert values(
        ledger_df,
        "audit_id",
        "processed_flag",
        "run_status",
        "target_count",
        "job_end_time",
    ) == [
        (1, "Y", "SUCCESS", 2, NOW),
        (2, "Y", "COMPLETED_WITH_ERRORS", 2, NOW),
        (3, "N", "FAILED", None, None),
        (4, "N", "FAILED", None, None),
    ]
    assert repairs.reset_and_reload(db, "source", "final", now=NOW) == ReloadResult()


def test_reset_is_committed_before_reload(db):
    set_up_job(db, [("a", 1)], entry("a", "Y", run_status="FAILED"))
    create_target(db, ("a", 9, 0))
    with stopping_after(writes=1):
        repairs.reset_and_reload(db, "source", "final")
    assert values(db.ledger().read(), "processed_flag") == ["N"] and values(
        db.read("final"), "amount"
    ) == [9]


def test_replay_overwrites_or_empties_only_replayed_batches(db):
    ledger = [
        entry("a", batch_no=1),
        entry("b", "Y", batch_no=1),
        entry("gone", batch_no=2),
    ]
    set_up_job(db, [("a", 1), ("b", 2)], *ledger, entry("b", "Y", batch_no=3))
    create_target(db, ("a", 9, 1), ("gone", 9, 2), ("b", 9, 3), ("b", 9, None))
    unaffected_files = {
        path
        for path in list_data_files(db, "final")
        if "batch_no=1" not in path and "batch_no=2" not in path
    }
    for _ in range(2):
        assert values(repairs.replay_batches(db, "source", "final")) == [1, 2]
        target_rows = values(db.read("final"), "batch_no", ITEM, "amount")
        assert target_rows == [(None, "b", 9), (1, "a", 1), (1, "b", 2), (3, "b", 9)]
    assert unaffected_files < list_data_files(db, "final")


def test_replay_preserves_other_batches_in_same_partition(db):
    set_up_job(db, [("a", 1)], entry("a", batch_no=1), entry("gone", batch_no=2))
    create_target(
        db, ("a", 9, 1), ("gone", 9, 2), ("a", 9, 3), layout=by_range("batch_no", 4)
    )
    repairs.replay_batches(db, "source", "final")
    assert values(db.read("final"), "batch_no", ITEM, "amount") == [
        (1, "a", 1),
        (3, "a", 9),
    ]


def test_rejected_row_aborts_repair_before_write(db):
    set_up_job(db, [("a", -1)], entry("a", batch_no=1))
    create_target(db, ("a", 9, 1))
    with pytest.raises(Exception, match="below zero"):
        repairs.replay_batches(db, "source", "final", mark_negatives)
    assert values(db.read("final"), "amount") == [9]


def test_late_rows_are_appended_once(spark, db):
    set_up_job(db, [], entry("a", "Y", batch_no=1, job_start_time=NOW))
    arrivals = [
        ("a", 1, NOW + HOUR),
        ("a", 2, NOW),
        ("a", 3, NOW - HOUR),
        ("a", 3, NOW + HOUR),
        ("a", 3, NOW + HOUR),
    ]
    source = db.table("arrivals").create_from(
        make_df(spark, f"{ITEM} string, record int, came timestamp", arrivals)
    )
    loaded_df = (
        source.read()
        .filter("record = 1")
        .selectExpr("*", "1L AS batch_no", "came AS load_ts")
    )
    db.table("final").create_from(loaded_df)
    files_before = list_data_files(db, "final")

    late_df = repairs.load_late_rows(db, "arrivals", "final", "record", "came")
    assert values(late_df, "record", "late_seconds") == [(3, 3600), (3, 3600)]
    assert repairs.load_late_rows(db, "arrivals", "final", "record", "came").isEmpty()
    assert values(db.read("final"), "record") == [
        1,
        3,
        3,
    ] and files_before < list_data_files(db, "final")


def test_deduplication_keeps_latest_record(db):
    create_target(db, ("a", 1, 1), ("a", 1, 2), (None, 1, 2), (None, 1, 2), ("b", 1, 3))
    unaffected_files = {
        path for path in list_data_files(db, "final") if "batch_no=3" in path
    }
    assert [repairs.dedupe_target(db, "final", "amount") for _ in range(2)] == [2, 0]
    assert values(db.read("final"), ITEM, "batch_no") == [(None, 2), ("a", 2), ("b", 3)]
    assert unaffected_files < list_data_files(db, "final")


def test_compaction_preserves_rows_and_layout_and_handles_empty_target(db):
    rows = [("a", 1, 1), (None, 2, None), ("b", 3, 2)]
    create_target(db, *rows, layout=db.target_layout())
    for _ in range(2):
        db.table("final").append(db.read("final"))
    rows_before = values(db.read("final"))
    assert repairs.compact_target(db, "final") == CompactionResult(
        "SUCCESS", files_before=6, files_after=2
    )
    assert (values(db.read("final")), db.table("final").layout) == (
        rows_before,
        db.target_layout(),
    )
    db.table("final").truncate()
    assert repairs.compact_target(db, "final") == CompactionResult("SUCCESS", 0, 0)
    assert repairs.compact_target(db, "absent").status == "SKIPPED"


def test_failed_compaction_is_reported_and_leaves_files_unchanged(spark, db):
    db.table("numbers").create_from(spark.range(5))
    files_before = list_data_files(db, "numbers")
    assert repairs.compact_target(db, "numbers").status == "FAILED"
    assert list_data_files(db, "numbers") == files_before
