"""Edge-case tests for ledger row state transitions."""

from datetime import timedelta

import pytest

from loadledger import ITEM
from loadledger.operators import transitions
from loadledger.operators.batching import (
    assign_batches,
    plan_batches,
    plan_batches_by_volume,
)
from loadledger.operators.change_feed import apply_changes, diff_snapshots
from loadledger.schemas import BATCH_RESULTS
from tests.builders import NOW, entry, make_df, make_ledger_df, make_source_df, values

MICROSECOND = timedelta(microseconds=1)


def test_finalize_derives_status_from_previous_state(spark):
    cases = {
        ("N", None, 0): ("Y", "SUCCESS", NOW),
        ("N", "RUNNING", None): ("Y", "SUCCESS", NOW),
        ("N", "RUNNING", 2): ("Y", "COMPLETED_WITH_ERRORS", NOW),
        ("N", "FAILED", 0): ("Y", "FAILED", NOW),
        ("N", "FAILED", None): ("Y", "FAILED", NOW),
        ("N", "FAILED", 1): ("Y", "COMPLETED_WITH_ERRORS", NOW),
        ("Y", "RUNNING", 1): ("Y", "RUNNING", None),
        (None, "FAILED", 1): (None, "FAILED", None),
    }
    entries = [
        entry("a", flag, run_status=status, error_count=errors)
        for flag, status, errors in cases
    ]
    ledger = make_ledger_df(spark, *entries)
    finalized = values(
        transitions.finalize(ledger, NOW),
        "audit_id",
        "processed_flag",
        "run_status",
        "job_end_time",
    )
    assert [row[1:] for row in finalized] == list(cases.values())


def test_finalize_treats_zero_as_valid_batch_number(spark):
    ledger = make_ledger_df(
        spark, entry("a", batch_no=0), entry("b", batch_no=1), entry("c")
    )
    assert values(transitions.finalize(ledger, NOW, 0), ITEM, "processed_flag") == [
        ("a", "Y"),
        ("b", "N"),
        ("c", "N"),
    ]


def test_retention_and_timeout_boundaries_are_exclusive(spark):
    cutoff = NOW - timedelta(days=30)
    deadline = NOW - timedelta(hours=1)
    ledger = make_ledger_df(
        spark,
        entry("expired", "Y", update_ts=cutoff - MICROSECOND),
        entry("on the cutoff", "Y", update_ts=cutoff),
        entry("undated", "Y"),
        entry(
            "timed out",
            run_status="RUNNING",
            job_start_time=deadline - MICROSECOND,
            update_ts=cutoff - MICROSECOND,
        ),
        entry("on the deadline", run_status="RUNNING", job_start_time=deadline),
        entry("never started", run_status="RUNNING"),
    )
    assert values(ledger.filter(transitions.has_expired(NOW)), ITEM) == ["expired"]
    assert values(
        transitions.fail_timed_out(ledger, NOW).filter("error_count = 1"), ITEM
    ) == ["timed out"]


def test_applies_only_latest_result_per_batch(spark):
    ledger = make_ledger_df(
        spark, entry("a", batch_no=1), entry("b", batch_no=2, error_count=None)
    )
    results = [(1, 1, 1, False, "old", NOW - MICROSECOND), (2, 1, 1, True, "fine", NOW)]
    results += [
        (2, 2, 1, True, "tied", NOW),
        (2, 2, 1, False, "📦" * 4001, NOW),
        (2, 2, 1, False, None, NOW),
    ]
    updated = transitions.apply_batch_results(
        ledger,
        transitions.get_latest_failures(make_df(spark, BATCH_RESULTS, results)),
        NOW,
    )
    assert values(
        updated, ITEM, "processed_flag", "run_status", "error_count", "error_message"
    ) == [
        ("a", "N", None, 0, None),
        ("b", "N", "FAILED", 1, "📦" * 4000),
    ]


@pytest.mark.parametrize(("move_repeats", "batch_of_repeat"), [(False, 7), (True, 3)])
def test_assigns_unbatched_rows_to_existing_item_batch_or_new_batch(
    spark, move_repeats, batch_of_repeat
):
    duplicates = [entry("a", batch_no=7), entry("a", batch_no=3), entry("a")]
    ledger = make_ledger_df(
        spark,
        *duplicates,
        entry("d"),
        entry("c"),
        entry("b"),
        entry("b"),
        entry("b", "Y"),
    )
    assigned = assign_batches(
        ledger, plan_batches(ledger, batch_size=2, after=9), move_repeats
    )
    batch_numbers = [
        batch_no for _, batch_no in values(assigned, "audit_id", "batch_no")
    ]
    assert batch_numbers == [batch_of_repeat, 3, 3, 11, 10, 10, 10, None]


def test_volume_batch_numbers_stay_contiguous_with_oversized_item(spark):
    row_counts = {"a": 2, "b": 40, "c": 0, "d": 3, "e": 1}
    source = make_source_df(
        spark,
        *[
            (item, 1)
            for item, row_count in row_counts.items()
            for _ in range(row_count)
        ],
    )
    batch_plan = plan_batches_by_volume(
        make_ledger_df(spark, *map(entry, row_counts)), source, rows_per_batch=5
    )
    assert values(batch_plan) == [
        ("a", 2, 0, 1),
        ("b", 40, 2, 1),
        ("c", 0, 42, 2),
        ("d", 3, 42, 2),
        ("e", 1, 45, 3),
    ]


def test_applying_diff_to_old_snapshot_reproduces_new_snapshot(spark, awkward_folder):
    old_snapshot = spark.read.parquet(f"{awkward_folder}/ledger_backup.parquet")
    new_snapshot = spark.read.parquet(f"{awkward_folder}/audit_ledger.parquet")
    changes = diff_snapshots(old_snapshot, new_snapshot, ["audit_id"]).selectExpr(
        "*", "1 AS commit_version"
    )
    assert values(apply_changes(old_snapshot, changes)) == values(new_snapshot)
