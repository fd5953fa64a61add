"""Tests for setup, manual inserts, registration, finalization, cleanup and validation on persisted tables."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.types import StructType

from loadledger import ITEM
from loadledger.operators.reports import daily_audit_summary, row_count, verify_empty
from loadledger.plans import history, inserts, setup, staging, upkeep
from loadledger.plans.finalization import finalize_run
from loadledger.plans.registration import RegistrationResult, register_items
from loadledger.plans.staging import CleanupResult, cleanup_staging
from loadledger.plans.validation import ValidationResult, validate_source
from loadledger.schemas import JOB_CONFIG, LEDGER
from loadledger.sources.table import Table
from tests.builders import (
    NOW,
    entry,
    list_data_files,
    make_df,
    make_ledger_df,
    set_up_job,
    make_source_df,
    stopping_after,
    values,
)

SOURCE_ROWS = [("a", 1), ("a", 2), ("b", 3), ("it's", 4)]


def test_setup_idempotently_creates_commented_tables_and_view(spark, db):
    ledger_df = make_ledger_df(
        spark, entry("a", create_ts=NOW + timedelta(hours=17)), entry("b", "Y")
    )
    for _ in range(2):
        health_df = setup.setup_control_tables(db, ledger=ledger_df)
    assert [row[:4] for row in values(health_df)] == [
        ("audit_ledger", 2, 1, 1),
        ("job_config", 0, None, None),
    ]
    for name, schema in {"audit_ledger": LEDGER, "job_config": JOB_CONFIG}.items():
        comments = [field.metadata["comment"] for field in db.read(name).schema]
        assert comments == [field.metadata["comment"] for field in schema]
    assert sorted(db.ledger().partitions()) == ["2025-03-03", "undated-0"]

    finalize_run(db, now=NOW)
    assert values(db.read("daily_audit_summary")) == values(
        daily_audit_summary(db.read("audit_ledger"))
    )


def test_inspect_tables_matches_qualified_names_and_patterns(db):
    set_up_job(db, SOURCE_ROWS)
    names = [f"spark_catalog.{db.name}.source", "no_such_database.t"]
    tables_df = setup.inspect_tables(db, names, pattern="job*").select(
        "table_name", "table_exists", "row_count"
    )
    assert set(values(tables_df)) == {
        (names[0], True, 4),
        (names[1], False, None),
        ("job_config", True, 4),
    }


def test_insert_applies_column_defaults_and_deduplicates_rejected_requests(spark, db):
    set_up_job(db, SOURCE_ROWS, entry("a", audit_id=40))
    rows = [
        (2, "x", None),
        (2, "x", None),
        (1, "y", "Y"),
        (3, None, "N"),
        (4, "z", "n"),
    ]
    requests_df = make_df(
        spark, f"request_id long, {ITEM} string, processed_flag string", rows
    )

    assert inserts.insert_ledger_rows(db, requests_df, NOW).inserted_rows == 2
    assert values(
        db.read("audit_ledger"),
        "audit_id",
        ITEM,
        "processed_flag",
        "error_count",
        "create_ts",
    )[1:] == [
        (41, "y", "Y", 0, NOW),
        (42, "x", None, 0, NOW),
    ]
    inserts.insert_ledger_rows(db, requests_df.filter("request_id > 2"), NOW)
    assert values(db.read("audit_ledger_refused"), "request_id", "reason") == [
        (3, "missing_item"),
        (4, "bad_flag"),
    ]


def test_job_config_upsert_is_idempotent(spark, db, awkward_folder):
    setup.create_job_config(
        db, spark.read.parquet(f"{awkward_folder}/job_config.parquet")
    )
    requests_df = spark.read.parquet(f"{awkward_folder}/config_inserts.parquet")
    inserts.upsert_job_config(db, requests_df, NOW)
    after_first_upsert = values(db.read("job_config"))
    inserts.upsert_job_config(db, requests_df, NOW)
    assert values(db.read("job_config")) == after_first_upsert
    assert set(values(db.read("job_config_refused"), "reason")) == {
        "missing_job_name",
        "missing_target_table",
    }


def test_job_config_matches_change_feed_after_crash_and_rerun(spark, db):
    set_up_job(db, SOURCE_ROWS)
    rows = [
        (1, "new", "t", "first"),
        (2, "job", "final", "renamed"),
        (3, "new", "t", None),
        (4, None, "t", "refused"),
    ]
    requests_df = make_df(
        spark,
        "request_id long, job_name string, target_table string, desc_text string",
        rows,
    )
    with stopping_after(writes=2):
        inserts.apply_job_config_changes(
            db, requests_df.filter("request_id < 3"), "feed", NOW
        )
    assert [
        inserts.apply_job_config_changes(db, requests_df, "feed", NOW) for _ in range(2)
    ] == [2, 0]
    assert values(db.read("feed"), "commit_version", "change_type", "desc_text") == [
        (1, "insert", "first"),
        (2, "update_postimage", "renamed"),
        (2, "update_preimage", None),
        (3, "update_postimage", None),
        (3, "update_preimage", "first"),
    ]
    changed_df = db.read("job_config").filter("update_ts IS NOT NULL")
    assert values(changed_df, "job_name", "desc_text", "active_flag") == [
        ("job", "renamed", "Y"),
        ("new", None, "Y"),
    ]
    assert db.read("job_config").count() == 5 and values(
        db.read("job_config_refused"), "request_id"
    ) == [4]


@pytest.mark.parametrize(
    ("before", "mode", "added"),
    [
        ([], "requeue", ["a", "b", "it's"]),
        ([entry("a"), entry("b", "Y")], "requeue", ["a"]),
        ([entry("a"), entry("b", "Y")], "incremental", ["it's"]),
        ([entry("a", "Y"), entry("b", "Y")], "requeue", ["a", "b", "it's"]),
        ([entry("gone")], "requeue", []),
        ([entry("gone")], "incremental", ["a", "b", "it's"]),
    ],
)
def test_registration_modes(db, before, mode, added):
    set_up_job(db, SOURCE_ROWS, *before)
    assert register_items(db, "job", "source", mode, NOW).inserted_rows == len(added)
    assert (
        values(db.read("audit_ledger").filter(f"audit_id > {len(before)}"), ITEM)
        == added
    )


def test_registration_is_idempotent_for_ledger_and_quarantined_rows(db):
    set_up_job(db, [*SOURCE_ROWS, (None, 5)])
    assert register_items(db, "job", "source", now=NOW) == RegistrationResult(
        "SUCCESS", 3, 1, pending_items=0
    )
    files_before = list_data_files(db, "audit_ledger")
    assert register_items(db, "job", "source", now=NOW) == RegistrationResult(
        "SUCCESS", 0, 1, pending_items=3
    )
    assert list_data_files(db, "audit_ledger") == files_before
    assert values(db.read("rows_without_item")) == [(None, 5)]


@pytest.mark.parametrize("mode, added", [("incremental", "it's"), ("requeue", "a")])
def test_registration_reads_ledger_once_and_counts_pending_items_missing_from_source(
    db, mode, added
):
    set_up_job(
        db,
        SOURCE_ROWS,
        entry("a"),
        entry("a"),
        entry("b", "Y"),
        entry("gone"),
        entry("long gone", "Y"),
    )
    with patch.object(
        Table, "read", autospec=True, side_effect=Table.read
    ) as mock_read:
        assert register_items(db, "job", "source", mode, NOW) == RegistrationResult(
            "SUCCESS", 1, 0, pending_items=2
        )
    assert [call.args[0].name for call in mock_read.call_args_list].count(
        db.qualify("audit_ledger")
    ) == 1
    assert values(db.read("audit_ledger").filter("audit_id > 5"), "audit_id", ITEM) == [
        (6, added)
    ]


@pytest.mark.parametrize("job_name", ["paused", "unknown", "JOB", "' OR '1'='1"])
def test_registration_without_active_job_config_writes_nothing(db, job_name):
    set_up_job(db, [*SOURCE_ROWS, (None, 5)])
    tables_before = db.list_tables()
    assert register_items(db, job_name, "source").status == "FAILED"
    assert db.list_tables() == tables_before and db.read("audit_ledger").isEmpty()


def test_finalization_reports_finalized_rows(db):
    set_up_job(
        db,
        SOURCE_ROWS,
        entry("a", batch_no=0),
        entry("a", batch_no=0, error_count=1),
        entry("b", batch_no=1),
    )

    first = finalize_run(db, batch_no=0, target="source", now=NOW)
    assert (first.finalized_rows, first.finalized_with_errors, first.target_rows) == (
        2,
        1,
        2,
    )
    assert values(first.pending_before, "processed_flag") == ["N", "N"]
    assert values(first.recent_summary, "run_status", "record_count") == [
        ("COMPLETED_WITH_ERRORS", 1),
        ("SUCCESS", 1),
    ]
    assert values(db.read("audit_ledger"), ITEM, "processed_flag") == [
        ("a", "Y"),
        ("a", "Y"),
        ("b", "N"),
    ]

    second = finalize_run(db, batch_no=0, now=NOW)
    assert (second.status, second.finalized_rows, second.target_rows) == (
        "SUCCESS",
        0,
        None,
    )


def test_finalizing_new_items_does_not_rewrite_undated_history(db):
    db.ids_per_partition = 100
    set_up_job(db, [("new", 1)], *(entry(f"old{i}", "Y") for i in range(499)))
    history_files = list_data_files(db, "audit_ledger")
    register_items(db, "job", "source", now=NOW)
    assert finalize_run(db, now=NOW).finalized_rows == 1
    assert history_files < list_data_files(db, "audit_ledger")


@pytest.mark.parametrize(
    "job",
    [
        lambda db: upkeep.assign_batches(db, batch_size=5),
        lambda db: upkeep.mark_running(db, "step", NOW),
        lambda db: upkeep.fail_timed_out(db, now=NOW),
        lambda db: upkeep.purge_expired(db, now=NOW),
        lambda db: upkeep.deduplicate_pending_rows(db).count(),
        upkeep.reset_processed,
    ],
    ids=["assign", "start", "time out", "purge", "collapse", "reset"],
)
def test_maintenance_jobs_are_idempotent(spark, db, awkward_folder, job):
    setup.create_ledger(
        db, spark.read.parquet(f"{awkward_folder}/audit_ledger.parquet")
    )
    assert job(db) > 0
    files_before = list_data_files(db, "audit_ledger")
    assert job(db) == 0
    assert list_data_files(db, "audit_ledger") == files_before


def test_every_published_version_can_be_restored(db):
    set_up_job(
        db,
        SOURCE_ROWS,
        entry("old", "Y", update_ts=NOW - timedelta(days=40)),
        entry("a", None),
    )
    assert history.back_up_ledger(db, "backup") == 2
    jobs = [
        (lambda: register_items(db, "job", "source", now=NOW), 2),
        (lambda: finalize_run(db, now=NOW), 4),
        (lambda: upkeep.purge_expired(db, now=NOW), 1),
    ]
    snapshots = {NOW: values(db.read("audit_ledger"))}
    for version, (job, change_count) in enumerate(jobs, start=1):
        job()
        timestamp = NOW + timedelta(hours=version)
        assert history.publish_changes(
            db, "backup", "feed", timestamp
        ) == history.PublishResult(version, change_count)
        snapshots[timestamp] = values(db.read("audit_ledger"))
    assert history.publish_changes(db, "backup", "feed") == history.PublishResult()

    for i, (timestamp, snapshot) in enumerate(snapshots.items()):
        assert history.restore_ledger(
            db, "backup", "feed", timestamp, f"restored{i}"
        ) == len(snapshot)
        assert values(db.read(f"restored{i}")) == snapshot


def test_restore_does_not_overwrite_existing_table(db):
    set_up_job(db, SOURCE_ROWS)
    with pytest.raises(ValueError, match="exists already"):
        history.restore_ledger(db, "backup", "changes", NOW, into="audit_ledger")


@pytest.mark.parametrize(
    ("table", "mode", "status"),
    [
        ("staged", "delete", "SUCCESS"),
        ("staged", "Truncate", "SUCCESS"),
        ("staged", "drop", "FAILED"),
        ("final", "DELETE", "REFUSED"),
    ],
)
def test_cleanup_requires_staging_table_and_supported_mode(
    spark, db, table, mode, status
):
    set_up_job(db, SOURCE_ROWS)
    db.table(table).create_from(make_source_df(spark, *SOURCE_ROWS))
    remaining = 0 if status == "SUCCESS" else 4
    result = cleanup_staging(db, table, mode)
    assert (result.status, result.records_before, result.records_after) == (
        status,
        4,
        remaining,
    )
    assert db.read(table).columns == [ITEM, "amount"]
    assert (
        values(row_count(db.read(table))),
        values(verify_empty(db.read(table))),
    ) == ([remaining], [remaining == 0])


def test_cleanup_fails_when_rows_remain(spark, db):
    set_up_job(db, SOURCE_ROWS)
    db.table("staged").create_from(make_source_df(spark, *SOURCE_ROWS))
    with patch.dict(staging.CLEANUP_MODES, DELETE=lambda table: None):
        assert cleanup_staging(db, "staged") == CleanupResult(
            "FAILED", 4, 4, "4 rows are left"
        )


def test_cleanup_does_not_treat_unreadable_table_as_empty(spark, db, tmp_path):
    set_up_job(db, SOURCE_ROWS)
    (tmp_path / "damaged").mkdir()
    # Simulate a corrupt Parquet file.
    (tmp_path / "damaged" / "part-0.parquet").write_text("this is not Parquet")
    spark.sql(
        f"CREATE TABLE {db.name}.staged (amount int) USING parquet LOCATION '{tmp_path}/damaged'"
    )
    result = cleanup_staging(db, "staged")
    assert (result.status, result.records_before) == ("FAILED", None)


def test_validation_splits_source_without_losing_rows(db):
    set_up_job(db, [("a", 1), ("a", None), ("b", -1), ("b", -1), (None, -1)])
    rules = {"missing_item": f"{ITEM} IS NULL", "negative": "amount < 0"}
    for _ in range(2):
        result = validate_source(
            db, "source", StructType.fromDDL("amount int"), rules, "good", "bad"
        )
    assert result == ValidationResult("SUCCESS", 2, {"missing_item": 1, "negative": 2})
    assert values(db.read("good").union(db.read("bad").drop("reason"))) == values(
        db.read("source")
    )


def test_validation_preserves_payload_column_named_reason(spark, db):
    source = db.table("source").create_from(
        make_df(spark, "amount int, Reason string", [(1, "sale"), (-1, "return")])
    )
    validate_source(
        db, "source", source.read().schema, {"negative": "amount < 0"}, "good", "bad"
    )
    assert values(db.read("good")) == [(1, "sale")]
    assert values(db.read("bad"), "Reason", "_reason") == [("return", "negative")]


def test_validation_checks_schema_before_writing(db):
    set_up_job(db, SOURCE_ROWS)
    result = validate_source(
        db, "source", StructType.fromDDL("amount long, depot string"), {}, "good", "bad"
    )
    assert (
        result.message
        == "amount should be bigint but is int; depot should be string but is missing"
    )
    assert result.status == "FAILED" and not db.list_tables("good|bad")
