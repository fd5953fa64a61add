"""Tests for load failure handling: invalid batches, step exceptions, consumer failures and crash recovery."""

from dataclasses import replace
from datetime import timedelta
from itertools import count
from os.path import dirname
from threading import get_ident
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import concat, expr, isnull, lit, raise_error

from loadledger import ITEM
from loadledger.operators import lookup
from loadledger.operators.merging import ChangeColumns
from loadledger.operators.reports import batch_outcomes, run_summary
from loadledger.plans.consumers import merge_staged_changes
from loadledger.plans.loads import (
    Load,
    audited_load,
    audited_load_all,
    load_pending,
    load_source,
    orchestrated_run,
)
from loadledger.plans.processing import (
    BatchRunResult,
    load_job_targets,
    process_batches,
    run_pending_batches,
)
from loadledger.plans.steps import ReportingStep, ValidationStep, fail_batch_where
from loadledger.scratch import Scratch
from loadledger.session import tuned_for_loading
from loadledger.sources.layouts import BY_BATCH, by_key_hash
from tests.builders import (
    NOW,
    SimulatedCrash,
    track_rows_read,
    counting_jobs,
    entry,
    list_data_files,
    make_df,
    mark_negatives,
    set_up_job,
    make_source_df,
    stopping_after,
    values,
)

SOURCE_ROWS = [("a", 1), ("a", 1), ("b", -2), ("b", 2), ("c", 3)]
BATCHED_ENTRIES = [
    entry("a", batch_no=0),
    entry("b", batch_no=1),
    entry("c", batch_no=700),
]
VALID_ROWS = [("a", 1), ("a", 1), ("c", 3)]
STATE_COLUMNS = (
    ITEM,
    "processed_flag",
    "run_status",
    "error_count",
    "source_count",
    "target_count",
)


def raise_in_a_task(rows):
    return rows.withColumn(
        "amount", expr("if(amount < 0, raise_error('below zero'), amount)")
    )


def raise_while_planning(rows):
    if not rows.filter("amount < 0").isEmpty():
        raise ValueError("below zero")
    return rows


def always_raise(rows):
    raise ValueError("out of order")


@pytest.mark.parametrize(
    "step", [mark_negatives, raise_in_a_task, raise_while_planning]
)
def test_failure_is_isolated_to_its_batch(db, step):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES, entry("gone", batch_no=5))
    run = process_batches(db, "source", "final", step, now=NOW)
    assert run == BatchRunResult(
        "PARTIAL_SUCCESS",
        1,
        total_batches=4,
        successful_batches=3,
        failed_batches=1,
        total_items=4,
        rows_written=3,
    )
    assert values(db.read("final")) == [
        ("a", 1, 0, NOW),
        ("a", 1, 0, NOW),
        ("c", 3, 700, NOW),
    ]
    [(batch_no, error)] = values(
        batch_outcomes(db.read("batch_log"), failed_only=True),
        "batch_no",
        "result_text",
    )
    assert batch_no == 1 and "below zero" in error


def test_step_runs_once_for_all_batches(db):
    set_up_job(
        db,
        [(f"item{n}", n % 3 - 1) for n in range(60)],
        *(entry(f"item{n}", batch_no=n) for n in range(60)),
    )
    calls = []
    run = process_batches(
        db, "source", "final", lambda rows: calls.append(rows) or mark_negatives(rows)
    )
    assert (run.total_batches, run.failed_batches, len(calls)) == (60, 20, 1)


@pytest.mark.parametrize(
    "batches, bad, most_runs", [(9, range(0, 9, 3), 11), (40, [33], 24)]
)
def test_failing_step_retries_are_bounded_and_multithreaded(
    db, batches, bad, most_runs
):
    source_rows = [(f"item{n}", -1 if n in bad else 1) for n in range(batches)]
    set_up_job(
        db, source_rows, *(entry(f"item{n}", batch_no=n) for n in range(batches))
    )
    thread_ids = []
    run = process_batches(
        db,
        "source",
        "final",
        lambda rows: thread_ids.append(get_ident()) or raise_in_a_task(rows),
    )
    assert (run.failed_batches, run.rows_written) == (len(bad), batches - len(bad))
    assert len(thread_ids) <= most_runs and len(set(thread_ids)) > 2


def test_long_error_is_truncated_in_ledger_but_not_in_batch_log(db):
    set_up_job(db, SOURCE_ROWS)
    message = "x" * 10_000 + " and the cause"
    audited_load(
        db,
        "job",
        Load("source", "final", step=Mock(side_effect=ValueError(message))),
        NOW,
    )
    assert values(db.read("batch_log"), "result_text") == [
        f"ERROR processing batch 1: ValueError: {message}"
    ]
    assert {
        len(error) for error in values(db.read("audit_ledger"), "error_message")
    } == {4000}


def test_storage_error_aborts_run_without_marking_batches_failed(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    # Simulate a full disk.
    storage_error = raise_error(
        concat(lit("java.io.IOException: No space left on device, writing "), ITEM)
    )
    with pytest.raises(Exception, match="No space left"):
        load_pending(
            db,
            Load(
                "source", "final", step=lambda rows: rows.filter(isnull(storage_error))
            ),
            NOW,
        )
    assert set(values(db.read("audit_ledger"), "processed_flag", "error_count")) == {
        ("N", 0)
    }
    assert db.read("batch_log").isEmpty()


def test_invalid_value_resembling_storage_error_fails_only_its_batch(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    # Simulate a source that sends an error message instead of a number.
    amount = expr(
        "int(if(amount < 0, 'No space left on device', string(amount)) || substr(string(amount), 9))"
    )
    run = load_pending(
        db,
        Load("source", "final", step=lambda rows: rows.withColumn("amount", amount)),
        NOW,
    )
    assert (run.status, run.batches.failed_batches) == ("PARTIAL_SUCCESS", 1)
    assert values(db.read("final"), ITEM, "amount") == VALID_ROWS


def test_reporting_step_receives_every_batch_and_sets_result_text(db):
    set_up_job(
        db,
        SOURCE_ROWS,
        *BATCHED_ENTRIES,
        entry("gone", batch_no=5),
        entry("gone", batch_no=5),
    )

    def process_and_report(rows, batches_df):
        text_expr = "concat_ws(' ', database_name, item_count) AS result_text"
        return raise_in_a_task(rows), batches_df.selectExpr(
            "batch_no", "batch_no < 700 AS success", text_expr
        )

    assert (
        process_batches(
            db, "source", "final", ReportingStep(process_and_report)
        ).failed_batches
        == 2
    )
    result_texts = dict(values(db.read("batch_log"), "batch_no", "result_text"))
    assert "below zero" in result_texts.pop(1)
    assert result_texts == {
        0: f"{db.name} 1",
        5: f"{db.name} 2",
        700: f"ERROR processing batch 700: {db.name} 1",
    }
    assert values(db.read("final"), ITEM) == ["a", "a"]


def test_step_dropping_item_column_raises_analysis_exception(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    with pytest.raises(AnalysisException, match=ITEM):
        process_batches(db, "source", "final", lambda rows: rows.drop(ITEM))


def test_run_succeeds_with_no_pending_batches(db):
    set_up_job(db, SOURCE_ROWS, entry("a", "Y", batch_no=1), entry("b"))
    assert process_batches(db, "source", "final") == BatchRunResult("SUCCESS")


def test_staging_is_overwritten_even_if_every_batch_fails(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    process_batches(db, "source", "staged", kind="CHG")
    assert db.read("staged").count() == 5
    assert (
        process_batches(db, "source", "staged", always_raise, "CHG").failed_batches == 3
    )
    assert db.read("staged").isEmpty()


def test_invalid_target_kind_is_rejected_before_writing(db):
    with pytest.raises(ValueError, match="kind must be"):
        process_batches(db, "source", "final", kind="chg")


def test_each_active_target_uses_write_mode_for_its_kind(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    load_job_targets(db, "job", "source", mark_negatives)
    second = load_job_targets(db, "job", "source")
    assert [
        (target.target_table, target.write_mode, target.rows_after)
        for target in second.targets
    ] == [
        ("final", "append", 8),
        ("staged", "overwrite", 5),
    ]
    assert not db.has_table("retired")


def test_rerun_retries_only_failed_batch_and_preserves_error_history(db):
    set_up_job(db, [*SOURCE_ROWS, (None, 9)])
    spec = Load("source", "final", batch_size=1, step=mark_negatives, step_name="copy")
    later = NOW + timedelta(hours=1)

    first = audited_load(db, "job", spec, NOW)
    assert first.status == "PARTIAL_SUCCESS"
    assert (first.registration.inserted_rows, first.registration.set_aside_rows) == (
        3,
        1,
    )
    assert values(db.read("audit_ledger"), *STATE_COLUMNS)[1] == (
        "b",
        "N",
        "FAILED",
        1,
        2,
        0,
    )

    assert audited_load(db, "job", replace(spec, step=None), later).status == "SUCCESS"
    assert values(
        db.read("audit_ledger"),
        *STATE_COLUMNS,
        "error_message",
        "notebook_name",
        "create_ts",
        "job_end_time",
    ) == [
        ("a", "Y", "SUCCESS", 0, 2, 2, None, "copy", NOW, NOW),
        ("b", "Y", "COMPLETED_WITH_ERRORS", 1, 2, 2, "below zero", "copy", NOW, later),
        ("c", "Y", "SUCCESS", 0, 1, 1, None, "copy", NOW, NOW),
    ]
    assert values(db.read("final"), ITEM, "amount") == SOURCE_ROWS
    assert values(run_summary(db.read("batch_log"))) == [
        (1, 3, 2, 1, 3, "PARTIAL_SUCCESS"),
        (2, 1, 1, 0, 1, "SUCCESS"),
    ]

    files_before = list_data_files(db, "final") | list_data_files(db, "audit_ledger")
    assert (
        audited_load(db, "job", spec, later).batches
        == load_pending(db, spec, later).batches
        == BatchRunResult("SUCCESS")
    )
    assert (
        list_data_files(db, "final") | list_data_files(db, "audit_ledger")
        == files_before
    )


def test_load_recovers_from_crash_after_any_write(spark, new_db):
    spec = Load("source", "final", batch_size=1)
    schema = f"{ITEM} string, amount int, batch_no long, load_ts timestamp"
    existing_rows = [
        ("a", 9, 0, NOW),
        ("b", 9, 3, NOW),
        ("gone", 9, 0, NOW),
        (None, 9, None, NOW),
    ]
    for num_writes in count(1):
        db = new_db()
        set_up_job(
            db,
            SOURCE_ROWS,
            entry("a", batch_no=0),
            entry("b"),
            entry("gone", batch_no=0),
        )
        db.table("final").create_from(make_df(spark, schema, existing_rows), BY_BATCH)

        with stopping_after(num_writes) as crash:
            audited_load(db, "job", spec, NOW)
        if not crash.happened:
            break
        assert audited_load(db, "job", spec, NOW).status == "SUCCESS"

        assert values(db.read("final"), ITEM, "amount") == [
            (None, 9),
            *SOURCE_ROWS,
            ("gone", 9),
        ]
        assert values(
            db.read("audit_ledger"),
            ITEM,
            "processed_flag",
            "source_count",
            "target_count",
        ) == [
            ("a", "Y", 2, 2),
            ("b", "Y", 2, 2),
            ("c", "Y", 1, 1),
            ("gone", "Y", 0, 1),
        ]
    assert num_writes > 5


def crash_before_ledger_write(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    with pytest.raises(SimulatedCrash):
        load_pending(
            db, Load("source", "final", consumer=Mock(side_effect=SimulatedCrash)), NOW
        )


def test_restart_does_not_rewrite_files_from_crashed_run(db):
    crash_before_ledger_write(db)
    files_before = list_data_files(db, "final")
    assert (
        load_pending(db, Load("source", "final"), NOW + timedelta(hours=1)).status
        == "SUCCESS"
    )
    assert (
        list_data_files(db, "final") == files_before
        and values(db.read("final"), ITEM, "amount") == SOURCE_ROWS
    )
    assert values(db.read("audit_ledger"), "processed_flag", "target_count") == [
        ("Y", 1),
        ("Y", 2),
        ("Y", 2),
    ]


def test_restart_loads_rows_corrected_after_crash(spark, db):
    crash_before_ledger_write(db)
    corrected_rows = [("a", 7), ("a", 7), *SOURCE_ROWS[2:]]
    db.table("source").overwrite(make_source_df(spark, *corrected_rows))
    load_pending(db, Load("source", "final"), NOW)
    assert values(db.read("final"), ITEM, "amount") == corrected_rows


def test_incremental_load_has_bounded_job_count_and_rewrites_only_affected_partitions(
    spark, db
):
    db.batches_per_partition = 100
    set_up_job(
        db, [("item999", 5), ("new", 1), ("bad", -1)], entry("item999", batch_no=999)
    )
    existing_df = spark.range(1000).selectExpr(
        f"'item' || id AS {ITEM}", "1 AS amount", "id AS batch_no", "now() AS load_ts"
    )
    db.table("final").create_from(existing_df, db.target_layout())
    unaffected_files = {
        path for path in list_data_files(db, "final") if "=9/" not in path
    }
    with counting_jobs(spark) as jobs:
        run = audited_load(
            db, "job", Load("source", "final", batch_size=1, step=mark_negatives), NOW
        )
    assert run.status == "PARTIAL_SUCCESS" and 0 < len(jobs) <= 35
    assert len(unaffected_files) == 9 and unaffected_files < list_data_files(
        db, "final"
    )
    recent_rows = values(
        db.read("final").filter("batch_no > 997"), "batch_no", ITEM, "amount"
    )
    assert recent_rows == [(998, "item998", 1), (999, "item999", 5), (1001, "new", 1)]


@pytest.mark.parametrize(
    "filtered_sizes", [range(0), range(100)], ids=["plain join", "screened join"]
)
def test_small_incremental_load_scans_source_twice(
    spark, db, monkeypatch, filtered_sizes
):
    monkeypatch.setattr(lookup, "FILTERED_SIZES", filtered_sizes)
    source_rows = [
        *SOURCE_ROWS,
        ("", None),
        (None, -9),
        (None, -9),
        *[("done", -1)] * 20,
    ]
    pending = [
        entry("a", batch_no=1),
        entry("a", batch_no=2),
        entry("gone", batch_no=1),
        entry(None, batch_no=1),
    ]
    set_up_job(db, source_rows, entry("done", "Y", batch_no=0), *pending)
    schema = f"{ITEM} string, amount int, batch_no long, load_ts timestamp"
    db.table("final").create_from(
        make_df(spark, schema, [("a", 9, 1, NOW), ("gone", 9, 1, NOW)]), BY_BATCH
    )
    rows_read = track_rows_read(db, "source")

    run = audited_load(
        db,
        "job",
        Load("source", "final", batch_size=1, step=ValidationStep(mark_negatives)),
        NOW,
    )

    assert values(db.read("final"), ITEM, "amount") == [
        ("", None),
        *VALID_ROWS,
        ("gone", 9),
    ]
    assert (
        values(db.read("rows_without_item")) == [(None, -9)] * 2
        and run.registration.set_aside_rows == 2
    )
    assert values(db.read("audit_ledger").filter("batch_no > 0"), *STATE_COLUMNS) == [
        (None, "Y", "SUCCESS", 0, None, None),
        ("", "Y", "SUCCESS", 0, 1, 1),
        *[("a", "Y", "SUCCESS", 0, 2, 2)] * 2,
        ("b", "N", "FAILED", 1, 2, 0),
        ("c", "Y", "SUCCESS", 0, 1, 1),
        ("gone", "Y", "SUCCESS", 0, 0, 1),
    ]
    assert rows_read.value == 2 * len(source_rows)


def test_each_job_target_has_its_own_ledger(db):
    set_up_job(db, SOURCE_ROWS)
    first, second = (
        audited_load(db, "job", Load("source", name, step=always_raise))
        for name in ("final", "staged")
    )
    assert first.ledger == "audit_ledger" != second.ledger
    assert load_pending(db, Load("source", "staged")).batches.rows_written == 5
    assert [
        set(values(db.read(run.ledger), "processed_flag")) for run in (first, second)
    ] == [{"N"}, {"Y"}]


def test_multi_target_load_recovers_from_crash_between_targets(db):
    set_up_job(db, [*SOURCE_ROWS, (None, 9)])
    with pytest.raises(SimulatedCrash):
        audited_load_all(
            db,
            "job",
            "source",
            1,
            mark_negatives,
            consumer=Mock(side_effect=SimulatedCrash),
        )
    calls = []
    run = audited_load_all(
        db,
        "job",
        "source",
        1,
        consumer=lambda df: calls.append(values(df, ITEM, "amount")),
    )
    assert (run.status, list(run.targets), calls) == (
        "SUCCESS",
        ["final", "staged"],
        [SOURCE_ROWS],
    )
    assert [target_run.batches.rows_written for target_run in run.targets.values()] == [
        2,
        5,
    ]
    assert {
        target_run.registration.set_aside_rows for target_run in run.targets.values()
    } == {1}
    assert (
        values(db.read("final"), ITEM, "amount") == SOURCE_ROWS
        and db.read("staged").isEmpty()
    )
    assert not db.has_table("retired")


def test_each_target_adds_one_source_scan_and_numbers_batches_independently(spark, db):
    source_rows = [("", None), *SOURCE_ROWS, (None, 9), (None, 9)]
    set_up_job(db, source_rows)
    db.table("staged").create_from(
        make_source_df(spark, ("old", 1)).selectExpr(
            "*", "40L AS batch_no", "now() AS load_ts"
        )
    )
    rows_read = track_rows_read(db, "source")

    run = audited_load_all(db, "job", "source", batch_size=3, now=NOW)

    for target, first_batch_no in {"final": 1, "staged": 41}.items():
        ledger = run.targets[target].ledger
        assert values(db.read(target), ITEM, "amount") == source_rows[:-2]
        assert values(db.read(f"{ledger}_rows_without_item")) == source_rows[-2:]
        assert values(
            db.read(ledger),
            "audit_id",
            ITEM,
            "batch_no",
            "source_count",
            "target_count",
        ) == [
            (1, "", first_batch_no, 1, 1),
            (2, "a", first_batch_no, 2, 2),
            (3, "b", first_batch_no, 2, 2),
            (4, "c", first_batch_no + 1, 1, 1),
        ]
    assert rows_read.value == (2 + len(run.targets)) * len(source_rows)


def test_validation_step_does_not_stage_payload_columns(spark, db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    with Scratch(spark) as scratch:
        processed = run_pending_batches(
            db, db.read("source"), ValidationStep(mark_negatives), scratch
        )
        staged_df = spark.read.options(
            mergeSchema=True, recursiveFileLookup=True
        ).parquet(dirname(scratch.new_path()))
        assert (
            "amount" not in staged_df.columns
            and values(processed.rows, ITEM, "amount") == VALID_ROWS
        )
        results = values(processed.results, "batch_no", "result_text", "rows_written")
        assert results == [(0, "Loaded", 2), (1, "below zero", 0), (700, "Loaded", 1)]


@pytest.mark.parametrize(
    "condition", ["amount < 0", "if(amount < 0, raise_error('below zero'), false)"]
)
def test_validation_step_fails_only_invalid_batch_in_every_target(db, condition):
    set_up_job(db, SOURCE_ROWS)
    step = ValidationStep(
        lambda rows: fail_batch_where(rows, expr(condition), "below zero")
    )
    run = audited_load_all(db, "job", "source", 1, step)
    assert (run.status, list(run.targets)) == ("PARTIAL_SUCCESS", ["final", "staged"])
    for target, target_run in run.targets.items():
        assert values(db.read(target), ITEM, "amount") == VALID_ROWS
        assert values(db.read(target_run.ledger), *STATE_COLUMNS) == [
            ("a", "Y", "SUCCESS", 0, 2, 2),
            ("b", "N", "FAILED", 1, 2, 0),
            ("c", "Y", "SUCCESS", 0, 1, 1),
        ]


def test_validated_rows_replace_existing_rows_in_target_partitioned_by_item_hash(
    spark, db
):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    schema = f"{ITEM} string, amount int, batch_no long, load_ts timestamp"
    db.table("final").create_from(
        make_df(spark, schema, [("a", 9, 0, NOW), ("b", 9, 0, NOW)]),
        by_key_hash(ITEM, 4),
    )
    load_pending(db, Load("source", "final", step=ValidationStep(mark_negatives)), NOW)
    assert values(db.read("final"), ITEM, "amount") == sorted([*VALID_ROWS, ("b", 9)])
    assert values(db.read("audit_ledger"), ITEM, "target_count") == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_invalid_row_arriving_after_validation_raises(spark):
    df = make_source_df(spark, *SOURCE_ROWS).withColumn("batch_no", lit(4))
    with pytest.raises(
        Exception, match="Batch 4 has changed since it was checked: below zero"
    ):
        ValidationStep(mark_negatives).let_through(df).collect()


def test_small_batches_do_not_over_partition_new_target(db):
    db.items_per_partition = 400
    set_up_job(db, [(f"item{n}", n) for n in range(1000)])
    audited_load(db, "job", Load("source", "final", batch_size=2), NOW)
    assert len(db.table("final").partitions()) == 3
    assert values(db.read("final"), "amount") == list(range(1000))


def test_load_tuning_respects_user_settings_and_restores_session_config(
    spark, configure
):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    configure({conf_key: "1g"})
    conf_before = spark.conf.getAll
    with pytest.raises(SimulatedCrash), tuned_for_loading(spark):
        assert spark.conf.get(conf_key) == "1g" and spark.conf.getAll != conf_before
        raise SimulatedCrash
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("column", ["batch_no", "Load_TS"])
def test_source_with_reserved_column_name_is_rejected(spark, db, column):
    db.table("source").create_from(
        make_source_df(spark, ("a", 1)).withColumn(column, lit(7))
    )
    for run in (
        load_source(db, Load("source", "final")),
        process_batches(db, "source", "final"),
    ):
        assert run.status == "FAILED" and column in run.message
    assert db.list_tables() == ["source"]


def test_batch_numbers_present_only_in_target_are_not_reused(spark, db):
    set_up_job(db, [("a", 1)])
    db.table("final").create_from(
        make_source_df(spark, ("purged", 1)).selectExpr(
            "*", "41 AS batch_no", "now() AS load_ts"
        )
    )
    audited_load(db, "job", Load("source", "final"), NOW)
    assert values(db.read("final"), ITEM, "batch_no") == [("a", 42), ("purged", 41)]


def test_reload_deletes_filtered_out_rows_from_target(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    process_batches(db, "source", "final")
    load_pending(
        db, Load("source", "final", step=lambda rows: rows.filter("amount > 1")), NOW
    )
    assert values(db.read("final"), ITEM, "amount") == [("b", 2), ("c", 3)]
    counts = values(db.read("audit_ledger"), ITEM, "source_count", "target_count")
    assert counts == [("a", 2, 0), ("b", 2, 1), ("c", 1, 1)]


def test_load_preserves_arbitrary_payload_columns(spark, db):
    payload = [
        "map('k', array(1, null)) AS by_key",
        "x'00ff' AS raw",
        "struct(1.5 AS n) AS nested",
        "1 AS `a b.c`",
    ]
    payload += ["'own' AS reason", "'own' AS step_error"]
    source = db.table("source").create_from(
        spark.range(1).selectExpr(f"'a' AS {ITEM}", *payload)
    )
    load_source(db, Load("source", "final", step=lambda rows: rows), NOW)
    assert (
        db.read("final").drop("batch_no", "load_ts").collect()
        == source.read().collect()
    )


def test_consumer_runs_before_finalization_and_staging_cleanup(db):
    set_up_job(db, SOURCE_ROWS)
    calls = []

    def consume(staged_df):
        calls.append(
            (
                values(staged_df, ITEM, "amount"),
                values(db.read("audit_ledger"), "run_status", "batch_no"),
            )
        )

    run = audited_load(
        db,
        "job",
        Load("source", "staged", batch_size=1, step=mark_negatives, consumer=consume),
        NOW,
    )
    assert calls == [(VALID_ROWS, [("RUNNING", 1), ("RUNNING", 2), ("RUNNING", 3)])]
    assert (run.status, run.cleanup.records_before, run.cleanup.records_after) == (
        "PARTIAL_SUCCESS",
        3,
        0,
    )
    assert values(db.read("audit_ledger"), *STATE_COLUMNS) == [
        ("a", "Y", "SUCCESS", 0, 2, 2),
        ("b", "N", "FAILED", 1, 2, 0),
        ("c", "Y", "SUCCESS", 0, 1, 1),
    ]


def test_consumer_failure_leaves_items_pending_and_rows_staged(db):
    set_up_job(db, SOURCE_ROWS)
    run = audited_load(db, "job", Load("source", "staged", consumer=always_raise), NOW)
    assert run.status == "FAILED" and "out of order" in run.message
    assert set(
        values(db.read("audit_ledger"), "processed_flag", "run_status", "error_count")
    ) == {("N", "FAILED", 1)}
    assert db.read("staged").count() == 5


def test_rows_remain_staged_without_consumer(db):
    set_up_job(db, SOURCE_ROWS)
    audited_load(db, "job", Load("source", "staged"), NOW)
    assert values(db.read("staged"), "processed_flag") == ["N"] * 5


def test_resumed_load_reads_kind_from_job_config_and_counts_rows_before_consumer(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    run = load_pending(
        db,
        Load("source", "staged", consumer=lambda df: db.table("staged").truncate()),
        NOW,
    )
    assert run.cleanup.status == "SUCCESS"
    assert values(db.read("audit_ledger"), ITEM, "target_count") == [
        ("a", 2),
        ("b", 2),
        ("c", 1),
    ]


def test_consumer_can_merge_staged_changes(spark, db):
    changes = [
        ("a", 1, "I", 1, 10),
        ("a", 2, "I", 1, 20),
        ("b", 1, "U", 2, 11),
        ("b", 2, "D", 2, None),
    ]
    db.table("source").create_from(
        make_df(
            spark, f"{ITEM} string, key int, op string, tick int, level int", changes
        )
    )
    columns = ChangeColumns(key="key", time="tick", operation="op", values=["level"])
    spec = Load(
        "source",
        "staged",
        "CHG",
        consumer=lambda df: merge_staged_changes(db, df, "stock", columns),
    )
    assert load_source(db, spec).status == "SUCCESS"
    assert values(db.read("stock")) == [(1, 11, 2)] and db.read("staged").isEmpty()


def test_orchestrated_run_finalizes_all_items_and_empties_staging(db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    run = orchestrated_run(db, "job", "source", "staged", "CHG", mark_negatives, NOW)
    assert (
        run.status,
        run.finalization.finalized_rows,
        run.finalization.target_rows,
    ) == ("PARTIAL_SUCCESS", 6, 3)
    states = values(
        db.read("audit_ledger"), "processed_flag", "run_status", "job_end_time"
    )
    assert set(states) == {("Y", "SUCCESS", NOW)}
    assert run.cleanup.status == "SUCCESS" and db.read("staged").isEmpty()


def test_run_disallowed_by_job_config_writes_nothing(spark, db):
    set_up_job(db, SOURCE_ROWS, *BATCHED_ENTRIES)
    db.table("final").create_from(make_source_df(spark, ("kept", 1)))
    state_before = (
        db.list_tables(),
        list_data_files(db, "audit_ledger"),
        list_data_files(db, "final"),
    )
    runs = [
        audited_load(db, "paused", Load("source", "final")),
        audited_load_all(db, "paused", "source"),
        load_job_targets(db, "paused", "source"),
        orchestrated_run(db, "paused", "source", "final"),
    ]
    disallowed = {
        "final": "CHG",
        f"{db.name}.final": "CHG",
        "staged": "FINAL",
        "retired": "FINAL",
        "unlisted": "FINAL",
    }
    for target, kind in disallowed.items():
        spec = Load("source", target, kind)
        runs += [
            audited_load(db, "job", spec),
            load_source(db, spec),
            load_pending(db, spec),
        ]
        runs += [
            process_batches(db, "source", target, kind=kind),
            orchestrated_run(db, "job", "source", target, kind),
        ]
    assert {run.status for run in runs} == {"FAILED"}
    assert (
        db.list_tables(),
        list_data_files(db, "audit_ledger"),
        list_data_files(db, "final"),
    ) == state_before
