"""Test the CLI in-process using the shared test Spark session."""

import json

import pytest

from loadledger import ITEM, cli
from tests.builders import entry, set_up_job, values
from tests.comparison import get_data_dir


@pytest.fixture
def run(db, capsys):
    def invoke_cli(command):
        exit_code = cli.main([*command.split(), "--database", db.name])
        return exit_code, capsys.readouterr().out

    return invoke_cli


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_prints_usage_for_every_command(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "usage" in capsys.readouterr().out


def test_exit_codes_reflect_command_status(db, run):
    set_up_job(db, [("a", 1), ("b", -1)])
    load_command = "load --source source --target final --batch-size 1 --job-name"

    assert run(f"{load_command} paused")[0] == 1
    exit_code, stdout = run(
        f"{load_command} job --step tests.builders:mark_negatives --now 2025-03-03T06:00:00Z"
    )
    assert (exit_code, json.loads(stdout)["batches"]["failed_batches"]) == (3, 1)
    assert "below zero" in run("report --report failed_items")[1]
    assert run("resume --source source --target final")[0] == 0
    assert run("cleanup --table final")[0] == 1
    assert run("cleanup --table staged")[0] == 0
    assert run("purge --retention-days 1 --now 2025-03-05T00:00:00Z") == (
        0,
        '{"rows": 1}\n',
    )


def test_process_all_returns_nonzero_exit_code_on_failure(db, run):
    set_up_job(db, [("a", -1)], entry("a", batch_no=1))
    command = (
        "process-all --source source --step tests.builders:mark_negatives --job-name"
    )
    assert [run(f"{command} {job}")[0] for job in ("unknown", "job")] == [1, 3]


def test_result_dataframes_are_printed_and_written_without_truncation(
    spark, db, run, tmp_path
):
    items = [f"{i:0200}" for i in range(30)]
    set_up_job(
        db, [], *(entry(item, batch_no=batch) for item in items for batch in (1, 2))
    )
    *rows, summary = map(json.loads, run("finalize --batch-no 1")[1].splitlines())
    assert (
        sorted(row["pending_before"][ITEM] for row in rows if "pending_before" in row)
        == items
    )
    assert json.loads(run(f"finalize --out {tmp_path}/out")[1]) == summary
    assert values(spark.read.parquet(f"{tmp_path}/out/pending_before"), ITEM) == items


def test_load_can_run_stage_by_stage(db, run):
    set_up_job(db, [("a", 1), ("b", 2)])
    for command in [
        "setup",
        "inspect --pattern *",
        "backup --into backup",
        "register --job-name job --source source",
        "batch --batch-size 1",
        "process --source source --target final",
        "finalize --batch-no 2 --target final",
        "compact",
        "compact-target --target final",
        "publish --backup backup --changes feed --now 2025-03-03T06:00:00Z",
        "restore --backup backup --changes feed --moment 2025-03-03T06:00:00Z --into restored",
    ]:
        assert run(command)[0] == 0
    assert values(db.read("audit_ledger"), "batch_no", "processed_flag") == [
        (1, "N"),
        (2, "Y"),
    ]
    assert values(db.read("restored")) == values(db.read("audit_ledger"))


def test_query_writes_all_result_rows(spark, tmp_path):
    args = [
        "query",
        "--query",
        "reset_processed",
        "--data-dir",
        str(get_data_dir("sf0.001")),
    ]
    assert cli.main([*args, "--out", f"{tmp_path}/result"]) == 0
    input_df = spark.read.parquet(str(get_data_dir("sf0.001") / "audit_ledger.parquet"))
    assert values(spark.read.parquet(f"{tmp_path}/result"), "audit_id") == values(
        input_df, "audit_id"
    )
