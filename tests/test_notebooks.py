"""Test lineage extraction from notebook files."""

import json

from loadledger.operators import notebooks
from loadledger.plans.lineage import generate_workflows, scan_notebooks
from loadledger.sources.notebook_files import read_notebook_tree
from tests.builders import make_df, values

SCHEMA = "job_name string, folder string, file_name string, source_text string"


def make_notebooks_df(spark, **sources):
    return make_df(
        spark, SCHEMA, [("job", "main", name, text) for name, text in sources.items()]
    )


def test_reads_entire_notebook_tree(spark, tmp_path):
    files = {
        "dock 100%/Step01_a+b.py": "süd\r\n" * 20_000,
        "dock 100%/Step02_empty.py": "",
        "repaired/Step01_a.py": "old",
        "repaired/fixed/Step07_a.py": "new",
        "repaired/old/2024/Step01_a.py": "older",
        "idle/notes.txt": "none",
        "_job/Step01_a.py": "hidden",
        "emptied/Step01_a.py": "old",
        "emptied/fixed/__init__.py": "",
        "idle/.keep": "",
        "README.md": "no job",
    }
    root = tmp_path / "all jobs"
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())

    assert values(read_notebook_tree(spark, f"{root}/")) == [
        ("_job", "main", "Step01_a.py", "hidden"),
        ("dock 100%", "main", "Step01_a+b.py", "süd\r\n" * 20_000),
        ("dock 100%", "main", "Step02_empty.py", ""),
        ("emptied", "fixed", "__init__.py", ""),
        ("emptied", "main", "Step01_a.py", "old"),
        ("idle", "main", ".keep", ""),
        ("idle", "main", "notes.txt", "none"),
        ("repaired", "fixed", "Step07_a.py", "new"),
        ("repaired", "main", "Step01_a.py", "old"),
        ("repaired", "old/2024", "Step01_a.py", "older"),
    ]
    scan = scan_notebooks(spark, str(root))
    assert values(scan.steps, "job_name", "step_id", "previous_step_id") == [
        ("_job", 1, None),
        ("dock 100%", 1, None),
        ("dock 100%", 2, 1),
        ("repaired", 7, None),
    ]
    assert values(scan.jobs_without_steps) == [("emptied", 2), ("idle", 2)]


def test_uses_first_parameter_declaration_even_at_end_of_long_source(spark):
    text = (
        'widgets.get("env") widgets.get("day")'
        + "#" * 200_000
        + 'widgets.text("env", "a") getArgument("env", "b")'
    )
    params_df = notebooks.extract_parameters(
        make_notebooks_df(spark, Step1_a=text, Step2_b=None)
    )
    assert values(params_df, "param", "declared", "default_value") == [
        ("day", False, ""),
        ("env", True, "a"),
    ]


def test_placeholders_are_substituted_in_one_pass(spark):
    text = """widgets.text("a", "{b}") widgets.text("b", "$1") widgets.text("c", "") x.table("{a}.{b}.{c}.{d}.{{B}}")"""
    assert values(
        notebooks.resolve_tables(make_notebooks_df(spark, a=text), "read"), "table_name"
    ) == ["{b}.$1.{c}.{d}.{{b}}"]


def test_reads_chain_only_from_immediately_preceding_step(spark):
    steps_df = make_notebooks_df(
        spark,
        Step1_a="x.table('raw') INSERT INTO Clean INSERT INTO {unknown}",
        Step3_b="FROM clean FROM {unknown} MERGE INTO mart",
        Step5_c=None,
        Step7_d="FROM mart",
    )
    assert values(
        notebooks.get_step_reads(steps_df), "step_id", "table_name", "chained_from"
    ) == [
        (1, "raw", None),
        (3, "clean", 1),
        (3, "{unknown}", None),
        (7, "mart", None),
    ]


def test_workflow_passes_step_parameters_and_annotates_chained_reads(spark, db):
    first_source = """widgets.text("out", "clean") widgets.text("db", "lake") widgets.text("ENV", "prod")
        x.saveAsTable(f"{db}.{out}") x.table(f"{db}.raw")"""
    second_source = """widgets.text("in", "Clean") widgets.text("db", "lake") widgets.get("day") FROM {db}.{in}"""
    files = [
        ('a "job"', "fixed", "Step01_a.py", first_source),
        ('a "job"', "fixed", "Step3_b.py", second_source),
    ]
    files += [
        ("twice", "main", "Step1_a.py", None),
        ("twice", "main", "Step01_b.py", None),
        ("idle", "main", "x", ""),
    ]
    workflows = generate_workflows(
        db, make_df(spark, SCHEMA, files), "cluster", "team@example.org"
    )

    assert values(workflows.left_out) == [
        ("idle", "no step file"),
        ("twice", "repeated step number"),
    ]
    assert values(workflows.conflicts, "job_param") == ["t_target"]
    [text] = values(workflows.definitions, "definition")
    assert text.startswith(
        'name: "a \\"job\\""\ntimeout_seconds: 86400\nqueue: {"enabled": true}\n'
    )
    entries = [
        line.removeprefix("  - ").partition("  # ")
        for line in text.splitlines()
        if line.startswith("  - ")
    ]
    parsed = [json.loads(entry) for entry, _, _ in entries]
    defaults = {"STEPID": "1", "day": "", "environment": "dev"}
    defaults |= {"s_source": "raw", "t_schema": "lake", "t_target": "clean"}
    assert {param["name"]: param["default"] for param in parsed[:6]} == defaults
    task_keys = [
        "check_step_1",
        "Step01_Task",
        "skip_step_1",
        "check_step_3",
        "Step3_Task",
        "skip_step_3",
    ]
    assert [task["task_key"] for task in parsed[6:]] == task_keys
    assert parsed[9]["depends_on"] == [
        {"task_key": "Step01_Task"},
        {"task_key": "skip_step_1", "outcome": "true"},
    ]
    assert (
        parsed[10]["notebook_task"]["base_parameters"]["in"]
        == "{{job.parameters.t_target}}"
    )
    assert entries[10][2] == "chained from step 1: t_schema, t_target"
