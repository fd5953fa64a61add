"""Scan job notebook folders and store the metadata a scheduler needs to run them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadledger.operators import workflows
from loadledger.operators.job_parameters import (
    build_parameter_mapping,
    build_table_parameters,
)
from loadledger.operators.keyed import union_all
from loadledger.operators.notebooks import jobs_without_steps, list_steps
from loadledger.scratch import Scratch, checkpoint
from loadledger.sources.database import Database
from loadledger.sources.notebook_files import read_notebook_tree


@dataclass(frozen=True)
class NotebookScanResult:
    """Each job's ordered `steps`, and the jobs that have files but no steps."""

    steps: DataFrame
    jobs_without_steps: DataFrame


@dataclass(frozen=True)
class WorkflowGenerationResult:
    """Stored YAML `definitions`, their `tasks`, excluded jobs with reasons (`left_out`) and default value `conflicts`."""

    definitions: DataFrame
    tasks: DataFrame
    left_out: DataFrame
    conflicts: DataFrame


def scan_notebooks(
    spark: SparkSession, notebooks: DataFrame | str
) -> NotebookScanResult:
    """Scan a DataFrame of notebook files, or the directory tree at a path."""
    files = _files(spark, notebooks)
    return NotebookScanResult(list_steps(files), jobs_without_steps(files))


def map_step_parameters(
    db: Database, notebooks: DataFrame | str, into: str
) -> DataFrame:
    """Map each step parameter to its job parameter, overwrite table `into` with the mapping and return it."""
    files = _files(db.spark, notebooks)
    return _save_table(
        db, into, build_parameter_mapping(files, build_table_parameters(files))
    )


def generate_workflows(
    db: Database, notebooks: DataFrame | str, cluster_id: str, notify: str
) -> WorkflowGenerationResult:
    """Store a workflow definition for every job with steps in `workflow_definitions`. Nothing is run or submitted.

    The other result fields overwrite the tables `workflow_tasks`, `workflow_left_out` and `workflow_conflicts`.
    """
    files = _files(db.spark, notebooks)
    with Scratch(db.spark) as scratch:
        steps = scratch.stage(list_steps(files))
        table_params = scratch.stage(build_table_parameters(files))
        tasks, mapping = scratch.stage(
            workflows.build_workflow_tasks(steps)
        ), scratch.stage(build_parameter_mapping(files, table_params))
        parameters = scratch.stage(
            workflows.build_workflow_parameters(tasks, mapping, table_params)
        )
        exclusions = [
            jobs_without_steps(files).select(
                "job_name", lit("no step file").alias("reason")
            ),
            workflows.find_jobs_with_duplicate_steps(steps).withColumn(
                "reason", lit("repeated step number")
            ),
            workflows.find_broken_references(tasks, mapping, parameters),
        ]
        excluded_jobs = _save_table(db, "workflow_left_out", union_all(exclusions))
        tasks = _save_table(
            db, "workflow_tasks", tasks.join(excluded_jobs, "job_name", "left_anti")
        )
        definitions = workflows.build_workflow_definitions(
            tasks, mapping, parameters, cluster_id, notify
        )
        conflicts = _save_table(
            db,
            "workflow_conflicts",
            parameters.filter("conflicting").drop("conflicting"),
        )
        return WorkflowGenerationResult(
            _save_table(db, "workflow_definitions", definitions),
            tasks,
            excluded_jobs,
            conflicts,
        )


def _files(spark: SparkSession, notebooks: DataFrame | str) -> DataFrame:
    """Return the notebook files as a DataFrame. A directory tree is checkpointed so that it is read only once."""
    return (
        checkpoint(read_notebook_tree(spark, notebooks))
        if isinstance(notebooks, str)
        else notebooks
    )


def _save_table(db: Database, name: str, df: DataFrame) -> DataFrame:
    db.table(name).create(df.schema).overwrite(df)
    return db.read(name)
