"""Lineage queries for notebook inputs and outputs, and for dependencies between configured tables and jobs."""

from pyspark.sql import DataFrame, SparkSession

from loadledger.operators import dependencies, notebooks
from loadledger.operators.job_parameters import (
    build_shared_parameters,
    build_table_parameters,
)
from loadledger.plans.lineage import (
    generate_workflows,
    map_step_parameters,
    scan_notebooks,
)
from loadledger.queries.stock import NOTEBOOKS, create_sandbox, tables
from loadledger.sources.database import CONFIG_TABLE

CLUSTER_ID = "stock-loads"
NOTIFY = "stock-loads@example.org"


def scan_notebook_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the step files in each job's selected folder, in execution order."""
    return scan_notebooks(spark, tables(spark, data_dir).read(NOTEBOOKS)).steps


def jobs_without_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs that have notebook files but no runnable steps."""
    return scan_notebooks(
        spark, tables(spark, data_dir).read(NOTEBOOKS)
    ).jobs_without_steps


def notebook_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parameters that each notebook declares or reads, with their defaults."""
    return notebooks.extract_parameters(tables(spark, data_dir).read(NOTEBOOKS))


def notebook_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tables and paths that each notebook reads and writes, and the parameters in their names."""
    return notebooks.extract_table_refs(tables(spark, data_dir).read(NOTEBOOKS))


def chained_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each step's input tables and whether the previous step wrote them."""
    return notebooks.get_step_reads(_read_notebooks(spark, data_dir))


def job_table_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job-level parameter for each table that a job's steps read or write."""
    return build_table_parameters(_read_notebooks(spark, data_dir)).drop("chained_from")


def job_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters that each job must pass to its steps, and whether their defaults match across steps."""
    return build_shared_parameters(_read_notebooks(spark, data_dir))


def step_parameter_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each step parameter to the job-level parameter that supplies its value."""
    mapping = map_step_parameters(
        create_sandbox(spark, data_dir),
        _read_notebooks(spark, data_dir),
        "step_parameters",
    )
    return mapping.select("job_name", "file_name", "step_id", "param", "job_param")


def generate_job_workflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and store each job's workflow definition, which can start from any step, and return the tasks."""
    result = generate_workflows(
        create_sandbox(spark, data_dir),
        _read_notebooks(spark, data_dir),
        CLUSTER_ID,
        NOTIFY,
    )
    return result.tasks.drop("folder")


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table, return all downstream tables that a failed or late load would affect."""
    return dependencies.downstream_impact(tables(spark, data_dir).read(CONFIG_TABLE))


def load_order_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's level in the load order, or flag it as blocked by a circular dependency."""
    return dependencies.load_order(tables(spark, data_dir).read(CONFIG_TABLE))


def independent_job_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the active jobs into groups that share no tables and can run, fail and restart independently."""
    return dependencies.independent_groups(tables(spark, data_dir).read(CONFIG_TABLE))


def config_notebook_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each active job's notebooks write the targets listed in the control table."""
    return notebooks.detect_config_drift(
        tables(spark, data_dir).read(CONFIG_TABLE), _read_notebooks(spark, data_dir)
    )


def _read_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the notebooks partitioned across all cores, for queries that require a shuffle anyway."""
    return tables(spark, data_dir).read_spread(NOTEBOOKS, notebooks.FILE_KEY)
