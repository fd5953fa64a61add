"""Generate scheduler workflow definitions from the notebook steps of all jobs at once. No tasks are run here.

A workflow can be started from any step. In a multi-step job, each step has a condition task that compares its number
with the job parameter `STEPID`, then branches to either its notebook task or a skip task.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    format_string,
    get,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    nullif,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from loadledger.operators.job_parameters import ENVIRONMENT_PARAMETER
from loadledger.operators.keyed import join_lookup, union_all
from loadledger.operators.notebooks import MAIN_FOLDER

START_PARAMETER = "STEPID"
# Settings shared by all workflows: built-in parameters and their defaults, the timeout and the last step's retries.
BUILTIN_PARAMETERS = {START_PARAMETER: "1", ENVIRONMENT_PARAMETER: "dev"}
TIMEOUT_SECONDS = 86_400
RETRIES, RETRY_INTERVAL_MILLIS = 3, 2000


def _count_steps(steps: DataFrame) -> DataFrame:
    return steps.groupBy("job_name").agg(
        count("*").alias("files"),
        count_distinct("step_id").alias("steps"),
        F.max("step_id").alias("last_step"),
    )


def find_jobs_with_duplicate_steps(steps: DataFrame) -> DataFrame:
    """Return the jobs in which multiple files share a step number, making the execution order ambiguous."""
    return _count_steps(steps).filter("files > steps").select("job_name")


def build_workflow_tasks(steps: DataFrame) -> DataFrame:
    """Build one row per task from the output of `list_steps`, excluding jobs with duplicate step numbers."""
    valid_steps = join_lookup(
        steps, _count_steps(steps).filter("files = steps"), "job_name"
    )
    valid_steps = valid_steps.withColumn(
        "notebook", concat(substring_index("file_name", "_", 1), lit("_Task"))
    )
    previous_steps = valid_steps.selectExpr(
        "job_name", "step_id AS previous_step_id", "notebook AS previous_notebook"
    )
    is_multi_step = col("steps") > 1
    is_last = col("step_id") == col("last_step")
    has_prev = col("step_order") > 1
    notebook_task = _build_task_struct(
        task_key=col("notebook"),
        file_name=col("file_name"),
        depends_on=when(is_multi_step, format_string("check_step_%d:true", "step_id")),
        max_retries=when(is_last, RETRIES),
        min_retry_interval_millis=when(is_last, RETRY_INTERVAL_MILLIS),
    )
    check_task = _build_task_struct(
        task_key=format_string("check_step_%d", "step_id"),
        task_condition=format_string(f"{START_PARAMETER}<=%d", "step_id"),
        depends_on=when(
            has_prev,
            format_string(
                "%s,skip_step_%d:true", "previous_notebook", "previous_step_id"
            ),
        ),
        run_if=when(has_prev, "AT_LEAST_ONE_SUCCESS"),
    )
    skip_task = _build_task_struct(
        task_key=format_string("skip_step_%d", "step_id"),
        task_condition=lit("1<=1"),
        depends_on=format_string("check_step_%d:false", "step_id"),
    )
    tasks = when(is_multi_step, array(check_task, notebook_task, skip_task)).otherwise(
        array(notebook_task)
    )
    with_previous = join_lookup(
        valid_steps, previous_steps, ["job_name", "previous_step_id"], "left"
    )
    return with_previous.select("job_name", "folder", inline(tasks))


def _build_task_struct(**fields: Column) -> Column:
    fields["step_id"] = col("step_id")
    names = "task_key step_id file_name task_condition depends_on run_if max_retries min_retry_interval_millis".split()
    return struct(*[fields.get(name, lit(None)).alias(name) for name in names])


def build_workflow_parameters(
    tasks: DataFrame, param_mapping: DataFrame, tables: DataFrame
) -> DataFrame:
    """Resolve the `default_value` of each `job_param` for jobs with tasks, and flag `conflicting` step defaults.

    Built-in parameters use their own defaults. Other parameters use the first default declared by a step, falling back
    to the table name if the parameter refers to a table.
    """
    jobs = tasks.select("job_name").distinct()
    builtin_defaults = create_map(
        *[lit(value) for pair in BUILTIN_PARAMETERS.items() for value in pair]
    )
    declaration = when(col("declared"), struct("step_id", "param", "default_value"))
    table_name = when(
        ~col("table_name").contains("{"), substring_index("table_name", ".", -1)
    )
    param_refs = (
        param_mapping.select("job_name", "job_param", declaration.alias("declaration"))
        .unionByName(
            jobs.select(
                "job_name", explode(builtin_defaults).alias("job_param", "standing")
            ),
            True,
        )
        .unionByName(
            tables.select(
                "job_name",
                tables.job_parameter.alias("job_param"),
                table_name.alias("name"),
            ),
            True,
        )
    )
    declared = col("declaration.default_value")
    default = coalesce(
        F.min("standing"), F.min("declaration")["default_value"], F.min("name"), lit("")
    )
    return (
        join_lookup(param_refs, jobs, "job_name", "left_semi")
        .groupBy("job_name", "job_param")
        .agg(
            default.alias("default_value"),
            (~F.min(declared).eqNullSafe(F.max(declared))).alias("conflicting"),
        )
    )


def find_broken_references(
    tasks: DataFrame, param_mapping: DataFrame, parameters: DataFrame
) -> DataFrame:
    """Return a `reason` for each job whose tasks reference an undefined task or job parameter."""
    task_params = join_lookup(
        param_mapping,
        tasks.select("job_name", "file_name"),
        ["job_name", "file_name"],
        "left_semi",
    )
    dependencies = tasks.select(
        "job_name", explode(split("depends_on", ",")).alias("entry")
    )
    referenced = union_all(
        [
            dependencies.selectExpr(
                "job_name", "'task ' || substring_index(entry, ':', 1) AS name"
            ),
            task_params.selectExpr("job_name", "'parameter ' || job_param AS name"),
            tasks.selectExpr("job_name", f"'parameter {START_PARAMETER}' AS name"),
        ]
    )
    defined = tasks.selectExpr("job_name", "'task ' || task_key AS name").unionByName(
        parameters.selectExpr("job_name", "'parameter ' || job_param AS name")
    )
    missing = referenced.distinct().join(defined, ["job_name", "name"], "left_anti")
    return missing.groupBy("job_name").agg(
        concat(lit("unknown "), F.min("name")).alias("reason")
    )


def build_workflow_definitions(
    tasks: DataFrame,
    param_mapping: DataFrame,
    parameters: DataFrame,
    cluster_id: str,
    notification_email: str,
) -> DataFrame:
    """Build one YAML `definition` per job. Parameters and tasks are serialized as JSON, which is valid YAML."""
    file_params = param_mapping.groupBy("job_name", "file_name").agg(
        map_from_entries(
            sort_array(
                collect_list(struct("param", _format_parameter_ref("job_param")))
            )
        ).alias("arguments"),
        sort_array(
            collect_set(when(isnotnull("chained_from"), col("job_param")))
        ).alias("chained"),
        F.max("chained_from").alias("chained_from"),
    )
    task_lines = join_lookup(
        tasks, file_params, ["job_name", "file_name"], "left"
    ).withColumn("line", _render_task_line(cluster_id))
    task_order = (
        when(col("task_key").startswith("check"), 0)
        .when(isnotnull("file_name"), 1)
        .otherwise(2)
    )
    param_lines = parameters.withColumn(
        "line",
        expr("to_json(named_struct('name', job_param, 'default', default_value))"),
    )
    settings = {
        "timeout_seconds": TIMEOUT_SECONDS,
        "queue": {"enabled": True},
        "email_notifications": {
            "on_success": [notification_email],
            "on_failure": [notification_email],
        },
    }
    definition = concat_ws(
        "\n",
        concat(lit("name: "), btrim(to_json(array("job_name")), lit("[]"))),
        *[lit(f"{name}: {json.dumps(setting)}") for name, setting in settings.items()],
        "parameters",
        "tasks",
    )
    sections = _render_yaml_section(param_lines, "parameters", "job_param").join(
        _render_yaml_section(task_lines, "tasks", "step_id", task_order), "job_name"
    )
    return sections.select("job_name", definition.alias("definition"))


def _format_parameter_ref(job_param: Column | str) -> Column:
    return concat(lit("{{job.parameters."), job_param, lit("}}"))


def _render_yaml_section(
    lines: DataFrame, name: str, *order_by: Column | str
) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct(*order_by, "line")))["line"]
    return lines.groupBy("job_name").agg(
        concat_ws("\n  - ", lit(f"{name}:"), sorted_lines).alias(name)
    )


def _render_task_line(cluster_id: str) -> Column:
    def parse_dependency(entry: Column) -> Column:
        parts = split(entry, ":")
        return struct(parts[0].alias("task_key"), get(parts, 1).alias("outcome"))

    left, right = (split("task_condition", "<=")[index] for index in (0, 1))
    left = when(left == START_PARAMETER, _format_parameter_ref(left)).otherwise(left)
    condition = struct(
        lit("LESS_THAN_OR_EQUAL").alias("op"), left.alias("left"), right.alias("right")
    )
    path = concat_ws("/", "job_name", nullif("folder", lit(MAIN_FOLDER)), "file_name")
    notebook = struct(
        path.alias("notebook_path"), col("arguments").alias("base_parameters")
    )
    is_notebook_task = isnotnull("file_name")
    task = struct(
        "task_key",
        transform(split("depends_on", ","), parse_dependency).alias("depends_on"),
        "run_if",
        when(~is_notebook_task, condition).alias("condition_task"),
        when(is_notebook_task, notebook).alias("notebook_task"),
        when(is_notebook_task, cluster_id).alias("existing_cluster_id"),
        "max_retries",
        "min_retry_interval_millis",
    )
    comment = format_string(
        "# chained from step %d: %s", "chained_from", array_join("chained", ", ")
    )
    return concat_ws(
        "  ",
        to_json(task, {"ignoreNullFields": "true"}),
        when(isnotnull("chained_from"), comment),
    )
