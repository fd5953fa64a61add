"""Extract lineage from a table of notebook files with columns job_name, folder, file_name and source_text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    transform,
    when,
)

from loadledger.functions import notebook_text
from loadledger.functions.notebook_text import (
    extract_distinct_matches,
    extract_param_declarations,
    extract_step_number,
)
from loadledger.functions.states import is_active
from loadledger.operators.keyed import join_lookup
from loadledger.operators.ordered import OrderedRows, max_before, sum_before
from loadledger.scratch import checkpoint

MAIN_FOLDER = "main"
FIXED_FOLDER = "fixed"
FOLDER_KEY = ["job_name", "folder"]
FILE_KEY = [*FOLDER_KEY, "file_name"]


def get_deployed_steps(notebooks: DataFrame) -> DataFrame:
    """Return the step files that each job runs, with their `step_id`. A 'fixed' subfolder overrides the main folder."""
    fixed = notebooks.filter(col("folder") == FIXED_FOLDER)
    main = notebooks.filter(col("folder") == MAIN_FOLDER)
    deployed = fixed.unionByName(
        join_lookup(main, fixed.select("job_name").distinct(), "job_name", "left_anti")
    )
    return _filter_step_files(deployed)


def list_steps(notebooks: DataFrame) -> DataFrame:
    """List each job's deployed step files with their `step_order` and `previous_step_id`."""
    files = get_deployed_steps(notebooks).select(*FILE_KEY, "step_id")
    # Only a step's first file directly follows a lower step ID, so forward-fill that ID to the step's other files.
    previous_step = when(col("step_before") < col("step_id"), col("step_before"))
    ordered = (
        OrderedRows.of(files, by=["job_name"], order=["step_id", "file_name"])
        .running(files_before=sum_before(lit(1)), step_before=max_before("step_id"))
        .running(earlier_step_below=max_before(previous_step))
    )
    return ordered.rows.select(
        *FILE_KEY,
        "step_id",
        (col("files_before") + 1).cast("int").alias("step_order"),
        coalesce(previous_step, "earlier_step_below").alias("previous_step_id"),
    )


def jobs_without_steps(notebooks: DataFrame) -> DataFrame:
    """Return the jobs that have files but no deployed steps, with their `file_count`."""
    jobs = notebooks.groupBy("job_name").agg(count("*").alias("file_count"))
    return jobs.join(
        get_deployed_steps(notebooks).select("job_name").distinct(),
        "job_name",
        "left_anti",
    )


def extract_parameters(notebooks: DataFrame) -> DataFrame:
    """Extract the parameters that each file declares or reads, with the first declared default or an empty string."""
    passthrough_columns = notebooks.drop("source_text").columns
    parsed = notebooks.withColumns(
        {
            "declarations": extract_param_declarations("source_text"),
            "fetched": extract_distinct_matches(
                "source_text", notebook_text.WIDGET_GET_PATTERN
            ),
        }
    )
    default = notebook_text.get_first_default(col("declarations"), col("param"))
    return parsed.withColumn(
        "param", explode(array_union("declarations.name", "fetched"))
    ).select(
        *passthrough_columns,
        "param",
        default.isNotNull().alias("declared"),
        coalesce(default, lit("")).alias("default_value"),
    )


def extract_table_refs(notebooks: DataFrame) -> DataFrame:
    """Extract the raw table and path references that each file reads and writes, with the parameters they contain."""
    params = array_join(
        extract_distinct_matches("table_ref", notebook_text.PLACEHOLDER_PATTERN), ","
    )
    return notebooks.select(*FILE_KEY, _explode_table_refs("read", "write")).withColumn(
        "params", params
    )


def resolve_tables(notebooks: DataFrame, *directions: str) -> DataFrame:
    """Explode `source_text` into table references, each with a `direction` and a `table_name` using the file's defaults."""
    passthrough_columns = notebooks.drop("source_text").columns
    table_refs = notebooks.withColumn(
        "declarations", extract_param_declarations("source_text")
    ).select(*passthrough_columns, "declarations", _explode_table_refs(*directions))
    table_name = lower(
        notebook_text.fill_placeholders("table_ref", col("declarations"))
    )
    return table_refs.select(
        *passthrough_columns, "direction", table_name.alias("table_name")
    )


def get_step_tables(notebooks: DataFrame) -> DataFrame:
    """Return the tables that each step reads and writes, setting `chained_from` on reads of the previous step's output.

    Files with the same folder and step number form one step. Names with unresolved placeholders are never chained.
    """
    step_key = [*FOLDER_KEY, "step_id"]
    files = _filter_step_files(notebooks).select(*step_key, "source_text")
    ordered = OrderedRows.of(
        files.select(step_key).distinct(), by=FOLDER_KEY, order=["step_id"]
    )
    steps = ordered.running(previous=max_before("step_id")).rows
    table_refs = checkpoint(resolve_tables(files, "read", "write").distinct())
    outputs = table_refs.filter(
        (col("direction") == "write") & ~_is_unresolved()
    ).select(
        *FOLDER_KEY,
        col("step_id").alias("previous"),
        lit("read").alias("direction"),
        "table_name",
        col("step_id").alias("chained_from"),
    )
    chained = join_lookup(table_refs, steps, step_key).join(
        outputs, [*FOLDER_KEY, "previous", "direction", "table_name"], "left"
    )
    return chained.select(*step_key, "direction", "table_name", "chained_from")


def get_step_reads(notebooks: DataFrame) -> DataFrame:
    """Return only the reads from `get_step_tables`."""
    return (
        get_step_tables(notebooks).filter(col("direction") == "read").drop("direction")
    )


def detect_config_drift(config: DataFrame, notebooks: DataFrame) -> DataFrame:
    """Check whether each active job's notebooks write the target tables listed for it in the control table."""
    targets = (
        config.filter(is_active())
        .select("job_name", lower("target_table").alias("table_name"))
        .distinct()
    )
    writes = checkpoint(
        resolve_tables(notebooks, "write").select("job_name", "table_name").distinct()
    )
    jobs = (
        notebooks.select("job_name", lit(False).alias("unresolved"))
        .unionByName(writes.select("job_name", _is_unresolved().alias("unresolved")))
        .groupBy("job_name")
        .agg(bool_or("unresolved").alias("unresolved"))
    )
    joined = targets.join(
        writes.withColumn("written", lit(True)), ["job_name", "table_name"], "left"
    )
    finding = (
        when(isnull("unresolved"), "no_notebooks")
        .when(col("written"), "written")
        .when(col("unresolved"), "unresolved")
        .otherwise("not_written")
    )
    return join_lookup(joined, jobs, "job_name", "left").select(
        "job_name", col("table_name").alias("target_table"), finding.alias("finding")
    )


def _filter_step_files(notebooks: DataFrame) -> DataFrame:
    return notebooks.withColumn("step_id", extract_step_number("file_name")).filter(
        isnotnull("step_id")
    )


def _is_unresolved() -> Column:
    return col("table_name").contains("{")


def _explode_table_refs(*directions: str) -> Column:
    """Return a generator expression that yields one row per distinct `direction` and `table_ref` in `source_text`."""

    def extract_refs(direction: str) -> Column:
        names = extract_distinct_matches(
            "source_text", *notebook_text.TABLE_REFERENCE_PATTERNS[direction]
        )
        return transform(
            names,
            lambda name: struct(
                lit(direction).alias("direction"), name.alias("table_ref")
            ),
        )

    return inline(concat(*[extract_refs(direction) for direction in directions]))
