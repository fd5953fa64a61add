"""Derive the job-level parameters that configure all of a scheduled job's notebook steps from one place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    struct,
    when,
    zip_with,
)

from loadledger.functions.notebook_text import (
    TABLE_REFERENCE_PATTERNS,
    extract_param_declarations,
    fill_placeholders,
)
from loadledger.operators.keyed import join_lookup
from loadledger.operators.notebooks import (
    get_deployed_steps,
    extract_parameters,
    get_step_tables,
)
from loadledger.operators.ordered import OrderedRows, sum_before
from loadledger.scratch import checkpoint

# Job-level table parameter names, and the environment aliases that map to a single job parameter.
SOURCE_PARAMETER = "s_source"
TARGET_PARAMETER = "t_target"
ENVIRONMENT_PARAMETER = "environment"
ENVIRONMENT_ALIASES = ("env", "environment", "ENV")


def build_table_parameters(notebooks: DataFrame) -> DataFrame:
    """Assign a `job_parameter` to each table that a job's steps read or write, with `chained_from` for chained reads.

    A job's sources and targets are numbered separately in order of first use; a single source or target gets no suffix.
    A read chained to the previous step reuses that step's target parameter instead of getting a source parameter, which
    keeps the two in sync.
    """
    is_target = (col("direction") == "write") | isnotnull("chained_from")
    role = when(is_target, TARGET_PARAMETER).otherwise(SOURCE_PARAMETER)
    table_refs = checkpoint(
        get_step_tables(get_deployed_steps(notebooks)).withColumn("role", role)
    )
    role_key = ["job_name", "role"]
    tables = table_refs.groupBy(*role_key, "table_name").agg(
        F.min("step_id").alias("first_step")
    )
    ordered = OrderedRows.of(tables, by=role_key, order=["first_step", "table_name"])
    numbered = join_lookup(
        ordered.running(before=sum_before(lit(1))).rows,
        tables.groupBy(role_key).count(),
        role_key,
    )
    suffix = when(col("count") > 1, (col("before") + 1).cast("string"))
    table_params = numbered.select(
        *role_key, "table_name", concat_ws("", "role", suffix).alias("job_parameter")
    )
    return join_lookup(table_refs, table_params, [*role_key, "table_name"]).select(
        "job_name",
        "step_id",
        "direction",
        "table_name",
        "job_parameter",
        "chained_from",
    )


def build_shared_parameters(notebooks: DataFrame) -> DataFrame:
    """Return one row per job and step parameter, with its first declared default and the number of files using it.

    A parameter is `conflicting` if the steps declare different defaults, which one job-level value would override.
    """
    job_param = when(
        col("param").isin(*ENVIRONMENT_ALIASES), ENVIRONMENT_PARAMETER
    ).otherwise(col("param"))
    declaration = when(
        col("declared"), struct("step_id", "file_name", "param", "default_value")
    )
    default = declaration["default_value"]
    return (
        extract_parameters(get_deployed_steps(notebooks))
        .groupBy("job_name", job_param.alias("job_parameter"))
        .agg(
            coalesce(F.min(declaration)["default_value"], lit("")).alias(
                "default_value"
            ),
            count_distinct("file_name").alias("file_count"),
            (~F.min(default).eqNullSafe(F.max(default))).alias("conflicting"),
        )
    )


def build_parameter_mapping(notebooks: DataFrame, table_params: DataFrame) -> DataFrame:
    """Map each step file's parameters to a `job_param`, using the output of `build_table_parameters`.

    A parameter used in table names is mapped by its first such use. The table part maps to that table's job parameter,
    and the schema or catalog part to a derived one, such as `t_schema2` for `t_target2`. All inherit the table's
    `chained_from`. Environment aliases share one job parameter, and all other parameters keep their names.
    """
    file_key = ["job_name", "file_name", "step_id"]
    steps = get_deployed_steps(notebooks).select(*file_key, "source_text")
    refs = join_lookup(
        _extract_table_name_params(steps, file_key),
        table_params,
        ["job_name", "step_id", "direction", "table_name"],
    )
    qualifier = when(col("from_end") == 1, "schema").when(
        col("from_end") == 2, "catalog"
    )
    job_param = coalesce(
        regexp_replace("job_parameter", lit("source|target"), qualifier),
        "job_parameter",
    )
    roles = refs.groupBy(*file_key, "param").agg(
        F.min(struct("place", job_param.alias("name"), "chained_from")).alias("role")
    )
    is_environment = col("param").isin(*ENVIRONMENT_ALIASES)
    mapping_columns = {
        "job_param": when(is_environment, ENVIRONMENT_PARAMETER).otherwise(
            coalesce("role.name", "param")
        ),
        "chained_from": when(~is_environment, col("role.chained_from")),
    }
    return (
        extract_parameters(steps)
        .join(roles, [*file_key, "param"], "left")
        .withColumns(mapping_columns)
        .drop("role")
    )


def _extract_table_name_params(steps: DataFrame, file_key: list[str]) -> DataFrame:
    """Extract each `param` used as the catalog, schema or table part of a table name.

    `from_end` is the part's index from the end of the name, and `place` is its character offset in the file.
    """

    def find_matches(direction: str, pattern: str) -> Column:
        def parse_match(gap: Column, match: Column) -> Column:
            return struct(
                regexp_extract(match, pattern, 1).alias("name"),
                (length(gap) + length(match)).alias("length"),
                right(match, lit(1)).isin("'", '"').cast("int").alias("quotes"),
            )

        gaps = split("source_text", pattern)
        matches = regexp_extract_all("source_text", lit(pattern), 0)
        return struct(
            lit(direction).alias("direction"),
            zip_with(gaps, matches, parse_match).alias("found"),
        )

    searches = array(
        *[
            find_matches(direction, regex)
            for direction, patterns in TABLE_REFERENCE_PATTERNS.items()
            for regex in patterns
        ]
    )
    table_name = lower(fill_placeholders("match.name", col("declared"))).alias(
        "table_name"
    )
    table_refs = (
        steps.withColumn("declared", extract_param_declarations("source_text"))
        .select(*file_key, "declared", posexplode(searches).alias("pattern", "search"))
        .select(
            *file_key,
            "declared",
            "pattern",
            "search.direction",
            posexplode("search.found").alias("number", "match")
        )
        .filter("match.name IS NOT NULL")
        .select(*file_key, "pattern", "number", "direction", "match.*", table_name)
    )
    # Spark doesn't return match offsets, so derive them from a running sum of the match and gap lengths.
    name_end = F.sum("length").over(
        Window.partitionBy(*file_key, "pattern").orderBy("number")
    ) - col("quotes")
    last_parts = F.slice(reverse(split("name", r"\.")), 1, 3)
    parts = table_refs.withColumn("name_end", name_end).select(
        "*", posexplode(last_parts).alias("from_end", "part")
    )
    offset = col("name_end") - length(expr("substring_index(name, '.', -1 - from_end)"))
    param = regexp_extract("part", r"(?s)\A\{(.+)\}\z", 1)
    return parts.withColumns({"place": offset, "param": param}).filter("param != ''")
