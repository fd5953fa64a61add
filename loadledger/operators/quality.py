"""Data quality checks that Parquet tables can't enforce: constraints, schema validation and row-level rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loadledger.functions.quoting import quote_part
from loadledger.functions.states import FINISHED, PENDING
from loadledger.operators.reconcile import find_duplicate_keys
from loadledger.schemas import ITEM, JOB_CONFIG_KEY, MAX_ERROR_MESSAGE_LENGTH


@dataclass(frozen=True)
class Constraints:
    """The constraints declared for a table. As in SQL, nulls pass every rule except `not_null`."""

    primary_key: Sequence[str]
    not_null: Sequence[str] = ()
    allowed_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)


# Constraints for the two control tables; lengths are in characters.
LEDGER_CONSTRAINTS = Constraints(
    primary_key=["audit_id"],
    not_null=["audit_id", ITEM],
    allowed_values={"processed_flag": [FINISHED, PENDING]},
    max_lengths={
        ITEM: 255,
        "processed_flag": 1,
        "run_status": 50,
        "error_message": MAX_ERROR_MESSAGE_LENGTH,
        "notebook_name": 255,
    },
)
CONFIG_CONSTRAINTS = Constraints(
    primary_key=JOB_CONFIG_KEY,
    not_null=JOB_CONFIG_KEY,
    max_lengths={
        "job_name": 255,
        "src_table1": 255,
        "target_table": 255,
        "chg_final": 50,
        "desc_text": 500,
        "active_flag": 1,
    },
)


def check_constraints(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count `violations` per `column_name` and `rule`: failing rows, or duplicated key values for the primary key."""

    def build_result(column: str, rule: str, violations: Column) -> list[Column]:
        return [
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            violations.alias("violations"),
        ]

    key = constraints.primary_key
    key_report = find_duplicate_keys(df, key).agg(
        *build_result(",".join(key), "primary_key", count("*"))
    )
    checks = [
        *((name, "not_null", isnull(name)) for name in constraints.not_null),
        *(
            (name, "check", ~col(name).isin(*values))
            for name, values in constraints.allowed_values.items()
        ),
        *(
            (name, "length", length(name) > limit)
            for name, limit in constraints.max_lengths.items()
        ),
    ]
    if not checks:
        return key_report
    results = array(
        *[
            struct(*build_result(name, rule, count_if(is_violated)))
            for name, rule, is_violated in checks
        ]
    )
    return (
        df.agg(results.alias("rules")).select(inline("rules")).unionByName(key_report)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the position, data type, row count and null count of each top-level column, using a single scan."""
    profiles = [
        struct(
            lit(position).alias("column_position"),
            lit(column.name).alias("column_name"),
            lit(column.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(quote_part(column.name))).alias("null_count"),
        )
        for position, column in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*profiles).alias("columns")).select(inline("columns"))


def find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    """Return a message for each expected column that is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    return [
        f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]


def get_reason_column_name(df: DataFrame) -> str:
    """Return the output column name for `apply_validation_rules`: `reason`, prefixed with `_` until it is unique."""
    name = "reason"
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def apply_validation_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a column with the name of the first rule whose SQL condition is true for the row, or null if there is none.

    The column is named by `get_reason_column_name`.
    """
    violations = [when(expr(condition), name) for name, condition in rules.items()]
    return df.withColumn(
        get_reason_column_name(df), coalesce(*violations, lit(None).cast("string"))
    )
