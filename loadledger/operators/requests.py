"""Manual insert requests, represented as DataFrame rows.

A request has a `request_id` and any subset of the table's columns. When requests with different columns share a
DataFrame, `named_columns` lists the columns each one specifies, distinguishing an explicit null from an omitted column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from loadledger.functions.states import null_as_false


def is_column_specified(column: str) -> Column:
    """True for requests that specify the column. Requires `named_columns`, which `apply_request_defaults` adds."""
    return null_as_false(array_contains("named_columns", column))


def apply_request_defaults(
    requests: DataFrame, schema: StructType, defaults: dict[str, object]
) -> DataFrame:
    """Deduplicate requests by ID and conform them to the schema, applying `defaults` but preserving explicit nulls."""
    if "named_columns" not in requests.columns:
        requests = requests.withColumn("named_columns", lit(requests.columns))

    def resolve_value(name: str) -> Column:
        default = lit(defaults.get(name))
        if name not in requests.columns:
            return default
        return (
            coalesce(name, when(~is_column_specified(name), default))
            if name in defaults
            else col(name)
        )

    columns = [
        resolve_value(field.name).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return requests.dropDuplicates(["request_id"]).select(
        "request_id", "named_columns", *columns
    )


def filter_accepted(validated: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Return the rows with no rejection reason, dropping the reason column."""
    return validated.filter(isnull(reason_col)).drop(reason_col)


def filter_rejected(validated: DataFrame, reason_col: str = "reason") -> DataFrame:
    """Return the rows with a rejection reason."""
    return validated.filter(isnotnull(reason_col))
