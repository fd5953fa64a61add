"""Validate a source before it is loaded."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from loadledger.functions.states import FAILED, SUCCESS
from loadledger.operators.quality import (
    apply_validation_rules,
    get_reason_column_name,
    find_schema_mismatches,
)
from loadledger.operators.requests import filter_accepted, filter_rejected
from loadledger.sources.database import Database


@dataclass(frozen=True)
class ValidationResult:
    """The outcome of a validation, with the quarantined rows counted by reason."""

    status: str
    accepted_rows: int = 0
    quarantined_rows: dict[str, int] = field(default_factory=dict)
    message: str = ""


def validate_source(
    db: Database,
    source: str,
    expected_schema: StructType,
    rules: Mapping[str, str],
    target: str,
    quarantine: str,
) -> ValidationResult:
    """Write valid source rows to `target` and invalid rows to `quarantine`, overwriting both tables.

    `rules` maps each rejection reason to a SQL predicate for invalid rows; the first match sets the row's reason. If
    the source lacks the expected columns and types, the result is FAILED and nothing is written.
    """
    source_df = db.read(source)
    if mismatches := find_schema_mismatches(source_df.schema, expected_schema):
        return ValidationResult(FAILED, message="; ".join(mismatches))
    validated_df = apply_validation_rules(source_df, rules)
    reason_column = get_reason_column_name(source_df)
    accepted_count = (
        db.table(target)
        .create(source_df.schema)
        .overwrite(filter_accepted(validated_df, reason_column))
    )
    quarantine_table = db.table(quarantine).create(validated_df.schema)
    quarantine_table.overwrite(filter_rejected(validated_df, reason_column))
    return ValidationResult(
        SUCCESS,
        accepted_count,
        dict(quarantine_table.read().groupBy(reason_column).count().collect()),
    )
