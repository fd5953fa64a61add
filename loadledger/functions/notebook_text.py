"""Regex extraction from notebook source. The raw text is matched, including comments, and is never executed."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

# Patterns for step file names, parameter declarations and lookups, and table reads and writes.
STEP_FILE_PATTERN = r"^Step([0-9]{1,9})_"
PARAM_DECLARATION_PATTERN = (
    r"(?:widgets\.(?:text|dropdown|combobox|multiselect)|getArgument)"
    r"""\(\s*["']([^"']+)["']\s*,\s*["']([^"']*)["']"""
)
WIDGET_GET_PATTERN = r"""widgets\.get\(\s*["']([^"']+)["']"""
# Matching the keyword first and then checking the preceding character with a lookbehind is several times faster.
TABLE_REFERENCE_PATTERNS = {
    "read": (
        r"""\.(?:table|load)\(\s*f?["']([^"']+)["']""",
        r"FROM(?<!\wFROM)\s+([\w.{}]+)",
    ),
    "write": (
        r"""\.(?:saveAsTable|save)\(\s*f?["']([^"']+)["']""",
        r"(?:INSERT(?<!\wINSERT)|MERGE(?<!\wMERGE))\s+INTO\s+([\w.{}]+)",
    ),
}
PLACEHOLDER_PATTERN = r"\{(\w+)\}"


def extract_distinct_matches(text: Column | str, *patterns: str) -> Column:
    """Extract the distinct values of each pattern's first capture group, ordered by pattern, then first occurrence."""
    return array_distinct(
        concat(*[regexp_extract_all(text, lit(pattern), 1) for pattern in patterns])
    )


def extract_step_number(file_name: Column | str) -> Column:
    """Extract the step number from a file name like `Step07_dock.py`, or null if the file isn't a step."""
    return regexp_extract(file_name, STEP_FILE_PATTERN, 1).try_cast("int")


def extract_param_declarations(text: Column | str) -> Column:
    """Extract parameter declarations in source order, as an array of (name, value) structs."""
    return transform(
        regexp_extract_all(text, lit(PARAM_DECLARATION_PATTERN), 0),
        lambda call: struct(
            regexp_extract(call, PARAM_DECLARATION_PATTERN, 1).alias("name"),
            regexp_extract(call, PARAM_DECLARATION_PATTERN, 2).alias("value"),
        ),
    )


def get_first_default(declarations: Column, name: Column) -> Column:
    """Return the default value from the first declaration of `name`, or null if it isn't declared."""
    return get(
        declarations["value"],
        (array_position(declarations["name"], name) - 1).cast("int"),
    )


def fill_placeholders(template: Column | str, declarations: Column) -> Column:
    """Replace `{name}` placeholders with their declared, non-empty defaults. Substitution is not recursive."""

    def substitute(segment: Column) -> Column:
        name = regexp_extract(segment, r"\A\{([^{}]+)\}\z", 1)
        default = get_first_default(declarations, name)
        return when(default != "", default).otherwise(segment)

    segments = split(template, r"(?=\{)|(?<=\})")
    return array_join(transform(segments, substitute), "")
