"""Free-text normalization."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index, translate, trim


def error_signature(message: Column | str) -> Column:
    """Normalize an error's first line so that repeats match: lowercase ASCII, mask numbers and collapse whitespace."""
    first_line = translate(
        substring_index(message, "\n", 1), ascii_uppercase, ascii_lowercase
    )
    return trim(
        regexp_replace(regexp_replace(first_line, "[0-9]+", "#"), r"[ \t\r]+", " ")
    )
