"""Text column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    regexp_extract_all,
    size,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(WORD_PATTERN), 0)


def hash_trigrams(words: Column) -> Column:
    """Hash each word trigram. Bind `words` with `let` to avoid re-evaluating it for every trigram."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        first_words, lambda word, i: xxhash64(word, words[i + 1], words[i + 2])
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`. Spark doesn't reuse subexpressions across lambda calls."""
    return transform(array(value), lambda bound: body(bound))[0]


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
