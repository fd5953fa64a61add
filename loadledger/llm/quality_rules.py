"""Rule-of-thumb quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. Nothing is shuffled and no Python runs on
the executors. The work on a text of n words grows as n log n.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from loadledger.llm.columns import (
    WORD_PATTERN,
    let,
    null_as_empty,
    hash_trigrams,
    split_words,
)


class QualityRule(NamedTuple):
    """A count, or its ratio to the count named by `per`, must be within the bounds. A ratio to nothing is 0."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")


RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The commonest function words of English, German, French and Spanish, a line each.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or have
    der die das und ist nicht mit den von zu ein eine sich auf für dem
    le la les et de des un une du en que qui dans pour sur est
    el los las y es por con del se una para no
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦▪]\s"
ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` of each text, the names of its `failed_rules`, and whether it is `kept`.

    Words are runs of anything but ASCII white space, and lines count only if they have a word. `n_dup_lines` are equal
    to an earlier line. `n_repeat_words` lie in a window of three words that the text has more than once. A null text
    counts as empty, with all counts 0. Every row is judged by itself, repeated or not.
    """
    verdict = _evaluate_rules(null_as_empty("text"), rules, stop_words)
    return docs.drop(*COUNT_COLUMNS, "failed_rules", "kept").select(
        "*", inline(array(verdict))
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that `assess` marks as kept, with their own columns."""
    return docs.filter(
        _evaluate_rules(null_as_empty("text"), rules, stop_words)["kept"]
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def judge(counts: Column) -> Column:
        broken = [when(~_passes_rule(rule, counts), lit(rule.name)) for rule in rules]
        failed = F.filter(array(*broken).cast("array<string>"), isnotnull)
        fields = [counts[name].alias(name) for name in COUNT_COLUMNS]
        return struct(
            *fields, failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        let(
            split_words(text),
            lambda words: let(
                lines, lambda each: _compute_text_counts(text, words, each, stop_words)
            ),
        ),
        judge,
    )


def _passes_rule(rule: QualityRule, counts: Column) -> Column:
    value = counts[rule.count]
    if rule.per:
        value = coalesce(try_divide(value, counts[rule.per]), lit(0.0))
    return value.between(rule.at_least, rule.at_most)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": size(regexp_extract_all(text, lit(SYMBOL_PATTERN), 0)),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_PATTERN))
        ),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    # Numbers sort much faster than words, so each window first becomes a hash above its position. Only the few
    # windows that share a hash are then compared word by word.
    hashed = transform(
        hash_trigrams(words), lambda window, at: shiftleft(window, 31).bitwiseOR(at)
    )
    suspects = _find_duplicates(hashed, lambda each: shiftright(each, 31))
    starts = transform(
        suspects, lambda each: each.bitwiseAND((1 << 31) - 1).cast("int")
    )

    def spelled(at: Column) -> Column:
        return struct(
            concat_ws(" ", words[at], words[at + 1], words[at + 2]).alias("window"),
            at.alias("at"),
        )

    repeated = _find_duplicates(transform(starts, spelled), lambda each: each["window"])
    return size(
        array_distinct(
            flatten(transform(repeated, lambda each: sequence(each.at, each.at + 2)))
        )
    )


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """The values whose key occurs more than once. Sorting the values must bring equal keys together."""

    def beside_twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda each, at: (key(each) == key(get(ordered, at - 1)))
            | (key(each) == key(get(ordered, at + 1))),
        )

    return let(sort_array(values), beside_twins)
