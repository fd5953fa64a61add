"""Test the quality rules against a pure Python reference implementation."""

from collections import Counter

from loadledger.llm import quality_rules
from loadledger.llm.quality_rules import QualityRule
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    prose,
    uses_python_udf,
    split_words,
)


def compute_quality_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_for_edge_cases_and_long_texts(spark):
    rows = make_edge_case_rows(
        prose(1, 150_000, vocabulary=60), "a b c x a b c", "A b c a b c", prose(2, 80)
    )
    result = quality_rules.assess_quality(
        documents(spark, rows, "kept", "n_words", "words", "col")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        ) == compute_quality_counts(row.text)
        assert (row.words, row.col, row.kept) == ("own", "own", not row.failed_rules)


def test_each_rule_rejects_only_text_that_violates_it(spark):
    lines = [prose(seed, 12) for seed in range(10)]
    # Synthetic texts, each designed to fail exactly one rule.
    failing_texts = {
        "length": prose(1, 49),
        "word_length": prose(2, 60, vocabulary=10**12),
        "symbols": prose(3, 60) + " #######",
        "stop_words": " ".join(f"word{i}" for i in range(60)),
        "repeated_words": " ".join([prose(4, 30)] * 2),
        "repeated_lines": "\n".join([*lines, *["the end", "the end", "more"] * 6]),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}..." for line in lines),
    }
    docs = documents(
        spark,
        list(enumerate([*failing_texts.values(), prose(1, 50), "\n".join(lines)])),
    )
    result = quality_rules.assess_quality(docs).orderBy("doc_id").collect()
    assert [row.failed_rules for row in result] == [
        *([name] for name in failing_texts),
        [],
        [],
    ]
    filtered_df = quality_rules.filter_by_quality(docs)
    assert (
        filtered_df.columns,
        sorted(row.doc_id for row in filtered_df.collect()),
    ) == (docs.columns, [8, 9])


def test_custom_rules_run_without_shuffle_or_python_udf(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c")])
    result = quality_rules.assess_quality(
        docs, [QualityRule("short", "n_words", at_most=2)]
    )
    assert (
        not uses_python_udf(result)
        and "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert {row.doc_id: row.kept for row in result.collect()} == {1: True, 2: False}
    assert quality_rules.filter_by_quality(docs, []).count() == 2
