"""Test Poisson replication: copy count distribution, source shares and output order."""

from collections import Counter
from math import exp, factorial

import pytest
from pyspark.sql.functions import col, lit, when

from loadledger.llm import mixing
from tests.llm.samples import uses_python_udf


@pytest.fixture
def uneven(spark):
    source = (
        when(col("id") < 16_000, "web")
        .when(col("id") < 19_998, "books")
        .otherwise("rare")
    )
    return (
        spark.range(20_000)
        .select("id", lit("ten chars."), source)
        .toDF("doc_id", "text", "source")
    )


def test_copy_counts_are_poisson_and_shares_match_weights(uneven):
    mixed_df = mixing.mix_sources(uneven, {"web": 4, "books": 5, "rare": 1}, epochs=2)
    assert not uses_python_udf(mixed_df)
    columns = mixed_df.toArrow().to_pydict()
    shares = {
        source: count / 40_000 for source, count in Counter(columns["source"]).items()
    }
    assert shares == pytest.approx({"web": 0.4, "books": 0.5, "rare": 0.1}, abs=0.012)
    copy_counts = Counter(columns["doc_id"])
    expected_copies = [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sorted(zip(columns["doc_id"], columns["copy"])) == expected_copies
    web_histogram = Counter(copy_counts[doc_id] for doc_id in range(16_000))
    for count in range(5):
        assert web_histogram[count] / 16_000 == pytest.approx(
            exp(-1) / factorial(count), abs=0.012
        )
    assert columns["shuffle_key"] == sorted(columns["shuffle_key"])
    assert set(columns["source"][:100]) == {"web", "books", "rare"}


def test_result_depends_on_seed_but_not_partitioning_or_broadcast(uneven, monkeypatch):
    def get_mixed_ids(docs, seed):
        return (
            mixing.mix_sources(
                docs, mixing.compute_temperature_weights(docs), seed=seed
            )
            .toArrow()["doc_id"]
            .to_pylist()
        )

    baseline = get_mixed_ids(uneven, seed=1)
    monkeypatch.setattr(mixing, "MOST_BROADCAST_VALUES", 0)
    assert (
        baseline
        == get_mixed_ids(uneven.repartition(5), seed=1)
        != get_mixed_ids(uneven, seed=2)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "x" * 200_000, None),
        (2, None, None),
        (3, "", None),
        (None, "no id", None),
        (4, "twice", None),
    ]
    rows += [
        rows[-1],
        (5, "unweighted", "other"),
        (6, "unwanted", "spam"),
        (7, None, "no text"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumns(
        dict.fromkeys(["count", "run", "Salt", "fewest", "copy", "weight"], lit("own"))
    )
    result = (
        mixing.mix_sources(
            docs, {None: 1, "spam": 0, "no text": 1, "absent": 9}, epochs=30
        )
        .drop("text")
        .collect()
    )
    assert {row.doc_id for row in result} == {1, 2, 3, 4, None}
    assert {(row.target_share, round(row.repetition_rate)) for row in result} == {
        (1.0, 30)
    }
    assert {
        row[name]
        for row in result
        for name in ("count", "run", "Salt", "fewest", "weight")
    } == {"own"}
    assert set(Counter(row.copy for row in result if row.doc_id == 4).values()) == {2}
