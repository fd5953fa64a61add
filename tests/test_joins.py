"""Tests for joins and aggregations on skewed keys, and the lookup prefilter that avoids shuffling wide tables."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, nullif, xxhash64

from loadledger import ITEM
from loadledger.functions.fingerprints import fingerprint, has_same_rows
from loadledger.operators import lookup
from loadledger.operators.batching import get_batch_rows
from loadledger.operators.keyed import (
    count_per_key,
    greatest_per_key,
    join_lookup,
    split_hot_keys,
)
from loadledger.operators.lookup import Lookup
from loadledger.operators.merging import ChangeColumns, build_scd2_history
from loadledger.scratch import Scratch
from tests.builders import make_df, values


def test_skew_join_is_applied_between_aggregations_on_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids_df = spark.range(30_000, numPartitions=8)
    source_df = ids_df.selectExpr(
        f"string(if(id % 3 = 0, 0, id)) AS {ITEM}", "md5(string(id)) AS note"
    )
    ledger_df = source_df.selectExpr(
        ITEM, "'N' AS processed_flag", f"length({ITEM}) AS batch_no"
    )
    aggregated_df = (
        get_batch_rows(source_df, ledger_df)
        .groupBy(ITEM)
        .agg(count("*").alias("rows"), F.max("note"))
    )
    assert sum(row.rows for row in aggregated_df.collect()) == 30_000
    aggregated_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_split_hot_keys_isolates_all_rows_of_hot_key(spark, hot_key):
    df = spark.range(3000).selectExpr(f"if(id % 3 = 0, {hot_key}, id) AS key")
    regular_df, hot_df = split_hot_keys(df, "key")
    assert regular_df.filter(f"key <=> {hot_key}").isEmpty() and hot_df.count() < 1100
    assert values(regular_df.union(hot_df)) == values(df)


def test_uniformly_distributed_keys_are_not_split(spark):
    assert split_hot_keys(spark.range(3000), "id")[1] is None


def test_scd2_history_is_correct_for_hot_and_regular_keys(spark, as_if_large):
    rng = random.Random(3)
    changes = [
        (
            rng.choice([0, rng.randrange(60)]),
            rng.randrange(25),
            rng.choice("IUD"),
            rng.randrange(3),
        )
        for _ in range(900)
    ]
    deduped = {
        (key, ts): (operation, level) for key, ts, operation, level in sorted(changes)
    }
    expected = [
        (
            key,
            ts,
            min(
                (
                    other_ts
                    for other_key, other_ts in deduped
                    if other_key == key and other_ts > ts
                ),
                default=None,
            ),
            level,
        )
        for (key, ts), (operation, level) in deduped.items()
        if operation != "D"
    ]
    changes_df = make_df(spark, "key int, tick int, op string, level int", changes)
    history_df = build_scd2_history(
        changes_df,
        ChangeColumns(key="key", time="tick", operation="op", values=["level"]),
    )
    assert values(history_df, "key", "valid_from", "valid_to", "level") == expected


def test_fingerprint_distinguishes_null_positions(spark):
    schema = "a int, b int, place struct<x:int,y:int>, tags array<string>, sizes map<string,int>"
    distinct_rows = [
        {},
        *({name: 1} for name in "ab"),
        *({"place": place} for place in ({}, {"x": 1}, {"y": 1})),
        *(
            {"tags": tags}
            for tags in (
                [],
                [None],
                [""],
                ["a", None],
                [None, "a"],
                ["a", "b"],
                ["b", "a"],
                ["ab"],
            )
        ),
        *(
            {"sizes": sizes}
            for sizes in ([], [("a", None)], [("a", 1), ("b", 2)], [("a", 2), ("b", 1)])
        ),
    ]
    df = make_df(
        spark, schema, [*distinct_rows, *distinct_rows, {"sizes": [("b", 2), ("a", 1)]}]
    )
    assert df.select(fingerprint(df.schema)).distinct().count() == len(distinct_rows)


def test_has_same_rows_requires_matching_duplicate_counts(spark):
    df, reordered_df, other_df = (
        make_df(spark, "key string", [(key,) for key in keys])
        for keys in ("aaab", "baaa", "abbb")
    )
    assert has_same_rows(df, reordered_df) and not has_same_rows(df, other_df)
    assert not has_same_rows(
        spark.sql("SELECT parse_json('1') AS key"),
        spark.sql("SELECT parse_json('2') AS key"),
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    df = make_df(spark, "key string", [("a",), (None,)])
    lookup_df = make_df(
        spark, "key string, name string", [("a", "letter"), (None, "nothing")]
    )
    assert values(join_lookup(df, lookup_df, "key")) == [("a", "letter")]
    assert values(join_lookup(df, lookup_df, "key", null_safe=True)) == [
        (None, "nothing"),
        ("a", "letter"),
    ]


def test_greatest_per_key_returns_full_row_and_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "key string, rank int, note string",
        [("a", None, "x"), ("a", -5, "y"), (None, None, "z")],
    )
    result_df = greatest_per_key(df, ["key"], ["rank"], count_as="rows")
    assert values(result_df) == [(None, None, "z", 1), ("a", -5, "y", 2)]


def test_count_per_key_returns_zero_for_key_missing_from_one_side(spark):
    left_df = make_df(spark, "key int", [(1,), (1,), (2,)])
    right_df = make_df(spark, "key int", [(2,), (None,)])
    assert values(count_per_key("key", left=left_df, right=right_df)) == [
        (None, 0, 1),
        (1, 2, 0),
        (2, 1, 1),
    ]


@pytest.mark.parametrize("size", [1000, lookup.FILTERED_SIZES.start])
def test_lookup_is_exact_with_and_without_prefilter(spark, size):
    keys_df = spark.range(size).select(
        nullif(col("id") * 3, lit(3)).alias("key"), col("id").alias("extra")
    )
    df = spark.range(size * 2).select(
        nullif("id", lit(3)).cast("int").alias("key"), "id"
    )
    is_match = col("id") % 3 == 0
    with Scratch(spark) as scratch:
        staged_lookup = Lookup.stage(scratch, keys_df, ["key"])
        for result_df, expected_df in [
            (staged_lookup.matching(df), df.filter(is_match)),
            (staged_lookup.others(df), df.filter(~is_match)),
            (
                staged_lookup.attach_to(df),
                df.filter(is_match).withColumn("extra", expr("id div 3")),
            ),
        ]:
            checksum_exprs = [count("*"), bit_xor(xxhash64(*expected_df.columns))]
            assert (
                result_df.agg(*checksum_exprs).first()
                == expected_df.agg(*checksum_exprs).first()
            )


def test_prefilter_excludes_most_unmatched_rows_from_join(spark):
    size = lookup.FILTERED_SIZES.start
    candidates_df, _ = Lookup(spark.range(size), ["id"], size)._split(
        spark.range(size, 2 * size)
    )
    assert candidates_df.count() < 0.02 * size


def test_inner_lookup_join_pushes_down_not_null_filter(spark, tmp_path, capsys):
    spark.range(3).write.parquet(f"{tmp_path}/rows")
    join_lookup(spark.read.parquet(f"{tmp_path}/rows"), spark.range(2), "id").explain(
        "formatted"
    )
    assert "PushedFilters: [IsNotNull(id)]" in capsys.readouterr().out
