"""Joins and per-key aggregations that stay parallel under heavy key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from loadledger.functions.quoting import quote_part

BUCKETS_PER_TASK = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise it splits the skewed partitions of `df`, unless the
    join shares its partitioning with an upstream or downstream aggregation, as when the lookup was just grouped by the
    join key. Joining on `greatest(key, key)`, which the optimizer doesn't recognize as the key, prevents that reuse.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("inner", "left_semi") and not null_safe:
        # Spark can't infer this null filter from the wrapped join key, and would read and shuffle rows that can't match.
        df = df.filter(" AND ".join(f"{quote_part(key)} IS NOT NULL" for key in keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    key_pairs = [map(quote_part, pair) for pair in aliases.items()]
    join_conditions = [
        expr(f"greatest({key}, {key}) {operator} greatest({alias}, {alias})")
        for key, alias in key_pairs
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `order` (nulls lowest). `count_as` adds the key's input row count.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = struct(
        *[_to_column(column).alias(f"term{i}") for i, column in enumerate(order)]
    )
    deduplicated = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), sort_key).alias("_best"),
        count("*").alias("_rows"),
    )
    columns = [
        name if name in keys else col("_best")[name].alias(name) for name in df.columns
    ]
    return deduplicated.select(
        *columns, *([col("_rows").alias(count_as)] if count_as else [])
    )


def count_per_key(key: str, **tables: DataFrame) -> DataFrame:
    """Return one row per `key` value in any table, with a row count column for each table (0 if the key is absent).

    The tables are unioned and counted together, which needs one shuffle of partial counts and no join.
    """
    tagged = union_all(
        df.select(key, lit(i).alias("_side")) for i, df in enumerate(tables.values())
    )
    counts = [count_if(col("_side") == i).alias(name) for i, name in enumerate(tables)]
    return tagged.groupBy(key).agg(*counts)


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows that are safe for a per-key window and hot-key rows (None if there are none).

    All rows of a key stay together, and no key in the first DataFrame has more rows than an average shuffle partition.
    Rows are counted by hash bucket, with a few buckets per partition, so the data collected to the driver doesn't grow
    with the input. Keys that share a bucket with a hot key are treated as hot too.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(key), lit(BUCKETS_PER_TASK * num_partitions))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    avg_partition_size = sum(bucket_sizes.values()) / num_partitions
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > avg_partition_size
    ]
    return (
        (df.filter(~bucket.isin(hot_buckets)), df.filter(bucket.isin(hot_buckets)))
        if hot_buckets
        else (df, None)
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
