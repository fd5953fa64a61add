"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

Each document is replicated a Poisson-distributed number of times, with the mean chosen to give its source the target
share. Sampling is deterministic given the seed and the document, so task retries produce the same copies. Documents are
never partitioned by source, so a source can be arbitrarily large.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
)

from loadledger.llm.columns import let, null_as_empty, get_unused_column_name
from loadledger.scratch import checkpoint

# A DataFrame with `source` and `weight` columns, or a mapping from source to weight.
Weights = DataFrame | Mapping[str | None, float]

# Truncate the distribution this many standard deviations, plus as many copies, from the mean. The tails are negligible.
POISSON_TAIL_STDDEVS = 10
MOST_BROADCAST_VALUES = 1 << 21
COPIES_PER_RUN = 256
NUM_SALTS = 64


def compute_temperature_weights(docs: DataFrame, temperature: float = 2.0) -> DataFrame:
    """Return a `weight` per `source`: character count ** (1 / temperature). Temperatures over 1 boost small sources."""
    return _compute_source_sizes(docs).select(
        "source", F.pow("size", 1 / temperature).alias("weight")
    )


def compute_repetition_rates(
    docs: DataFrame, weights: Weights, epochs: float = 1.0
) -> DataFrame:
    """Return each eligible `source` with its `target_share` of characters and the `repetition_rate` that achieves it.

    A source is eligible if it has non-empty text and a positive, finite weight. Eligible weights are normalized to sum
    to 1. Null is treated as a regular source, and duplicate weight entries for a source are summed.
    """
    if epochs <= 0:
        raise ValueError("epochs must be positive")
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    sources = checkpoint(
        _compute_source_sizes(docs)
        .unionByName(
            weights.select("source", col("weight").cast("double")),
            allowMissingColumns=True,
        )
        .groupBy("source")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
        .filter("size > 0 AND weight > 0 AND weight < double('inf')")
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / lit(total_weight)
    rate = share * epochs * lit(total_size) / col("size")
    return sources.select(
        "source", share.alias("target_share"), rate.alias("repetition_rate")
    )


def mix_sources(
    docs: DataFrame, weights: Weights, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Resample and shuffle the documents to an expected `epochs` times the input character count.

    Adds the source's `target_share` and `repetition_rate` (see `compute_repetition_rates`), a 0-based `copy` index, and
    the `shuffle_key` that the result is globally sorted by. A document may get zero copies. Null and empty texts have
    size 0 but are still sampled. Sampling is keyed on `doc_id`, or on the text if the id is null, so duplicate rows
    each get the same number of copies. The result is empty if there are no documents or no valid weights.
    """
    count_col = get_unused_column_name(docs, "count")
    chunk_col = get_unused_column_name(docs, "run")
    source_cdfs = checkpoint(
        _with_poisson_cdf(compute_repetition_rates(docs, weights, epochs))
    )
    num_cdf_values, max_rate = source_cdfs.agg(
        F.sum(size("cumulative")), F.max("repetition_rate")
    ).first()
    doc_hash = xxhash64(lit(seed), "doc_id", when(isnull("doc_id"), col("text")))
    sampled = _sample_copy_counts(
        docs.drop("target_share", "repetition_rate"),
        source_cdfs,
        num_cdf_values or 0,
        doc_hash,
        count_col,
    )

    last_copy = col(count_col) - 1
    chunked = sampled.withColumn(
        chunk_col,
        explode(when(last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_RUN)))),
    )
    if (max_rate or 0) > COPIES_PER_RUN:
        # Repartition to avoid skew: a tiny source with a large share would be exploded by the few tasks that read it.
        chunked = chunked.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            doc_hash,
            chunk_col,
        )
    copies = chunked.withColumn(
        "copy",
        explode(
            sequence(chunk_col, least(col(chunk_col) + COPIES_PER_RUN - 1, last_copy))
        ),
    )
    return (
        copies.drop(count_col, chunk_col)
        .withColumn("shuffle_key", xxhash64(doc_hash, "copy"))
        .orderBy("shuffle_key")
    )


def _compute_source_sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(
        F.sum(length(null_as_empty("text"))).alias("size")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add the minimum copy count (`fewest`) and the truncated Poisson CDF starting at that count (`cumulative`).

    Uses the recurrence P(k) = P(k - 1) * rate / k. Starting at the minimum count instead of zero keeps the values
    within floating-point range for any rate.
    """
    rate = col("repetition_rate")
    half_width = POISSON_TAIL_STDDEVS * (sqrt(rate) + 1)
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        rates.withColumn("count", explode(counts))
        .withColumn(
            "mass",
            exp(F.sum(log(rate / greatest("count", lit(1)))).over(running_window)),
        )
        .withColumn(
            "cumulative",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy(*rates.columns)
        .agg(
            F.min("count").alias("fewest"),
            sort_array(collect_list("cumulative")).alias("cumulative"),
        )
    )


def _sample_copy_counts(
    docs: DataFrame, source_cdfs: DataFrame, values: int, doc_hash: Column, name: str
) -> DataFrame:
    """Add the source's share and rate, and a copy count in column `name` by inverse CDF sampling on `doc_hash`.

    Broadcasts `source_cdfs` if its total number of CDF entries (`values`) is small. Otherwise uses a salted join.
    """
    source_col, min_count_col, cdf_col, salt_col = (
        get_unused_column_name(docs, base)
        for base in ("source", "fewest", "cumulative", "salt")
    )
    source_cdfs = source_cdfs.withColumnsRenamed(
        {"source": source_col, "fewest": min_count_col, "cumulative": cdf_col}
    )
    join_condition = col("source").eqNullSafe(col(source_col))
    if values <= MOST_BROADCAST_VALUES:
        source_cdfs = broadcast(source_cdfs)
    else:
        source_cdfs = source_cdfs.withColumn(
            salt_col, explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        join_condition &= pmod(doc_hash, lit(NUM_SALTS)) == col(salt_col)
    uniform = shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    cdf_index = let(
        uniform,
        lambda sample: size(F.filter(cdf_col, lambda cdf_value: cdf_value <= sample)),
    )
    return (
        docs.join(source_cdfs, join_condition)
        .withColumn(name, col(min_count_col) + cdf_index)
        .drop(source_col, min_count_col, cdf_col, salt_col)
    )
