"""Spark session setup for the CLI and tuning settings for loads. The library itself works with any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single item or batch can account for a third of a table, so splitting the skew is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has file statistics, so time filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles a few hundred plan fragments, which every subsequent run or micro-batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("loadledger").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def tuned_for_loading(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply load tuning defaults for any settings the session leaves unset. Results are unaffected."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    defaults = {
        # Use a shuffled hash join when every item partition fits this size, to avoid sorting the wide rows by item.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
        # Split a skewed item's partition as soon as it exceeds the advisory size.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": advisory_size,
        # Ledger files are listed after every change, and one task per partition costs more than the listing itself.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
