"""Features shared by the item-level models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, log2, when


def item_size() -> Column:
    """Return the item's source row count, or null if it is missing or negative."""
    return when(col("source_count") >= 0, col("source_count").cast("double"))


def size_bucket() -> Column:
    """Bucket log2(size + 1) in increments of 0.5, so each processing step has at most 127 size buckets."""
    return (floor(log2(item_size() + 1) * 2) / 2).alias("size_class")
