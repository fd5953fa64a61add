"""Source volume, cardinality and skew metrics used to size loads."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_element_at,
    when,
    xxhash64,
)

from loadledger.functions.times import explode_date_range, utc_date
from loadledger.schemas import ITEM

BASELINE_WEEKS = 4
ITEM_BUCKETS = 4096

# A sketch keeps 2**14 hashes. It is exact up to that many values, with a standard error of 0.8% beyond.
SKETCH_BITS = 14
# Pre-merge each day's sketches across this many tasks, since a peak day may span a third of all files.
SKETCH_MERGE_PARTITIONS = 64


def compute_daily_volume(
    source: DataFrame, group_col: str, arrival_col: str, start: date, end: date
) -> DataFrame:
    """Count rows per group and UTC `day` in a date range, zero-filling gaps for every group with any arrival."""
    day_in_period = when(
        utc_date(arrival_col).between(start, end), utc_date(arrival_col)
    )
    counts = (
        source.filter(isnotnull(arrival_col))
        .groupBy(group_col, day_in_period.alias("day"))
        .count()
    )
    # A group's map has at most one entry per day of the period.
    entries = collect_list(when(isnotnull("day"), struct("day", "count")))
    return (
        counts.groupBy(group_col)
        .agg(map_from_entries(entries).alias("counts"))
        .select(group_col, "counts", explode_date_range(start, end).alias("day"))
        .select(
            group_col,
            "day",
            coalesce(try_element_at("counts", "day"), lit(0)).alias("row_count"),
        )
    )


def detect_volume_anomalies(
    source: DataFrame, group_col: str, arrival_col: str, start: date, end: date
) -> DataFrame:
    """Label each group's daily count 'high', 'low' or 'normal' against that weekday's median over the prior 4 weeks."""
    daily = compute_daily_volume(
        source, group_col, arrival_col, start - timedelta(weeks=BASELINE_WEEKS), end
    )
    window = Window.partitionBy(group_col).orderBy("day")
    lagged_counts = [
        lag("row_count", 7 * weeks).over(window)
        for weeks in range(1, BASELINE_WEEKS + 1)
    ]
    count = col("row_count")
    median = (col("earlier")[1] + col("earlier")[2]) / 2
    label = (
        when(count > median * 2, "high")
        .when(count < median / 2, "low")
        .otherwise("normal")
    )
    return (
        daily.withColumn("earlier", sort_array(array(*lagged_counts)))
        .filter(col("day") >= start)
        .select(
            group_col,
            col("day").alias("ingest_date"),
            count,
            median.alias("usual_count"),
            label.alias("finding"),
        )
    )


def approx_daily_distinct(
    source: DataFrame, key_col: str, arrival_col: str
) -> DataFrame:
    """Count rows and estimate distinct items, keys and trailing 7-day keys per UTC arrival date.

    The source is scanned once into theta sketches, and each 7-day window is the union of its daily sketches. A sketch
    depends only on the set of values, so duplicates and row order don't affect the estimates.
    """

    def merge_sketches(df: DataFrame, *group_cols: str) -> DataFrame:
        sketches = [
            theta_union_agg(name, SKETCH_BITS).alias(name) for name in ("items", "keys")
        ]
        return df.groupBy(*group_cols).agg(
            F.sum("row_count").alias("row_count"), *sketches
        )

    partial_sketches = (
        source.filter(isnotnull(arrival_col))
        .withColumns(
            {
                "day": utc_date(arrival_col),
                "merger": spark_partition_id() % SKETCH_MERGE_PARTITIONS,
            }
        )
        .groupBy("day", "merger")
        .agg(
            F.count("*").alias("row_count"),
            theta_sketch_agg(ITEM, SKETCH_BITS).alias("items"),
            theta_sketch_agg(key_col, SKETCH_BITS).alias("keys"),
        )
    )
    is_same_day = col("day") == col("ingest_date")
    return (
        merge_sketches(partial_sketches, "day")
        .withColumn("ingest_date", explode_date_range(col("day"), date_add("day", 6)))
        .groupBy("ingest_date")
        .agg(
            F.max(when(is_same_day, col("row_count"))).alias("row_count"),
            F.max(when(is_same_day, theta_sketch_estimate("items"))).alias(
                "item_count"
            ),
            F.max(when(is_same_day, theta_sketch_estimate("keys"))).alias("key_count"),
            theta_sketch_estimate(theta_union_agg("keys", SKETCH_BITS)).alias(
                "key_count_7d"
            ),
        )
        .filter(isnotnull("row_count"))
    )


def find_heavy_hitters(source: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the items that account for at least `min_share` of rows with a non-null item, without counting every item.

    The first pass counts rows per hash bucket. A heavy hitter's bucket must also reach the threshold, which at most
    1/min_share buckets can, so the second pass only counts the few items in those buckets. The counts are exact.
    """
    items = source.select(ITEM).filter(isnotnull(ITEM))
    bucket = pmod(xxhash64(ITEM), lit(ITEM_BUCKETS))
    bucket_counts = dict(items.groupBy(bucket).count().collect())
    total = sum(bucket_counts.values())
    return (
        items.filter(
            bucket.isin(
                [
                    bucket_id
                    for bucket_id, count in bucket_counts.items()
                    if count / total >= min_share
                ]
            )
        )
        .groupBy(ITEM)
        .agg(
            F.count("*").alias("estimated_rows"),
            lit(total).cast("long").alias("total_rows"),
        )
        .filter(col("estimated_rows") / total >= min_share)
    )
