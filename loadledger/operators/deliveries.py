"""Sessionize each item's rows into deliveries: bursts of arrivals separated by more than a set inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from loadledger.functions.times import period_start
from loadledger.schemas import ITEM


def compute_arrival_spans(
    source: DataFrame, arrival_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate rows into one span per item and `gap_seconds` time bucket. A span never covers two deliveries."""
    return (
        source.dropna(subset=[ITEM, arrival_col])
        .groupBy(ITEM, period_start(arrival_col, gap_seconds).alias("period"))
        .agg(
            F.min(arrival_col).alias("first_ingest_ts"),
            F.max(arrival_col).alias("last_ingest_ts"),
            count("*").alias("row_count"),
        )
        .drop("period")
    )


def merge_spans_sql(spans_table: str, gap_seconds: int) -> str:
    """Build SQL that merges each item's spans when they overlap or are at most `gap_seconds` apart.

    Deliveries are also valid input spans. The window only processes a few dozen spans per item and day, regardless of
    the item's row count.
    """
    window_spec = f"PARTITION BY {ITEM} ORDER BY first_ingest_ts"
    latest_end = f"max(last_ingest_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    gap_micros = f"unix_micros(first_ingest_ts) - unix_micros({latest_end})"
    return f"""
        SELECT {ITEM}, min(first_ingest_ts) AS first_ingest_ts, max(last_ingest_ts) AS last_ingest_ts,
            sum(row_count) AS row_count
        FROM (
            SELECT *, count_if(pause > {gap_seconds * 1_000_000}) OVER ({window_spec}) AS delivery
            FROM (SELECT *, {gap_micros} AS pause FROM {spans_table})
        )
        GROUP BY {ITEM}, delivery
    """
