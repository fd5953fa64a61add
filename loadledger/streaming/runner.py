"""Helpers for reading file streams and running micro-batch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from loadledger.sources.database import Database

MAX_BYTES_PER_TRIGGER = 1 << 40


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_portion: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, splitting any backlog into micro-batches of bounded size."""
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    options = {"maxBytesPerTrigger": bytes_per_portion, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def for_each_batch(
    db: Database,
    stream: DataFrame,
    process_batch: Callable[[Database, DataFrame, int], None],
) -> DataStreamWriter:
    """Call `process_batch(db, batch_df, batch_id)` for each micro-batch, with `db` bound to the micro-batch's session.

    Spark plans the scan before calling `process_batch`, so apply projections and filters to `stream` to get column
    pruning and predicate pushdown.
    """
    return stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(db.in_session(df.sparkSession), df, batch_id)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data available since the last checkpoint, then stop. `checkpoint_dir` must be on shared storage."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
