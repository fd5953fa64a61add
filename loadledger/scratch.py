"""Intermediate results persisted to shared storage, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from loadledger.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadledger-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, where it is retained while the result is in use."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def compute_aggregates(df: DataFrame, *aggregates: Column) -> list[Any]:
    """Compute aggregates in a single stage. Columns are not pruned, so select the required ones first."""
    return observe_write(
        df,
        aggregates,
        lambda observed: observed.write.format("noop").mode("overwrite").save(),
    )


def observe_write(
    df: DataFrame, aggregates: Sequence[Column], write: Callable[[DataFrame], object]
) -> list[Any]:
    """Compute aggregates during a write. They run in the final stage, where retries can't double-count rows."""
    observation = Observation()
    write(
        df.observe(
            observation,
            *[agg.alias(str(index)) for index, agg in enumerate(aggregates)],
        )
    )
    metrics = observation.get
    return [metrics[str(index)] for index in range(len(aggregates))]


class Scratch:
    """A unique staging directory under the checkpoint directory, deleted when the `with` block exits.

    Data is staged as Parquet. Unlike a checkpoint, this supports column pruning and gives Spark accurate size
    statistics for broadcast decisions.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/loadledger-{uuid.uuid4().hex}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def new_path(self) -> str:
        """Return a unique path inside the staging directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back, truncating its lineage."""
        path = self.new_path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_measures(
        self, df: DataFrame, *aggregates: Column, keep: str = "true"
    ) -> tuple[DataFrame, list[Any]]:
        """Stage the rows matching the `keep` predicate, and compute aggregates over all rows in the same pass."""
        path = self.new_path()
        metrics = observe_write(
            df, aggregates, lambda observed: observed.filter(keep).write.parquet(path)
        )
        return self.spark.read.schema(df.schema).parquet(path), metrics

    def stage_measured(self, df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Like `stage_measures`, for a single aggregate."""
        staged_df, (metric,) = self.stage_measures(df, aggregate)
        return staged_df, metric

    def stage_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Stage a DataFrame and count its rows during the write."""
        return self.stage_measured(df, count("*"))

    def remove(self) -> None:
        """Recursively delete the staging directory."""
        file_system, location = resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(location, True)
