"""Model queries that train on earlier weeks and compare predictions with later actuals."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadledger.models.duration import build_duration_examples, fit_duration_model
from loadledger.models.error_causes import cluster_errors
from loadledger.models.failure import build_failure_examples, fit_failure_model
from loadledger.models.forecast import forecast_volume
from loadledger.queries.stock import (
    ARRIVAL_COLUMN,
    FIRST_DAY,
    SOURCE,
    read_ledger,
    tables,
)

TRAINING_END = datetime(2025, 2, 17, tzinfo=UTC)
LAST_HISTORY_DAY = date(2025, 2, 23)


def predict_item_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each load started on or after 17 February, training on earlier loads."""
    train_df, test_df = _split(build_failure_examples(read_ledger(spark, data_dir)))
    return (
        fit_failure_model(train_df)
        .score(test_df)
        .select("audit_id", "failed", "failure_probability")
    )


def predict_item_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each load started on or after 17 February, training on earlier loads."""
    train_df, test_df = _split(build_duration_examples(read_ledger(spark, data_dir)))
    return (
        fit_duration_model(train_df)
        .score(test_df)
        .select("audit_id", "actual_seconds", "predicted_seconds")
    )


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each depot's daily source row count for the week of 24 February from the previous seven weeks."""
    return forecast_volume(
        tables(spark, data_dir).read(SOURCE),
        "depot",
        ARRIVAL_COLUMN,
        FIRST_DAY,
        LAST_HISTORY_DAY,
    )


def cluster_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the distinct error messages by likely cause, and report each cause's share of the errors."""
    return cluster_errors(read_ledger(spark, data_dir))


def _split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_training = col("job_start_time") < TRAINING_END
    return examples.filter(is_training), examples.filter(~is_training)
