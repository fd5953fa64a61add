"""Predict an item's failure probability with logistic regression on its size and its step's failure history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    exp,
    isnotnull,
    lit,
    ln,
)

from loadledger.functions.states import is_finished, has_failed_or_retried
from loadledger.models.features import size_bucket
from loadledger.operators.keyed import join_lookup
from loadledger.scratch import checkpoint

# Number of pseudo-observations used to smooth each step's failure rate toward the overall rate.
PRIOR_EXAMPLES = 20
# Spark sums floating-point numbers in nondeterministic order, so further digits would vary between fits.
ROUNDING_DIGITS = 6


@dataclass(frozen=True)
class FailureModel:
    """Fitted coefficients and each known step's failure log odds, relative to the overall log odds."""

    step_odds: DataFrame
    intercept: float
    weights: Sequence[float]

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `failure_probability` column. Steps not seen in training are treated as average."""
        with_step_odds = join_lookup(
            df, self.step_odds, "notebook_name", "left", null_safe=True
        )
        terms = (
            feature * weight
            for feature, weight in zip(_build_features(size_bucket()), self.weights)
        )
        log_odds = sum(terms, lit(self.intercept))
        return with_step_odds.withColumn(
            "failure_probability", 1 / (1 + exp(-log_odds))
        ).drop("step_odds")


def build_failure_examples(ledger: DataFrame) -> DataFrame:
    """Return finished rows that have a start time, labeled with whether they `failed` at least once."""
    return ledger.filter(is_finished() & isnotnull("job_start_time")).withColumn(
        "failed", has_failed_or_retried()
    )


def fit_failure_model(examples: DataFrame) -> FailureModel:
    """Fit the model, scanning the examples once to aggregate counts by step, size bucket and outcome."""
    counts = checkpoint(
        examples.groupBy("notebook_name", size_bucket(), "failed").count()
    )
    failures = coalesce(F.sum(col("count") * col("failed").cast("int")), lit(0))
    total = coalesce(F.sum("count"), lit(0))
    rate = (failures + 1) / (total + 2)
    overall_stats = counts.agg(
        rate.alias("rate"),
        _log_odds(rate).alias("odds"),
        count_distinct("failed").alias("kinds"),
    )
    overall_rate, overall_log_odds, num_classes = overall_stats.first()

    step_rate = (failures + PRIOR_EXAMPLES * overall_rate) / (total + PRIOR_EXAMPLES)
    step_odds = counts.groupBy("notebook_name").agg(
        (_log_odds(step_rate) - overall_log_odds).alias("step_odds")
    )
    if num_classes < 2:
        return FailureModel(step_odds, overall_log_odds, [])

    training = join_lookup(counts, step_odds, "notebook_name", null_safe=True).select(
        array_to_vector(array(*_build_features(col("size_class")))).alias("features"),
        col("failed").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, maxIter=30).fit(
        training
    )
    weights = model.coefficients.toArray().round(ROUNDING_DIGITS).tolist()
    return FailureModel(step_odds, round(model.intercept, ROUNDING_DIGITS), weights)


def _build_features(size: Column) -> list[Column]:
    return [
        coalesce("step_odds", lit(0.0)),
        coalesce(size, lit(0.0)),
        size.isNull().cast("double"),
    ]


def _log_odds(rate: Column) -> Column:
    return ln(rate / (1 - rate))
