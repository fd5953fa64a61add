"""Predict an item's duration as a fixed cost plus a cost per source row, for each processing step.

Durations have a long tail caused by stalls and waits, so each regression is fitted to the median of each size bucket
and minimizes relative error.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    percentile_approx,
    when,
)

from loadledger.functions.states import is_finished
from loadledger.functions.times import seconds_between
from loadledger.models.features import item_size, size_bucket
from loadledger.operators.keyed import join_lookup
from loadledger.scratch import checkpoint


@dataclass(frozen=True)
class DurationModel:
    """The fitted `fixed_seconds`, `seconds_per_row` and `usual_seconds`, per known step and across all steps."""

    per_step: DataFrame
    overall: Row

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_seconds`. Unseen steps fall back to the overall fit, and unknown sizes to `usual_seconds`."""
        with_coefficients = join_lookup(
            df, self.per_step, "notebook_name", "left", null_safe=True
        ).fillna(self.overall.asDict())
        linear_estimate = col("fixed_seconds") + col("seconds_per_row") * item_size()
        predicted = F.round(
            greatest(coalesce(linear_estimate, "usual_seconds"), lit(0.0)), 3
        )
        return with_coefficients.select(
            *df.columns, predicted.alias("predicted_seconds")
        )


def build_duration_examples(ledger: DataFrame) -> DataFrame:
    """Return the finished rows with valid start and end times, adding their duration as `actual_seconds`."""
    valid_df = ledger.filter(
        is_finished() & (col("job_end_time") >= col("job_start_time"))
    )
    return valid_df.withColumn(
        "actual_seconds", seconds_between("job_start_time", "job_end_time")
    )


def fit_duration_model(examples: DataFrame) -> DurationModel:
    """Fit the model. The examples are scanned once to compute medians per step and size bucket."""
    bucket_stats = checkpoint(
        examples.groupBy("notebook_name", size_bucket()).agg(
            count("*").alias("examples"),
            percentile_approx(item_size(), 0.5).alias("size"),
            percentile_approx(col("actual_seconds").cast("double"), 0.5).alias(
                "seconds"
            ),
        )
    )
    return DurationModel(
        _fit_weighted_least_squares(bucket_stats, "notebook_name"),
        _fit_weighted_least_squares(bucket_stats).first(),
    )


def _fit_weighted_least_squares(bucket_stats: DataFrame, *group_by: str) -> DataFrame:
    """Fit a weighted least squares regression in closed form. Negative slopes are clamped to zero."""
    x, y = col("size"), col("seconds")
    weight = when(x.isNotNull(), col("examples") / F.pow(y + 1, 2))
    means = bucket_stats.groupBy(*group_by).agg(
        *[
            (F.sum(weight * term) / F.sum(weight)).alias(name)
            for name, term in {"x": x, "y": y, "xx": x * x, "xy": x * y}.items()
        ],
        count(x).alias("points"),
        coalesce(percentile(y, 0.5, col("examples")), lit(0.0)).alias("usual_seconds"),
    )
    slope = greatest(
        when(col("points") > 1, expr("try_divide(xy - x * y, xx - x * x)")), lit(0.0)
    )
    intercept = coalesce(col("y") - slope * col("x"), "usual_seconds")
    return means.select(
        *group_by,
        intercept.alias("fixed_seconds"),
        slope.alias("seconds_per_row"),
        "usual_seconds",
    )
