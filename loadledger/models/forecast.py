"""Forecast daily source row counts as a per-group level times a shared weekly seasonality and trend.

Bulk deliveries and outages make individual days unreliable, so every estimate starts from a median.
"""

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from loadledger.operators.volume import compute_daily_volume
from loadledger.scratch import checkpoint

# A day is an outlier if it deviates from the expected count by more than this fraction plus a noise allowance.
OUTLIER_SHARE = 0.3
NOISE_STDDEVS = 3


def forecast_volume(
    source: DataFrame,
    group_col: str,
    arrival_col: str,
    start_date: date,
    end_date: date,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast `horizon_days` days past `end_date` for every group with rows from `start_date` to `end_date`.

    `actual_rows` is the number of rows already in the source for a forecast day. It never affects `forecast_rows`.
    """
    forecast_end = end_date + timedelta(days=horizon_days)
    daily = checkpoint(
        compute_daily_volume(
            source.filter(isnotnull(group_col)),
            group_col,
            arrival_col,
            start_date,
            forecast_end,
        )
    )
    in_history = col("day") <= end_date
    # Only one total per day of history is collected to the driver.
    totals = dict(daily.filter(in_history).groupBy("day").sum("row_count").collect())
    history = [
        totals.get(start_date + timedelta(days=offset), 0)
        for offset in range((end_date - start_date).days + 1)
    ]
    calendar_factors = lit(compute_calendar_factors(history, horizon_days))

    observed = when(in_history, col("row_count"))
    factor = col("factor")
    group_window = Window.partitionBy(group_col)
    expected = col("median_level") * factor
    is_inlier = F.abs(
        observed - expected
    ) <= OUTLIER_SHARE * expected + NOISE_STDDEVS * sqrt(expected + 1)
    level = try_divide(
        F.sum(when(is_inlier, observed)).over(group_window),
        F.sum(when(is_inlier, factor)).over(group_window),
    )
    return (
        daily.withColumn("factor", calendar_factors[datediff("day", lit(start_date))])
        .withColumn(
            "median_level", F.median(try_divide(observed, factor)).over(group_window)
        )
        .withColumns(
            {
                "level": coalesce(level, "median_level", lit(0.0)),
                "seen": F.sum(observed).over(group_window) > 0,
            }
        )
        .filter(col("seen") & ~in_history)
        .select(
            group_col,
            col("day").alias("forecast_date"),
            col("row_count").alias("actual_rows"),
            F.round(col("level") * factor, 3).alias("forecast_rows"),
        )
    )


def compute_calendar_factors(history: list[int], horizon_days: int) -> list[float]:
    """Return the expected total for each day in a history of daily totals and for the next `horizon_days` days."""
    weekday_medians = [median(history[weekday::7] or history) for weekday in range(7)]
    deseasonalized = {
        day: total / weekday_medians[day % 7]
        for day, total in enumerate(history)
        if weekday_medians[day % 7]
    }
    slopes = [
        (deseasonalized[later_day] - deseasonalized[day]) / (later_day - day)
        for day in deseasonalized
        for later_day in range(day + 7, len(history), 7)
    ]
    slope = median(slopes or [0.0])
    intercept = median(
        [value - slope * day for day, value in deseasonalized.items()] or [1.0]
    )
    return [
        weekday_medians[day % 7] * max(intercept + slope * day, 0.0)
        for day in range(len(history) + horizon_days)
    ]
