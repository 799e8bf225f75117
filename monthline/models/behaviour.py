"""Per-series behaviour model used for forecasting and anomaly scoring.

A series is modelled as a seasonal pattern around a level that either drifts or reverts to its
median. Estimates are based on medians, so the model is robust to data entry errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.operators.series import (
    previous_month_value,
    median,
    lag_months,
    seasonal_medians,
)

# For Gaussian noise: the median absolute value in standard deviations, and the approximate ratio
# of the median's variance to the mean's in a small sample.
MEDIAN_ABS_PER_SIGMA = 0.6745
MEDIAN_VARIANCE_FACTOR = 1.35


def fit_behaviour(values: DataFrame) -> DataFrame:
    """Fit the model and return one row of parameters per series.

    ``seasonality``: the share of seasonal variance not explained by noise, from 0 to 1.
    ``pattern``: the twelve seasonal offsets of the level, shrunk by that share.
    ``drift``: the typical change per month. ``usual``: the median value.
    ``persistence``: the share of a deviation from the median that remains a month later.
    ``noise``: the standard deviation of the seasonally adjusted monthly change.
    """
    step_noise = (
        f"try_divide({MEDIAN_VARIANCE_FACTOR}d * 12 * noise * noise, n_changes)"
    )
    step_variance = "aggregate(steps, 0d, (a, s) -> a + s * s) / 11"
    shares = {
        "seasonality": _remaining_share(step_noise, step_variance, unknown=0.0),
        "persistence": _remaining_share(
            "pow(monthly_move, 2)", "pow(yearly_move, 2)", unknown=1.0
        ),
    }
    offset = "seasonality * aggregate(slice(steps, 1, n), 0d, (a, s) -> a + s)"
    return (
        _median_stats(values)
        .withColumn("steps", F.expr("transform(steps, s -> coalesce(s, drift))"))
        .withColumn("mean_step", F.expr("aggregate(steps, 0d, (a, s) -> a + s) / 12"))
        .withColumn("steps", F.expr("transform(steps, s -> s - mean_step)"))
        .withColumns(shares)
        .withColumn("pattern", F.expr(f"transform(sequence(1, 12), n -> {offset})"))
        .drop("steps", "mean_step", "yearly_move")
    )


def _median_stats(values: DataFrame) -> DataFrame:
    """Compute robust statistics per series. ``steps`` holds median changes by month of year."""
    changes = values.withColumns(
        {
            "change": F.col("valor") - previous_month_value("valor"),
            "yearly": F.col("valor") - lag_months("valor", 12),
        }
    ).withColumn("surprise", F.col("change") - lag_months("change", 12))
    return changes.groupBy("indicador").agg(
        F.count("*").alias("n_rows"),
        F.count("change").alias("n_changes"),
        F.max("month_no").alias("last_month"),
        F.max_by("valor", "month_no").alias("last_value"),
        seasonal_medians("change").alias("steps"),
        median("valor").alias("usual"),
        F.coalesce(median("yearly") / 12, F.lit(0.0)).alias("drift"),
        median(F.abs("change")).alias("monthly_move"),
        median(F.abs("yearly")).alias("yearly_move"),
        F.min(F.nullif(F.abs("change"), F.lit(0.0))).alias("least_move"),
        (median(F.abs("surprise")) / MEDIAN_ABS_PER_SIGMA / 2**0.5).alias("noise"),
    )


def _remaining_share(numerator: str, denominator: str, unknown: float) -> Column:
    share = F.coalesce(
        1 - F.expr(f"try_divide({numerator}, {denominator})"), F.lit(unknown)
    )
    return F.greatest(share, F.lit(0.0))
