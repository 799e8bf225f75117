"""Trends, smoothed levels and expected ranges computed from each series' history.

Each series is collected into one row of arrays, whose size is bounded by the number of months.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import month_label
from monthline.models.recursions import clipped_bounds, hodrick_prescott, holt
from monthline.operators.series import collect_series_histories, select_monthly_values

# The conventional Hodrick-Prescott smoothing parameter for monthly data.
MONTHLY_SMOOTHNESS = 14_400


def smooth_trend(facts: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS) -> DataFrame:
    """Return each usable row with the Hodrick-Prescott trend of its series, ignoring gaps."""

    @F.arrow_udf("array<double>")
    def trend_udf(values: pa.Array) -> pa.Array:
        return hodrick_prescott(values, smoothness)

    fitted = collect_series_histories(select_monthly_values(facts)).withColumn(
        "trend", trend_udf("values")
    )
    return _explode_fitted(fitted, "trend")


def exponential_smoothing(
    facts: DataFrame, alpha: float = 0.3, beta: float = 0.1
) -> DataFrame:
    """Return each usable row with its smoothed level, slope and one-step-ahead forecast."""

    @F.arrow_udf("level array<double>, slope array<double>")
    def holt_udf(values: pa.Array) -> pa.Array:
        return holt(values, alpha, beta)

    fitted = collect_series_histories(select_monthly_values(facts)).withColumn(
        "smoothed", holt_udf("values")
    )
    exploded = _explode_fitted(fitted.select("*", "smoothed.*"), "level", "slope")
    return exploded.withColumn("next_expected", F.col("level") + F.col("slope"))


def clipped_range_rules(
    facts: DataFrame, deviations: float = 3, min_rows: int = 12
) -> DataFrame:
    """Derive a range rule per series: mean +/- ``deviations`` sigmas, after removing outliers."""
    if deviations < 1 or min_rows < 2:
        raise ValueError("clipping needs at least one deviation and two rows")

    @F.arrow_udf(
        "limite_inferior double, limite_superior double, "
        "n_kept bigint, n_discarded bigint, n_rounds int"
    )
    def bounds_udf(values: pa.Array) -> pa.Array:
        return clipped_bounds(values, deviations)

    return (
        collect_series_histories(select_monthly_values(facts))
        .filter(F.array_size("values") >= min_rows)
        .withColumn("rule", bounds_udf("values"))
        .select("indicador", "rule.*")
    )


def _explode_fitted(fitted: DataFrame, *array_cols: str) -> DataFrame:
    renamed = fitted.withColumnsRenamed({"months": "month_no", "values": "valor"})
    exploded = renamed.select(
        "indicador", F.inline(F.arrays_zip("month_no", "valor", *array_cols))
    )
    return exploded.select(
        "indicador", month_label().alias("periodo"), "valor", *array_cols
    )
