"""Regression of each economy's policy rate on the previous month's rate and inflation.

Notation: ``y`` is the current rate, and ``r`` and ``i`` are the rate and inflation lagged by one
month. Two-letter names such as ``ri`` denote covariances.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.operators.series import (
    INFLATION,
    POLICY_RATE,
    pivot_headline_series,
    previous_month_value,
)

# Predictors whose absolute correlation exceeds this are treated as collinear.
COLLINEARITY_THRESHOLD = 0.999999


def rate_response(
    facts: DataFrame, catalog: DataFrame, min_examples: int = 24
) -> DataFrame:
    """Fit a least-squares regression of the rate on lagged rate and inflation, per economy.

    With two predictors, the coefficients have a closed form in the covariances. RMSE is computed
    from the residuals, because deriving it from the moments loses precision for a close fit.
    """
    is_identified = f"range_r > 0 AND range_i > 0 AND abs(ri) <= {COLLINEARITY_THRESHOLD}d * sqrt(rr * ii)"
    determinant = f"if({is_identified}, rr * ii - ri * ri, NULL)"
    coefficients = {
        "coef_rate": F.expr(f"try_divide(ii * ry - ri * iy, {determinant})"),
        "coef_inflation": F.expr(f"try_divide(rr * iy - ri * ry, {determinant})"),
    }
    residual = (
        "e.y - mean_y - coef_rate * (e.r - mean_r) - coef_inflation * (e.i - mean_i)"
    )
    sum_sq_residuals = (
        f"aggregate(examples, 0d, (total, e) -> total + pow({residual}, 2))"
    )
    return (
        _compute_moments(_build_examples(facts, catalog))
        .filter(F.col("n_examples") >= min_examples)
        .withColumns(coefficients)
        .selectExpr(
            "economia",
            "n_examples",
            "mean_y - coef_rate * mean_r - coef_inflation * mean_i AS intercept",
            *coefficients,
            f"sqrt({sum_sq_residuals} / n_examples) AS rmse",
        )
    )


def _build_examples(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    economy_window = Window.partitionBy("economia").orderBy("month_no")
    return (
        pivot_headline_series(facts, catalog, POLICY_RATE, INFLATION)
        .select(
            "economia",
            F.col("tasa_referencia").alias("y"),
            previous_month_value("tasa_referencia", economy_window).alias("r"),
            previous_month_value("inflacion_ipc", economy_window).alias("i"),
        )
        .dropna()
    )


def _compute_moments(examples: DataFrame) -> DataFrame:
    """Compute each economy's moments and collect its examples (at most one per month)."""
    moments = {f"mean_{name}": F.avg(name) for name in "yri"}
    moments |= {a + b: F.covar_pop(a, b) for a, b in ("rr", "ii", "ri", "ry", "iy")}
    moments |= {f"range_{name}": F.max(name) - F.min(name) for name in "ri"}
    return examples.groupBy("economia").agg(
        F.count("*").alias("n_examples"),
        F.collect_list(F.struct("y", "r", "i")).alias("examples"),
        *(moment.alias(name) for name, moment in moments.items()),
    )
