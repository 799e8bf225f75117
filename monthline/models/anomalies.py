"""Anomaly scoring for staged values, to detect errors that static range checks miss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import month_of_year
from monthline.models.behaviour import MEDIAN_ABS_PER_SIGMA, fit_behaviour
from monthline.operators.lookup import skew_aware_join
from monthline.operators.series import (
    MONTH_KEY,
    select_monthly_values,
    filter_usable_rows,
)

ANOMALY_SIGMAS = 6.0


def anomaly_scores(
    facts: DataFrame,
    staged: DataFrame,
    sigmas: float = ANOMALY_SIGMAS,
    min_changes: int = 6,
) -> DataFrame:
    """Score each usable staged row against the value predicted from stored history.

    ``score`` is the absolute z-score. The standard deviation grows with the number of months
    between the row and the nearest stored one. If the series has fewer than ``min_changes``
    stored monthly changes, the score is null and the row is not flagged.
    """
    values = select_monthly_values(facts)
    usable_rows = filter_usable_rows(staged)
    models = fit_behaviour(values).filter(F.col("n_changes") >= min_changes)
    expectations = _expected_values(
        values, usable_rows.select(*MONTH_KEY).distinct(), models
    )
    score = F.abs(F.col("valor") - F.col("expected")) / F.col("deviation")
    return skew_aware_join(usable_rows, expectations, "pos", "left", MONTH_KEY).select(
        "pos",
        "run_id",
        "indicador",
        "periodo",
        "valor",
        "expected",
        score.alias("score"),
        F.coalesce(score > sigmas, F.lit(False)).alias("is_anomaly"),
    )


def _expected_values(
    values: DataFrame, target_months: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the expected value and standard deviation for each requested series and month.

    After removing seasonality and drift, the level is the median of three stored values: the
    latest up to that month, falling back to the series' earliest. A single bad stored value
    therefore neither causes a false positive nor masks a repeat of the same error.
    """
    systematic = F.col("pattern")[month_of_year()] + F.expr(
        "drift * (month_no - last_month)"
    )
    timeline = (
        values.unionByName(target_months, allowMissingColumns=True)
        .repartition("indicador")
        .join(models, "indicador")
        .select(
            *MONTH_KEY,
            F.isnull("valor").alias("asked"),
            systematic.alias("systematic"),
            (F.col("valor") - systematic).alias("level"),
            _monthly_deviation().alias("deviation"),
        )
    )
    running_window = Window.partitionBy("indicador").orderBy("month_no", "asked")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    over_clause = "OVER (PARTITION BY indicador ORDER BY month_no, asked)"
    latest_levels = [
        F.expr(f"lag(level, {n}) IGNORE NULLS {over_clause}") for n in (1, 2, 3)
    ]
    earliest_levels = [
        F.nth_value("level", n, True).over(full_window) for n in (1, 2, 3)
    ]
    stored_month = F.when(~F.col("asked"), F.col("month_no"))
    neighbours = dict(zip("abc", map(F.coalesce, latest_levels, earliest_levels)))
    nearest_month = F.coalesce(
        F.max(stored_month).over(running_window), F.min(stored_month).over(full_window)
    )
    return (
        timeline.withColumns(neighbours | {"nearest": nearest_month})
        .filter("asked")
        .selectExpr(
            *MONTH_KEY,
            "greatest(least(a, b), least(greatest(a, b), c)) + systematic AS expected",
            "deviation * sqrt(abs(month_no - nearest) + 1) AS deviation",
        )
    )


def _monthly_deviation() -> Column:
    """Return the noise estimate, floored at the smallest nonzero change and 0.1% of the median.

    A mostly constant policy rate has no measurable noise, but a single step is not an anomaly.
    """
    noise = F.coalesce("noise", F.col("monthly_move") / MEDIAN_ABS_PER_SIGMA)
    return F.greatest(noise, "least_move", F.abs("usual") / 1_000, F.lit(1e-9))
