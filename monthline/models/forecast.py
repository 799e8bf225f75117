"""Per-series forecasts, backtested on holdout months."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import month_label, parse_month_option
from monthline.functions.values import finite_or_null
from monthline.models.behaviour import fit_behaviour
from monthline.operators.series import MONTH_KEY, select_monthly_values


def forecast_backtest(
    facts: DataFrame, origin: str, horizons: int = 6, min_rows: int = 36
) -> DataFrame:
    """Fit on the months through ``origin`` and return forecasts and actuals for later months.

    A series needs ``min_rows`` usable training rows, including one for the origin month.
    ``baseline`` is the naive forecast, which repeats the origin's value.
    """
    origin_month = parse_month_option(origin)
    values = select_monthly_values(facts)
    models = fit_behaviour(values.filter(F.col("month_no") <= origin_month)).filter(
        (F.col("n_rows") >= min_rows) & (F.col("last_month") == origin_month)
    )
    # Seasonal series keep their full drift. For other series, mean reversion damps it.
    forecast = F.expr("""
        last_value
        + pattern[month_no % 12] - pattern[last_month % 12]
        + (seasonality + (1 - seasonality) * pow(persistence, 12)) * drift * horizon
        + (1 - seasonality) * (1 - pow(persistence, horizon)) * (usual - last_value)
    """)
    actuals = values.filter(
        F.col("month_no").between(origin_month + 1, origin_month + horizons)
    )
    return (
        models.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizons))))
        .withColumn("month_no", F.col("last_month") + F.col("horizon"))
        .withColumn("forecast", F.coalesce(finite_or_null(forecast), "last_value"))
        .join(actuals, MONTH_KEY, "left")
        .select(
            "indicador",
            "horizon",
            month_label().alias("periodo"),
            "forecast",
            F.col("last_value").alias("baseline"),
            F.col("valor").alias("actual"),
        )
    )
