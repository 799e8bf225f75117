"""Probability of a significant drop in an economy's reserves next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import month_label, parse_month_option
from monthline.functions.values import DROP_THRESHOLD_PCT, diff_pct_change
from monthline.operators.series import (
    EXCHANGE_RATE,
    RESERVES,
    series_month_window,
    previous_month_value,
    select_primary_series,
    select_monthly_values,
)
from monthline.storage import checkpoint

# Percent changes are clipped to this limit, so a misplaced decimal cannot dominate the features.
FEATURE_LIMIT_PCT = 10.0
# Fitted weights are rounded because their last digits depend on task completion order.
WEIGHT_DECIMALS = 4


def drop_risk(facts: DataFrame, catalog: DataFrame, train_through: str) -> DataFrame:
    """Fit one logistic regression on the months through ``train_through`` and score later ones."""
    examples = checkpoint(_build_examples(facts, catalog))
    is_holdout = F.col("month_no") > parse_month_option(train_through)
    risk = _fit_risk_model(examples.filter(~is_holdout))
    return examples.filter(is_holdout).select(
        "indicador",
        month_label().alias("periodo"),
        "caida_significativa",
        risk.alias("risk"),
    )


def _percent_changes(facts: DataFrame, series: DataFrame) -> DataFrame:
    return (
        select_monthly_values(facts)
        .join(series.select("indicador", "economia"), "indicador")
        .withColumn("previous", previous_month_value("valor"))
        .withColumn("change", diff_pct_change("valor", "previous"))
        .filter(F.isnotnull("change"))
        .withColumn(
            "move",
            F.sign("change") * F.least(F.abs("change"), F.lit(FEATURE_LIMIT_PCT)),
        )
    )


def _build_examples(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build labelled monthly examples, with features from earlier months only.

    Features are the direction and magnitude of recent changes in reserves, and the previous
    month's change in the economy's exchange rate. Missing features are imputed as zero.
    """
    reserves = _percent_changes(facts, catalog.filter(F.col("concepto") == RESERVES))
    fx_changes = _percent_changes(
        facts, select_primary_series(catalog, EXCHANGE_RATE)
    ).selectExpr("economia", "month_no + 1 AS month_no", "move AS currency_move")
    rolling_means = {
        f"{name}_{months}m": F.avg(value).over(
            series_month_window().rangeBetween(-months, -1)
        )
        for name, value in (("move", F.col("move")), ("size", F.abs("move")))
        for months in (1, 3, 12)
    }
    features = F.array(
        *(F.coalesce(name, F.lit(0.0)) for name in [*rolling_means, "currency_move"])
    )
    return (
        reserves.withColumns(rolling_means)
        .join(fx_changes, ["economia", "month_no"], "left")
        .select(
            "indicador",
            "month_no",
            (F.col("change") < DROP_THRESHOLD_PCT)
            .cast("int")
            .alias("caida_significativa"),
            features.alias("features"),
        )
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression over ``features``.

    Falls back to the smoothed base rate unless the training data contains both classes.
    """
    n_examples, n_drops = training.agg(
        F.count("*"), F.count_if(F.col("caida_significativa") == 1)
    ).first()
    if n_drops in (0, n_examples):
        return F.lit((n_drops + 1) / (n_examples + 2))
    estimator = LogisticRegression(
        labelCol="caida_significativa", regParam=0.01, tol=1e-4
    )
    model = estimator.fit(training.withColumn("features", array_to_vector("features")))
    terms = (
        F.col("features")[n] * round(float(weight), WEIGHT_DECIMALS)
        for n, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))))
