"""Economy-level metrics that combine several series."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import label_month, month_label
from monthline.functions.values import is_finite
from monthline.operators.quality import flag_outliers
from monthline.operators.series import (
    HEADLINE_COLUMNS,
    INFLATION,
    POLICY_RATE,
    pivot_headline_series,
    select_primary_series,
)
from monthline.views import definitions

# Column pairs to correlate from the inflation and policy rate view, keyed by pairing name.
CORRELATION_PAIRS = {
    "same_month": ("inflacion_ipc", "tasa_referencia"),
    "inflacion_lag_1m": ("inflacion_lag_1m", "tasa_referencia"),
    "inflacion_lag_3m": ("inflacion_lag_3m", "tasa_referencia"),
    "tasa_lag_1m": ("inflacion_ipc", "tasa_lag_1m"),
    "tasa_lag_3m": ("inflacion_ipc", "tasa_lag_3m"),
}


def compute_inflation_rate_correlations(
    facts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute Pearson correlations of inflation and policy rate, for economies with both series."""
    economies = (
        select_primary_series(catalog, INFLATION, POLICY_RATE)
        .groupBy("economia")
        .count()
    )
    monthly_pairs = definitions.evaluate_view(
        definitions.pair_with_lags, facts, catalog=catalog
    )
    correlations = F.array(
        *(_correlation(name, *columns) for name, columns in CORRELATION_PAIRS.items())
    )
    return (
        economies.filter("count = 2")
        .join(monthly_pairs, "economia", "left")
        .groupBy("economia")
        .agg(correlations.alias("pairings"))
        .select("economia", F.inline("pairings"))
    )


def _correlation(pair_name: str, left: str, right: str) -> Column:
    """Compute the correlation from moments, as Spark's ``corr`` raises on a constant column."""
    x = F.when(F.isnotnull(right), F.col(left))
    y = F.when(F.isnotnull(left), F.col(right))
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.struct(
        F.lit(pair_name).alias("pairing"),
        F.count(x).alias("n_pairs"),
        F.when(both_vary, pearson).alias("correlation"),
    )


def compute_real_policy_rate(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compound inflation over 12 consecutive months and subtract it from the policy rate."""
    window_12m = Window.partitionBy("economia").orderBy("month_no").rangeBetween(-11, 0)
    growth_factor = F.product(1 + F.col("inflacion_ipc") / 100).over(window_12m)
    rolling_columns = {
        "inflacion_12m": (growth_factor - 1) * 100,
        "n_months": F.count("inflacion_ipc").over(window_12m),
    }
    return (
        pivot_headline_series(facts, catalog, INFLATION, POLICY_RATE)
        .withColumns(rolling_columns)
        .filter("n_months = 12")
        .select(
            "economia",
            month_label().alias("periodo"),
            "inflacion_12m",
            "tasa_referencia",
            F.expr("tasa_referencia - inflacion_12m").alias("tasa_real"),
        )
    )


def build_dashboard(
    facts: DataFrame, catalog: DataFrame, rules: DataFrame, today: date
) -> DataFrame:
    """Summarize each economy's latest headline values, stale series count and outlier count."""
    primary_series = select_primary_series(catalog, *HEADLINE_COLUMNS).select(
        "indicador", "concepto"
    )
    economy_series = (
        catalog.filter(F.isnotnull("economia"))
        .select("indicador", "economia")
        .join(primary_series, "indicador", "left")
    )

    def pivot_concept(concept: str, column: str) -> Column:
        return F.max(F.when(F.col("concepto") == concept, F.col(column)))

    common_months = reduce(
        F.array_intersect,
        (pivot_concept(concept, "months") for concept in HEADLINE_COLUMNS),
    )
    is_stale = F.isnull("age") | (F.col("age") > definitions.STALE_AFTER_DAYS)
    return (
        economy_series.join(
            _summarize_series(facts, primary_series, rules, today), "indicador", "left"
        )
        .groupBy("economia")
        .agg(
            *(
                pivot_concept(concept, "latest").alias(name)
                for concept, name in HEADLINE_COLUMNS.items()
            ),
            F.array_max(common_months).alias("common_periodo"),
            F.count("*").alias("n_series"),
            F.coalesce(F.sum("n_outliers"), F.lit(0)).alias("n_outliers"),
            F.count_if(is_stale).alias("n_stale"),
        )
        .withColumn("common_periodo", month_label("common_periodo"))
    )


def _summarize_series(
    facts: DataFrame, primary_series: DataFrame, rules: DataFrame, today: date
) -> DataFrame:
    """Return each series' latest valid value, outlier count and days since its last load.

    For primary series, also collect the months that have a valid value.
    """
    return (
        flag_outliers(facts, rules)
        .join(primary_series, "indicador", "left")
        .withColumn("month_no", F.when(is_finite(), label_month()))
        .groupBy("indicador")
        .agg(
            F.max_by("valor", "month_no").alias("latest"),
            F.collect_list(F.when(F.isnotnull("concepto"), F.col("month_no"))).alias(
                "months"
            ),
            F.count_if("is_outlier").alias("n_outliers"),
            F.datediff(F.lit(today), F.max("fecha_carga").cast("date")).alias("age"),
        )
    )
