"""Health checks for the two tables that configure every load: the catalog and the range rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.operators.lookup import skew_aware_join
from monthline.operators.quality import flag_outliers
from monthline.operators.series import (
    HEADLINE_COLUMNS,
    select_primary_series,
    select_monthly_values,
)


def check_rule_health(
    facts: DataFrame, rules: DataFrame, min_trailing_outliers: int = 3
) -> DataFrame:
    """Check whether each series' range rule still fits its data.

    The status is 'no_rule' if no rule exists, 'swapped' if the bounds are reversed, 'unused' if
    there are no usable values, 'outgrown' if the latest ``min_trailing_outliers`` values are all
    out of range, and 'ok' otherwise.
    """
    in_range_month = F.when(~F.col("is_outlier"), F.col("month_no")).otherwise(0)
    series_metrics = (
        flag_outliers(select_monthly_values(facts), rules)
        .withColumn(
            "last_inside", F.max(in_range_month).over(Window.partitionBy("indicador"))
        )
        .groupBy("indicador")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if("is_outlier").alias("n_outliers"),
            F.count_if(F.col("month_no") > F.col("last_inside")).alias(
                "n_latest_outside"
            ),
        )
    )
    status = (
        F.when(F.isnull("limite_inferior"), "no_rule")
        .when(F.col("limite_inferior") > F.col("limite_superior"), "swapped")
        .when(F.col("n_values") == 0, "unused")
        .when(F.col("n_latest_outside") >= min_trailing_outliers, "outgrown")
        .otherwise("ok")
    )
    count_columns = ["n_values", "n_outliers", "n_latest_outside"]
    return (
        rules.join(series_metrics, "indicador", "full")
        .fillna(0, count_columns)
        .select("indicador", status.alias("status"), *count_columns)
    )


def find_catalog_issues(
    catalog: DataFrame, responses: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find series loaded twice, never loaded or missing from a view, with one row per issue."""

    def flag_distinct_series(df: DataFrame, flag_column: str) -> DataFrame:
        return df.select("indicador").distinct().withColumn(flag_column, F.lit(True))

    code_counts = catalog.groupBy("codigo").agg(F.count("*").alias("n_names"))
    in_catalog = F.isnotnull("codigo")
    has_economy = F.isnotnull("economia")
    issue_conditions = {
        "uncatalogued": ~in_catalog,
        "shared_code": F.col("n_names") > 1,
        "no_economy": in_catalog & ~has_economy,
        "no_concept": in_catalog & F.isnull("concepto"),
        "not_the_lead": has_economy
        & F.col("concepto").isin(*HEADLINE_COLUMNS)
        & F.isnull("leads"),
        "never_fetched": in_catalog & F.isnull("fetched"),
        "never_stored": in_catalog & F.isnull("stored"),
    }
    issues = F.array_compact(
        F.array(
            *(F.when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    return (
        skew_aware_join(catalog, code_counts, "indicador", key=["codigo"])
        .join(flag_distinct_series(facts, "stored"), "indicador", "full")
        .join(flag_distinct_series(responses, "fetched"), "indicador", "full")
        .join(
            flag_distinct_series(
                select_primary_series(catalog, *HEADLINE_COLUMNS), "leads"
            ),
            "indicador",
            "left",
        )
        .select("indicador", F.explode(issues).alias("issue"))
    )
