"""Data quality audits for issues that do not fail a load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import label_month, month_label, year_of
from monthline.functions.values import is_outlier
from monthline.operators.lookup import skew_aware_join
from monthline.operators.ordered import HOT_GROUP_ROWS, running_aggregate
from monthline.operators.payloads import parse_responses
from monthline.operators.series import (
    series_month_window,
    filter_valid_labels,
    collect_series_histories,
    select_monthly_values,
)
from monthline.storage import checkpoint


def label_order_errors(facts: DataFrame) -> DataFrame:
    """Report the errors caused by sorting month labels lexicographically, per series."""
    text_window = Window.partitionBy("indicador").orderBy("periodo")
    same_previous = (
        F.lag("month_no")
        .over(series_month_window())
        .eqNullSafe(F.lag("month_no").over(text_window))
    )
    ranked = filter_valid_labels(facts).withColumns(
        {
            "text_rank": F.row_number().over(text_window),
            "wrong_previous": ~same_previous,
        }
    )
    first_month_differs = F.min("month_no") != F.min_by("month_no", "text_rank")
    last_month_differs = F.max("month_no") != F.max_by("month_no", "text_rank")
    yearly_stats = ranked.groupBy("indicador", year_of()).agg(
        F.count("*").alias("n_rows"),
        F.count_if("wrong_previous").alias("n_wrong_previous"),
        (first_month_differs | last_month_differs).alias("wrong_year"),
        F.max("month_no").alias("calendar_mark"),
        F.max_by("month_no", "text_rank").alias("text_mark"),
        F.max("text_rank").alias("text_rank"),
    )
    series_stats = yearly_stats.groupBy("indicador").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_wrong_previous").alias("n_wrong_previous"),
        F.count_if("wrong_year").alias("n_wrong_years"),
        F.max("calendar_mark").alias("calendar_mark"),
        F.max_by("text_mark", "text_rank").alias("text_mark"),
    )
    return series_stats.select(
        "indicador",
        "n_rows",
        month_label("calendar_mark").alias("mark_calendar"),
        month_label("text_mark").alias("mark_text"),
        F.expr("calendar_mark - text_mark").alias("months_refetched"),
        "n_wrong_previous",
        "n_wrong_years",
    )


def fetch_outages(responses: DataFrame, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Return each series' outages (consecutive failed fetches) and their recovery times.

    This is a gaps-and-islands query: an outage's failures and the success that ends it all have
    the same number of preceding successes, so that count is the grouping key.
    """
    success_flag = (F.col("outcome") == "ok").cast("bigint").alias("good")
    fetches = checkpoint(
        parse_responses(responses).select(
            "indicador", "response_id", "fetched_at", success_flag
        )
    )
    running_counts = fetches.withColumn("n_good", F.col("good"))
    running_counts = running_aggregate(
        running_counts, "n_good", F.sum, ["indicador"], ["response_id"], hot_rows
    )
    return (
        running_counts.groupBy("indicador", F.expr("n_good - good"))
        .agg(
            F.expr("min(response_id) FILTER (WHERE good = 0)").alias(
                "first_response_id"
            ),
            F.expr("max(response_id) FILTER (WHERE good = 0)").alias(
                "last_response_id"
            ),
            F.expr("count_if(good = 0)").alias("n_failures"),
            F.expr("min(fetched_at) FILTER (WHERE good = 0)").alias("failing_since"),
            F.expr("min(fetched_at) FILTER (WHERE good = 1)").alias("recovered_at"),
        )
        .filter("n_failures > 0")
        .select(
            "first_response_id",
            "indicador",
            "last_response_id",
            "n_failures",
            "failing_since",
            "recovered_at",
        )
    )


def duplicate_series(facts: DataFrame) -> DataFrame:
    """Find series whose entire usable history is identical to another's.

    Histories are matched by SHA-256 digest to avoid pairwise comparisons.
    """
    # Adding zero normalizes -0.0 to 0.0, which would otherwise cast to a different string.
    values = select_monthly_values(facts).withColumn("valor", F.col("valor") + 0.0)
    digests = checkpoint(
        collect_series_histories(values).select(
            "indicador",
            F.sha2(F.struct("months", "values").cast("string"), 256).alias("digest"),
            F.array_size("months").cast("bigint").alias("n_months"),
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("indicador").alias("canonical"), F.count("*").alias("group_size")
    )
    duplicates = skew_aware_join(
        digests, groups.filter("group_size > 1"), "indicador", key=["digest"]
    )
    return duplicates.select("indicador", "canonical", "group_size", "n_months")


def coverage(facts: DataFrame, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Count rows, series, nulls, rows without a range rule and outliers by concept and year.

    Includes all subtotals. Facts are pre-aggregated to one row per series and year before the cube.
    """
    series_years = (
        facts.withColumn("month_no", label_month())
        .join(rules, "indicador", "left")
        .groupBy("indicador", year_of().alias("anio"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("valor")).alias("n_null"),
            F.count_if(F.isnull("limite_inferior")).alias("n_unruled"),
            F.count_if(is_outlier()).alias("n_outliers"),
        )
    )
    level = F.get(
        F.lit(["concepto_anio", "concepto", "anio", "total"]), F.col("rolled_up")
    )
    count_cols = ["n_null", "n_unruled", "n_outliers"]
    return (
        series_years.join(catalog, "indicador", "left")
        .cube("concepto", "anio")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("indicador").alias("n_series"),
            *(F.sum(name).alias(name) for name in ["n_rows", *count_cols]),
        )
        .select(
            level.alias("level"), "concepto", "anio", "n_rows", "n_series", *count_cols
        )
    )
