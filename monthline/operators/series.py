"""Shared transformations and expressions for monthly time series.

A window partitioned by series is safe under any data skew, provided its rows have valid labels
and one row per month: a partition then has at most 108,000 rows for the years 1000 to 9999.
Tables with duplicate keys are therefore reduced to one row per month before any such window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthline.functions.periods import (
    first_day,
    is_label_sql,
    label_rejection_reason,
    label_month,
    label_year,
    month_of_year,
    valid_label_month_sql,
)
from monthline.functions.values import is_finite, diff_pct_change
from monthline.session import run_sql

MONTH_KEY = ["indicador", "month_no"]

EXCHANGE_RATE = "tipo_cambio"
INFLATION = "inflacion"
RESERVES = "reservas"
POLICY_RATE = "tasa_referencia"

# Maps each of the four headline concepts to its column name in wide tables.
HEADLINE_COLUMNS = {
    EXCHANGE_RATE: "tipo_cambio",
    INFLATION: "inflacion_ipc",
    RESERVES: "reservas_intl",
    POLICY_RATE: "tasa_referencia",
}


def parse_labels(df: DataFrame) -> DataFrame:
    """Add each label's year, month and first day, and the ``reason`` if it is rejected."""
    parsed_columns = {
        "anio": label_year(),
        "mes": month_of_year() + 1,
        "fecha": first_day(),
        "reason": F.when(F.isnull("month_no"), label_rejection_reason()),
    }
    return (
        df.withColumn("month_no", label_month())
        .withColumns(parsed_columns)
        .drop("month_no")
    )


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Keep rows with a valid period label and add ``month_no``."""
    return df.filter(is_label_sql()).withColumn(
        "month_no", F.expr(valid_label_month_sql())
    )


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a series name, a valid label and a finite value, and add ``month_no``."""
    return filter_valid_labels(df.filter(F.isnotnull("indicador") & is_finite()))


def select_monthly_values(df: DataFrame) -> DataFrame:
    """Select the series name, month number and value of each usable row."""
    return filter_usable_rows(df).select("indicador", "month_no", "valor")


def series_month_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy("indicador").orderBy("month_no")


def previous_month_value(column: str, window: WindowSpec | None = None) -> Column:
    """Return the column's value in the previous calendar month, or null if it is missing."""
    window = series_month_window() if window is None else window
    is_consecutive = F.lag("month_no").over(window) == F.col("month_no") - 1
    return F.when(is_consecutive, F.lag(column).over(window))


def lag_months(column: str, months: int) -> Column:
    """Return the column's value exactly ``months`` calendar months earlier."""
    return F.max(column).over(series_month_window().rangeBetween(-months, -months))


def compute_monthly_changes(monthly_values: DataFrame) -> DataFrame:
    """Add the month-over-month difference, dropping rows whose previous month is missing."""
    changes = monthly_values.withColumn(
        "change", F.col("valor") - previous_month_value("valor")
    )
    return changes.filter(F.isnotnull("change"))


def with_previous_and_pct_change(monthly_values: DataFrame) -> DataFrame:
    """Add the previous row's value, even across gaps, and the percent change from it."""
    lagged = monthly_values.withColumn(
        "valor_previous", F.lag("valor").over(series_month_window())
    )
    return lagged.withColumn(
        "variacion_pct_mom", diff_pct_change("valor", "valor_previous")
    )


def collect_series_histories(
    monthly_values: DataFrame, column: str = "valor"
) -> DataFrame:
    """Aggregate each series into one row with ``months`` and ``values`` arrays sorted by month."""
    points = F.sort_array(
        F.collect_list(F.struct("month_no", F.col(column).alias("value")))
    )
    return (
        monthly_values.groupBy("indicador")
        .agg(points.alias("points"))
        .selectExpr("indicador", "points.month_no AS months", "points.value AS values")
    )


def median(column: Column | str) -> Column:
    """Return the exact median of a group no larger than one series, or null if it has no values.

    Sorting a short list is much faster than Spark's ``median``, which builds a hash map per group.
    """
    sorted_values = F.sort_array(F.collect_list(column))
    n = F.count(column).cast("int")
    return (
        F.get(sorted_values, F.shiftright(n - 1, 1))
        + F.get(sorted_values, F.shiftright(n, 1))
    ) / 2


def seasonal_medians(column: str) -> Column:
    """Aggregate the column into an array of medians by month of the year, January first."""
    return F.array(
        *(median(F.expr(f"if(month_no % 12 = {n}, {column}, NULL)")) for n in range(12))
    )


def filter_by_concept(df: DataFrame, catalog: DataFrame, concept: str) -> DataFrame:
    """Keep rows whose series is mapped to ``concept`` in the catalog."""
    return df.join(
        catalog.filter(F.col("concepto") == concept), "indicador", "left_semi"
    )


def primary_series_sql(catalog: str, concepts: Sequence[str]) -> str:
    return f"""
        SELECT economia, concepto, min(indicador) AS indicador
        FROM {catalog}
        WHERE economia IS NOT NULL AND concepto IN ({", ".join(f"'{c}'" for c in concepts)})
        GROUP BY economia, concepto
    """


def select_primary_series(catalog: DataFrame, *concepts: str) -> DataFrame:
    """Select the primary series for each economy and concept: the one whose name sorts first."""
    return run_sql(primary_series_sql("{catalog}", concepts), catalog=catalog)


def pivot_headline_series(
    facts: DataFrame, catalog: DataFrame, *concepts: str
) -> DataFrame:
    """Pivot usable primary series values to one row per economy and month, a column per concept."""
    pivot_columns = [
        F.max(F.when(F.col("concepto") == concept, F.col("valor"))).alias(
            HEADLINE_COLUMNS[concept]
        )
        for concept in concepts
    ]
    return (
        select_monthly_values(facts)
        .join(select_primary_series(catalog, *concepts), "indicador")
        # Each economy has one primary series per concept, and its windows can reuse this shuffle.
        .repartition("economia")
        .groupBy("economia", "month_no")
        .agg(*pivot_columns)
    )
