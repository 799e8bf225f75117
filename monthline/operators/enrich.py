"""The fact table's two derived columns: the percent change and the three-row moving average.

Both use row-based windows, so the previous row may be more than one month earlier.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthline.functions.periods import SortOrder, label_month, order_column
from monthline.functions.values import is_finite, ratio_pct_change
from monthline.operators.series import filter_valid_labels
from monthline.schemas import FACT_KEY

MOVING_MEAN_ROWS = 3
DERIVED_COLUMNS = ("variacion_pct", "media_movil_3m")


def pct_change(window: WindowSpec, value_col: str = "valor") -> Column:
    """Percent change from the previous row; null on the first row and after a zero."""
    return ratio_pct_change(value_col, F.lag(value_col).over(window))


def moving_average(
    window: WindowSpec, n_rows: int = MOVING_MEAN_ROWS, value_col: str = "valor"
) -> Column:
    """Trailing average over ``n_rows`` rows, including the current one; fewer at a series' start."""
    return F.avg(value_col).over(window.rowsBetween(1 - n_rows, 0))


def derived_columns(window: WindowSpec) -> dict[str, Column]:
    return dict(zip(DERIVED_COLUMNS, (pct_change(window), moving_average(window))))


def enrich(df: DataFrame, order: Sequence[str] = ("month_no",)) -> DataFrame:
    """Add the derived columns to usable rows, partitioned by series."""
    return df.withColumns(
        derived_columns(Window.partitionBy("indicador").orderBy(*order))
    )


def enrich_where(
    df: DataFrame, condition: Column, row_id: str, group: str, order: Sequence[str]
) -> DataFrame:
    """Compute the derived columns over rows matching ``condition``; excluded rows get nulls.

    Each excluded row gets its own window partition, which avoids skew and lets the input be
    read only once.
    """
    window = Window.partitionBy(group, "_apart").orderBy(*order)
    derived = {
        name: F.when(F.isnull("_apart"), column)
        for name, column in derived_columns(window).items()
    }
    excluded_row_id = F.when(~condition, F.col(row_id))
    return df.withColumn("_apart", excluded_row_id).withColumns(derived).drop("_apart")


def enrich_facts(facts: DataFrame, order: SortOrder = "calendar") -> DataFrame:
    """Return every stored row, with the derived columns computed over its series' usable rows."""
    df = facts.withColumn("month_no", label_month())
    is_usable = F.isnotnull("month_no") & is_finite()
    enriched = enrich_where(
        df, is_usable, "periodo", "indicador", [order_column(order)]
    )
    return enriched.drop("month_no")


def series_tails(facts: DataFrame) -> DataFrame:
    """Return the rows needed to extend each series: its last month and its last few values.

    The last month may have no value. Every task discards its other rows before the shuffle.
    """
    df = filter_valid_labels(facts).withColumn("has_value", is_finite())
    latest_first = Window.partitionBy("indicador", "has_value").orderBy(
        F.desc("month_no")
    )
    ranked = df.withColumn("age", F.row_number().over(latest_first))
    return ranked.filter(F.col("age") < MOVING_MEAN_ROWS).select(*FACT_KEY, "valor")


def enrich_batch(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the derived columns that the batch's rows will have once merged into ``facts``."""
    history = facts.select(*FACT_KEY, "valor").join(batch, FACT_KEY, "left_anti")
    combined = batch.withColumn("_in_batch", F.lit(True)).unionByName(
        history, allowMissingColumns=True
    )
    return enrich_facts(combined).filter("_in_batch").drop("_in_batch")
