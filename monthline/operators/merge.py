"""Upsert a batch into stored facts: match the keys first, then merge the rows in one shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.periods import SortOrder, label_month, order_column
from monthline.operators.constraints import violates_constraint
from monthline.operators.enrich import derived_columns
from monthline.operators.ordered import number_rows
from monthline.operators.series import filter_usable_rows
from monthline.schemas import FACT_KEY

# Row source tags. Within a key, rows sort in this order.
_HISTORY, _STORED, _NEW_ID, _BATCH = range(4)
# The calendar limits the valid labels per series. Each invalid label gets its own window partition.
_SERIES_KEY = ["indicador", "_invalid_label"]


def match_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each batch key with its stored ``id``, which is null for a new key.

    ``n_rows`` counts the key's rows in the batch, and ``n_unfit`` those that violate a constraint.
    """
    return (
        batch.groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(violates_constraint()).alias("n_unfit"),
        )
        .join(stored.select(*FACT_KEY, "id"), FACT_KEY, "left")
    )


def surrogate_ids(
    new_rows: DataFrame, last_id: int, order: SortOrder = "calendar"
) -> DataFrame:
    """Assign consecutive surrogate ids after ``last_id``, ordered by series and then month."""
    with_month = new_rows.withColumn("month_no", label_month())
    numbered = number_rows(
        with_month, ["indicador", order_column(order), "periodo"], "id"
    )
    return numbered.withColumn("id", F.col("id") + last_id).drop("month_no")


def merge_rows(
    batch: DataFrame,
    new_ids: DataFrame,
    stored: DataFrame,
    counter_cols: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Upsert the batch into ``stored``. Each batch key must be in ``stored`` or in ``new_ids``.

    A matched row keeps its id and title, sums its ``counter_cols`` and takes every other column from
    the batch, including nulls. Given ``history``, the rest of the table, the batch's derived columns
    are computed from the merged series, so incremental loads give the same result as a single load.
    """
    sources = {_STORED: stored, _NEW_ID: new_ids, _BATCH: batch}
    if history is not None:
        sources[_HISTORY] = filter_usable_rows(history).select(*FACT_KEY, "valor")

    # Every batch row directly follows either the row that it replaces or its new id.
    window = Window.partitionBy(*_SERIES_KEY).orderBy("month_no", "_source")
    in_batch = F.col("_source") == _BATCH
    is_match = in_batch & (F.lag("_source").over(window) == _STORED)
    on_match = {"nombre_api": F.lag("nombre_api").over(window)}
    on_match |= {name: F.lag(name).over(window) + F.col(name) for name in counter_cols}
    columns = {
        name: F.when(is_match, value).otherwise(F.col(name))
        for name, value in on_match.items()
    }
    columns["id"] = F.when(in_batch, F.lag("id").over(window)).otherwise(F.col("id"))
    columns["_replaced"] = F.lead("_source").over(window).eqNullSafe(_BATCH)
    merged = _union_sources(sources).withColumns(columns).filter("NOT _replaced")

    if history is not None:
        merged = _with_derived(merged)
    return merged.filter(F.col("_source") != _HISTORY).select(*stored.columns)


def _union_sources(sources: dict[int, DataFrame]) -> DataFrame:
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.withColumn("_source", F.lit(source)) for source, df in sources.items()),
    )
    invalid_label = F.when(F.isnull("month_no"), F.col("periodo"))
    return combined.withColumn("month_no", label_month()).withColumn(
        "_invalid_label", invalid_label
    )


def _with_derived(merged: DataFrame) -> DataFrame:
    """Compute the derived columns for batch rows, leaving the other rows unchanged."""
    window = Window.partitionBy(*_SERIES_KEY, F.isnull("valor")).orderBy("month_no")
    not_in_batch = F.col("_source") != _BATCH
    return merged.withColumns(
        {
            name: F.when(not_in_batch, F.col(name)).when(
                F.isnotnull("month_no"), computed
            )
            for name, computed in derived_columns(window).items()
        }
    )
