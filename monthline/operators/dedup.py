"""Deduplication by key.

All operators use aggregations, so duplicates of a frequently polled key are partially aggregated
across many tasks before the final merge. Large tables are scanned more than once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from monthline.functions.values import finite_or_null
from monthline.operators.lookup import is_hot_key
from monthline.schemas import FACT_KEY
from monthline.sizing import bounded_tasks, repartition_by_columns, estimate_task_count

BATCH_KEY = ["run_id", *FACT_KEY]


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], order_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key, with task sizes independent of the input file splits.

    Large tables are shuffled first and sorted once. Partitioning by series lets repeated names and
    titles compress. Hot series are partitioned by key instead. Only their hot keys are salted with
    ``order_col`` and aggregated in two stages, because the second stage has a fixed task count.
    """
    n_tasks = estimate_task_count(df)
    if n_tasks <= 1:
        return _aggregate_with_hash_prefix(df, key, *aggregates)
    series_col = "indicador" if "indicador" in key else key[0]
    with bounded_tasks(df):
        is_hot_series = is_hot_key(df, series_col)
        hot_df = df.filter(is_hot_series).withColumn("_key", F.xxhash64(*key))
        has_hot_key = is_hot_key(hot_df, "_key")
    parts = [
        repartition_by_columns(df.filter(~is_hot_series), n_tasks, series_col),
        repartition_by_columns(hot_df.filter(~has_hot_key), n_tasks, *key),
        repartition_by_columns(hot_df.filter(has_hot_key), n_tasks, *key, order_col),
    ]
    return reduce(
        DataFrame.union,
        (_aggregate_with_hash_prefix(part, key, *aggregates) for part in parts),
    )


def _aggregate_with_hash_prefix(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by a hash-prefixed key, so Spark's sort-based aggregate rarely compares strings."""
    hash_prefix = F.hash(*key[:-1] or key).alias("_lead")
    return df.groupBy(hash_prefix, *key).agg(*aggregates).drop("_lead")


def keep_first(
    df: DataFrame, key: Sequence[str], order_col: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key, plus ``aggregates`` over all its rows.

    Null keys compare as equal. Ties are broken arbitrarily.
    """
    value_cols = [
        name for name in df.columns if name not in {*key, order_col, *aggregates}
    ]
    if isinstance(df.schema[order_col].dataType, StructType):
        # Each aggregate buffers its own copy of the ordering value, so use one min_by for structs.
        first_values = [
            F.min_by(F.struct(*value_cols), order_col)[name] for name in value_cols
        ]
    else:
        first_values = [F.min_by(name, order_col) for name in value_cols]
    return _aggregate_by_key(
        df,
        key,
        order_col,
        F.min(order_col).alias(order_col),
        *(value.alias(name) for name, value in zip(value_cols, first_values)),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def deduplicate_batches(staged: DataFrame, order_col: str = "pos") -> DataFrame:
    """Keep each batch's first row per series and label, replacing NaN and infinity with null.

    ``n_copies`` and ``n_missing`` count each key's rows and missing values before deduplication,
    so metrics for the original batch can still be computed from the result.
    """
    return keep_first(
        staged.withColumn("valor", finite_or_null()),
        BATCH_KEY,
        order_col,
        n_copies=F.count("*"),
        n_missing=F.count_if(F.isnull("valor")),
    )


def get_latest_staged(
    staged: DataFrame, key: Sequence[str] = tuple(FACT_KEY)
) -> DataFrame:
    """Return each key's first row from the latest run that staged it."""
    return _aggregate_by_key(staged, key, "pos", _latest_row_agg(staged, key)).select(
        *key, "newest.*"
    )


def get_latest_staged_skewed(staged: DataFrame, key: Sequence[str]) -> DataFrame:
    """Variant of :func:`get_latest_staged` for rows known to belong to hot series."""
    repartitioned = repartition_by_columns(staged, estimate_task_count(staged), "pos")
    return _aggregate_with_hash_prefix(
        repartitioned, key, _latest_row_agg(staged, key)
    ).select(*key, "newest.*")


def _latest_row_agg(staged: DataFrame, key: Sequence[str]) -> Column:
    precedence = F.struct("run_id", F.bitwise_not("pos"))
    value_cols = [name for name in staged.columns if name not in key]
    return F.max_by(F.struct(*value_cols), precedence).alias("newest")


def find_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Return each batch's duplicate keys, with the kept row and dropped and conflicting counts."""
    value_counts = (
        staged.withColumn("valor", finite_or_null())
        .groupBy(*BATCH_KEY, "valor")
        .agg(F.min("pos").alias("pos"), F.count("*").alias("n"))
    )
    return (
        value_counts.groupBy(*BATCH_KEY)
        .agg(
            F.min("pos").alias("kept_pos"),
            F.min_by("valor", "pos").alias("kept_valor"),
            (F.sum("n") - 1).alias("n_dropped"),
            (F.sum("n") - F.min_by("n", "pos")).alias("n_conflicting"),
        )
        .filter("n_dropped > 0")
        .select("kept_pos", *BATCH_KEY, "kept_valor", "n_dropped", "n_conflicting")
    )
