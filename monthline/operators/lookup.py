"""Joins on skewed data, where one key, such as a series or economy, may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.operators.ordered import HOT_GROUP_ROWS
from monthline.operators.small import collect_values_if_small
from monthline.session import task_count
from monthline.storage import materialize


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    row_id: str,
    how: str = "inner",
    key: Sequence[str] = ("indicador",),
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot values of ``key[0]`` to avoid skew.

    Rows with a hot key are salted across all tasks by ``row_id``, and matching lookup rows are
    replicated per salt. Spark still broadcasts ``lookup`` if it is within the session's threshold.
    """
    is_hot = is_hot_key(df, key[0], skew_threshold) | F.isnull(key[0])
    n_salts = F.when(is_hot, task_count(df.sparkSession)).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(row_id), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def split_by_series(df: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, by whether their series is in ``series``.

    The names are materialized first, so Spark uses their actual size to decide on a broadcast. Above
    the threshold, both sides share one plain shuffle, in which adaptive execution splits hot series.
    """
    names = _materialize_series_names(series).withColumnRenamed("indicador", "_name")
    df = df.selectExpr("indicador", "* EXCEPT (indicador)")
    # With "=", Spark filters nulls out of one side only, and so scans and shuffles the rows twice.
    join_condition = F.col("indicador").eqNullSafe(F.col("_name"))
    return df.join(names, join_condition, "left_semi"), df.join(
        names, join_condition, "left_anti"
    )


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose series is in ``series``."""
    return df.join(_materialize_series_names(series), "indicador", "left_semi")


def _materialize_series_names(series: DataFrame) -> DataFrame:
    return materialize(series.select("indicador").dropna().distinct())


def is_hot_key(
    df: DataFrame, column: str, skew_threshold: int = HOT_GROUP_ROWS
) -> Column:
    """Flag keys with more than ``skew_threshold`` rows, raising it if too many qualify to collect.

    Keys are collected as hashes of their string form, since a struct cannot be a literal.
    """
    key_hash = F.xxhash64(F.col(column).cast("string"))
    key_counts = df.groupBy(column).count().select(key_hash.alias("code"), "count")
    while (
        hot_hashes := collect_values_if_small(
            key_counts.filter(F.col("count") > skew_threshold), "code"
        )
    ) is None:
        skew_threshold = 10 * max(skew_threshold, 1)
    return key_hash.isin(hot_hashes)
