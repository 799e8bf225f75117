"""Approximate aggregations with mergeable sketches, shuffling one sketch per task and group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.periods import year_of
from monthline.functions.values import DROP_THRESHOLD_PCT
from monthline.operators.ordered import HOT_GROUP_ROWS, running_aggregate
from monthline.operators.readings import usable_readings
from monthline.operators.series import (
    select_monthly_values,
    with_previous_and_pct_change,
)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Tracking this many series keeps the error of each row count within 0.1% of the total rows.
TRACKED_SERIES = 4_096


def _quantiles(column: str, percentiles: list[int]) -> list[Column]:
    """Build percentile aggregates named p01, p50, etc. Spark evaluates their shared sketch once."""
    sketch = F.percentile_approx(
        column, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return [
        sketch[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]


def estimate_reading_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th reading percentiles per series, as candidate range rules."""
    return (
        usable_readings(readings)
        .select("reading_id", "indicador", "valor")
        .distinct()
        .groupBy("indicador")
        .agg(F.count("*").alias("n_readings"), *_quantiles("valor", [1, 50, 99]))
    )


def estimate_change_quantiles(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate quantiles of monthly percent changes and count drops, per concept and year."""
    change_column = "variacion_pct_mom"
    return (
        with_previous_and_pct_change(select_monthly_values(facts))
        .filter(F.isnotnull(change_column))
        .join(catalog.filter(F.isnotnull("concepto")), "indicador")
        .groupBy("concepto", year_of().alias("anio"))
        .agg(
            F.count("*").alias("n_changes"),
            F.count_if(F.col(change_column) < DROP_THRESHOLD_PCT).alias("n_drops"),
            *_quantiles(change_column, [5, 50, 95]),
        )
    )


def estimate_batch_cardinality(
    staged: DataFrame, hot_rows: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Estimate distinct series and keys per batch, and cumulative distinct keys up to each run."""
    # Hashing reduces the composite key to one value and ensures that empty strings are counted.
    series_hash = F.when(F.isnotnull("indicador"), F.xxhash64("indicador"))
    key_hash = F.when(
        series_hash.isNotNull() & F.isnotnull("periodo"),
        F.xxhash64("indicador", "periodo"),
    )
    run_sketches = staged.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(series_hash, HLL_LOG_REGISTERS).alias("series"),
        F.hll_sketch_agg(key_hash, HLL_LOG_REGISTERS).alias("keys"),
    )
    run_sketches = run_sketches.withColumn("so_far", F.col("keys"))
    return running_aggregate(
        run_sketches, "so_far", F.hll_union_agg, [], ["run_id"], hot_rows
    ).select(
        "run_id",
        "n_rows",
        F.hll_sketch_estimate("series").alias("approx_series"),
        F.hll_sketch_estimate("keys").alias("approx_keys"),
        F.hll_sketch_estimate("so_far").alias("approx_keys_so_far"),
    )


def find_heavy_hitter_series(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find series with at least ``min_share`` of the staged rows and estimate their row counts.

    The cutoff is 75% of ``min_share``, so sketch error cannot cause false negatives.
    """
    cutoff = min_share * 0.75
    k = int(2 / cutoff)
    top_k = F.expr(f"approx_top_k(indicador, {k}, {max(TRACKED_SERIES, 10 * k)})")
    return (
        staged.filter(F.isnotnull("indicador"))
        .agg(top_k.alias("top"), F.count("*").alias("n_total"))
        .select(F.inline("top").alias("indicador", "approx_rows"), "n_total")
        .filter(F.col("approx_rows") >= F.col("n_total") * cutoff)
    )
