"""Batch data quality metrics: nulls, duplicates, ranges and table constraints.

Every function accepts multiple batches at once, identified by ``run_id``. Rows are aggregated
per key, then per series, then per batch, so no step sends a large batch to a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline.functions.values import finite_or_null, is_outlier
from monthline.operators.constraints import violates_constraint
from monthline.operators.dedup import deduplicate_batches
from monthline.operators.small import cross_join_runs
from monthline.storage import materialize

# A batch is rejected if more than this percentage of a critical column is null.
NULL_LIMIT_PCT = 10
CRITICAL_COLUMNS = ("indicador", "periodo", "valor")
NULL_COUNTS = [f"n_null_{name}" for name in CRITICAL_COLUMNS]


def null_counts() -> list[Column]:
    """Return aggregates for the row count and each critical column's nulls. NaN counts as null."""
    columns = [
        finite_or_null(name) if name == "valor" else F.col(name)
        for name in CRITICAL_COLUMNS
    ]
    null_aggs = [
        F.count_if(column.isNull()).alias(name)
        for column, name in zip(columns, NULL_COUNTS)
    ]
    return [F.count("*").alias("n_rows"), *null_aggs]


def null_severity(n_null: Column, n_rows: Column) -> Column:
    """Return 'critical' above the null limit, 'warning' for any nulls within it, else 'ok'."""
    over_limit = n_null * 100 > n_rows * NULL_LIMIT_PCT
    return F.when(over_limit, "critical").when(n_null > 0, "warning").otherwise("ok")


def check_nulls(staged: DataFrame) -> DataFrame:
    """Return the null count and severity per batch and critical column, before deduplication."""
    count_cols = [
        F.col(count).alias(name) for count, name in zip(NULL_COUNTS, CRITICAL_COLUMNS)
    ]
    n_null, n_rows = F.col("n_null"), F.col("n_rows")
    return (
        staged.groupBy("run_id")
        .agg(*null_counts())
        .unpivot(["run_id", "n_rows"], count_cols, "column_name", "n_null")
        .select(
            "run_id",
            "column_name",
            "n_rows",
            "n_null",
            (n_null / n_rows * 100).alias("pct_null"),
            null_severity(n_null, n_rows).alias("severity"),
        )
    )


def flag_outliers(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_outlier``. Rules grow with the catalog, so Spark picks the join strategy by size."""
    flagged = df.join(rules, "indicador", "left").withColumn("is_outlier", is_outlier())
    return flagged.drop("limite_inferior", "limite_superior")


def deduplicate_and_flag_rows(
    staged: DataFrame, rules: DataFrame | None = None, position_col: str = "pos"
) -> DataFrame:
    """Keep each batch's first row per key, flagging outliers and constraint violations."""
    deduplicated = deduplicate_batches(
        staged.withColumn("is_unfit", violates_constraint()), position_col
    )
    if rules is None:
        return deduplicated.withColumn("is_outlier", F.lit(False))
    return flag_outliers(deduplicated, rules)


def compute_series_metrics(flagged: DataFrame) -> DataFrame:
    """Compute counts, min, max and mean per batch and series."""
    return flagged.groupBy("run_id", "indicador").agg(
        F.sum("n_copies").alias("n_staged"),
        F.expr("sum(if(periodo IS NULL, n_copies, 0))").alias("n_null_periodo"),
        F.sum("n_missing").alias("n_null_valor"),
        F.count("*").alias("n_rows"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.count_if("is_unfit").alias("n_unfit"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
        F.avg("valor").alias("promedio"),
    )


def compute_batch_metrics(series_metrics: DataFrame) -> DataFrame:
    """Compute totals per batch, and the ``failed_phase`` at which its load would fail, if any.

    Nulls are counted before deduplication; ranges and table constraints are checked after.
    """
    sum_cols = [
        "n_staged",
        "n_null_periodo",
        "n_null_valor",
        "n_rows",
        "n_outliers",
        "n_unfit",
    ]
    totals = series_metrics.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.expr("sum(if(indicador IS NULL, n_staged, 0))").alias("n_null_indicador"),
        F.count("indicador").alias("n_series"),
    )
    too_many_nulls = (
        null_severity(F.greatest(*NULL_COUNTS), F.col("n_staged")) == "critical"
    )
    failed_phase = F.when(too_many_nulls, "validation").when(
        F.col("n_unfit") > 0, "load"
    )
    return totals.withColumn("failed_phase", failed_phase)


def find_missing_series(
    series: DataFrame, rules: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return, for each run, the series that have a rule but no row in its batch."""
    expected = cross_join_runs(rules.select("indicador"), runs.select("run_id"))
    return expected.join(series, ["run_id", "indicador"], "left_anti")


def check_ranges(staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Check every batch against every rule, reporting row counts, outliers and missing series."""
    metrics = compute_series_metrics(deduplicate_and_flag_rows(staged, rules))
    series_counts = materialize(
        metrics.select("run_id", "indicador", "n_rows", "n_outliers")
    )
    run_totals = series_counts.groupBy("run_id").agg(
        F.sum("n_outliers").alias("run_outliers")
    )
    status = F.when(F.col("n_rows") == 0, "absent").when(
        F.col("n_outliers") > 0, "outliers"
    )
    return (
        cross_join_runs(rules.select("indicador"), run_totals)
        .join(series_counts, ["run_id", "indicador"], "left")
        .fillna(0, ["n_rows", "n_outliers"])
        .withColumn("status", status.otherwise("ok"))
        .select("run_id", "indicador", "n_rows", "n_outliers", "status", "run_outliers")
    )
