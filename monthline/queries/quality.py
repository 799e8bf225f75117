"""Data quality checks on staged batches, and the run report tables."""

from pyspark.sql import DataFrame, SparkSession

from monthline import schemas
from monthline.operators import constraints, dedup, quality, reports, validation
from monthline.plans.backlog import log_runs
from monthline.sources.dataset import Dataset
from monthline.storage import new_work_folder


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-load validation, write the findings and return the rows that pass."""
    valid_df, _ = _run_validation(Dataset(spark, data_dir))
    return valid_df.select(*schemas.STAGED_ROWS, "is_outlier")


def validation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved validation findings: critical errors, warnings and per-series metrics."""
    _, findings = _run_validation(Dataset(spark, data_dir))
    return findings.drop("message")


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact table constraint violations in each batch."""
    return constraints.constraint_violations(Dataset(spark, data_dir).staged)


def check_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the nulls in each batch's critical columns against the threshold."""
    return quality.check_nulls(Dataset(spark, data_dir).staged)


def check_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each batch and flag those with conflicting values."""
    return dedup.find_duplicate_keys(Dataset(spark, data_dir).staged)


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch against every range rule."""
    data = Dataset(spark, data_dir)
    return quality.check_ranges(data.staged, data.rules)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log table, with one record per past run."""
    data = Dataset(spark, data_dir)
    return log_runs(
        spark, new_work_folder(spark, "run-log"), data.runs, data.staged, data.rules
    )


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, outlier count, min, max and mean for each catalog series."""
    data = Dataset(spark, data_dir)
    return reports.compute_catalog_stats(data.staged, data.catalog, data.rules)


def outlier_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the out-of-range values and their months for each series."""
    data = Dataset(spark, data_dir)
    return reports.list_outliers(data.staged, data.rules)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report checklist of structure, null, duplicate and range checks."""
    data = Dataset(spark, data_dir)
    return reports.build_checklist(data.runs, data.staged, data.rules)


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's row and series counts, or the reason the input is unusable."""
    return validation.check_structure(_read_raw_staged(Dataset(spark, data_dir)))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch by series and label, keeping the first row and a count of copies."""
    deduplicated = dedup.deduplicate_batches(Dataset(spark, data_dir).staged)
    return deduplicated.select(*schemas.STAGED_ROWS, "n_copies")


def missing_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, find the series that have a range rule but no rows."""
    data = Dataset(spark, data_dir)
    staged_series = data.staged.select("run_id", "indicador").distinct()
    return quality.find_missing_series(
        staged_series, data.rules, data.staged.select("run_id").distinct()
    )


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max and mean per batch and series, including uncatalogued series."""
    metrics = quality.compute_series_metrics(
        quality.deduplicate_and_flag_rows(Dataset(spark, data_dir).staged)
    )
    return metrics.select(
        "run_id", "indicador", "n_rows", "minimo", "maximo", "promedio"
    )


def _run_validation(data: Dataset) -> tuple[DataFrame, DataFrame]:
    result = validation.validate(_read_raw_staged(data), data.rules)
    return result.rows, result.write_findings(new_work_folder(data.spark, "findings"))


def _read_raw_staged(data: Dataset) -> DataFrame:
    """Read staged rows without an explicit schema, which would mask missing columns as nulls."""
    return data.spark.read.parquet(data.path("staged_rows"))
