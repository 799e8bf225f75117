"""Audits of the source, the fact table and their history."""

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import audits, history, readings, sketches, typos, upkeep
from monthline.plans.extract import reconcile
from monthline.sources.dataset import Dataset
from monthline.sources.publisher import ArchiveSource


def reconcile_source_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the publisher's latest values and the fact table."""
    data = Dataset(spark, data_dir)
    return reconcile(data.catalog, ArchiveSource(data.responses), data.facts)


def label_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far lexicographic label order deviates from calendar order for each series."""
    return audits.label_order_errors(Dataset(spark, data_dir).facts)


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of failed fetches for each series."""
    return audits.fetch_outages(Dataset(spark, data_dir).responses)


def duplicate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are stored under more than one name."""
    return audits.duplicate_series(Dataset(spark, data_dir).facts)


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fact table coverage and quality by concept and year, with subtotals."""
    data = Dataset(spark, data_dir)
    return audits.coverage(data.facts, data.catalog, data.rules)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full value history for each series and month."""
    data = Dataset(spark, data_dir)
    return history.revision_history(data.facts, data.staged)


def revision_ripple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose derived columns would change if the staged backlog were applied."""
    data = Dataset(spark, data_dir)
    return history.revision_impact(data.facts, data.staged)


def facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest month and value as of the start of each run."""
    data = Dataset(spark, data_dir)
    return history.facts_as_of(data.runs, data.facts, data.staged)


def approx_batch_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and keys per batch, and the cumulative distinct key count."""
    return sketches.estimate_batch_cardinality(Dataset(spark, data_dir).staged)


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter series in the staging table, with estimated row counts."""
    return sketches.find_heavy_hitter_series(Dataset(spark, data_dir).staged)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged spelling variants of catalog names that would create a new series."""
    data = Dataset(spark, data_dir)
    return typos.find_name_variants(data.staged, data.catalog)


def decimal_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values with a likely decimal shift error and suggest corrections."""
    return typos.find_decimal_shift_errors(Dataset(spark, data_dir).facts)


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revision frequency and magnitude per series to show which need full reloads."""
    data = Dataset(spark, data_dir)
    return history.revision_profile(data.facts, data.staged)


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from month end to first delivery per series, to help schedule polling."""
    data = Dataset(spark, data_dir)
    return history.publication_lag(data.facts, data.staged, data.runs)


def label_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for invalid stored labels and flag conflicts with existing keys."""
    return typos.suggest_label_repairs(Dataset(spark, data_dir).facts)


def readings_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored monthly value with that month's daily or weekly readings."""
    data = Dataset(spark, data_dir)
    return readings.against_stored(data.readings, data.facts)


def rule_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for range rules that are missing, inverted, unused or outdated."""
    data = Dataset(spark, data_dir)
    return upkeep.check_rule_health(data.facts, data.rules)


def catalog_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog entries that are duplicated, incomplete, never loaded or missing."""
    data = Dataset(spark, data_dir)
    return upkeep.find_catalog_issues(data.catalog, data.responses, data.facts)
