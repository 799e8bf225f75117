"""Analytical view queries over the fact table."""

from pyspark.sql import DataFrame, SparkSession

from monthline.queries.dates import REPORT_DAY
from monthline.sources.dataset import Dataset
from monthline.views import definitions
from monthline.views.definitions import evaluate_view
from monthline.views.publish import (
    ViewOptions,
    parquet_relation,
    publish,
    count_view_rows,
)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight named views and return the row count of each."""
    dataset = Dataset(spark, data_dir)
    tables = ("stored_facts", "series_catalog", "range_rules")
    relations = [parquet_relation(dataset.path(table)) for table in tables]
    return count_view_rows(
        spark, publish(spark, *relations, options=ViewOptions(today=REPORT_DAY))
    )


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension: every stored month label with its date attributes."""
    return evaluate_view(definitions.calendar, Dataset(spark, data_dir).facts)


def long_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facts in long format with typed date and year columns."""
    return evaluate_view(definitions.long_facts, Dataset(spark, data_dir).facts)


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four headline indicators into one row per economy and month."""
    dataset = Dataset(spark, data_dir)
    return evaluate_view(definitions.pivot, dataset.facts, catalog=dataset.catalog)


def annual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min, max, stddev, first and last value per series and year."""
    return evaluate_view(definitions.annual_stats, Dataset(spark, data_dir).facts)


def pair_with_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each economy's inflation and policy rate, with lags of one and three rows."""
    dataset = Dataset(spark, data_dir)
    return evaluate_view(
        definitions.pair_with_lags, dataset.facts, catalog=dataset.catalog
    )


def trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' monthly change, 12-row moving average and alerts for drops over 5%."""
    return evaluate_view(definitions.trend_alerts, Dataset(spark, data_dir).facts)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts whose values are outside their series' expected range."""
    dataset = Dataset(spark, data_dir)
    return evaluate_view(definitions.outliers, dataset.facts, rules=dataset.rules)


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' data coverage and the time since its last load."""
    return evaluate_view(
        definitions.load_freshness, Dataset(spark, data_dir).facts, today=REPORT_DAY
    )


def annual_stats_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual stats with labels sorted lexicographically, so a full year starts in April."""
    return evaluate_view(
        definitions.annual_stats, Dataset(spark, data_dir).facts, order="label"
    )


def pair_with_lags_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inflation and policy rate, with lags computed in lexicographic label order."""
    dataset = Dataset(spark, data_dir)
    return evaluate_view(
        definitions.pair_with_lags,
        dataset.facts,
        catalog=dataset.catalog,
        order="label",
    )


def load_freshness_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness view with each series' lexicographic min and max label."""
    facts_df = Dataset(spark, data_dir).facts
    return evaluate_view(
        definitions.load_freshness, facts_df, today=REPORT_DAY, order="label"
    )
