"""Economic analysis of the stored series and of the daily and weekly readings."""

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import readings, sketches, timeseries
from monthline.queries.dates import REPORT_DAY
from monthline.sources.dataset import Dataset
from monthline.views import economies


def inflation_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead and lag correlations between each economy's inflation and policy rate."""
    data = Dataset(spark, data_dir)
    return economies.compute_inflation_rate_correlations(data.facts, data.catalog)


def real_policy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each economy's policy rate net of twelve-month inflation."""
    data = Dataset(spark, data_dir)
    return economies.compute_real_policy_rate(data.facts, data.catalog)


def economy_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latest headline values and stale and out-of-range series, one row per economy."""
    data = Dataset(spark, data_dir)
    return economies.build_dashboard(data.facts, data.catalog, data.rules, REPORT_DAY)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change and year-to-date mean for each month."""
    return timeseries.compute_year_over_year(Dataset(spark, data_dir).facts)


def drop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive drops in reserves, with their depth and recovery month."""
    data = Dataset(spark, data_dir)
    return timeseries.find_drop_episodes(data.facts, data.catalog)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the largest change for each concept and month."""
    data = Dataset(spark, data_dir)
    return timeseries.rank_top_movers(data.facts, data.catalog)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in the missing months of each series."""
    return timeseries.fill_gaps(Dataset(spark, data_dir).facts)


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the seasonal component from each series."""
    return timeseries.compute_seasonal_adjustment(Dataset(spark, data_dir).facts)


def reserves_in_local_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reserves reading to local currency at its as-of exchange rate."""
    data = Dataset(spark, data_dir)
    return readings.reserves_in_local_currency(data.readings, data.catalog)


def approx_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest range rules for daily and weekly series from approximate percentiles."""
    return sketches.estimate_reading_percentiles(Dataset(spark, data_dir).readings)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate change quantiles per concept and year to show how unusual a 5% drop is."""
    data = Dataset(spark, data_dir)
    return sketches.estimate_change_quantiles(data.facts, data.catalog)
