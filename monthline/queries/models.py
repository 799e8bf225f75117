"""Models fitted to the stored series."""

from pyspark.sql import DataFrame, SparkSession

from monthline.models import anomalies, comovement, forecast, smoothing
from monthline.models.drop_risk import drop_risk
from monthline.models.policy import rate_response
from monthline.models.seasonal_families import seasonal_families
from monthline.queries.dates import FORECAST_ORIGIN, RISK_TRAINED_THROUGH
from monthline.sources.dataset import Dataset


def clipped_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an expected range for each series from its history."""
    return smoothing.clipped_range_rules(Dataset(spark, data_dir).facts)


def smooth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' long-run trend without the lag of a trailing mean."""
    return smoothing.smooth_trend(Dataset(spark, data_dir).facts)


def exponential_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level, slope and one-step-ahead forecast for each month."""
    return smoothing.exponential_smoothing(Dataset(spark, data_dir).facts)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series that move together within each economy."""
    data = Dataset(spark, data_dir)
    return comovement.comovement_groups(data.facts, data.catalog)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a six-month forecast per series against holdout actuals and a naive baseline."""
    return forecast.forecast_backtest(Dataset(spark, data_dir).facts, FORECAST_ORIGIN)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each staged value by its deviation from the value its series' history predicts."""
    data = Dataset(spark, data_dir)
    return anomalies.anomaly_scores(data.facts, data.staged)


def rate_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each economy's policy rate from the previous month's rate and inflation."""
    data = Dataset(spark, data_dir)
    return rate_response(data.facts, data.catalog)


def drop_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk of a drop in reserves and the actual outcome per holdout month."""
    data = Dataset(spark, data_dir)
    return drop_risk(data.facts, data.catalog, RISK_TRAINED_THROUGH)


def seasonal_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into six clusters by the shape of their seasonal pattern."""
    return seasonal_families(Dataset(spark, data_dir).facts)
