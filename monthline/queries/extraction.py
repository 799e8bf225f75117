"""Extraction queries: request planning, fetching, flattening and parsing."""

from pyspark.sql import DataFrame, SparkSession

from monthline.operators import payloads, readings, requests, series
from monthline.plans.extract import extract_documents
from monthline.sources.dataset import Dataset
from monthline.sources.publisher import FolderSource
from monthline.storage import new_work_folder


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' last stored month and the start month of its next incremental load."""
    data = Dataset(spark, data_dir)
    return requests.compute_high_water_marks(data.facts, data.catalog)


def extract_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the requests for each past run's options against the current fact table."""
    data = Dataset(spark, data_dir)
    return requests.plan_runs(data.runs, data.catalog, data.facts)


def gap_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan requests to backfill the missing month ranges of each catalog series."""
    data = Dataset(spark, data_dir)
    return requests.plan_gap_refetch(data.catalog, data.facts)


def extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each series' document from a folder source and return the outcomes."""
    data = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "extract")
    source = FolderSource(f"{folder}/source").land(data.responses)
    return payloads.extraction_outcomes(
        extract_documents(source, data.catalog, f"{folder}/out")
    )


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived responses to one row per entry, with its value or the reason it is null."""
    return payloads.flatten_responses(Dataset(spark, data_dir).responses)


def transform_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert archived documents to clean long-format rows with percent change and moving mean."""
    return payloads.transform_responses(Dataset(spark, data_dir).responses)


def parse_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each staged label into year, month and date, or return its rejection reason."""
    return series.parse_labels(Dataset(spark, data_dir).staged.select("pos", "periodo"))


def readings_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily and weekly readings to monthly rows with period labels."""
    return readings.to_monthly(Dataset(spark, data_dir).readings)


def high_water_marks_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' high-water mark and resume month using lexicographic label order."""
    data = Dataset(spark, data_dir)
    return requests.compute_high_water_marks(data.facts, data.catalog, order="label")


def transform_batch_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean long-format rows with derived columns computed in lexicographic label order."""
    return payloads.transform_responses(
        Dataset(spark, data_dir).responses, order="label"
    )


def extracted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived fetches (total, successful) and entries (received, usable) per series."""
    return payloads.extracted_counts(Dataset(spark, data_dir).responses)
