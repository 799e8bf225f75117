"""Read corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from monthline.sources.dataset import Dataset

COLUMNS = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "benchmark": ["item_id", "text"],
    "embeddings": ["vec_id", "embedding"],
    "pages": ["page_id", "url", "html"],
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and select the columns listed in ``COLUMNS``."""
    return spark.read.parquet(Dataset(spark, data_dir).path(name)).select(COLUMNS[name])
