"""Read the input tables in a data directory using their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from monthline import schemas


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as a ``<name>.parquet`` file or subdirectory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, columns: schemas.Columns) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(self.path(table))

    @property
    def catalog(self) -> DataFrame:
        """The series to load, with their economy and concept."""
        return self._read("series_catalog", schemas.SERIES_CATALOG)

    @property
    def rules(self) -> DataFrame:
        """The expected minimum and maximum value of each series."""
        return self._read("range_rules", schemas.RANGE_RULES)

    @property
    def runs(self) -> DataFrame:
        """The timestamps and options of past load runs."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    @property
    def responses(self) -> DataFrame:
        """All raw API responses from the publisher."""
        return self._read("api_responses", schemas.API_RESPONSES)

    @property
    def staged(self) -> DataFrame:
        """Typed rows awaiting validation; each ``run_id`` identifies a batch."""
        return self._read("staged_rows", schemas.STAGED_ROWS)

    @property
    def facts(self) -> DataFrame:
        """The fact table. The two derived columns are null for files with the legacy schema."""
        return self._read("stored_facts", schemas.FACTS)

    @property
    def readings(self) -> DataFrame:
        """Daily and weekly readings, with at-least-once delivery."""
        return self._read("dated_readings", schemas.DATED_READINGS)
