"""Run log and report tables written by each load."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline import schemas
from monthline.operators.reports import build_checklist_from_counts
from monthline.operators.validation import FINDINGS
from monthline.storage import Location, write_and_read

RUN_COUNTS = (
    "n_planned",
    "n_failed",
    "n_received",
    "n_duplicates",
    "n_rows",
    "n_series",
    "n_outliers",
    "n_loaded",
    "duration_s",
)

REPORT_TABLES: dict[str, schemas.Columns] = {
    "run_log": {
        "started_at": "timestamp_ntz",
        "modo": "string",
        "estado": "string",
        **dict.fromkeys(RUN_COUNTS, "bigint"),
    },
    "marks": {
        "indicador": "string",
        "codigo": "string",
        "ultimo_periodo": "string",
        "first_month": "int",
        "last_month": "int",
        "decision": "string",
        "request_path": "string",
    },
    "series": {
        "indicador": "string",
        "ultimo_periodo": "string",
        "outcome": "string",
        "n_received": "bigint",
        "registros": "bigint",
        "outliers": "bigint",
        "minimo": "double",
        "maximo": "double",
        "promedio": "double",
    },
    "checklist": {
        "check_name": "string",
        "ok": "boolean",
        "n": "bigint",
        "message": "string",
    },
    "errors": {"indicador": "string", "error": "string"},
    "quarantine": {
        "indicador": "string",
        "entry_pos": "int",
        "periodo": "string",
        "valor_texto": "string",
        "reason": "string",
    },
    "outliers": {
        "indicador": "string",
        "pos": "bigint",
        "periodo": "string",
        "valor": "double",
    },
    "findings": {name: dtype for name, dtype in FINDINGS.items() if name != "run_id"},
}


@dataclass
class RunRecord:
    """One row of the run log. ``estado`` is SUCCESS, PARTIAL or FAILED."""

    run_id: int
    started_at: datetime
    modo: str
    estado: str = "FAILED"
    n_planned: int = 0
    n_failed: int = 0
    n_received: int = 0
    n_duplicates: int = 0
    n_rows: int = 0
    n_series: int = 0
    n_outliers: int = 0
    n_loaded: int = 0
    duration_s: int = 0


@dataclass(frozen=True)
class Reports:
    """Reads and writes the ``REPORT_TABLES`` under a folder, each partitioned by ``run_id``."""

    spark: SparkSession
    folder: str

    def _path(self, table: str, run_id: int) -> str:
        return f"{self.folder}/{table}/run_id={run_id}"

    def save(self, table: str, run_id: int, df: DataFrame) -> DataFrame:
        """Write a run's partition of a report table and read it back."""
        conformed = schemas.conform(df, REPORT_TABLES[table])
        return write_and_read(conformed, self._path(table, run_id))

    def save_series(self, record: RunRecord, series: DataFrame) -> None:
        """Write one row per catalog series from the run's results, which may be incomplete.

        The outcome is 'fetched', 'failed', 'up_to_date', 'invalid_mark' or 'not_planned'. Counts
        default to 0 for a series without rows, but stay null if the whole batch is empty.
        """
        conformed = schemas.conform(
            series, REPORT_TABLES["series"] | {"decision": "string"}
        )
        outcome = (
            F.when(F.col("outcome") == "ok", "fetched")
            .when(F.col("decision") == "fetch", "failed")
            .otherwise(F.coalesce("decision", F.lit("not_planned")))
        )
        filled = (
            conformed.fillna(0, ["registros", "outliers"])
            if record.n_rows
            else conformed
        )
        self.save("series", record.run_id, filled.withColumn("outcome", outcome))

    def save_checklist(self, record: RunRecord) -> None:
        """Write the batch's four check results. Null values are always filtered out upstream."""
        counts = {
            "run_id": record.run_id,
            "n_series": record.n_series,
            "estructura": record.n_rows,
            "nulos": 0,
            "duplicados": record.n_duplicates,
            "rangos": record.n_outliers,
        }
        self.save(
            "checklist", record.run_id, build_checklist_from_counts(self._row(counts))
        )

    def _row(self, values: dict) -> DataFrame:
        literals = [F.lit(value).alias(name) for name, value in values.items()]
        return self.spark.range(1, numPartitions=1).select(*literals)

    def _append_row(self, table: str, run_id: int, values: dict) -> None:
        row_df = self._row({name: str(value) for name, value in values.items()})
        conformed = schemas.conform(row_df, REPORT_TABLES[table])
        conformed.write.mode("append").parquet(self._path(table, run_id))

    def save_error(self, run_id: int, phase: str, message: str) -> None:
        """Append a run-level failure to the errors table."""
        self._append_row("errors", run_id, {"error": f"[{phase}] {message}"})

    def save_record(self, record: RunRecord) -> None:
        """Append the run record to the run log."""
        self._append_row("run_log", record.run_id, asdict(record))

    def read(self, table: str) -> DataFrame:
        """Read a report table across all runs."""
        columns = {"run_id": "bigint"} | REPORT_TABLES[table]
        path = f"{self.folder}/{table}"
        if not Location(self.spark, path).exists():
            return schemas.empty_dataframe(self.spark, columns)
        return (
            self.spark.read.schema(schemas.to_ddl(columns))
            .parquet(path)
            .select(*columns)
        )
