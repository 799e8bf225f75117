"""Streaming ingestion of the publisher's responses into an enriched fact table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.functions.periods import is_label, label_month
from monthline.operators.constraints import violates_constraint, first_violated_rule
from monthline.operators.enrich import DERIVED_COLUMNS, enrich
from monthline.operators.lookup import skew_aware_join, split_by_series
from monthline.operators.payloads import (
    explode_periods,
    parse_responses,
    repartition_documents,
)
from monthline.schemas import FACT_KEY
from monthline.sources.tables import ParquetTable, SeriesTable
from monthline.storage import checkpoint
from monthline.streaming.job import StreamJob, is_batch_committed

# The first and last response IDs of each key determine what a late response may overwrite.
STREAMED_FACTS: schemas.Columns = {
    **{name: dtype for name, dtype in schemas.FACTS.items() if name != "id"},
    "last_response_id": "bigint",
    "first_response_id": "bigint",
}
QUARANTINE: schemas.Columns = {
    "response_id": "bigint",
    "indicador": "string",
    "entry_pos": "int",
    "periodo": "string",
    "valor_texto": "string",
    "reason": "string",
}


@dataclass(frozen=True)
class IngestResponses(StreamJob):
    """Upserts the valid entries of every successful response for a ``catalog`` series.

    Each month takes its value from the latest response that contains it, and its title from the
    earliest. A micro-batch reads and rewrites only the partitions of its own series.
    """

    catalog: DataFrame

    def table(self) -> SeriesTable:
        return SeriesTable(self.spark, f"{self.folder}/facts", STREAMED_FACTS)

    def quarantine(self) -> ParquetTable:
        """Open the table of failed responses and entries with an invalid label or overlong text."""
        return ParquetTable(self.spark, f"{self.folder}/quarantine", QUARANTINE)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        quarantine = self.quarantine()
        catalog_responses = skew_aware_join(
            batch_df, self.catalog.select("indicador"), "response_id", "left_semi"
        )
        documents = checkpoint(
            parse_responses(repartition_documents(catalog_responses, "response_id"))
        )
        with side_jobs(self.spark) as submit:
            if not is_batch_committed(quarantine, batch_id):
                submit(
                    lambda: quarantine.commit(
                        _build_quarantine_rows(documents), batch_id=batch_id
                    )
                )
            if not is_batch_committed(table, batch_id):
                valid_documents = documents.filter("outcome = 'ok'")
                partitions = table.partitions_of(valid_documents)
                existing, unaffected = split_by_series(
                    table.read(partitions), valid_documents
                )
                table.commit(
                    _merge_updates(_extract_updates(valid_documents), existing),
                    partitions,
                    unaffected,
                    batch_id=batch_id,
                )

    def result(self) -> DataFrame:
        return self.table().read().drop("first_response_id")


def _build_quarantine_rows(documents: DataFrame) -> DataFrame:
    failed_responses = documents.filter("outcome != 'ok'").withColumnRenamed(
        "outcome", "reason"
    )
    reason = F.when(is_label(), first_violated_rule()).otherwise("invalid_label")
    invalid_rows = (
        explode_periods(documents)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
    )
    return schemas.conform(failed_responses, QUARANTINE).union(
        schemas.conform(invalid_rows, QUARANTINE)
    )


def _extract_updates(documents: DataFrame) -> DataFrame:
    """Extract a micro-batch's valid rows, deduplicated by key before the shuffle by series."""
    valid_rows = explode_periods(documents).filter(
        is_label() & F.isnotnull("valor") & ~violates_constraint()
    )
    response_id = F.col("response_id")
    audit_columns = {
        "first_response_id": response_id,
        "last_response_id": response_id,
        "fecha_carga": F.col("fetched_at"),
    }
    return _deduplicate_by_key(valid_rows.withColumns(audit_columns))


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Return one row per key, with the latest value and the earliest title.

    Within a response, the first entry for a label is kept. Existing rows have no ``entry_pos``.
    """
    precedence = F.struct("last_response_id", -F.col("entry_pos"))
    latest = F.struct("valor", "fecha_carga", "last_response_id")
    return (
        df.groupBy(*FACT_KEY)
        .agg(
            F.max_by(latest, precedence).alias("latest"),
            F.min(F.struct("first_response_id", "nombre_api")).alias("earliest"),
            F.min("entry_pos").alias("entry_pos"),
        )
        .select(*FACT_KEY, "latest.*", "earliest.*", "entry_pos")
    )


def _merge_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge the updates into the existing series and recompute the derived columns."""
    history = existing.drop(*DERIVED_COLUMNS)
    combined = updates.unionByName(history, allowMissingColumns=True).repartition(
        "indicador"
    )
    return enrich(_deduplicate_by_key(combined).withColumn("month_no", label_month()))
