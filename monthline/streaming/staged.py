"""Streaming jobs that consume staged rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthline import schemas
from monthline.functions.periods import (
    label_month,
    month_after_watermark,
    month_label,
    format_request_month,
)
from monthline.functions.values import finite_or_null, is_finite
from monthline.operators import quality
from monthline.operators.dedup import BATCH_KEY, keep_first
from monthline.operators.history import overlay_staged, staged_values
from monthline.operators.series import select_monthly_values
from monthline.operators.timeseries import detect_drop_alerts
from monthline.sources.tables import ParquetTable, SeriesTable, year_partition
from monthline.storage import materialize
from monthline.streaming.job import AggregateJob, StreamJob, is_batch_committed

RUN_BUCKETS = 1_024


class DeduplicateKeepFirst(StreamJob):
    """Keeps each run's first row per series and label, and counts the duplicates dropped.

    Streaming state would be as large as the result, so the table itself serves as the state. It
    is partitioned by run, and a micro-batch rewrites only the partitions of its own runs.
    """

    def table(self) -> ParquetTable:
        columns = schemas.STAGED_ROWS | {"n_dropped": "bigint"}
        run_bucket = F.pmod("run_id", F.lit(RUN_BUCKETS))
        return ParquetTable(
            self.spark, f"{self.folder}/first_rows", columns, run_bucket
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table()
        if is_batch_committed(table, batch_id):
            return
        partitions = table.partitions_of(batch_df)
        new_rows = batch_df.withColumns(
            {"valor": finite_or_null(), "n_dropped": F.lit(0)}
        )
        combined = table.read(partitions).unionByName(
            schemas.conform(new_rows, table.columns)
        )
        n_dropped = F.sum(F.col("n_dropped") + 1) - 1
        with table.bounded_tasks():
            deduplicated = keep_first(combined, BATCH_KEY, "pos", n_dropped=n_dropped)
            table.commit(deduplicated, partitions, batch_id=batch_id)


class SeriesFreshness(AggregateJob):
    """Tracks each series' row count, last load, latest month and value, and next month to fetch."""

    key = ["indicador"]

    def table(self) -> ParquetTable:
        columns = {
            "indicador": "string",
            "n_rows": "bigint",
            "ultima_carga": "timestamp_ntz",
            "ultimo_periodo": "string",
            "ultimo_valor": "double",
            "next_start": "string",
        }
        return SeriesTable(self.spark, f"{self.folder}/marks", columns)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        candidate = F.when(
            F.isnotnull("month_no"), F.struct("month_no", "pos", "valor")
        )
        return (
            stream.filter(F.isnotnull("indicador"))
            .withColumn("month_no", F.when(is_finite(), label_month()))
            .groupBy("indicador")
            .agg(
                F.count("*").alias("n_rows"),
                F.max("fecha_carga").alias("ultima_carga"),
                F.max(candidate).alias("newest"),
            )
            .select(
                "indicador",
                "n_rows",
                "ultima_carga",
                month_label("newest.month_no").alias("ultimo_periodo"),
                F.col("newest.valor").alias("ultimo_valor"),
                format_request_month(month_after_watermark("newest.month_no")).alias(
                    "next_start"
                ),
            )
        )


@dataclass(frozen=True)
class NullRates(AggregateJob):
    """Tracks null counts and severity for critical columns over sliding windows of staging time."""

    length: str = "1 hour"
    slide: str = "15 minutes"

    key = ["window_start"]

    def table(self) -> ParquetTable:
        count_columns = dict.fromkeys(["n_rows", *quality.NULL_COUNTS], "bigint")
        columns = {
            "window_start": "timestamp_ntz",
            **count_columns,
            "severity": "string",
        }
        path = f"{self.folder}/windows"
        return ParquetTable(
            self.spark, path, columns, year_partition(F.year("window_start"))
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        severity = quality.null_severity(
            F.greatest(*quality.NULL_COUNTS), F.col("n_rows")
        )
        return (
            stream.groupBy(F.window("fecha_carga", self.length, self.slide))
            .agg(*quality.null_counts())
            .withColumns({"window_start": F.col("window.start"), "severity": severity})
            .drop("window")
        )


@dataclass(frozen=True)
class DropAlerts(StreamJob):
    """Maintains active alerts on significant drops as staged values are merged with ``facts``.

    An overlay table holds the current value of each month; ``facts`` is read once to initialize
    it. All alerts are recomputed for the series in a micro-batch, which adds new alerts and removes
    outdated ones. A micro-batch can safely be replayed after either write.
    """

    facts: DataFrame

    def overlay(self) -> SeriesTable:
        columns = {
            "indicador": "string",
            "month_no": "int",
            "valor": "double",
            "run_id": "bigint",
            "pos": "bigint",
        }
        return SeriesTable(self.spark, f"{self.folder}/values", columns)

    def table(self) -> SeriesTable:
        columns = {
            "indicador": "string",
            "periodo": "string",
            "valor": "double",
            "periodo_previous": "string",
            "valor_previous": "double",
            "variacion_pct_mom": "double",
        }
        return SeriesTable(self.spark, f"{self.folder}/alerts", columns)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.merge)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        overlay, table = self.overlay(), self.table()
        with overlay.bounded_tasks(*([] if overlay.exists else [self.facts])):
            updates = materialize(staged_values(batch_df))
            affected_series = materialize(updates.select("indicador").distinct())
            if overlay.exists:
                partitions = overlay.partitions_of(affected_series)
                overlay.commit(
                    overlay_staged(overlay.read(partitions), updates), partitions
                )
            else:
                existing = select_monthly_values(self.facts)
                overlay.commit(
                    overlay_staged(existing, updates), n_added=self.facts.count()
                )

            if table.exists:
                values = overlay.read(overlay.partitions_of(affected_series))
                alerts = detect_drop_alerts(
                    values.join(affected_series, "indicador", "left_semi")
                )
                table.replace(
                    alerts, ["indicador"], scope=affected_series, batch_id=batch_id
                )
            else:
                table.commit(detect_drop_alerts(overlay.read()), batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the active alerts. Before the first micro-batch, compute them from ``facts``."""
        table = self.table()
        return (
            table.read()
            if table.exists
            else detect_drop_alerts(select_monthly_values(self.facts))
        )
