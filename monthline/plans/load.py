"""Load pipeline: plan, extract, validate, enrich, upsert and report."""

import logging
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline import schemas
from monthline.concurrency import SubmitFn, side_jobs
from monthline.functions.periods import (
    DEFAULT_END,
    DEFAULT_START,
    SortOrder,
    label_rejection_reason,
    label_month_sql,
    parse_month_option,
    order_column,
    to_timestamp_ntz,
)
from monthline.operators import requests
from monthline.operators.enrich import enrich
from monthline.operators.payloads import (
    explode_periods,
    parse_responses,
    repartition_documents,
)
from monthline.operators.validation import validate
from monthline.plans.report import Reports, RunRecord
from monthline.session import changed_settings, task_count
from monthline.sources.database import DatabaseFactTable
from monthline.sources.facts import ConstraintError, FactTable
from monthline.sources.publisher import Source
from monthline.storage import checkpoint

MODES = ("incremental", "full")

# Month number for each entry in a document; null if the label is invalid.
_MONTHS_EXPR = f"transform(periods.name, periodo -> {label_month_sql()}) AS months"
# A source may return months outside the requested range.
_IN_RANGE_PREDICATE = "month_no BETWEEN first_month AND last_month"
_TASK_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.limit.initialNumPartitions",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Options for a single load.

    ``mode``: 'incremental' resumes each series after its high-water mark, and 'full' reloads
    from the default start month. Neither mode deletes rows.
    ``start``, ``end``: months as ``YYYY-M``. An explicit start overrides the mode.
    ``series``: exact catalog names; defaults to all series.
    ``order``: 'label' reproduces the output of loaders that sort labels lexicographically,
    compute derived columns over the batch alone and deduplicate only afterwards.
    ``loaded_at``: load timestamp for the written rows; defaults to the run's start time in UTC.
    """

    mode: str = "incremental"
    start: str | None = None
    end: str | None = None
    series: requests.SeriesNames = None
    order: SortOrder = "calendar"
    loaded_at: datetime | None = None

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MODES)}, not {self.mode!r}"
            )
        order_column(self.order)
        self.months()

    def months(self) -> tuple[int | None, int]:
        """Return the start month (None to resume each series) and the end month."""
        start = self.start or (DEFAULT_START if self.mode == "full" else None)
        return parse_month_option(start) if start else None, parse_month_option(
            self.end or DEFAULT_END
        )

    @property
    def only_appends(self) -> bool:
        """Whether the load is append-only: every month is after its series' high-water mark."""
        return self.order == "calendar" and self.months()[0] is None


@dataclass(frozen=True)
class Loader:
    """Loads catalog series from a source into a Parquet or database fact table."""

    catalog: DataFrame
    rules: DataFrame
    source: Source
    table: FactTable | DatabaseFactTable
    reports: Reports

    def run(self, options: LoadOptions = LoadOptions()) -> RunRecord:
        """Run one load, append its record to the run log and return the record.

        A failed series is recorded without stopping the others. Any other failure is recorded
        with its phase rather than raised, so check ``estado``. The batch is loaded atomically.

        An append-only load has one document per series and shuffles by series, so it has no skew
        to mitigate. It disables adaptive query execution (AQE) in the session while it runs, so
        its steps can reuse one partitioning and avoid a separate job for each shuffle.
        """
        spark = self.reports.spark
        conf_overrides = dict.fromkeys(_TASK_SETTINGS, task_count(spark))
        conf_overrides["spark.sql.adaptive.enabled"] = "false"
        with changed_settings(spark, conf_overrides if options.only_appends else {}):
            return _LoadRun(self, options).execute()


class _LoadRun:
    """State of a running load. Report tables are written concurrently with later phases."""

    def __init__(self, loader: Loader, options: LoadOptions):
        self.loader = loader
        self.options = options
        self.phase = "plan"
        now = datetime.now(UTC)
        self.record = RunRecord(
            time.time_ns() // 1_000, now.replace(tzinfo=None), options.mode
        )
        # Results collected from each phase so far, each with one row per series.
        self.per_series = [loader.catalog.select("indicador")]

    def execute(self) -> RunRecord:
        record, reports = self.record, self.loader.reports
        start_time = time.monotonic()
        try:
            with side_jobs(reports.spark) as submit:
                try:
                    documents = self._extract(self._plan(), submit)
                    batch = self._validate(self._transform(documents, submit), submit)
                finally:
                    submit(self._report_series)
                    submit(reports.save_checklist, record)
                if record.n_rows:
                    self._load(batch)
                self.phase = "report"
            if record.n_failed == 0:
                record.estado = "SUCCESS"
            elif record.n_failed < record.n_planned:
                record.estado = "PARTIAL"
        except Exception as error:
            log.exception("run %d failed in its %s phase", record.run_id, self.phase)
            reports.save_error(record.run_id, self.phase, str(error))
        finally:
            record.duration_s = int(time.monotonic() - start_time)
            reports.save_record(record)
        log.info("finished %s", record)
        return record

    def _save(self, table: str, df: DataFrame) -> DataFrame:
        return self.loader.reports.save(table, self.record.run_id, df)

    def _report_series(self) -> None:
        series = reduce(
            lambda acc, df: acc.join(df, "indicador", "left"), self.per_series
        )
        self.loader.reports.save_series(self.record, series)

    def _plan(self) -> DataFrame:
        first_month, last_month = self.options.months()
        series = requests.select_series(
            self.loader.catalog, self.options.series
        ).withColumns(
            {
                "forced_start": F.lit(first_month).cast("int"),
                "last_month": F.lit(last_month),
            }
        )
        table = self.loader.table
        order = self.options.order
        high_water_marks = requests.get_stored_high_water_marks(
            table.tails() if order == "calendar" else table.read(), order
        )
        return self._save(
            "marks",
            requests.with_request_columns(
                requests.plan_ranges(series, high_water_marks)
            ),
        )

    def _extract(self, plan: DataFrame, submit: SubmitFn) -> DataFrame:
        self.phase = "extract"
        self.per_series.append(plan.select("indicador", "ultimo_periodo", "decision"))
        responses = self.loader.source.fetch(plan.filter("decision = 'fetch'"))
        columns = [
            "indicador",
            "first_month",
            "last_month",
            "outcome",
            "nombre_api",
            "periods",
        ]
        parsed = parse_responses(responses).selectExpr(*columns, _MONTHS_EXPR)
        n_received_expr = f"array_size(filter(months, month_no -> {_IN_RANGE_PREDICATE})) AS n_received"
        # Checkpoint so that response bodies and labels are parsed once, even if later steps retry.
        documents = checkpoint(parsed.selectExpr("*", n_received_expr))
        self.per_series.append(documents.select("indicador", "outcome", "n_received"))

        plan_errors = plan.filter("decision = 'invalid_mark'").selectExpr(
            "indicador",
            "printf('[plan] %s: invalid mark %s', indicador, ultimo_periodo) AS error",
        )
        extract_errors = documents.filter("outcome != 'ok'").selectExpr(
            "indicador", "printf('[extract] %s: %s', indicador, outcome) AS error"
        )
        submit(self._save, "errors", plan_errors.union(extract_errors))
        submit(self._count_extracted, documents)
        return documents

    def _count_extracted(self, documents: DataFrame) -> None:
        counts = documents.selectExpr(
            "count(*)", "count_if(outcome != 'ok')", "coalesce(sum(n_received), 0)"
        )
        self.record.n_planned, self.record.n_failed, self.record.n_received = (
            counts.first()
        )

    def _transform(self, documents: DataFrame, submit: SubmitFn) -> DataFrame:
        self.phase = "transform"
        submit(self._quarantine, documents)
        if not self.options.only_appends:
            # AQE loses the output partitioning, and shuffling before the explode moves less data.
            documents = repartition_documents(documents, "indicador")
        audit_columns = {
            "pos": F.col("entry_pos"),
            "run_id": F.lit(self.record.run_id),
            "fecha_carga": to_timestamp_ntz(
                self.options.loaded_at or self.record.started_at
            ),
        }
        entries = explode_periods(documents).withColumn(
            "month_no", F.get("months", "entry_pos")
        )
        staged = (
            entries.filter(_IN_RANGE_PREDICATE)
            .filter(F.isnotnull("valor"))
            .withColumns(audit_columns)
        )
        staged = schemas.conform(staged, schemas.STAGED_ROWS)
        return (
            enrich(staged, ["periodo", "pos"])
            if self.options.order == "label"
            else staged
        )

    def _quarantine(self, documents: DataFrame) -> None:
        invalid_documents = documents.filter(F.exists("months", F.isnull))
        entries = explode_periods(invalid_documents).withColumn(
            "reason", label_rejection_reason()
        )
        self._save("quarantine", entries.filter(F.isnotnull("reason")))

    def _validate(self, staged: DataFrame, submit: SubmitFn) -> DataFrame:
        self.phase = "validation"
        validation = validate(staged, self.loader.rules)
        if not validation.totals:
            return validation.rows

        [totals], record = validation.totals, self.record
        record.n_rows, record.n_duplicates = (
            totals["n_rows"],
            totals["n_staged"] - totals["n_rows"],
        )
        record.n_series, record.n_outliers = totals["n_series"], totals["n_outliers"]
        metrics = [
            "n_rows AS registros",
            "n_outliers AS outliers",
            "minimo",
            "maximo",
            "promedio",
        ]
        self.per_series.append(validation.series.selectExpr("indicador", *metrics))
        submit(lambda: self._save("findings", validation.findings()))
        if record.n_outliers:
            submit(self._save, "outliers", validation.inspected.filter("is_outlier"))
        if totals.get("failed_phase") == "load":
            raise ConstraintError(
                f"{totals['n_unfit']} rows exceed the fact table's length limits"
            )
        return (
            validation.require_passed() if "failed_phase" in totals else validation.rows
        )

    def _load(self, batch: DataFrame) -> None:
        self.phase = "load"
        table = self.loader.table
        order = self.options.order
        table.create()
        if self.options.only_appends:
            table.extend(batch, self.record.n_rows)
        else:
            table.upsert(batch, derive=order == "calendar", id_order=order)
        self.record.n_loaded = self.record.n_rows
