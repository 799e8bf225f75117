"""Data quality validation that runs before every load.

A *critical* finding rejects its batch, a *warning* is non-blocking, and *info* reports statistics.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthline import schemas
from monthline.operators import quality
from monthline.operators.small import cross_join_runs, inline_if_small
from monthline.sizing import bounded_tasks
from monthline.storage import checkpoint, materialize, write_and_read

FINDINGS: schemas.Columns = {
    "run_id": "bigint",
    "check_name": "string",
    "subject": "string",
    "severity": "string",
    "n": "bigint",
    "minimo": "double",
    "maximo": "double",
    "promedio": "double",
    "message": "string",
}


class ValidationError(ValueError):
    """Raised when a batch has a critical finding."""


@dataclass(frozen=True)
class ValidationResult:
    """The result of :func:`validate`.

    ``series`` and ``batches`` hold per-series and per-batch metrics. ``totals`` holds the rows of
    ``batches`` as dicts, or None if there are too many to collect.
    """

    rules: DataFrame
    inspected: DataFrame
    series: DataFrame
    batches: DataFrame
    totals: list[dict] | None
    absent_columns: list[str]

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows of the passing batches, with an ``is_outlier`` flag."""
        return self._passed(self.inspected).drop("n_copies", "n_missing", "is_unfit")

    def findings(self) -> DataFrame:
        """Return findings for the input, every batch, and each series in the passing batches.

        A batch is checked for structure, nulls, duplicates, missing series and outliers, in that
        order, stopping at its first critical finding. ``subject`` is the affected column or series.
        """
        if self.totals == []:
            return schemas.conform(
                _build_input_findings(self.batches, self.absent_columns), FINDINGS
            )
        missing_series = self._expected_series().join(
            self.series, ["run_id", "indicador"], "left_anti"
        )
        missing_series_finding = _build_finding(
            "absent_series", "warning", F.lit(0), "rows", F.col("indicador")
        )
        finding_dfs = [
            _build_batch_findings(self.batches),
            _build_series_findings(self._passed(self.series)),
            missing_series.select("run_id", F.inline(F.array(missing_series_finding))),
        ]
        return reduce(
            DataFrame.union, (schemas.conform(df, FINDINGS) for df in finding_dfs)
        )

    def write_findings(self, path: str) -> DataFrame:
        """Write the findings to a new Parquet directory and read them back."""
        with bounded_tasks(self.inspected, self.rules):
            return write_and_read(self.findings(), path)

    def require_passed(self) -> DataFrame:
        """Return the validated rows, or raise :class:`ValidationError` on a critical finding."""
        critical = self.findings().filter("severity = 'critical'")
        message = critical.agg(F.min("message")).first()[0]
        if message is not None:
            raise ValidationError(message)
        return self.rows

    @property
    def _passing(self) -> list[int] | DataFrame:
        if self.totals is None:
            return self.batches.filter(
                "failed_phase IS DISTINCT FROM 'validation'"
            ).select("run_id")
        return [
            run["run_id"]
            for run in self.totals
            if run.get("failed_phase") != "validation"
        ]

    def _passed(self, df: DataFrame) -> DataFrame:
        if self.totals is None:
            return df.join(self._passing, "run_id", "left_semi")
        return df.filter(F.col("run_id").isin(self._passing))

    def _expected_series(self) -> DataFrame:
        series_with_rules = self.rules.select("indicador")
        if self.totals is None:
            return cross_join_runs(series_with_rules, self._passing)
        return series_with_rules.withColumn(
            "run_id", F.explode(F.lit(self._passing).cast("array<bigint>"))
        )


def validate(
    staged: DataFrame, rules: DataFrame, order_by: Column | str | None = None
) -> ValidationResult:
    """Check the structure, nulls, duplicates and value ranges of each batch independently.

    ``staged`` must have the five batch columns; any others are passed through. An empty input or a
    missing column is a critical finding. Each ``run_id`` is a batch, and without that column all
    rows belong to batch 0. Deduplication keeps the first row per key by ``order_by``, which
    defaults to ``pos``, or to the input row order if there is no such column.
    """
    staged, missing_columns = _check_required_columns(staged)
    if order_by is None or missing_columns:
        order_by = "pos" if "pos" in staged.columns else F.monotonically_increasing_id()
    if isinstance(order_by, Column):
        staged = staged.withColumn("_order", order_by)
        order_by = "_order"
    with bounded_tasks(staged, rules):
        inspected = materialize(
            quality.deduplicate_and_flag_rows(staged, rules, order_by).drop("_order")
        )
        series_metrics = checkpoint(quality.compute_series_metrics(inspected))
    batch_metrics = quality.compute_batch_metrics(series_metrics)
    if inlined := inline_if_small(batch_metrics):
        return ValidationResult(
            rules,
            inspected,
            series_metrics,
            inlined.frame,
            inlined.records,
            missing_columns,
        )
    return ValidationResult(
        rules,
        inspected,
        series_metrics,
        materialize(batch_metrics),
        None,
        missing_columns,
    )


def check_structure(staged: DataFrame) -> DataFrame:
    """Check structure only: report row and series counts per batch, or why the input is invalid."""
    staged, missing_columns = _check_required_columns(staged)
    batch_metrics = staged.groupBy("run_id").agg(
        F.count("*").alias("rows"), F.count_distinct("indicador").alias("series")
    )
    counts = (
        _build_finding("structure", "info", name, f"{name} staged")
        for name in ("rows", "series")
    )
    count_findings = batch_metrics.select("run_id", F.inline(F.array(*counts)))
    findings = count_findings.unionByName(
        _build_input_findings(batch_metrics, missing_columns), allowMissingColumns=True
    )
    return findings.select("run_id", "severity", "n", "message")


def _check_required_columns(staged: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the input with a ``run_id`` column, and the names of any missing required columns.

    If any are missing, no rows are usable and the returned DataFrame is empty.
    """
    if missing_columns := [
        name for name in schemas.BATCH if name not in staged.columns
    ]:
        return (
            schemas.empty_dataframe(staged.sparkSession, schemas.STAGED_ROWS),
            missing_columns,
        )
    return (
        staged if "run_id" in staged.columns else staged.selectExpr("*", "0L AS run_id")
    ), []


def _build_finding(
    check_name: str,
    severity: Column | str,
    count: Column | str,
    message_suffix: str,
    subject: Column | str | None = None,
) -> Column:
    """Build a finding struct whose message is ``count`` followed by ``message_suffix``."""
    count = F.col(count) if isinstance(count, str) else count
    return F.struct(
        F.lit(check_name).alias("check_name"),
        F.lit(subject).cast("string").alias("subject"),
        F.lit(severity).alias("severity"),
        count.alias("n"),
        F.concat(count.cast("string"), F.lit(f" {message_suffix}")).alias("message"),
    )


def _build_input_findings(
    batch_metrics: DataFrame, missing_columns: list[str]
) -> DataFrame:
    message = (
        f"the input lacks columns: {', '.join(missing_columns)}"
        if missing_columns
        else "the input is empty"
    )
    finding = {"check_name": "structure", "severity": "critical", "message": message}
    row_if_empty = batch_metrics.agg(F.count("*").alias("n")).filter("n = 0")
    return row_if_empty.withColumns(
        {name: F.lit(value) for name, value in finding.items()}
    )


def _build_batch_findings(batch_metrics: DataFrame) -> DataFrame:
    null_checks = [
        _build_finding(
            "nulls",
            quality.null_severity(F.col(count_column), F.col("n_staged")),
            count_column,
            f"rows have no {name}; the limit is {quality.NULL_LIMIT_PCT}% of the batch",
            subject=name,
        )
        for name, count_column in zip(quality.CRITICAL_COLUMNS, quality.NULL_COUNTS)
    ]
    checks = F.array(
        _build_finding("structure", "info", "n_staged", "rows staged"),
        *null_checks,
        _build_finding(
            "duplicates",
            "warning",
            F.expr("n_staged - n_rows"),
            "duplicate rows dropped",
        ),
    )
    n_checks_sql = "coalesce(nullifzero(array_position(checks.severity, 'critical')), size(checks))"
    return (
        batch_metrics.withColumn("checks", checks)
        .selectExpr("run_id", f"inline(slice(checks, 1, int({n_checks_sql})))")
        .filter("n > 0")
    )


def _build_series_findings(series_metrics: DataFrame) -> DataFrame:
    series_name = F.col("indicador")
    stats = F.array(_build_finding("stats", "info", "n_rows", "rows", series_name))
    outliers = F.array(
        _build_finding(
            "outliers", "warning", "n_outliers", "values out of range", series_name
        )
    )
    stats_findings = series_metrics.filter(series_name.isNotNull()).select(
        "run_id", F.inline(stats), "minimo", "maximo", "promedio"
    )
    outlier_findings = series_metrics.filter("n_outliers > 0").select(
        "run_id", F.inline(outliers)
    )
    return stats_findings.unionByName(outlier_findings, allowMissingColumns=True)
