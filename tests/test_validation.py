import math

import pytest
from pyspark.sql import functions as F

from monthline import schemas
from monthline.operators.validation import ValidationError, check_structure, validate
from monthline.plans.importing import import_rows, latest_first_order
from monthline.sources.facts import FactTable
from tests.support import LOAD_TIMESTAMP, frame, collect_sorted_rows, make_staged_rows


@pytest.fixture
def rules(spark):
    return frame(
        spark, schemas.RANGE_RULES, [("rate", 2.5, 5.0), ("prices", -2.0, 10.0)]
    )


def make_ten_rows(n_missing: int) -> list[tuple]:
    return [
        ("rate", f"month {n}", math.nan if n < n_missing else 3.0) for n in range(10)
    ]


def test_null_rate_warns_at_ten_percent_and_rejects_only_batches_above_it(spark, rules):
    result = validate(
        make_staged_rows(spark, make_ten_rows(0), make_ten_rows(1), make_ten_rows(2)),
        rules,
    )
    null_findings = result.findings().filter("check_name = 'nulls'")
    assert collect_sorted_rows(null_findings, "run_id", "severity", "n") == [
        (2, "warning", 1),
        (3, "critical", 2),
    ]
    assert collect_sorted_rows(result.rows.groupBy("run_id").agg(F.count("valor"))) == [
        (1, 10),
        (2, 9),
    ]
    rejected_batch_findings = result.findings().filter("run_id = 3")
    assert collect_sorted_rows(rejected_batch_findings, "check_name") == [
        ("nulls",),
        ("structure",),
    ]
    with pytest.raises(ValidationError, match="2 rows have no valor"):
        result.require_passed()


def test_removes_duplicates_keeps_outliers_and_reports_both(spark, rules):
    batch = [
        ("rate", "Ene.2020", 5.0),
        ("rate", "Ene.2020", 77.0),
        ("rate", "Feb.2020", 999.0),
    ]
    staged = make_staged_rows(spark, [*batch, ("unruled", "Ene.2020", 1e9)]).withColumn(
        "extra", F.lit(1)
    )
    result = validate(staged, rules)
    assert collect_sorted_rows(
        result.require_passed(), "valor", "is_outlier", "extra"
    ) == [
        (5.0, False, 1),
        (999.0, True, 1),
        (1e9, False, 1),
    ]
    findings = result.findings()
    assert collect_sorted_rows(
        findings.filter("severity = 'warning'"), "check_name", "subject", "n"
    ) == [
        ("absent_series", "prices", 0),
        ("duplicates", None, 1),
        ("outliers", "rate", 1),
    ]
    statistics = findings.filter("check_name = 'stats'")
    assert collect_sorted_rows(
        statistics, "subject", "n", "minimo", "maximo", "promedio"
    ) == [
        ("rate", 2, 5.0, 999.0, 502.0),
        ("unruled", 1, 1e9, 1e9, 1e9),
    ]


def test_empty_input_is_critical(spark, rules):
    with pytest.raises(ValidationError, match="empty"):
        validate(make_staged_rows(spark), rules).require_passed()


def test_missing_column_is_critical(spark, rules):
    staged = make_staged_rows(spark, make_ten_rows(0)).drop("valor")
    assert collect_sorted_rows(check_structure(staged), "severity") == [("critical",)]
    with pytest.raises(ValidationError, match="lacks columns: valor"):
        validate(staged, rules).require_passed()


def test_critical_finding_suppresses_later_findings_in_batch(spark, rules):
    batch = [(None, "x", 1.0), *[("rate", None, None)] * 2, *make_ten_rows(0)]
    findings = validate(make_staged_rows(spark, batch), rules).findings()
    expected = [
        (None, "info", 13),
        ("indicador", "warning", 1),
        ("periodo", "critical", 2),
    ]
    assert collect_sorted_rows(findings, "subject", "severity", "n") == expected


def test_input_without_run_id_is_deduplicated_as_one_batch_in_given_order(spark, rules):
    batch = frame(
        spark, schemas.BATCH, [("rate", "Ene.2020", value) for value in (4.0, 3.0, 5.0)]
    )
    for order, expected in [(None, 4.0), ("valor", 3.0), (-F.col("valor"), 5.0)]:
        assert collect_sorted_rows(
            validate(batch, rules, order).require_passed(), "valor"
        ) == [(expected,)]


def test_import_keeps_latest_records_and_quarantines_invalid_rows(
    spark, rules, tmp_path
):
    rows = [
        ("rate", "Ene.2020", 2.0),
        ("rate", "x" * 21, 1.0),
        ("rate", "Feb.2020", 1.0),
    ]
    rows += [
        ("rate", "Feb.2020", value, "title", LOAD_TIMESTAMP) for value in (9.0, 3.0)
    ]
    batch = frame(spark, schemas.BATCH, rows)
    table = FactTable(spark, f"{tmp_path}/facts")
    import_rows(
        table, batch.drop("valor"), rules, latest_first_order(), f"{tmp_path}/refused"
    )
    assert table.read().isEmpty()
    findings = spark.read.parquet(f"{tmp_path}/refused/findings")
    assert collect_sorted_rows(findings, "severity") == [("critical",)]

    import_rows(table, batch, rules, latest_first_order(), f"{tmp_path}/report")
    assert collect_sorted_rows(table.read(), "id", "valor", "variacion_pct") == [
        (1, 2.0, None),
        (2, 3.0, 50.0),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/report/quarantine")
    assert collect_sorted_rows(quarantined_df, "reason") == [("long_periodo",)]
