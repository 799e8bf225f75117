from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from monthline import schemas
from monthline.operators.validation import validate
from monthline.plans import load
from monthline.plans.load import Loader, LoadOptions
from monthline.plans.report import Reports
from monthline.sources.facts import FactTable
from monthline.sources.publisher import ArchiveSource
from tests.support import (
    LOAD_TIMESTAMP,
    make_document,
    make_facts,
    frame,
    label,
    collect_sorted_rows,
)

NOW = datetime(2026, 3, 1)
QUARTER = {"Ene.2020": "100", "Feb.2020": "110", "Mar.2020": "120"}


@pytest.fixture
def loader_for(spark, tmp_path_factory):
    """Return a Loader factory that takes one response body per series. None simulates a timeout."""

    def make_loader(history=None, **bodies):
        base_dir = tmp_path_factory.mktemp("load")
        responses = [
            (n, name, "C", "2020-1", "2025-12", LOAD_TIMESTAMP, body and 200, body)
            for n, (name, body) in enumerate(bodies.items())
        ]
        table = FactTable(spark, str(base_dir / "facts"))
        return Loader(
            catalog=frame(
                spark, schemas.SERIES_CATALOG, [(name, "C") for name in bodies]
            ),
            rules=frame(
                spark,
                schemas.RANGE_RULES,
                [("a", 0.0, 115.0), ("ruled only", 0.0, 1.0)],
            ),
            source=ArchiveSource(frame(spark, schemas.API_RESPONSES, responses)),
            table=table if history is None else table.copy_from(history),
            reports=Reports(spark, str(base_dir / "reports")),
        )

    return make_loader


def test_load_reports_outcome_of_every_series_and_entry(spark, loader_for):
    entries = [
        *QUARTER.items(),
        ("Feb.2020", "999"),
        ("Abr.2020", "n.d."),
        ("Apr.2020", "1"),
    ]
    # The HTML body returned instead of JSON is synthetic test data.
    loader = loader_for(
        make_facts(spark, a=[50.0]), a=make_document(entries), b="<html>", c=None
    )
    record = loader.run()

    assert (record.estado, record.n_planned, record.n_failed) == ("PARTIAL", 3, 2)
    assert (record.n_received, record.n_duplicates, record.n_loaded) == (4, 1, 2)
    assert collect_sorted_rows(
        loader.table.read(), "id", "valor", "media_movil_3m"
    ) == [
        (1, 50.0, None),
        (2, 110.0, 80.0),
        (3, 120.0, 280 / 3),
    ]
    read_report = loader.reports.read
    assert collect_sorted_rows(
        read_report("run_log"), "run_id", "started_at", "n_outliers"
    ) == [(record.run_id, record.started_at, 1)]
    assert collect_sorted_rows(read_report("marks"), "indicador", "ultimo_periodo") == [
        ("a", "Ene.2020"),
        ("b", None),
        ("c", None),
    ]
    errors = [error for (error,) in collect_sorted_rows(read_report("errors"), "error")]
    assert errors == ["[extract] b: bad_json", "[extract] c: no_response"]
    assert collect_sorted_rows(read_report("quarantine"), "periodo", "reason") == [
        ("Apr.2020", "month")
    ]
    assert collect_sorted_rows(read_report("outliers"), "periodo", "valor") == [
        ("Mar.2020", 120.0)
    ]
    warnings = read_report("findings").filter("severity = 'warning'")
    assert collect_sorted_rows(warnings, "check_name", "subject") == [
        ("absent_series", "ruled only"),
        ("duplicates", None),
        ("outliers", "a"),
    ]
    assert collect_sorted_rows(read_report("series").drop("run_id")) == [
        ("a", "Ene.2020", "fetched", 4, 2, 1, 110.0, 120.0, 115.0),
        ("b", None, "failed", None, 0, 0, None, None, None),
        ("c", None, "failed", None, 0, 0, None, None, None),
    ]
    assert collect_sorted_rows(
        read_report("checklist"), "check_name", "ok", "message"
    ) == [
        ("duplicados", False, "1 registros duplicados eliminados"),
        ("estructura", True, "2 registros, 1 indicadores"),
        ("nulos", True, "Sin valores nulos en columnas críticas"),
        ("rangos", False, "1 valores fuera de rango"),
    ]


def test_invalid_labels_are_quarantined_without_reparsing(loader_for, monkeypatch):
    def validate_spy(staged, rules):
        plans.append(staged._jdf.queryExecution().optimizedPlan().toString())
        return validate(staged, rules)

    # The malformed labels are synthetic test data.
    labels = [None, "", "Dic.2019", "Ene.2020", "ene.2020", "Ene.2020", "Ene.2026"]
    loader = loader_for(
        a=make_document([(name, "200") for name in labels]), b=make_document([])
    )
    plans = []
    monkeypatch.setattr(load, "validate", validate_spy)
    record = loader.run()
    read_report = loader.reports.read
    assert (record.n_received, record.n_duplicates, record.n_loaded) == (2, 1, 1)
    assert collect_sorted_rows(read_report("quarantine"), "entry_pos") == [
        (0,),
        (1,),
        (4,),
    ]
    assert collect_sorted_rows(read_report("outliers"), "pos", "periodo") == [
        (3, "Ene.2020")
    ]
    assert "Ene|Feb" not in plans[0]


def test_repeated_incremental_load_succeeds_without_writing(loader_for):
    loader = loader_for(a=make_document(QUARTER))
    loader.run()
    version = loader.table.version
    record = loader.run()
    assert (record.estado, record.n_loaded, loader.table.version) == (
        "SUCCESS",
        0,
        version,
    )
    assert collect_sorted_rows(loader.reports.read("run_log"), "n_loaded") == [
        (0,),
        (3,),
    ]
    assert collect_sorted_rows(
        loader.reports.read("series"), "n_received", "registros"
    ) == [(0, None), (3, 3)]
    assert loader.reports.read("checklist").count() == 8
    assert loader.reports.spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_incremental_loads_match_single_load(loader_for):
    body = make_document({label(2020, n): str(n * n % 7) for n in range(30) if n != 12})
    single_run_loader = loader_for(a=body)
    incremental_loader = loader_for(a=body)
    single_run_loader.run(LoadOptions(loaded_at=NOW))
    for end in ("2020-12", None):
        incremental_loader.run(LoadOptions(end=end, loaded_at=NOW))
    assert collect_sorted_rows(incremental_loader.table.read()) == collect_sorted_rows(
        single_run_loader.table.read()
    )


def test_load_preserves_rows_outside_selected_range_in_both_modes(spark, loader_for):
    history = make_facts(spark, a=[1.0, 2.0, 3.0], b=[4.0, 5.0])
    loader = loader_for(history, a=make_document(QUARTER), b=make_document(QUARTER))
    options = LoadOptions(
        "full", "2020-02", "2020-2", ["a", "B", "unknown"], loaded_at=NOW
    )
    loader.run(options)
    after_full_load = collect_sorted_rows(loader.table.read())
    assert [row[3] for row in after_full_load] == [1.0, 110.0, 3.0, 4.0, 5.0]
    assert loader.run(replace(options, mode="incremental")).n_loaded == 1
    assert collect_sorted_rows(loader.table.read()) == after_full_load


@pytest.mark.parametrize(
    "options", [{"mode": "delta"}, {"start": "2025-13"}, {"order": "text"}]
)
def test_invalid_options_are_rejected(options):
    with pytest.raises(ValueError):
        LoadOptions(**options)


def test_title_exceeding_max_length_fails_entire_load(loader_for):
    loader = loader_for(
        a=make_document(QUARTER), b=make_document(QUARTER, title="x" * 301)
    )
    record = loader.run()
    assert (record.estado, record.n_rows, record.n_loaded) == ("FAILED", 6, 0)
    assert loader.table.read().isEmpty()
    [(error,)] = collect_sorted_rows(loader.reports.read("errors"), "error")
    assert error.startswith("[validation] 3 rows")


def test_load_fails_when_all_series_fail(loader_for):
    assert loader_for(a=None, b="{}").run().estado == "FAILED"


def test_unexpected_failure_is_reported_with_its_phase(loader_for):
    loader = loader_for(a=make_document(QUARTER))
    failing_responses = loader.source.responses.withColumn(
        "body", F.raise_error("made up").cast("string")
    )
    assert (
        replace(loader, source=ArchiveSource(failing_responses)).run().estado
        == "FAILED"
    )
    assert collect_sorted_rows(loader.reports.read("run_log"), "estado") == [
        ("FAILED",)
    ]
    assert collect_sorted_rows(loader.reports.read("series"), "outcome") == [
        ("failed",)
    ]
    [(error,)] = collect_sorted_rows(loader.reports.read("errors"), "error")
    assert error.startswith("[extract]") and "made up" in error


def test_label_order_refetches_after_september_and_skips_invalid_watermarks(
    spark, loader_for
):
    history = make_facts(spark, a=[1.0] * 11, b=[1.0]).withColumn(
        "periodo", F.expr("if(indicador = 'b', lower(periodo), periodo)")
    )
    body = make_document({"Oct.2020": "10", "Nov.2020": "20", "Dic.2020": "40"})
    loader = loader_for(history, a=body, b=body)
    loader.run(LoadOptions(order="label"))
    loaded = loader.table.read().filter("valor > 1")
    assert collect_sorted_rows(loaded, "id", "variacion_pct") == [
        (10, -50.0),
        (11, -50.0),
        (13, None),
    ]
    assert collect_sorted_rows(loader.reports.read("errors"), "error") == [
        ("[plan] b: invalid mark ene.2020",)
    ]
