from datetime import date, datetime, timedelta

import pytest

from monthline import schemas
from monthline.operators.enrich import enrich_facts
from monthline.operators.requests import get_stored_high_water_marks
from monthline.queries import views
from monthline.sources.facts import FactTable
from monthline.views import definitions
from monthline.views.copies import TABLE_KEYS, ReportingTables
from monthline.views.definitions import evaluate_view
from monthline.views.publish import parquet_relation, publish, count_view_rows
from tests.support import (
    assert_tables_equal,
    make_facts,
    frame,
    collect_sorted_rows,
    run_reference_sql,
)

MONTHLY_VALUES = [
    100.0,
    110.0,
    120.0,
    90.0,
    100.0,
    95.0,
    114.0,
    120.0,
    150.0,
    141.0,
    160.0,
    200.0,
]


@pytest.fixture
def year(spark):
    return make_facts(spark, a=MONTHLY_VALUES)


def test_drop_of_exactly_five_percent_does_not_trigger_alert(year):
    trend = evaluate_view(definitions.trend_alerts, year)
    _, flags, means = zip(
        *collect_sorted_rows(trend, "fecha", "caida_significativa", "media_movil_12m")
    )
    assert flags == (0, 0, 0, 1, 0, 0, 0, 0, 0, 1, 0, 0)
    assert (means[0], means[5], means[11]) == (100, 102.5, 125)


@pytest.mark.parametrize(
    "order, opening, closing, mark, january_change, january_mean",
    [
        ("calendar", 100, 200, "Dic.2020", None, 100),
        ("label", 90, 150, "Sep.2020", -50, 140),
    ],
)
def test_annual_metrics_in_calendar_and_label_order(
    year, order, opening, closing, mark, january_change, january_mean
):
    [annual_stats] = collect_sorted_rows(
        evaluate_view(definitions.annual_stats, year, order=order)
    )
    expected_stddev = pytest.approx(32.3363, abs=1e-4)
    assert annual_stats == (
        "a",
        2020,
        12,
        125,
        90,
        200,
        expected_stddev,
        closing,
        opening,
    )
    assert collect_sorted_rows(
        get_stored_high_water_marks(year, order), "ultimo_periodo"
    ) == [(mark,)]
    january_df = enrich_facts(year, order).filter("id = 1")
    assert collect_sorted_rows(january_df, "variacion_pct", "media_movil_3m") == [
        (january_change, january_mean)
    ]


@pytest.mark.parametrize(
    "order, changes, means",
    [
        (
            "calendar",
            (None, 10, 9.09, -25, 11.11, -5, 20, 5.26, 25, -6, 13.48, 25),
            (100, 105, 110, 106.67, 103.33, 95, 103, 109.67, 128, 137, 150.33, 167),
        ),
        (
            "label",
            (
                -50,
                10,
                26.32,
                None,
                -16.67,
                -16.67,
                3.64,
                33.33,
                6.38,
                -11.87,
                60,
                66.67,
            ),
            (
                140,
                136.67,
                109.67,
                90,
                105,
                106.33,
                108,
                105,
                150.33,
                133.67,
                126.67,
                136.67,
            ),
        ),
    ],
)
def test_derived_columns_for_full_year(year, order, changes, means):
    enriched_rows = collect_sorted_rows(
        enrich_facts(year, order), "id", "variacion_pct", "media_movil_3m"
    )
    assert [row[1] for row in enriched_rows] == pytest.approx(changes, abs=0.01)
    assert [row[2] for row in enriched_rows] == pytest.approx(means, abs=0.01)


def test_freshness_status_at_threshold_boundaries(spark):
    status_by_age = {
        -1: "Actualizado",
        1: "Actualizado",
        2: "Esta semana",
        7: "Esta semana",
    }
    status_by_age |= {
        8: "Este mes",
        30: "Este mes",
        31: "Desactualizado",
        None: "Desactualizado",
    }
    end_of_day = datetime(2025, 11, 20, 23, 59)
    timestamps = [
        None if age is None else end_of_day - timedelta(days=age)
        for age in status_by_age
    ]
    rows = [
        (n, f"series {n}", "Ene.2020", 1.0, None, timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    facts = frame(spark, schemas.PLAIN_FACTS, rows)
    freshness = evaluate_view(
        definitions.load_freshness, facts, today=date(2025, 11, 20)
    )
    assert (
        dict(
            collect_sorted_rows(
                freshness, "dias_desde_ultima_carga", "estado_actualizacion"
            )
        )
        == status_by_age
    )


def test_published_views_match_reference_sql(spark, awkward_dir):
    views.publish_views(spark, awkward_dir)
    for view, query in {
        "vw_calendario": "calendar_dim",
        "vw_indicadores_long": "long_facts",
        "vw_indicadores_pivot": "pivot_wide",
        "vw_inflacion_vs_tasa": "pair_with_lags",
        "vw_outliers": "outlier_rows",
        "vw_ultima_carga": "load_freshness",
    }.items():
        assert_tables_equal(spark.table(view), run_reference_sql(awkward_dir, query))
    measures = [
        "promedio",
        "minimo",
        "maximo",
        "stddev",
        "cierre_anual",
        "apertura_anual",
    ]
    assert spark.table("vw_tipo_cambio_anual").columns[3:] == [
        f"tc_{name}" for name in measures
    ]


def test_evaluate_view_keeps_input_cached(year):
    evaluate_view(definitions.calendar, year.cache())
    assert year.storageLevel.useMemory
    year.unpersist()


@pytest.fixture
def lookups(spark, tmp_path):
    """Write a series catalog and range rules to Parquet and return their SQL relations."""
    tables = {
        "catalog": frame(
            spark, schemas.SERIES_CATALOG, [("a", "C", "economy", "reservas")]
        ),
        "rules": frame(spark, schemas.RANGE_RULES, [("a", 50.0, 500.0)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / name))
    return [parquet_relation(tmp_path / name) for name in tables]


@pytest.mark.parametrize("database", [None, "default"])
def test_published_views_reflect_new_loads_and_schema_changes(
    spark, tmp_path, year, lookups, database
):
    path = str(tmp_path / "facts")
    legacy_table = FactTable(spark, path, schemas.PLAIN_FACTS)
    legacy_table.create()
    view_names = publish(spark, legacy_table.as_view(database), *lookups, database)

    def get_row_counts():
        counts_by_view = dict(collect_sorted_rows(count_view_rows(spark, view_names)))
        return [counts_by_view[name] for name in view_names]

    assert get_row_counts() == [0] * 8
    legacy_table.upsert(year)
    assert get_row_counts() == [12, 12, 12, 0, 0, 12, 0, 1]
    table = FactTable(spark, path)
    table.upsert(make_facts(spark, a=[...] * 11 + [1.0, 2.0]), derive=True)
    assert get_row_counts() == [13, 13, 13, 0, 0, 13, 2, 1]
    long_df = spark.table(view_names[1])
    assert collect_sorted_rows(long_df.filter("id > 11"), "id", "variacion_pct") == [
        (12, -99.375),
        (13, 100.0),
    ]
    assert table.unused_folders() and set(long_df.inputFiles()) == set(
        table.read().inputFiles()
    )


def test_views_over_parquet_folder_include_columns_from_appended_files(
    spark, tmp_path, lookups
):
    path = str(tmp_path / "facts")
    facts = enrich_facts(make_facts(spark, a=[100.0, 150.0]))
    facts.filter("id = 1").select(*schemas.PLAIN_FACTS).write.parquet(path)
    publish(spark, parquet_relation(path), *lookups)
    facts.filter("id = 2").write.mode("append").parquet(path)
    derived_values = collect_sorted_rows(
        spark.table("vw_indicadores_long"), "variacion_pct", "media_movil_3m"
    )
    assert derived_values == [(None, None), (50.0, 125.0)]


def test_incremental_refresh_matches_full_rebuild_and_logs_changes(spark, tmp_path):
    catalog = frame(
        spark, schemas.SERIES_CATALOG, [("a", "C", "e", "reservas"), ("b", "C", "e")]
    )
    rules = frame(spark, schemas.RANGE_RULES, [("a", 0.0, 10.0)])
    history = make_facts(spark, a=[99.0, 1.0], b=[1.0, 1.0], c=[1.0])
    table = FactTable(spark, f"{tmp_path}/facts").copy_from(history)
    refreshed, rebuilt = (
        ReportingTables(f"{tmp_path}/{n}", table, catalog, rules) for n in "xy"
    )
    refreshed.build()
    table.upsert(make_facts(spark, a=[5.0, 1.0], b=[..., 2.0], c=[1.0]))
    table.upsert(make_facts(spark, 2021, a=[77.0]))
    for _ in range(2):
        refreshed.refresh()
    rebuilt.build()
    for name in TABLE_KEYS:
        assert_tables_equal(refreshed.table(name).read(), rebuilt.table(name).read())
    assert collect_sorted_rows(refreshed.changes().read().drop("facts_version")) == [
        ("annual_stats", "a", "2020", "update"),
        ("annual_stats", "a", "2021", "insert"),
        ("annual_stats", "b", "2020", "update"),
        ("outlier_rows", "a", "Ene.2020", "delete"),
        ("outlier_rows", "a", "Ene.2021", "insert"),
        ("pivot_wide", "e", "Ene.2020", "update"),
        ("pivot_wide", "e", "Ene.2021", "insert"),
    ]


@pytest.fixture
def copies_of(spark, tmp_path):
    """Return a factory for reporting tables where only series 'a' has a catalog entry and range rule."""

    def build_reporting_tables(history):
        catalog = frame(spark, schemas.SERIES_CATALOG, [("a", "C", "e", "reservas")])
        rules = frame(spark, schemas.RANGE_RULES, [("a", 0.0, 10.0)])
        table = FactTable(spark, f"{tmp_path}/facts").copy_from(history)
        reporting_tables = ReportingTables(f"{tmp_path}/copies", table, catalog, rules)
        reporting_tables.build()
        return reporting_tables

    return build_reporting_tables


def test_refresh_diffs_facts_once_per_source_version(spark, copies_of, monkeypatch):
    def spy_rewritten_since(version):
        diffed_versions.append(version)
        return FactTable.rewritten_since(reporting_tables.facts, version)

    reporting_tables = copies_of(make_facts(spark, a=[1.0, 2.0]))
    diffed_versions = []
    monkeypatch.setattr(reporting_tables.facts, "rewritten_since", spy_rewritten_since)
    initial_annual_df = reporting_tables.table("annual_stats").read()
    reporting_tables.facts.upsert(make_facts(spark, a=[99.0]))
    reporting_tables.refresh()
    assert diffed_versions == [1]

    stale_table = reporting_tables.table("annual_stats")
    stale_table.commit(initial_annual_df, stale_table.partitions, facts_version=1)
    reporting_tables.facts.upsert(make_facts(spark, 2021, a=[3.0]))
    reporting_tables.refresh()
    assert sorted(diffed_versions[1:]) == [1, 2]
    refreshed_dfs = {name: reporting_tables.table(name).read() for name in TABLE_KEYS}
    reporting_tables.build()
    for name, df in refreshed_dfs.items():
        assert_tables_equal(df, reporting_tables.table(name).read())


def test_refresh_handles_null_and_duplicate_keys(spark, copies_of):
    # Synthetic rows with a duplicate key, null keys and null values.
    fact_rows = [(1, "a", "Ene.2020", 99.0)] * 2 + [
        (2, None, "Ene.2020", 1.0),
        (3, "a", None, 1.0),
    ]
    fact_rows += [(4, "a", "Feb.2020", None), (5, "a", "Mar.2020", None)]
    reporting_tables = copies_of(frame(spark, schemas.FACTS, fact_rows))
    reporting_tables.facts.upsert(make_facts(spark))
    reporting_tables.refresh()
    assert reporting_tables.changes().read().isEmpty()

    reporting_tables.facts.upsert(make_facts(spark, a=[5.0, 6.0, None]))
    reporting_tables.refresh()
    assert collect_sorted_rows(
        reporting_tables.table("outlier_rows").read(), "id", "valor"
    ) == [(1, 99.0)]
    assert collect_sorted_rows(
        reporting_tables.changes().read().drop("facts_version")
    ) == [
        ("annual_stats", "a", "2020", "update"),
        *[("outlier_rows", "a", "Ene.2020", "update")] * 2,
        ("pivot_wide", "e", "Ene.2020", "update"),
        ("pivot_wide", "e", "Feb.2020", "update"),
    ]
