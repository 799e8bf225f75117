"""Test models against brute-force references, synthetic patterns and holdout months."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthline import schemas
from monthline.functions.periods import label_month, parse_month_option
from monthline.models import smoothing
from monthline.models.anomalies import anomaly_scores
from monthline.models.comovement import comovement_groups
from monthline.models.drop_risk import drop_risk
from monthline.models.forecast import forecast_backtest
from monthline.models.policy import rate_response
from monthline.models.seasonal_families import seasonal_families
from monthline.queries import models
from monthline.sources.dataset import Dataset
from tests.support import (
    MONTH_NUMBERS,
    assert_tables_equal,
    make_facts,
    frame,
    label,
    collect_sorted_rows,
    collect_series_values,
    make_staged_rows,
    run_reference_sql,
)


def compute_monthly_diffs(values: dict[int, float]) -> dict[int, float]:
    return {
        month: values[month] - values[month - 1]
        for month in values
        if month - 1 in values
    }


def replace_values_from_month(facts, start_month: str):
    """Return the facts with all values from `start_month` onward perturbed."""
    perturbed = F.when(
        label_month() >= parse_month_option(start_month), F.expr("valor * 3 + id % 5")
    )
    return facts.withColumn("valor", perturbed.otherwise(F.col("valor")))


def make_catalog(spark, **concepts):
    rows = [(name, "C", "economy", concept) for name, concept in concepts.items()]
    return frame(spark, schemas.SERIES_CATALOG, rows)


def test_trend_matches_dense_hodrick_prescott_solution(spark, data_dir):
    expected = {}
    for name, values in collect_series_values(Dataset(spark, data_dir).facts).items():
        second_diff = np.diff(np.eye(len(values)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(values)) + 14_400 * second_diff.T @ second_diff,
            [*values.values()],
        )
        expected |= {(name, month): point for month, point in zip(values, trend)}
    rows = collect_sorted_rows(models.smooth_trend(spark, data_dir))
    actual = {(name, MONTH_NUMBERS[month]): trend for name, month, _, trend in rows}
    assert actual == pytest.approx(expected, rel=1e-7, abs=1e-7)


def test_trend_equals_input_for_short_constant_and_linear_series(spark):
    linear_values = [2.5 * n for n in range(40)]
    facts = make_facts(
        spark, one=[3.0], two=[1.0, ..., 9.0], flat=[0.1] * 30, line=linear_values
    )
    assert smoothing.smooth_trend(facts).filter("trend = valor").count() == 73


def test_clipped_range_rules_match_python_reference(spark, data_dir):
    expected = []
    for name, values in sorted(
        collect_series_values(Dataset(spark, data_dir).facts).items()
    ):
        retained, n_passes = list(values.values()), 0
        while len(values) >= 12:
            mean, margin = statistics.mean(retained), 3 * statistics.stdev(retained)
            inliers = [
                value for value in retained if mean - margin <= value <= mean + margin
            ]
            if inliers == retained:
                bounds = map(pytest.approx, (mean - margin, mean + margin))
                expected.append(
                    (
                        name,
                        *bounds,
                        len(retained),
                        len(values) - len(retained),
                        n_passes,
                    )
                )
                break
            retained, n_passes = inliers, n_passes + 1
    assert collect_sorted_rows(models.clipped_range_rules(spark, data_dir)) == expected


def test_sigma_clipping_iterates_until_convergence(spark):
    facts = make_facts(spark, a=[10.0**n for n in range(40, 0, -1)] + [0.1] * 20)
    assert collect_sorted_rows(smoothing.clipped_range_rules(facts)) == [
        ("a", 0.1, 0.1, 20, 40, 40)
    ]


def test_comovement_groups_match_reference_with_small_tiles(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    groups = comovement_groups(dataset.facts, dataset.catalog, tile_series=3)
    assert_tables_equal(groups, run_reference_sql(sample_dir, "comovement_groups"))


@pytest.mark.parametrize("tile_series", [2, 100])
def test_comovement_groups_include_transitively_linked_series(spark, tile_series):
    angles = np.arange(48) * np.pi / 6
    changes = {f"chain {n}": np.sin(angles + n / 2) for n in range(6)}
    changes["far from zero"] = changes["chain 0"] + 1e9
    changes |= {
        "steady": np.ones(48),
        "steady too": np.ones(48),
        "short": changes["chain 0"][:23],
    }
    facts = make_facts(
        spark, **{name: [0.0, *np.cumsum(diffs)] for name, diffs in changes.items()}
    )
    catalog = make_catalog(spark, **dict.fromkeys(changes))
    groups = comovement_groups(facts, catalog, tile_series=tile_series)
    assert collect_sorted_rows(
        groups, "indicador", "group_leader", "group_size", "n_links"
    ) == [
        *(
            (f"chain {n}", "chain 0", 7, n_links)
            for n, n_links in enumerate([2, 3, 2, 2, 2, 1])
        ),
        ("far from zero", "chain 0", 7, 2),
        *((name, name, 1, 0) for name in ("short", "steady", "steady too")),
    ]


def test_rate_response_recovers_known_coefficients(spark):
    prices = [random.Random(n).uniform(-1, 2) for n in range(40)]
    rate = [3.0]
    for inflation in prices:
        rate.append(0.5 + 0.8 * rate[-1] + 1.5 * inflation)
    catalog = make_catalog(spark, rate="tasa_referencia", prices="inflacion")
    [fit] = collect_sorted_rows(
        rate_response(make_facts(spark, rate=rate, prices=prices), catalog)
    )
    assert fit[1:] == pytest.approx((40, 0.5, 0.8, 1.5, 0), abs=1e-12)

    collinear = make_facts(spark, rate=rate, prices=[2 * value + 1 for value in rate])
    assert collect_sorted_rows(rate_response(collinear, catalog)) == [
        ("economy", 40, None, None, None, None)
    ]


def test_forecasts_cover_series_with_enough_history(spark, data_dir):
    origin = parse_month_option("2024-12")
    expected = [
        (
            name,
            horizon,
            label(2025, horizon - 1),
            values[origin],
            values.get(origin + horizon),
        )
        for name, values in sorted(
            collect_series_values(Dataset(spark, data_dir).facts).items()
        )
        if origin in values and sum(month <= origin for month in values) >= 36
        for horizon in range(1, 7)
    ]
    forecasts = models.forecast_backtest(spark, data_dir).toArrow()
    assert collect_sorted_rows(forecasts.drop_columns("forecast")) == expected
    assert np.isfinite(forecasts["forecast"].to_numpy()).all()


@pytest.mark.parametrize("origin", ["2023-12", "2024-12"])
def test_forecasts_outperform_naive_baseline(spark, sample_dir, origin):
    forecasts = forecast_backtest(Dataset(spark, sample_dir).facts, origin)
    relative_mae = F.expr(
        "try_divide(sum(abs(forecast - actual)), sum(abs(baseline - actual)))"
    )
    error_ratios = [
        value
        for _, value in collect_sorted_rows(
            forecasts.groupBy("indicador").agg(relative_mae).dropna()
        )
    ]
    assert len(error_ratios) >= 100 and statistics.median(error_ratios) <= 0.9


def test_forecasts_do_not_leak_future_data(spark, awkward_dir):
    facts = Dataset(spark, awkward_dir).facts
    original, perturbed = (
        collect_sorted_rows(forecast_backtest(df, "2024-12").drop("actual"))
        for df in (facts, replace_values_from_month(facts, "2025-1"))
    )
    assert original and original == perturbed


def test_drop_risk_covers_holdout_months(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    reserves = dataset.facts.join(
        dataset.catalog.filter("concepto = 'reservas'"), "indicador"
    )
    expected = [
        (name, label(0, month), int(change / values[month - 1] * 100 < -5))
        for name, values in collect_series_values(reserves).items()
        for month, change in compute_monthly_diffs(values).items()
        if month >= parse_month_option("2024-1") and values[month - 1] != 0
    ]
    scored = collect_sorted_rows(models.drop_risk_model(spark, data_dir))
    assert [row[:3] for row in scored] == sorted(expected)
    assert all(0 <= row[3] <= 1 for row in scored)


def test_drop_risk_meets_minimum_auc_on_holdout(spark, sample_dir):
    scored = collect_sorted_rows(
        models.drop_risk_model(spark, sample_dir), "caida_significativa", "risk"
    )
    negatives, positives = (
        np.array([risk for is_drop, risk in scored if is_drop == flag])
        for flag in (0, 1)
    )
    assert len(positives) >= 50 and (positives[:, None] > negatives).mean() >= 0.7


def test_drop_risk_does_not_leak_current_or_future_data(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    original, perturbed = (
        drop_risk(facts, dataset.catalog, "2023-12").filter(
            "periodo IN ('May.2024', 'Jun.2024')"
        )
        for facts in (dataset.facts, replace_values_from_month(dataset.facts, "2024-6"))
    )
    assert_tables_equal(
        original.drop("caida_significativa"),
        perturbed.drop("caida_significativa"),
        tolerance=0,
    )


def test_seasonal_clusters_match_reference_profiles(spark, data_dir):
    profiles, n_changes = {}, {}
    for name, values in collect_series_values(Dataset(spark, data_dir).facts).items():
        changes = compute_monthly_diffs(values)
        seasons = [
            [change for month, change in changes.items() if month % 12 == n]
            for n in range(12)
        ]
        if min(map(len, seasons)) >= 3:
            medians = np.array([statistics.median(season) for season in seasons])
            if np.linalg.norm(medians) > 1e-6:
                profiles[name], n_changes[name] = medians / np.linalg.norm(
                    medians
                ), len(changes)

    rows = collect_sorted_rows(models.seasonal_clusters(spark, data_dir))
    assert {name: count for name, count, *_ in rows} == n_changes
    for name, _, cluster, distance in rows:
        centroid = np.mean(
            [profiles[row[0]] for row in rows if row[2] == cluster], axis=0
        )
        assert cluster in range(6)
        assert distance == pytest.approx(
            np.linalg.norm(profiles[name] - centroid), abs=1e-9
        )
    if len(rows) >= 100:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(rows)
        assert sum(row[3] ** 2 for row in rows) <= 0.65 * total_sum_of_squares


def test_seasonal_clusters_are_deterministic(spark, sample_dir):
    assert_tables_equal(
        *(models.seasonal_clusters(spark, sample_dir) for _ in range(2))
    )


def test_seasonal_clusters_are_scale_invariant(spark):
    peak = [0.0] * 11 + [1.0]
    sawtooth = [float(n) for n in range(12)]
    facts = make_facts(
        spark, a=peak * 4, b=sawtooth * 4, c=[64 * x for x in peak] * 4, flat=[1.0] * 48
    )
    clusters = seasonal_families(facts)
    assert collect_sorted_rows(clusters, "indicador", "cluster") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
    ]


@pytest.mark.parametrize("n_rare", [1, 54, 55])
def test_seasonal_clusters_weight_profiles_by_series_count(spark, n_rare):
    rng = np.random.default_rng(1)
    common_patterns = rng.normal(size=12) + 0.5 * rng.normal(size=(6, 12))
    patterns = np.vstack(
        [common_patterns.repeat(200, axis=0), rng.normal(size=(n_rare, 12))]
    )
    changes = patterns - np.roll(patterns, 1, axis=1)
    profiles = changes / np.linalg.norm(changes, axis=1, keepdims=True)
    facts = make_facts(
        spark, **{f"s{n}": pattern.tolist() * 4 for n, pattern in enumerate(patterns)}
    )
    inertia = sum(
        distance**2
        for (distance,) in collect_sorted_rows(seasonal_families(facts), "distance")
    )
    assert inertia <= 0.65 * np.var(profiles, axis=0).sum() * len(profiles)


def test_anomaly_scores_account_for_seasonality_and_tolerate_stored_outliers(spark):
    rng = random.Random(1)
    sales = [100 + 50 * (n % 12 == 11) + rng.gauss(0, 1) for n in range(57)] + [1000.0]
    facts = make_facts(
        spark, sales=sales, rate=[2.0] * 20 + [2.25] * 20, short=[1.0, 2.0]
    )
    cases = {
        ("sales", "Nov.2024", 101.0): False,
        ("sales", "Nov.2024", 150.0): True,
        ("sales", "Dic.2024", 150.0): False,
        ("sales", "Dic.2024", 101.0): True,
        ("sales", "Oct.2024", 1000.0): True,
        ("sales", "Dic.2019", 149.0): False,
        ("rate", "May.2023", 2.5): False,
        ("rate", "May.2023", 22.5): True,
        ("short", "Mar.2020", 1e6): False,
        ("unknown", "Mar.2020", 1e6): False,
    }
    scores = anomaly_scores(
        facts, make_staged_rows(spark, [*cases, ("sales", "junk", 1.0)])
    )
    rows = collect_sorted_rows(
        scores, "indicador", "periodo", "valor", "is_anomaly", "score"
    )
    assert {row[:3]: row[3] for row in rows} == cases
    assert {row[0] for row in rows if row[4] is None} == {"short", "unknown"}


def test_injected_anomalies_are_detected_with_few_false_positives(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    staged = dataset.staged.filter("indicador NOT RLIKE '^(inflacion|saldo|tasa)'")
    corrupted = staged.withColumn(
        "valor", F.expr("if(pos % 10 = 0, valor * 1.6, valor)")
    )
    scores = anomaly_scores(dataset.facts, corrupted).filter("score IS NOT NULL")
    rates_df = scores.groupBy(F.expr("pos % 10 = 0")).agg(
        F.avg(F.col("is_anomaly").cast("int"))
    )
    anomaly_rates = dict(collect_sorted_rows(rates_df))
    assert anomaly_rates[True] > 0.9 and anomaly_rates[False] < 0.02
