"""Test that approximate query results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import isfinite

from monthline.operators import sketches
from monthline.queries import analysis, audits
from monthline.sources.dataset import Dataset
from tests.support import collect_sorted_rows, collect_series_values


def assert_quantiles(values, estimates, probabilities):
    values = sorted(values)
    assert values[0] <= estimates[0] <= estimates[1] <= estimates[2] <= values[-1]
    for estimate, probability in zip(estimates, probabilities):
        assert bisect_left(values, estimate) <= (probability + 0.005) * len(values) + 1
        assert bisect_right(values, estimate) >= (probability - 0.005) * len(values) - 1


def assert_approx_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_reading_percentiles(spark, data_dir):
    readings_by_series = defaultdict(dict)
    for reading_id, name, timestamp, value in collect_sorted_rows(
        Dataset(spark, data_dir).readings
    ):
        if None not in (name, timestamp, value) and isfinite(value):
            readings_by_series[name][reading_id] = value
    rows = collect_sorted_rows(analysis.approx_range_rules(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        name: len(readings) for name, readings in readings_by_series.items()
    }
    for name, _, *estimates in rows:
        assert_quantiles(
            readings_by_series[name].values(), estimates, [0.01, 0.5, 0.99]
        )


def test_change_quantiles(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    concepts = dict(collect_sorted_rows(dataset.catalog, "indicador", "concepto"))
    changes_by_group = defaultdict(list)
    for name, values in collect_series_values(dataset.facts).items():
        for previous, (month, value) in zip(values.values(), list(values.items())[1:]):
            if concepts.get(name) is not None and previous != 0:
                changes_by_group[concepts[name], month // 12].append(
                    (value - previous) / previous * 100
                )
    rows = collect_sorted_rows(analysis.approx_change_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(changes_by_group)
    for concept, year, n_changes, n_drops, *estimates in rows:
        changes = changes_by_group[concept, year]
        assert (n_changes, n_drops) == (
            len(changes),
            sum(change < -5 for change in changes),
        )
        assert_quantiles(changes, estimates, [0.05, 0.5, 0.95])


def test_batch_cardinality(spark, data_dir):
    keys_by_run = defaultdict(list)
    for run_id, *key in collect_sorted_rows(
        Dataset(spark, data_dir).staged, "run_id", "indicador", "periodo"
    ):
        keys_by_run[run_id].append(tuple(key))
    rows = collect_sorted_rows(audits.approx_batch_cardinality(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (run_id, len(keys)) for run_id, keys in keys_by_run.items()
    ]
    cumulative_keys = set()
    for run_id, _, n_series, n_keys, n_cumulative_keys in rows:
        keys = {key for key in keys_by_run[run_id] if None not in key}
        cumulative_keys |= keys
        assert_approx_count(
            n_series, len({name for name, _ in keys_by_run[run_id]} - {None})
        )
        assert_approx_count(n_keys, len(keys))
        assert_approx_count(n_cumulative_keys, len(cumulative_keys))


def assert_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n >= 0.01 * total} <= {
        row[0] for row in rows
    }
    for name, estimate, n_total in rows:
        assert n_total == total and exact_counts[name] >= 0.005 * total
        assert abs(estimate - exact_counts[name]) <= 0.005 * total


def test_heavy_hitters(spark, data_dir):
    names = collect_sorted_rows(
        Dataset(spark, data_dir).staged.select("indicador").dropna()
    )
    assert_heavy_hitters(
        collect_sorted_rows(audits.approx_heavy_series(spark, data_dir)),
        Counter(n for (n,) in names),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    staged = spark.range(200_000, numPartitions=8).selectExpr(
        f"{name_expr} AS indicador"
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitter_series(staged)),
        Counter(n for (n,) in collect_sorted_rows(staged)),
    )
