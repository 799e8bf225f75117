"""Test that large tables increase task count rather than task size, with identical results."""

import random
import re
from datetime import timedelta
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthline import schemas, sizing
from monthline.operators import dedup
from monthline.operators.validation import validate
from monthline.plans.importing import latest_first_order
from monthline.sources.dataset import Dataset
from monthline.sources.facts import FactTable
from monthline.sources.tables import SeriesTable
from monthline.storage import checkpoint
from monthline.streaming.staged import DropAlerts
from monthline.views.copies import ReportingTables
from tests.support import (
    LOAD_TIMESTAMP,
    arrow_table,
    assert_tables_equal,
    make_facts,
    label,
    make_staged_rows,
    run_reference_sql,
)

N_TASKS = 24


@pytest.fixture(scope="module")
def polled_dir(tmp_path_factory):
    """Write a synthetic dataset of 300 series, with staged rows heavily skewed toward the first."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("polled")
    names = [f"s{n}" for n in range(300)]
    keys = [(rng.choice(names), rng.randrange(90, 150)) for _ in range(15_000)]
    keys += [("s0", rng.randrange(118, 122)) for _ in range(55_000)]
    rng.shuffle(keys)
    keys += [(None, 0)] * 3

    def make_row(name, month):
        value = rng.choice([None, float("nan"), 0.0, *[100.0, 90.0, 97.5] * 20])
        timestamp = LOAD_TIMESTAMP + timedelta(minutes=rng.randrange(300))
        return (
            name,
            label(2020, month),
            value,
            rng.choice([None, "title", "other"]),
            timestamp,
        )

    staged = [(n, 1 + n // 20_000, *make_row(*key)) for n, key in enumerate(keys)]
    facts = [
        (n, *make_row(*key)) for n, key in enumerate(product(names, range(120)), 1)
    ]
    tables = {
        "staged_rows": (schemas.STAGED_ROWS, staged),
        "stored_facts": (schemas.PLAIN_FACTS, facts),
        "range_rules": (schemas.RANGE_RULES, [(name, 1.0, 99.0) for name in names]),
        "series_catalog": (
            schemas.SERIES_CATALOG,
            [(n, n, n, "reservas") for n in names],
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            arrow_table(*table), folder / f"{name}.parquet", row_group_size=2_000
        )
    return str(folder)


@pytest.fixture
def large(spark, polled_dir, monkeypatch, configure):
    """Return the skewed dataset, with the task size lowered so staged rows need ``N_TASKS`` tasks."""
    dataset = Dataset(spark, polled_dir)
    n_bytes = Path(dataset.path("staged_rows")).stat().st_size
    monkeypatch.setattr(sizing, "TASK_BYTES", n_bytes // N_TASKS)
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    return dataset


def test_dedup_with_composite_sort_key_uses_single_min_by(large):
    df = large.staged.select(*schemas.BATCH).withColumn("order", latest_first_order())
    deduplicated_df = dedup.keep_first(df, schemas.FACT_KEY, "order").drop("order")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert max(line.count("partial_min_by") for line in plan.splitlines()) == 1
    assert re.search(r"Exchange hashpartitioning\(indicador#\d+, \d+\)", plan)
    rank_expr = """row_number() OVER (PARTITION BY indicador, periodo
        ORDER BY fecha_carga DESC, nanvl(valor, NULL) NULLS LAST, nombre_api NULLS LAST) AS rank"""
    expected_df = (
        df.selectExpr(*schemas.BATCH, rank_expr).filter("rank = 1").drop("rank")
    )
    assert_tables_equal(
        *(table.replace(float("nan"), None) for table in (deduplicated_df, expected_df))
    )


def test_overlapping_bounded_tasks_keep_stricter_settings_and_restore_conf(
    spark, large, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1KB"})
    original_conf = spark.conf.getAll
    first_context = sizing.bounded_tasks(large.facts)
    second_context = sizing.bounded_tasks(large.staged)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1KB"
        assert not sizing.get_task_size_limits(spark)
    assert spark.conf.getAll == original_conf


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_first_micro_batch_writes_history_and_alerts_once(spark, tmp_path):
    job = DropAlerts(spark, str(tmp_path), make_facts(spark, a=[100.0], b=[10.0, 5.0]))
    job.merge(make_staged_rows(spark, [("a", "Feb.2020", 80.0)]), 0)
    assert sorted(row.indicador for row in job.result().collect()) == ["a", "b"]
    assert job.overlay().version.number == job.table().version.number == 1


def test_large_write_without_size_hint_is_split_across_tasks(spark, large, tmp_path):
    table = SeriesTable(spark, str(tmp_path), schemas.STAGED_ROWS)
    with sizing.bounded_tasks(large.staged):
        table.commit(large.staged)
    assert len(table.partitions) == 1 and len(table.read().inputFiles()) > 4
    assert table.read().count() == large.staged.count()


def test_reporting_table_partitions_scale_with_fact_table_size(spark, large, tmp_path):
    facts = FactTable(spark, str(tmp_path / "facts")).copy_from(large.facts)
    reporting_tables = ReportingTables(
        str(tmp_path / "copies"), facts, large.catalog, large.rules
    )
    reporting_tables.build()
    for name in ("pivot_wide", "annual_stats", "outlier_rows"):
        assert len(reporting_tables.table(name).partitions) > 1


def test_large_batch_is_validated_in_small_tasks(large):
    result = validate(large.staged, large.rules)
    validated_df = result.rows.select(*schemas.STAGED_ROWS, "is_outlier")
    assert_tables_equal(validated_df, run_reference_sql(large.folder, "validate_batch"))
    assert len(result.inspected.inputFiles()) >= N_TASKS


def test_many_findings_are_written_in_small_tasks(large, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = validate(large.staged, large.rules)
    findings = result.write_findings(str(tmp_path / "findings"))
    assert_tables_equal(
        findings.drop("message"), run_reference_sql(large.folder, "validation_findings")
    )
    assert max_partition_share(result.series) < 0.25 and len(findings.inputFiles()) > 8
