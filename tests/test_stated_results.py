"""Compare query results with reference SQL on sample data, edge cases and empty tables."""

import pyarrow.compute as pc
import pytest
from monthline.queries import loads, sql
from tests.support import (
    assert_tables_equal,
    run_duckdb_query,
    collect_sorted_rows,
    run_reference_sql,
)


@pytest.mark.parametrize(
    "query, statement",
    [(loads.replay_runs, "replayed_rows"), (loads.database_upsert, "delivered_rows")],
)
def test_rows_match_reference_and_ids_are_not_reused(spark, data_dir, query, statement):
    table = query(spark, data_dir).toArrow()
    max_stored_id = run_duckdb_query(
        data_dir, "SELECT coalesce(max(id), 0) FROM stored_facts"
    )[0][0]
    ids = table["id"]
    assert len(ids.drop_null().unique()) == len(ids)
    stored_ids = pc.if_else(pc.greater(ids, max_stored_id), None, ids)
    assert_tables_equal(
        table.set_column(0, "id", stored_ids), run_reference_sql(data_dir, statement)
    )


def test_run_summary_counts(spark, data_dir):
    summary = loads.run_summary(spark, data_dir).toArrow()
    assert summary["duration_s"][0].as_py() >= 0
    assert_tables_equal(
        summary.drop_columns("duration_s"),
        run_reference_sql(data_dir, "run_summary_counts"),
    )


def test_restart_after_interrupted_write_matches_reference(spark, data_dir):
    table = loads.run_restart_after_stop(spark, data_dir).toArrow()
    assert_tables_equal(
        table.drop_columns("id"), run_reference_sql(data_dir, "caught_up_rows")
    )
    sorted_rows = collect_sorted_rows(table, "id", "periodo")
    assert [row_id for row_id, _ in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    load_numbers = [int(month[-4:]) // 2 for _, month in sorted_rows]
    assert load_numbers == sorted(load_numbers)


def test_imported_rows_match_reference_with_sequential_ids_from_one(spark, data_dir):
    table = loads.import_plain_batch(spark, data_dir).toArrow()
    assert_tables_equal(
        table.drop_columns("id"), run_reference_sql(data_dir, "imported_rows")
    )
    assert sorted(table["id"].to_pylist()) == list(range(1, len(table) + 1))
