"""Shared test data builders and assertion helpers."""

import json
import math
from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from monthline import schemas
from monthline.queries import sql

MONTHS = "Ene Feb Mar Abr May Jun Jul Ago Sep Oct Nov Dic".split()
LOAD_TIMESTAMP = datetime(2025, 11, 1, 8)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def label(year: int, month_offset: int = 0) -> str:
    """Return the period label `month_offset` months after January of `year`."""
    return f"{MONTHS[month_offset % 12]}.{year + month_offset // 12}"


MONTH_NUMBERS = {label(0, n): n for n in range(1_000 * 12, 10_000 * 12)}


def arrow_table(columns: schemas.Columns, rows) -> pa.Table:
    """Build an Arrow table from tuples, padding missing trailing columns with nulls."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def frame(spark, columns: schemas.Columns, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows), schemas.to_ddl(columns))


def make_facts(spark, year: int = 2020, **series) -> DataFrame:
    """Build a fact table with each series starting in January of `year`. An Ellipsis skips a month."""
    observations = [
        (name, label(year, n), value)
        for name, values in series.items()
        for n, value in enumerate(values)
        if value is not ...
    ]
    rows = [
        (n, *obs, "stored title", None, None, LOAD_TIMESTAMP)
        for n, obs in enumerate(observations, 1)
    ]
    return frame(spark, schemas.FACTS, rows)


def make_staged_rows(spark, *batches) -> DataFrame:
    """Build staged rows from one batch per run, each a list of (name, label, value[, title]) tuples."""
    rows = [
        (run_id, *row, "title")[:5]
        for run_id, batch in enumerate(batches, 1)
        for row in batch
    ]
    return frame(
        spark,
        schemas.STAGED_ROWS,
        [(n, *row, LOAD_TIMESTAMP) for n, row in enumerate(rows, 1)],
    )


def make_document(values, title: str | None = "published title") -> str:
    """Build a publisher JSON payload from a dict or a list of (label, value text) pairs."""
    pairs = values.items() if isinstance(values, dict) else values
    periods = [{"name": name, "values": [text]} for name, text in pairs]
    return json.dumps({"config": {"series": [{"name": title}]}, "periods": periods})


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_series_values(facts) -> dict[str, dict[int, float]]:
    """Return each series' values by month number in calendar order, skipping nulls and invalid labels."""
    series = defaultdict(dict)
    for name, month, value in collect_sorted_rows(
        facts, "indicador", "periodo", "valor"
    ):
        if month in MONTH_NUMBERS and value is not None:
            series[name][MONTH_NUMBERS[month]] = value
    return {name: dict(sorted(values.items())) for name, values in series.items()}


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    return run_duckdb_query(data_dir, sql.statement(query_name))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=1e-9
):
    """Assert that columns, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sort_fields]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *names), collect_sorted_rows(expected, *names)
    ):
        rows_match = actual_row == expected_row or all(
            _close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"{dict(zip(names, actual_row))} should be {expected_row}"


def _close(a, b, tolerance) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
