"""Test that queries work as the first operation in a new Spark application."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import assert_tables_equal, run_reference_sql

FIRST_QUERY_SCRIPT = """
import sys
from monthline.queries.audits import facts_as_of
from monthline.session import get_session

spark = get_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
facts_as_of(spark, sys.argv[1]).write.parquet(sys.argv[2])
"""


def test_facts_as_of_when_runs_table_is_read_first(awkward_dir, tmp_path):
    """Spark assigns expression IDs per process, and the lowest IDs can trigger optimizer failures."""
    command = [
        sys.executable,
        "-c",
        FIRST_QUERY_SCRIPT,
        awkward_dir,
        str(tmp_path / "known"),
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    assert_tables_equal(
        pq.read_table(tmp_path / "known"), run_reference_sql(awkward_dir, "facts_as_of")
    )
