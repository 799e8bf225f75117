import pytest

from monthline import cli
from monthline.sources.facts import FactTable
from tests.support import assert_tables_equal, run_reference_sql

LOAD_ARGS = ["load", "--data", "d", "--table", "t", "--reports", "r"]


def parse_load_options(*flags):
    args = cli.build_parser().parse_args([*LOAD_ARGS, *flags])
    return args.mode, args.start, args.end, args.series


def test_load_defaults():
    assert parse_load_options() == ("incremental", None, None, None)


@pytest.mark.parametrize(
    "flags",
    [
        "--mode --start --end --series",
        "--modo --inicio --fin --indicador",
        "-m -i -f -ind",
    ],
)
def test_load_accepts_option_aliases(flags):
    mode, start, end, series = flags.split()
    argv = [mode, "full", start, "2023-1", end, "2024-12", series, "a", "b"]
    assert parse_load_options(*argv) == ("full", "2023-1", "2024-12", ["a", "b"])


@pytest.mark.parametrize("flags", [["--mode", "delta"], ["--end", "2024-13"]])
def test_invalid_options_exit_before_spark_starts(flags):
    with pytest.raises(SystemExit):
        parse_load_options(*flags)


def test_load_command_writes_fact_table(spark, awkward_dir, tmp_path):
    table_path = str(tmp_path / "facts")
    reports_path = str(tmp_path / "reports")
    command = [
        "load",
        "--data",
        awkward_dir,
        "--table",
        table_path,
        "--reports",
        reports_path,
    ]
    assert cli.main([*command, "--copy-stored"]) == 0
    assert (
        cli.main([*command, "--mode", "full", "--api", (tmp_path / "nothing").as_uri()])
        == 1
    )
    expected = run_reference_sql(awkward_dir, "run_incremental").drop_columns(
        "fecha_carga"
    )
    assert_tables_equal(
        FactTable(spark, table_path).read().drop("fecha_carga"), expected
    )


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "calendar_dim", "--data", awkward_dir, "--output", output_path]
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(output_path), run_reference_sql(awkward_dir, "calendar_dim")
    )


def test_invalid_data_path_prints_one_line_error(spark, tmp_path, capsys):
    assert cli.main(["query", "calendar_dim", "--data", str(tmp_path)]) == 1
    [line] = capsys.readouterr().err.splitlines()
    assert "stored_facts.parquet" in line
