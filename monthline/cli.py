"""CLI entry point: ``monthline load`` runs a load, ``monthline query`` runs a predefined query."""

import argparse
import logging
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from monthline import queries
from monthline.functions.periods import DEFAULT_END, DEFAULT_START, parse_month_option
from monthline.plans.load import MODES, Loader, LoadOptions
from monthline.plans.report import Reports
from monthline.session import get_session
from monthline.sources.database import DatabaseFactTable
from monthline.sources.dataset import Dataset
from monthline.sources.facts import FactTable
from monthline.sources.publisher import ArchiveSource, FolderSource, Source, UrlSource


def month(text: str) -> str:
    parse_month_option(text)
    return text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="monthline")
    subparsers = parser.add_subparsers(required=True)

    load_parser = subparsers.add_parser(
        "load", help="load the catalog's series into a fact table"
    )
    load_parser.set_defaults(command=run_load)
    load_parser.add_argument(
        "--data", required=True, help="the folder with the catalog and range rules"
    )
    load_parser.add_argument(
        "--table", required=True, help="the fact table's folder, or a JDBC URL"
    )
    load_parser.add_argument(
        "--reports", required=True, help="the folder for the run log and reports"
    )
    load_parser.add_argument(
        "--copy-stored",
        action="store_true",
        help="start a new table as a copy of stored_facts",
    )
    source_group = load_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--api", help="fetch from this base URL instead of api_responses"
    )
    source_group.add_argument(
        "--documents", help="read landed documents instead of api_responses"
    )
    load_parser.add_argument(
        "--connections",
        type=int,
        default=UrlSource.connections,
        help="requests to --api at a time",
    )
    load_parser.add_argument(
        "--mode", "--modo", "-m", choices=MODES, default=LoadOptions.mode
    )
    load_parser.add_argument(
        "--start",
        "--inicio",
        "-i",
        type=month,
        help=f"default: resume, or {DEFAULT_START}",
    )
    load_parser.add_argument(
        "--end", "--fin", "-f", type=month, help=f"default: {DEFAULT_END}"
    )
    load_parser.add_argument(
        "--series", "--indicador", "-ind", nargs="+", help="default: all"
    )
    load_parser.add_argument(
        "--order", choices=["calendar", "label"], default=LoadOptions.order
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )
    query_parser.set_defaults(command=run_query)
    query_parser.add_argument(
        "name", choices=queries.by_name(), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )
    return parser


def run_load(spark: SparkSession, args: argparse.Namespace) -> int:
    dataset = Dataset(spark, args.data)
    fact_table = _create_fact_table(spark, args.table)
    if args.copy_stored:
        fact_table.copy_from(dataset.facts)
    reports = Reports(spark, args.reports)
    loader = Loader(
        dataset.catalog,
        dataset.rules,
        _create_source(args, dataset),
        fact_table,
        reports,
    )
    run_record = loader.run(
        LoadOptions(args.mode, args.start, args.end, args.series, args.order)
    )
    return 1 if run_record.estado == "FAILED" else 0


def _create_fact_table(
    spark: SparkSession, location: str
) -> FactTable | DatabaseFactTable:
    """Return the fact table for a folder or JDBC URL.

    Database credentials are read from the environment to keep them out of process listings.
    """
    if not location.startswith("jdbc:"):
        return FactTable(spark, location)
    env_vars = {"user": "MONTHLINE_DB_USER", "password": "MONTHLINE_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return DatabaseFactTable(spark, location, properties=credentials)


def _create_source(args: argparse.Namespace, dataset: Dataset) -> Source:
    if args.api:
        return UrlSource(args.api, args.connections)
    return (
        FolderSource(args.documents)
        if args.documents
        else ArchiveSource(dataset.responses)
    )


def run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    result_df = queries.by_name()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthline").setLevel(logging.INFO)
    try:
        return args.command(SparkSession.getActiveSession() or get_session(), args)
    except AnalysisException as error:
        print(f"monthline: {error}", file=sys.stderr)
        return 1
