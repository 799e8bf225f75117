"""End-to-end loads and other writes, each on an isolated copy of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.operators.series import EXCHANGE_RATE, filter_usable_rows
from monthline.plans import backlog, importing, maintenance
from monthline.plans.load import Loader, LoadOptions
from monthline.plans.recovery import run_incremental_loads
from monthline.plans.report import RUN_COUNTS, Reports
from monthline.queries.dates import LOADED_AT
from monthline.sources.database import DatabaseFactTable, embedded_url
from monthline.sources.dataset import Dataset
from monthline.sources.facts import FactTable
from monthline.sources.publisher import ArchiveSource
from monthline.storage import checkpoint, new_work_folder
from monthline.views.copies import ReportingTables


def _create_loader(data: Dataset, history: DataFrame | None) -> Loader:
    """Create a loader from the response archive to a new table, seeded with any ``history``."""
    folder = new_work_folder(data.spark, "load")
    table = FactTable(data.spark, f"{folder}/facts")
    if history is not None:
        table.copy_from(history)
    reports = Reports(data.spark, f"{folder}/reports")
    return Loader(
        data.catalog, data.rules, ArchiveSource(data.responses), table, reports
    )


def _load_and_read_table(loader: Loader, **options) -> DataFrame:
    loader.run(LoadOptions(loaded_at=LOADED_AT, **options))
    return loader.table.read()


def run_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load, resuming after each high-water mark, and return the fact table."""
    data = Dataset(spark, data_dir)
    return _load_and_read_table(_create_loader(data, data.facts))


def run_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the full default range, including revisions, and return the fact table."""
    data = Dataset(spark, data_dir)
    return _load_and_read_table(_create_loader(data, data.facts), mode="full")


def run_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load with default options and return the new fact table."""
    return _load_and_read_table(_create_loader(Dataset(spark, data_dir), history=None))


def run_selected_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the exchange rates for 2023 and 2024 and return the fact table."""
    data = Dataset(spark, data_dir)
    fx_series = data.catalog.filter(F.col("concepto") == EXCHANGE_RATE)
    loader = _create_loader(data, data.facts)
    return _load_and_read_table(
        loader, mode="full", start="2023-1", end="2024-12", series=fx_series
    )


def run_label_order_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load using lexicographic label order and return the fact table."""
    data = Dataset(spark, data_dir)
    return _load_and_read_table(_create_loader(data, data.facts), order="label")


def run_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after three loads, the second interrupted mid-write and restarted."""
    loader = _create_loader(Dataset(spark, data_dir), history=None)
    table = run_incremental_loads(
        loader, ["2021-12", "2023-12", "2025-12"], stop_during="2023-12"
    )
    return table.read().drop("fecha_carga")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load and return its status and counts from the run log."""
    data = Dataset(spark, data_dir)
    loader = _create_loader(data, data.facts)
    loader.run(LoadOptions(loaded_at=LOADED_AT))
    return loader.reports.read("run_log").select("estado", *RUN_COUNTS)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default load and return each catalog series' high-water mark, counts and stats."""
    data = Dataset(spark, data_dir)
    loader = _create_loader(data, data.facts)
    loader.run(LoadOptions(loaded_at=LOADED_AT))
    return loader.reports.read("series").drop("run_id")


def import_plain_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the five base columns of all stored and staged rows into a new table as one batch."""
    data = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "import")
    batch = data.facts.select(*schemas.BATCH).union(data.staged.select(*schemas.BATCH))
    table = FactTable(spark, f"{folder}/facts")
    importing.import_rows(
        table, batch, data.rules, importing.latest_first_order(), f"{folder}/report"
    )
    return table.read()


def refresh_reporting_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the usable backlog and return the changes to the wide, annual and outlier tables."""
    data = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "reporting")
    table = FactTable(spark, f"{folder}/facts").copy_from(data.facts)
    reporting_tables = ReportingTables(
        f"{folder}/copies", table, data.catalog, data.rules
    )
    with side_jobs(spark) as submit:
        submit(reporting_tables.build)
        batch = checkpoint(
            backlog.backlog_batch(filter_usable_rows(data.staged), LOADED_AT)
        )
    table.upsert(batch)
    reporting_tables.refresh()
    return reporting_tables.changes().read().drop("facts_version")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged backlog and return the fact table with each row's merge action."""
    data = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "merge")
    table = FactTable(spark, f"{folder}/facts", schemas.PLAIN_FACTS).copy_from(
        data.facts
    )
    return backlog.merge_backlog(table, data.staged, f"{folder}/quarantine", LOADED_AT)


def replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged runs in order, each atomically, and return the fact table."""
    data = Dataset(spark, data_dir)
    folder = new_work_folder(spark, "replay")
    table = FactTable(spark, f"{folder}/facts", backlog.AUDITED_FACTS)
    table.copy_from(data.facts.withColumn("n_writes", F.lit(0)))
    backlog.replay_runs(table, data.staged, f"{folder}/ledger")
    return table.read()


def database_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the usable backlog into a database fact table in one transaction and read it back.

    Uses the embedded Derby database that ships with Spark. Derby runs in-process, so this query
    requires local mode. On a cluster, pass a database server URL to ``DatabaseFactTable``.
    """
    data = Dataset(spark, data_dir)
    url = embedded_url(spark, new_work_folder(spark, "database"))
    table = DatabaseFactTable(spark, url, columns=schemas.PLAIN_FACTS)
    with side_jobs(spark) as submit:
        submit(table.copy_from, data.facts)
        batch = checkpoint(
            backlog.backlog_batch(filter_usable_rows(data.staged), LOADED_AT)
        )
    table.upsert(batch)
    return table.read()


def backfill_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table in the current schema, with derived columns fully backfilled."""
    table = FactTable(spark, new_work_folder(spark, "backfill"))
    maintenance.backfill_derived(table.copy_from(Dataset(spark, data_dir).facts))
    return table.read()


def union_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the union of stored and staged rows, sorted by series and month."""
    data = Dataset(spark, data_dir)
    return maintenance.export_sorted(
        data.facts, data.staged, new_work_folder(spark, "export")
    )
