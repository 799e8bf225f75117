"""Materialized pivot, annual and outlier views, for dashboards that query them often."""

from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.functions.periods import year_of
from monthline.operators.lookup import filter_by_series
from monthline.operators.series import (
    HEADLINE_COLUMNS,
    filter_valid_labels,
    select_primary_series,
)
from monthline.schemas import FACT_KEY
from monthline.sources.facts import FactTable
from monthline.sources.tables import ROW_BYTES, ParquetTable, SeriesTable
from monthline.storage import materialize
from monthline.views import definitions
from monthline.views.definitions import evaluate_view

# The key columns (subject, period) of each reporting table.
TABLE_KEYS = {
    "pivot_wide": ["economia", "periodo"],
    "annual_stats": ["indicador", "anio"],
    "outlier_rows": FACT_KEY,
}
CHANGES: schemas.Columns = {
    "facts_version": "bigint",
    "table_name": "string",
    "subject": "string",
    "period": "string",
    "change": "string",
}
# Approximate number of fact rows per reporting row, used to size a new table's layout.
_FACTS_PER_ROW = 12


class _TableRefresh(NamedTuple):
    """A reporting table's keys affected by loads, and the recomputed rows for those keys."""

    name: str
    copy: SeriesTable
    scope: DataFrame
    rows: DataFrame


@dataclass(frozen=True)
class ReportingTables:
    """Materialized views under ``folder``. Each records the version of ``facts`` it reflects.

    Refreshes only pick up fact loads. Call ``build`` again after the catalog or rules change.
    """

    folder: str
    facts: FactTable
    catalog: DataFrame
    rules: DataFrame

    def table(self, name: str) -> SeriesTable:
        """Open a new handle to the named reporting table."""
        columns = dict(self._view(name, self.facts.read(partitions=())).dtypes)
        return SeriesTable(
            self.facts.spark, f"{self.folder}/{name}", columns, TABLE_KEYS[name][0]
        )

    def changes(self) -> ParquetTable:
        """Open the change log of rows that refreshes inserted, updated or deleted."""
        return ParquetTable(self.facts.spark, f"{self.folder}/changes", CHANGES)

    def build(self) -> None:
        """Build every reporting table from the full fact table."""
        facts = self.facts.read()
        version = self.facts.version.number
        # An estimate is enough for the layout. Count rows only if the table has no size metadata.
        n_facts = self.facts.n_bytes // ROW_BYTES or facts.count()
        with self.facts.bounded_tasks(), side_jobs(self.facts.spark) as submit:
            for name in TABLE_KEYS:
                table = self.table(name)
                n_added = 0 if table.partitions else n_facts // _FACTS_PER_ROW
                commit = partial(table.commit, n_added=n_added, facts_version=version)
                submit(commit, self._view(name, facts), table.partitions)

    def refresh(self) -> None:
        """Incrementally recompute the rows affected by new or updated facts, and log the changes.

        Only the partitions of the affected series and economies are read. The change log is
        committed first, so an interrupted refresh can be retried.
        """
        version = self.facts.version.number
        change_log = self.changes()
        tables = {name: self.table(name) for name in TABLE_KEYS}
        synced_versions = {
            name: table.progress("facts_version") for name, table in tables.items()
        }
        stale_names = [name for name in TABLE_KEYS if synced_versions[name] != version]
        with self.facts.bounded_tasks(), side_jobs(self.facts.spark) as submit:
            # All tables reflect the same fact version, unless a previous run was interrupted.
            changed_keys = {
                since: self._changed(since)
                for since in {synced_versions[name] for name in stale_names}
            }
            futures = [
                submit(
                    self._renewal,
                    name,
                    tables[name],
                    changed_keys[synced_versions[name]],
                )
                for name in stale_names
            ]
            refreshes = [future.result() for future in futures]
            if refreshes and change_log.progress("facts_version") != version:
                log_rows = reduce(DataFrame.union, map(_build_change_log, refreshes))
                log_rows = log_rows.withColumn("facts_version", F.lit(version))
                change_log.commit(log_rows, facts_version=version)
            for name, table, scope, rows in refreshes:
                submit(
                    partial(table.replace, facts_version=version),
                    rows,
                    TABLE_KEYS[name],
                    scope,
                )

    def _view(self, name: str, facts: DataFrame) -> DataFrame:
        if name == "pivot_wide":
            return evaluate_view(definitions.pivot, facts, catalog=self.catalog)
        if name == "annual_stats":
            return evaluate_view(definitions.annual_stats, facts)
        return evaluate_view(definitions.outliers, facts, rules=self.rules)

    def _changed(self, since_version: int | None) -> DataFrame:
        """Return the keys of facts inserted, or whose value changed, after ``since_version``."""
        old_rows, new_rows = self.facts.rewritten_since(since_version or 0)
        changed_rows = new_rows.select(*FACT_KEY, "valor").subtract(
            old_rows.select(*FACT_KEY, "valor")
        )
        return materialize(changed_rows.select(*FACT_KEY))

    def _renewal(
        self, name: str, table: SeriesTable, changed_keys: DataFrame
    ) -> _TableRefresh:
        scope = series = materialize(self._scope(name, changed_keys))
        if name == "pivot_wide":
            series = self.catalog.join(scope, "economia", "left_semi")
        facts = filter_by_series(
            self.facts.read(self.facts.partitions_of(series)), series
        )
        rows = self._view(name, facts).join(scope, TABLE_KEYS[name], "left_semi")
        return _TableRefresh(name, table, scope, materialize(rows))

    def _scope(self, name: str, changed_keys: DataFrame) -> DataFrame:
        """Map changed fact keys to table keys. ``shows`` flags rows that use a changed value."""
        if name == "pivot_wide":
            primary_series = select_primary_series(self.catalog, *HEADLINE_COLUMNS)
            changed_keys = changed_keys.join(
                self.catalog.dropna(subset="economia"), "indicador"
            ).join(
                primary_series.selectExpr("indicador", "true AS shows"),
                "indicador",
                "left",
            )
        else:
            changed_keys = changed_keys.withColumn("shows", F.lit(True))
        if name == "annual_stats":
            changed_keys = filter_valid_labels(changed_keys).withColumn(
                "anio", year_of()
            )
        return changed_keys.groupBy(*TABLE_KEYS[name]).agg(
            F.bool_or("shows").alias("shows")
        )


def _build_change_log(refresh: _TableRefresh) -> DataFrame:
    name, table, scope, rows = refresh
    subject, period = key = TABLE_KEYS[name]
    existing_keys = table.read(table.partitions_of(scope)).selectExpr(
        *key, "true AS before"
    )
    change_type = (
        F.when(F.col("after") & F.isnull("before"), "insert")
        .when(F.col("before") & F.isnull("after"), "delete")
        .when(F.col("before") & F.col("shows"), "update")
    )
    return (
        scope.join(existing_keys, key, "left")
        .join(rows.selectExpr(*key, "true AS after"), key, "left")
        .select(
            F.lit(name).alias("table_name"),
            F.col(subject).alias("subject"),
            F.col(period).cast("string").alias("period"),
            change_type.alias("change"),
        )
        .dropna(subset="change")
    )
