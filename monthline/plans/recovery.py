"""Fault injection to verify that a load recovers from an interrupted write on cluster storage."""

from collections.abc import Sequence
from dataclasses import replace

from monthline.plans.load import Loader, LoadOptions
from monthline.sources.facts import FactTable


class LoadInterrupted(BaseException):
    """Simulated interrupt. Extends ``BaseException`` so that the load does not catch it."""


class InterruptingFactTable(FactTable):
    """Fact table that raises ``LoadInterrupted`` after writing data files, before the commit."""

    def _write(self, df):
        super()._write(df)
        raise LoadInterrupted


def run_incremental_loads(
    loader: Loader, end_months: Sequence[str], stop_during: str | None = None
) -> FactTable:
    """Run one incremental load up to each of ``end_months`` and return the table.

    The load that ends at ``stop_during`` is interrupted mid-write and then restarted. Each load
    reopens the table, so it sees only persisted state.
    """
    spark = loader.table.spark
    path = loader.table.root.path
    for end in end_months:
        if end == stop_during:
            try:
                replace(loader, table=InterruptingFactTable(spark, path)).run(
                    LoadOptions(end=end)
                )
            except LoadInterrupted:
                pass
        replace(loader, table=FactTable(spark, path)).run(LoadOptions(end=end))
    return FactTable(spark, path)
