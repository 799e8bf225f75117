"""The fact table: one value per series and month, partitioned by series."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline import schemas
from monthline.concurrency import side_jobs
from monthline.functions.periods import SortOrder
from monthline.operators.constraints import nullify_non_finite
from monthline.operators.enrich import enrich_facts, series_tails
from monthline.operators.lookup import filter_by_series, split_by_series
from monthline.operators.merge import match_keys, merge_rows, surrogate_ids
from monthline.schemas import FACT_KEY
from monthline.sources.tables import SeriesTable
from monthline.storage import checkpoint, materialize

TAILS: schemas.Columns = {name: schemas.FACTS[name] for name in [*FACT_KEY, "valor"]}

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """A write would violate the fact table's non-null key, unique key or length constraints."""


class FactTable(SeriesTable):
    """A table with a unique, non-null (series, period label) key and stable surrogate IDs.

    The latest rows of each series (its tail) are cached in a small side table. Both tables store a
    ``stamp`` as a data version, so tails left stale by an interrupted or other write are rebuilt.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: schemas.Columns = schemas.FACTS
    ):
        super().__init__(spark, path, columns)

    def commit(self, df, replacing=(), retained_df=None, **progress: int) -> None:
        """Commit with a new ``stamp``. Pass the current one only if no key or value changes."""
        super().commit(
            df, replacing, retained_df, **{"stamp": _generate_stamp()} | progress
        )

    def copy_from(self, facts_df: DataFrame) -> "FactTable":
        """Initialize from another fact table, adding any columns missing from its schema.

        Does nothing if this table already exists.
        """
        if not self.exists:
            n_rows, last_id = facts_df.agg(F.count("*"), F.max("id")).first()
            with self.bounded_tasks(facts_df):
                self.commit(facts_df, n_added=n_rows, last_id=last_id or 0)
        return self

    def last_id(self) -> int:
        """Return the highest ID in use."""
        max_id = self.progress("last_id")
        if max_id is None and self.partitions:
            max_id = self.read().agg(F.max("id")).first()[0]
        return max_id or 0

    def tails(self) -> DataFrame:
        """Return the table's ``series_tails``, without scanning fact files once they are cached."""
        tail_table = self._tail_table()
        if self.exists and not self._in_step(tail_table):
            tails_df = series_tails(self.read())
            stamp = self.progress("stamp")
            tail_table.commit(tails_df, tail_table.partitions, stamp=stamp)
        return tail_table.read(None if self.exists else ())

    def upsert(
        self,
        batch_df: DataFrame,
        derive: bool = False,
        id_order: SortOrder = "calendar",
        counters: Sequence[str] = (),
        **progress: int,
    ) -> DataFrame:
        """Upsert a batch by series and period label, and return the IDs of the updated rows.

        See :func:`merge_rows` for the merge rules; ``derive`` computes the batch's derived columns.
        NaN and infinite values are stored as null, and nothing is deleted. Only the partitions of
        the batch's series are read, only those with a matching key are rewritten, and only the
        batch's series are merged. The batch is evaluated more than once.
        """
        with self.bounded_tasks(batch_df):
            return self._upsert(batch_df, derive, id_order, counters, progress)

    def _upsert(
        self,
        batch_df: DataFrame,
        derive: bool,
        id_order: SortOrder,
        counters: Sequence[str],
        progress: dict[str, int],
    ) -> DataFrame:
        batch_df = nullify_non_finite(schemas.conform(batch_df, self.columns))
        names = materialize(batch_df.select("indicador").distinct())
        batch_parts = self.partitions_of(names)
        keys_df = checkpoint(match_keys(batch_df, self.read(batch_parts)))
        n_new, updated_parts = self._check(keys_df)
        if n_new or updated_parts:
            last_id, stamp = self.last_id(), _generate_stamp()
            tails_in_sync = self._in_step(self._tail_table())
            unaffected_parts = self.partitions - batch_parts
            with side_jobs(self.spark) as submit:
                new_keys_df = keys_df.filter(F.isnull("id")).select(*FACT_KEY)
                new_ids_future = submit(surrogate_ids, new_keys_df, last_id, id_order)
                existing_df, retained_df = split_by_series(
                    self.read(updated_parts), names
                )
                history_df = (
                    filter_by_series(self.read(batch_parts - updated_parts), names)
                    if derive
                    else None
                )
            merged_df = merge_rows(
                batch_df, new_ids_future.result(), existing_df, counters, history_df
            )
            progress |= {"last_id": last_id + n_new, "stamp": stamp}
            self.commit(
                merged_df, updated_parts, retained_df, n_added=n_new, **progress
            )
            if tails_in_sync:
                self._revise_tails(names, self.partitions - unaffected_parts, stamp)
        return keys_df.select("id").dropna()

    def extend(self, batch_df: DataFrame, n_rows: int) -> None:
        """Append ``n_rows`` validated rows, all later than their series' last stored month.

        Equivalent to :meth:`upsert` with ``derive`` for such a batch, but reads only the tails and
        does not revalidate the keys.
        """
        batch_df = schemas.conform(batch_df, self.columns)
        tails_df = self.tails()
        last_id = self.last_id()
        stamp = _generate_stamp()
        tail_table = self._tail_table()
        with_ids_df = surrogate_ids(batch_df, last_id)
        enriched_df = enrich_facts(
            with_ids_df.unionByName(tails_df, allowMissingColumns=True)
        )
        self.commit(
            enriched_df.dropna(subset="id"),
            n_added=n_rows,
            last_id=last_id + n_rows,
            stamp=stamp,
        )
        # Write tails last so they remain valid for a retry if the fact write is interrupted.
        with self._saving_tails():
            updated_tails_df = series_tails(tails_df.union(batch_df.select(*TAILS)))
            tail_table.commit(updated_tails_df, tail_table.partitions, stamp=stamp)

    @contextmanager
    def _saving_tails(self) -> Iterator[None]:
        """Log and suppress tail write errors: the load is committed and tails can be rebuilt."""
        try:
            yield
        except Exception:
            log.exception(
                "the tails of %s were not saved and will be rebuilt", self.root.path
            )

    def _tail_table(self) -> SeriesTable:
        return SeriesTable(self.spark, (self.root / "tails").path, TAILS)

    def _in_step(self, tail_table: SeriesTable) -> bool:
        return tail_table.exists and tail_table.progress("stamp") == self.progress(
            "stamp"
        )

    def _revise_tails(self, names: DataFrame, partitions: set[int], stamp: int) -> None:
        """Refresh the given series' tails from their committed, already merged rows."""
        with self._saving_tails():
            tails_df = series_tails(filter_by_series(self.read(partitions), names))
            self._tail_table().replace(
                tails_df, ["indicador"], scope=names, stamp=stamp
            )

    def _check(self, keys_df: DataFrame) -> tuple[int, set[int]]:
        """Validate constraints and return the new key count and partitions with matching keys."""
        range_stats = (
            keys_df.groupBy(self._finest().alias("part"))
            .agg(
                F.count_if(F.isnull("id")).alias("n_new"),
                F.count("id").alias("n_known"),
                F.count_if((F.col("n_unfit") > 0) | (F.col("n_rows") > 1)).alias(
                    "n_bad"
                ),
            )
            .collect()
        )
        if n_invalid := sum(row.n_bad for row in range_stats):
            raise ConstraintError(
                f"{n_invalid} keys are null, repeated or come with overlong text"
            )
        updated_parts = self._covering(row.part for row in range_stats if row.n_known)
        return sum(row.n_new for row in range_stats), updated_parts


def _generate_stamp() -> int:
    return uuid.uuid4().int >> 65
