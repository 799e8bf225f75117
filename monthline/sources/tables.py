"""Parquet tables with atomic commits.

Plain Parquet has no transactions. Each load writes its rows to a new directory and then records
the table's active directories in a small version manifest::

    data/load=<id>/part=<n>/*.parquet
    versions/0000000007.json

Readers use the latest manifest, so a load that fails before writing one is never visible.
Nothing is overwritten or deleted, so previously read DataFrames remain valid.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline import schemas, sizing
from monthline.storage import Location

# Years are clamped to this range so that outlier dates do not create extra partition files.
PARTITIONED_YEARS = (2019, 2050)
# Target maximum size of a series partition, and the estimated size of a stored row.
PARTITION_BYTES = 128 << 20
ROW_BYTES = 8

# Spark's database for the temporary views that all sessions of an application share.
_GLOBAL_TEMP_DATABASE = "global_temp"


def year_partition(year: Column) -> Column:
    """Map a year to its partition. Null years go to the earliest partition."""
    min_year, max_year = PARTITIONED_YEARS
    return F.least(F.greatest(year, F.lit(min_year)), F.lit(max_year))


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema history, active directories and progress counters."""

    number: int = 0
    layouts: list[schemas.Columns] = field(default_factory=list)
    folders: list[dict] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)


class ParquetTable:
    """A table pinned to the latest version at the time it was opened or last written.

    ``partition`` maps a row to a small integer, such as its year. A load rewrites only the
    partitions in which it changes rows. If a concurrent writer commits first, this writer's commit
    fails with ``FileExistsError`` and the other writer's rows are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        partition: Column | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.columns = columns
        self.partition = F.lit(0) if partition is None else partition.cast("int")
        self.sort_by = sort_by
        self.version = self._version_at(
            (self.root / "versions").last_match("[0-9]*.json")
        )

    def _version_at(self, manifest: Location | None) -> Version:
        return (
            Version()
            if manifest is None
            else Version(**json.loads(manifest.read_text()))
        )

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def partitions(self) -> set[int]:
        return {folder["part"] for folder in self.version.folders}

    @property
    def n_bytes(self) -> int:
        return sum(folder.get("bytes", 0) for folder in self.version.folders)

    def bounded_tasks(self, *input_dfs: DataFrame) -> AbstractContextManager:
        """Return a context that sizes tasks for the inputs and this table, without listing it."""
        return sizing.bounded_tasks(self._read([]), *input_dfs, n_bytes=self.n_bytes)

    def progress(self, name: str) -> int | None:
        """Return a progress counter saved atomically with an earlier commit."""
        return self.version.progress.get(name)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._publish([], {})

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. A missing table reads as empty."""
        folders = self.version.folders
        return self._read(
            [f for f in folders if partitions is None or f["part"] in partitions]
        )

    def rewritten_since(self, version_number: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the directories removed, and of those added, since a version."""
        base_version = self._version_at(
            self._version_file(version_number) if version_number else None
        )
        previous, current = (
            {self._path_of(f): f for f in v.folders}
            for v in (base_version, self.version)
        )
        removed_df = self._read(
            [previous[path] for path in previous.keys() - current.keys()]
        )
        return removed_df, self._read(
            [current[path] for path in current.keys() - previous.keys()]
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the partitions that may contain the rows of ``df``."""
        if not self.version.folders:
            return set()
        return {part for (part,) in df.select(self.partition).distinct().collect()}

    def commit(
        self,
        df: DataFrame,
        replacing: Collection[int] = (),
        retained_df: DataFrame | None = None,
        **progress: int,
    ) -> None:
        """Atomically add rows, drop the old contents of ``replacing`` and save progress.

        ``retained_df`` holds the rows to keep from those partitions, copied without a shuffle.
        """
        output_df = self._gathered(self._placed(df))
        if retained_df is not None:
            output_df = output_df.union(self._placed(retained_df))
        retained_folders = [
            folder for folder in self.version.folders if folder["part"] not in replacing
        ]
        self._publish(retained_folders + self._write(output_df), progress)

    def replace(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        scope: DataFrame | None = None,
        **progress: int,
    ) -> None:
        """Delete stored rows whose key appears in ``scope`` (default: ``df``) and insert ``df``.

        The key must determine the partition. ``scope`` is evaluated more than once.
        """
        scope = (df if scope is None else scope).select(*key_columns)
        affected_parts = self.partitions_of(scope)
        retained_df = self.read(affected_parts).join(
            scope, list(key_columns), "left_anti"
        )
        self.commit(df, affected_parts, retained_df, **progress)

    def compact(self, partitions: Collection[int]) -> None:
        """Compact partitions into fewer, larger files after repeated appends."""
        self.commit(self.read(partitions), replacing=partitions)

    def as_view(self, database: str | None = None) -> str:
        """Register a view of the table that is refreshed on every commit, and return its name.

        The view references only active directories, so queries list no others. With ``database``,
        it is permanent and tracks every writer that shares the metastore. Otherwise it is a global
        temporary view that tracks the writers in this application.
        """
        if database and not (marker := self.root / "views" / database).exists():
            marker.write_text("")
        return self._define_view(database or _GLOBAL_TEMP_DATABASE)

    def unused_folders(self) -> list[str]:
        """Return the data directories orphaned by replaced partitions and interrupted loads.

        A retention job may remove them once no loads or readers of older versions are running.
        """
        load_dirs = [self.root / "data" / name for name in (self.root / "data").names()]
        all_paths = {
            (load_dir / part).path
            for load_dir in load_dirs
            for part in load_dir.names()
        }
        return sorted(all_paths - set(map(self._path_of, self.version.folders)))

    def _path_of(self, folder: dict) -> str:
        return (
            self.root / "data" / f"load={folder['load']}" / f"part={folder['part']}"
        ).path

    def _version_file(self, version_number: int) -> Location:
        return self.root / "versions" / f"{version_number:010d}.json"

    def _read(self, folders: list[dict]) -> DataFrame:
        if not folders:
            return schemas.empty_dataframe(self.spark, self.columns)
        reader = self.spark.read.schema(schemas.to_ddl(self.columns))
        return reader.parquet(*map(self._path_of, folders))

    def _placed(self, df: DataFrame) -> DataFrame:
        return schemas.conform(df, self.columns).withColumn("part", self.partition)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Skip the shuffle by partition, which would send a single-year load to one task."""
        return df

    def _write(self, df: DataFrame) -> list[dict]:
        load_id = f"v{self.version.number + 1}-{uuid.uuid4().hex}"
        target = self.root / "data" / f"load={load_id}"
        sorted_df = df.sortWithinPartitions("part", *self.sort_by)
        sorted_df.write.partitionBy("part").parquet(target.path)
        parts = [int(name.partition("=")[2]) for name in target.names()]
        n_bytes = target.size()
        return [
            {"load": load_id, "part": part, "bytes": n_bytes // len(parts)}
            for part in parts
        ]

    def _layouts(self) -> list[schemas.Columns]:
        """Return the updated schema history. Columns may only be added (null in older rows)."""
        schema_history = self.version.layouts
        if schema_history and not schema_history[-1].items() <= self.columns.items():
            raise ValueError(
                f"{self.root.path} has the columns {schemas.to_ddl(schema_history[-1])}"
            )
        return (
            schema_history
            if self.columns in schema_history
            else [*schema_history, self.columns]
        )

    def _publish(self, folders: list[dict], progress: dict[str, int]) -> None:
        version = Version(
            number=self.version.number + 1,
            layouts=self._layouts(),
            folders=folders,
            progress=self.version.progress | progress,
        )
        temp_file = self.root / "versions" / f"_{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(asdict(version)))
        temp_file.move_to(self._version_file(version.number))
        self.version = version
        for database in [_GLOBAL_TEMP_DATABASE, *(self.root / "views").names()]:
            if self.spark.catalog.tableExists(self._view_name(database)):
                self._define_view(database)

    def _view_name(self, database: str) -> str:
        return f"{database}.monthline_{hashlib.sha256(self.root.uri.encode()).hexdigest()[:16]}"

    def _define_view(self, database: str) -> str:
        source, existing_columns = "WHERE false", []
        if self.version.folders:
            active_paths = ",".join(
                f"load={f['load']}/part={f['part']}" for f in self.version.folders
            )
            merge_schema = len(self.version.layouts) > 1
            source = f"FROM parquet.`{self.root.path}/data/{{{active_paths}}}` WITH (mergeSchema = {merge_schema})"
            existing_columns = (
                self.spark.sql(f"SELECT * {source}").columns
                if merge_schema
                else [*self.columns]
            )
        name = self._view_name(database)
        columns = schemas.column_list(self.columns, existing_columns)
        view_clause = f"VIEW {name}".replace(
            f"VIEW {_GLOBAL_TEMP_DATABASE}.", "GLOBAL TEMPORARY VIEW "
        )
        self.spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT {', '.join(columns)} {source}"
        )
        return name


class SeriesTable(ParquetTable):
    """A table hash-partitioned by series, so updating one series rewrites little other data.

    Each partition is a hash range of the ``series`` column. Partition 1 is the full range, and
    2n and 2n + 1 are the halves of n. Writes use finer ranges as the table grows, and a coarser
    partition is split when it is next rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: schemas.Columns,
        series: str = "indicador",
    ):
        super().__init__(spark, path, columns, sort_by=[series])
        self.series = series

    def commit(
        self, df, replacing=(), retained_df=None, n_added: int = 0, **progress: int
    ) -> None:
        """Commit rows, using the ``n_added`` row count hint to size partitions for large loads."""
        n_bytes = self.n_bytes + n_added * ROW_BYTES
        # Partition count and size grow at the same rate until partitions reach PARTITION_BYTES.
        n_partitions = max(math.sqrt(n_bytes) / 100, n_bytes / PARTITION_BYTES, 1)
        self.partition = self._range_at(round(math.log2(n_partitions)))
        super().commit(df, replacing, retained_df, **progress)

    def partitions_of(self, df: DataFrame) -> set[int]:
        if not self.version.folders:
            return set()
        return self._covering(
            part for (part,) in df.select(self._finest()).distinct().collect()
        )

    def _range_at(self, depth: int) -> Column:
        leading_bits = F.shiftright(F.hash(self.series) + F.lit(1 << 31), 32 - depth)
        return (leading_bits + (1 << depth)).cast("int")

    def _finest(self) -> Column:
        return self._range_at(max(self.partitions, default=1).bit_length() - 1)

    def _covering(self, hash_ranges: Iterable[int]) -> set[int]:
        """Return the stored partitions that contain any of the given finest-level hash ranges.

        Directories with no recorded size use legacy year partitioning and may hold any series.
        """
        covering_parts = {
            part >> n for part in hash_ranges for n in range(part.bit_length())
        }
        folders = self.version.folders
        return {
            f["part"]
            for f in folders
            if f["part"] in covering_parts or "bytes" not in f
        }

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle by partition. With AQE, unexpectedly large partitions are split across tasks."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", "part")
        return df.repartition("part")
