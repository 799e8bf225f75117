"""Utilities for accessing shared cluster storage and persisting intermediate results."""

import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from monthline.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Location:
    """A file or directory on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last glob match by name. Unlike ``names``, avoids per-entry JVM calls."""
        matches = self._file_system.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file; fails if it exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``; fails if it exists."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, which is accessible to all executors."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="monthline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_shared_root(spark)}/monthline/{prefix}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage so it survives executor loss.

    Downstream steps benefit from column pruning, and the planner gets accurate size statistics.
    The data is written to a new, unique directory that is deleted when the application exits.
    """
    temp_dir = Location(df.sparkSession, new_work_folder(df.sparkSession, "step"))
    materialized_df = write_and_read(df, temp_dir.path)
    temp_dir.remove_at_exit()
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint, preserving partitioning and row order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
