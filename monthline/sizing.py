"""Task sizing that keeps the number of rows per task constant as series tables grow.

Spark sizes tasks by compressed bytes. Names, labels and titles compress so well that a row is about
20 times larger during a sort, so a default-sized task would need gigabytes of memory.
"""

import math
import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from monthline.session import changed_settings
from monthline.storage import Location

# Target Parquet bytes per sort task: about half a million rows.
TASK_BYTES = 4 << 20

_FILE_SAMPLE_SIZE = 64
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BYPASS_MERGE_THRESHOLD_KEY = "spark.shuffle.sort.bypassMergeThreshold"

# Per session: the number of active bounded_tasks scopes and the overrides to undo after the last.
_active_scopes: dict[SparkSession, tuple[int, ExitStack]] = {}
_active_scopes_lock = threading.Lock()


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate a task count from the DataFrames' input file sizes; 0 if they read no files.

    For large file lists, the total size is extrapolated from an evenly spaced sample.
    """
    n_bytes = 0
    for df in dfs:
        if files := sorted(df.inputFiles()):
            sampled_files = files[:: math.ceil(len(files) / _FILE_SAMPLE_SIZE)]
            sizes = [
                Location.of_uri(df.sparkSession, uri).size() for uri in sampled_files
            ]
            n_bytes += sum(sizes) * len(files) / len(sizes)
    return math.ceil(n_bytes / TASK_BYTES)


def repartition_by_columns(df: DataFrame, n_tasks: int, *columns: str) -> DataFrame:
    """Hash-partition into ``n_tasks`` partitions, at least one per core, without AQE coalescing.

    Up to the bypass merge threshold, Spark streams rows to shuffle files. Above it, each map task
    buffers its whole split, so the count is capped there until partitions would exceed a split.
    """
    spark = df.sparkSession
    bypass_threshold = int(spark.conf.get(_BYPASS_MERGE_THRESHOLD_KEY, "200"))
    split_bytes = _parse_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    if n_tasks * TASK_BYTES <= bypass_threshold * split_bytes:
        n_tasks = min(n_tasks, bypass_threshold)
    return df.repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *columns)


@contextmanager
def bounded_tasks(*dfs: DataFrame, n_bytes: int = 0) -> Iterator[None]:
    """Limit task size within the context, so larger inputs produce more tasks, not larger ones.

    ``n_bytes`` is the known size of any additional input files. Stricter session settings are
    preserved. Scopes may nest or overlap across threads; the original settings are restored when
    the last one exits.
    """
    spark = dfs[0].sparkSession
    n_tasks = estimate_task_count(*dfs) + n_bytes // TASK_BYTES
    with _active_scopes_lock:
        settings = get_task_size_limits(spark)
        initial_partitions = spark.conf.get(
            _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
        if n_tasks > int(initial_partitions):
            settings[_INITIAL_PARTITIONS_KEY] = n_tasks
        n_scopes, exit_stack = _active_scopes.get(spark, (0, ExitStack()))
        exit_stack.enter_context(changed_settings(spark, settings))
        _active_scopes[spark] = n_scopes + 1, exit_stack
    try:
        yield
    finally:
        with _active_scopes_lock:
            n_scopes, exit_stack = _active_scopes.pop(spark)
            if n_scopes > 1:
                _active_scopes[spark] = n_scopes - 1, exit_stack
            else:
                exit_stack.close()


def get_task_size_limits(spark: SparkSession) -> dict[str, int]:
    """Return the settings that must be lowered to limit each task's file and shuffle input."""
    limits = {
        "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
    }
    return {
        name: limit
        for name, limit in limits.items()
        if limit < _parse_bytes(spark.conf.get(name))
    }


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``128MB``, ``16m`` or ``1024``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    return (
        int(size)
        if size.isdigit()
        else int(size[:-1]) << 10 * ("kmgtp".index(size[-1]) + 1)
    )
