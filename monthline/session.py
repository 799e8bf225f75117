"""Spark session creation and utilities."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming jobs checkpoint every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load has more stages than the default codegen cache holds, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs several JVM calls per Column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("monthline").config(
        map=SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_count(spark: SparkSession) -> int:
    """Return a task count for stages that AQE does not size, aiming to use every core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return (
        min(shuffle_partitions, 2 * cores)
        if is_local(spark)
        else max(shuffle_partitions, cores)
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = spark.conf.getAll
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            if name in original_settings:
                spark.conf.set(name, original_settings[name])
            else:
                spark.conf.unset(name)


def run_sql(query: str, **dataframes: DataFrame) -> DataFrame:
    """Run a SQL query with ``{name}`` placeholders bound to DataFrames.

    Spark drops the temporary views it creates for them, which also uncaches their plans. The no-op
    filter gives each view a distinct plan, so DataFrames cached by the caller stay cached.
    """
    spark = next(iter(dataframes.values())).sparkSession
    return spark.sql(
        query, **{name: df.filter("true") for name, df in dataframes.items()}
    )
