"""Helpers for tables that are usually small, such as those with one row per run.

Table size is always checked. Tables within the row limit are inlined as literals in the query plan,
which avoids shuffling the large side on low-cardinality keys. Larger tables stay distributed.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from monthline.storage import materialize

MAX_INLINE_ROWS = 1_000

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class InlinedTable:
    """A small table's rows as a literal array of structs, and as dicts with null fields omitted."""

    spark: SparkSession
    array: Column
    records: list[dict]

    @property
    def n_rows(self) -> int:
        return len(self.records)

    @property
    def frame(self) -> DataFrame:
        return self.spark.range(1, numPartitions=1).select(F.inline(self.array))


def inline_if_small(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> InlinedTable | None:
    """Return the DataFrame as a literal, or None if it has more than ``limit`` rows."""
    json_rows = [
        row[0]
        for row in df.select(F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS)).take(
            limit + 1
        )
    ]
    if len(json_rows) > limit:
        return None
    array = F.from_json(
        F.lit(f"[{','.join(json_rows)}]"), ArrayType(df.schema), _LOSSLESS_JSON_OPTIONS
    )
    return InlinedTable(
        df.sparkSession, array, [json.loads(json_row) for json_row in json_rows]
    )


def collect_values_if_small(
    df: DataFrame, column: str, limit: int = MAX_INLINE_ROWS
) -> list | None:
    """Collect a column's values, or return None if there are more than ``limit``."""
    rows = df.select(column).take(limit + 1)
    return [row[0] for row in rows] if len(rows) <= limit else None


def materialize_for_join(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> DataFrame:
    """Materialize a DataFrame so that the planner knows its size before it is joined."""
    inlined = inline_if_small(df, limit)
    return materialize(df) if inlined is None else inlined.frame


def filter_by_runs(
    df: DataFrame, runs: DataFrame, limit: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Keep rows whose ``run_id`` appears in ``runs``."""
    run_ids = collect_values_if_small(runs, "run_id", limit)
    if run_ids is None:
        return df.join(runs, "run_id", "left_semi")
    return df.filter(F.col("run_id").isin(run_ids))


def cross_join_runs(
    df: DataFrame, runs: DataFrame, limit: int = MAX_INLINE_ROWS
) -> DataFrame:
    """Cross join ``df`` with ``runs``.

    Reports use this to list every series for every run, whether or not the run contains it. Above
    the limit, runs are hashed into ``limit`` buckets and joined by bucket, so the work stays
    distributed and is bounded by the size of the report.
    """
    inlined = inline_if_small(runs, limit)
    if inlined is not None:
        return df.select("*", F.inline(inlined.array))
    bucketed_runs = runs.withColumn("_page", F.pmod(F.hash("run_id"), F.lit(limit)))
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(limit - 1)))
    return df.withColumn("_page", bucket_ids).join(bucketed_runs, "_page").drop("_page")
