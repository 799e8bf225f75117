"""Row numbers and running aggregates over groups that may be too large for one task.

A window sends all of a group's rows to one task. Here a large group is range partitioned, each
partition is processed independently, and only one partial aggregate per partition is exchanged.
Range boundaries come from sampling, so the partitions are checkpointed to keep them stable
across later steps and retries after an executor is lost.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthline.operators.small import inline_if_small
from monthline.storage import checkpoint

# A group with more rows than this is range partitioned.
HOT_GROUP_ROWS = 50_000

# monotonically_increasing_id stores a row's position within its partition in its lower bits.
_POSITION_BITS = 33


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows from 1, without gaps, in the given order."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = checkpoint(
        ordered.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)

    # Collects only one count per partition, regardless of the number of rows.
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_array = F.from_json(F.lit(str(list(offsets))), "array<bigint>")
    return with_ids.withColumn(output_col, F.get(offset_array, partition_id) + position)


def running_aggregate(
    df: DataFrame,
    column: str,
    aggregate: Callable[[str], Column],
    group: Sequence[str],
    order: Sequence[str],
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Replace ``column`` with its aggregate over the group's rows up to and including each row.

    ``aggregate`` must give the same result when applied to partial results, as sum, min and max
    do. Each partition of a hot group starts with an extra row that aggregates the earlier ones.
    The input is read more than once, so checkpoint it if it is expensive to compute.
    """
    regular_rows, hot_rows = _split_off_hot_groups(df, group, skew_threshold)
    if hot_rows is None:
        return df.withColumn(
            column, aggregate(column).over(_cumulative_window(group, order, 0))
        )

    repartitioned = hot_rows.repartitionByRange(*group, *order)
    checkpointed = checkpoint(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    prior_partitions = _cumulative_window(group, ["_slice"], -1)
    prefix_aggregates = (
        checkpointed.groupBy(*group, "_slice")
        .agg(aggregate(column).alias(column))
        .withColumns(
            {
                column: aggregate(column).over(prior_partitions),
                "_n": F.count("*").over(prior_partitions),
            }
        )
        .filter("_n > 0")
    )
    partition_window = _cumulative_window([*group, "_slice"], ["_is_data", *order], 0)
    return (
        regular_rows.unionByName(checkpointed, allowMissingColumns=True)
        .withColumn("_is_data", F.lit(True))
        .unionByName(
            prefix_aggregates.withColumn("_is_data", F.lit(False)),
            allowMissingColumns=True,
        )
        .withColumn(column, aggregate(column).over(partition_window))
        .filter("_is_data")
        .select(*df.columns)
    )


def number_rows_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    output_col: str,
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Number each group's rows from 1, without gaps, in the given order."""
    with_ones = df.withColumn(output_col, F.lit(1).cast("bigint"))
    return running_aggregate(with_ones, output_col, F.sum, group, order, skew_threshold)


def _cumulative_window(
    group: Sequence[str], order: Sequence[str], offset: int
) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, offset)
    )


def _split_off_hot_groups(
    df: DataFrame, group: Sequence[str], skew_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows whose groups fit in one task, and the remaining rows or None."""
    if not group:
        return (df, None) if df.count() <= skew_threshold else (df.limit(0), df)
    group_sizes = df.groupBy(*group).count()
    hot_groups = inline_if_small(
        group_sizes.filter(F.col("count") > skew_threshold).select(
            F.struct(*group).alias("_hot")
        )
    )
    if hot_groups is None:
        return df.limit(0), df
    if hot_groups.n_rows == 0:
        return df, None
    hot_keys = F.broadcast(hot_groups.frame)
    is_hot = F.struct(*group).eqNullSafe(F.col("_hot"))
    return df.join(hot_keys, is_hot, "left_anti"), df.join(
        hot_keys, is_hot, "left_semi"
    )
