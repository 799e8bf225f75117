"""Groups of series within an economy whose monthly changes are correlated."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.models.links import link_block
from monthline.operators.components import connected_components
from monthline.operators.lookup import skew_aware_join
from monthline.operators.series import (
    collect_series_histories,
    compute_monthly_changes,
    select_monthly_values,
)
from monthline.storage import checkpoint

TILE_SERIES = 512


def comovement_groups(
    facts: DataFrame,
    catalog: DataFrame,
    min_months: int = 24,
    threshold: float = 0.8,
    tile_series: int = TILE_SERIES,
) -> DataFrame:
    """Return the group leader, group size and link count of each catalog series with an economy.

    Two series are linked if their changes have a correlation of at least ``threshold`` over at
    least ``min_months`` overlapping months. The overlap differs per pair, so no index can prune
    pairs exactly. Instead, each economy is hash-partitioned into tiles of about ``tile_series``
    series, and a task multiplies the matrices of two tiles. Series pairs are never materialized
    as rows, and a task holds at most two tiles at a time.
    """

    def find_links(block: pa.Table) -> pa.Table:
        return link_block(block, min_months, threshold)

    members = catalog.filter(F.isnotnull("economia")).select("indicador", "economia")
    changes = collect_series_histories(
        compute_monthly_changes(select_monthly_values(facts)), "change"
    )
    block_links = checkpoint(
        changes.filter(F.array_size("months") >= min_months)
        .join(_assign_tiles(members, tile_series), "indicador")
        .withColumn("other", F.expr("explode(sequence(0, n_tiles - 1))"))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .groupBy("economia", "low", "high")
        .applyInArrow(find_links, "indicador string, leader string, n_links bigint")
    )
    link_counts = block_links.groupBy("indicador").agg(
        F.sum("n_links").alias("n_links")
    )
    return (
        members.join(link_counts, "indicador", "left")
        .join(
            _connected_groups(block_links.select("indicador", "leader")),
            "indicador",
            "left",
        )
        .withColumn("group_leader", F.coalesce("leader", "indicador"))
        .fillna({"group_size": 1, "n_links": 0})
        .select("indicador", "economia", "group_leader", "group_size", "n_links")
    )


def _assign_tiles(members: DataFrame, tile_series: int) -> DataFrame:
    n_tiles = F.ceil(F.count("*") / tile_series).cast("int").alias("n_tiles")
    tile_counts = members.groupBy("economia").agg(n_tiles)
    with_tile_counts = skew_aware_join(
        members, tile_counts, "indicador", key=["economia"]
    )
    return with_tile_counts.withColumn("tile", F.pmod(F.hash("indicador"), "n_tiles"))


def _connected_groups(links: DataFrame) -> DataFrame:
    """Return the leader and size of each linked series' connected component."""
    components = connected_components(links)
    group_sizes = components.groupBy("leader").agg(
        (F.count("*") + 1).alias("group_size")
    )
    with_sizes = skew_aware_join(components, group_sizes, "node", key=["leader"])
    members = with_sizes.unionByName(group_sizes.withColumn("node", F.col("leader")))
    return members.withColumnRenamed("node", "indicador")
