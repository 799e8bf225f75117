"""Tiled pairwise matching within index buckets of any size.

A large bucket is split into slices, and each pair of slices forms a tile that any task can process.
A tile compares its members in bounded chunks and returns a spanning forest of the matches. The
forest has fewer edges than the tile has members but preserves the connected components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.bloom import bloom_filter_join
from monthline.session import task_count

SLICE_ROWS = 1_024
CHUNK_PAIRS = 1 << 15

# Takes a table of members and returns a function that filters two row-index arrays to the matches.
Matcher = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
]


def link_bucket_members(
    members: DataFrame,
    matcher: Matcher,
    slice_rows: int = SLICE_ROWS,
    early_slices: int = 1,
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect nodes matched within any bucket.

    ``members`` needs a long ``bucket``, a ``node`` of any orderable type, and the matcher's input
    columns. When comparisons are expensive, medium-sized buckets can also be spread across tasks
    as up to ``early_slices`` smaller slices. More slices produce more edges.
    """
    size_ratio = F.count("*") / slice_rows
    n_slices = F.ceil(
        F.greatest(size_ratio, F.least(size_ratio, F.lit(1)) * early_slices)
    )
    slice_counts = members.groupBy("bucket").agg(n_slices.alias("n_slices"))
    large_buckets = slice_counts.filter("n_slices > 1")
    tiled = (
        bloom_filter_join(
            members,
            large_buckets,
            "bucket",
            "left",
            copies=F.col("n_slices") * slice_rows,
        )
        .fillna({"n_slices": 1})
        .withColumn("slice", F.pmod(F.xxhash64("node"), "n_slices"))
        .withColumn("facing", F.expr("explode(sequence(0, n_slices - 1))"))
        .withColumn(
            "tile", F.expr("least(slice, facing) * n_slices + greatest(slice, facing)")
        )
        .drop("n_slices")
        .repartition(task_count(members.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "node")
    )
    edge_schema = members.selectExpr("node AS one", "node AS other").schema
    return tiled.mapInArrow(partial(_spanning_forests, matcher), edge_schema)


@shipped
def _spanning_forests(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for members in _rebatch_by_tile(batches):
        match_pairs = matcher(members)
        slice_ids = members["slice"].to_numpy()
        paired_slice_ids = members["facing"].to_numpy()
        roots = np.arange(len(members))
        for left, right in _iter_pair_chunks(_tile_starts(members), len(members)):
            is_candidate = (slice_ids[left] == paired_slice_ids[right]) & (
                roots[left] != roots[right]
            )
            _union_sets(roots, *match_pairs(left[is_candidate], right[is_candidate]))
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        nodes = members["node"]
        forest = pa.table(
            {"one": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )
        yield from forest.to_batches()


def _tile_starts(members: pa.Table) -> np.ndarray:
    buckets = members["bucket"].to_numpy()
    tiles = members["tile"].to_numpy()
    return np.flatnonzero(
        np.r_[True, (buckets[1:] != buckets[:-1]) | (tiles[1:] != tiles[:-1])]
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    buffered = []
    for batch in batches:
        members = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _tile_starts(members)[-1]
        buffered = members[last_tile_start:].to_batches()
        if last_tile_start:
            yield members[:last_tile_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_pair_chunks(
    starts: np.ndarray, n_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs (i, j) with i < j in each tile, in chunks of about ``CHUNK_PAIRS``."""
    ends = np.r_[starts[1:], n_rows]
    indices = np.arange(n_rows)
    pairs_per_row = np.repeat(ends, ends - starts) - indices - 1
    for chunk in np.split(
        indices, np.flatnonzero(np.diff(pairs_per_row.cumsum() // CHUNK_PAIRS)) + 1
    ):
        counts = pairs_per_row[chunk]
        offsets = np.repeat(chunk + 1 + counts - counts.cumsum(), counts)
        yield np.repeat(chunk, counts), offsets + np.arange(len(offsets))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing all paths to each set's smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
