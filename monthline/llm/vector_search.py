"""Exact top-k inner product search with pivot-based pruning.

Each vector's distances to a few well-separated pivots are precomputed. By the triangle inequality,
the largest difference between a query's and a candidate's distances to any pivot is a lower bound
on the distance between them. Since 2 q.x = |q|^2 + |x|^2 - distance^2, this gives an upper bound on
their score. Candidates are scored by descending upper bound until no remaining bound reaches the
k-th best score. See Mico, Oncina and Vidal, "A new version of the nearest-neighbour approximating
and eliminating search algorithm" (1994).

Vectors have integer components, so scores and ties are reproducible across machines. Pruning is
effective on clustered vectors but eliminates almost nothing on uniformly distributed ones.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.session import task_count
from monthline.storage import materialize

N_PIVOTS = 32
PIVOT_SAMPLE = 1_024
BLOCK_ROWS = 16_384
# Maximum number of candidates scored per batch, sized to fit in the CPU cache.
BATCH_ROWS = 2_048

_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null or non-finite."""
    components = vector.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    n_pivots: int = N_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as query_id, rank, vec_id and score.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. Ties go to the smaller id. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Duplicate
    candidates are preserved. Duplicate queries are deduplicated, and queries with the same id but
    different vectors are ranked separately.

    Pivots are selected from a sample of ``PIVOT_SAMPLE`` candidates, which affects only
    performance. Each task searches one block of about ``block_rows`` candidates for one block of
    queries at a time.
    """
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    sample = (
        candidates.sort(F.xxhash64("vec_id", "vector")).limit(PIVOT_SAMPLE).toArrow()
    )
    pivot_distance_udf = _make_pivot_distance_udf(
        _select_farthest_pivots(_to_padded_matrix(sample["vector"]), n_pivots)
    )
    queries = materialize(queries.withColumn("distances", pivot_distance_udf("vector")))
    candidates = materialize(
        candidates.withColumn("distances", pivot_distance_udf("vector"))
    )

    n_tasks = task_count(candidates.sparkSession)
    n_grid_cols = math.ceil(candidates.count() / block_rows) or 1
    n_grid_rows = math.ceil(max(queries.count() / block_rows, n_tasks / n_grid_cols))
    query_blocks = _replicate_across_blocks(
        queries, "grid_row", n_grid_rows, "grid_column", n_grid_cols
    )
    candidate_blocks = _replicate_across_blocks(
        candidates, "grid_column", n_grid_cols, "grid_row", n_grid_rows
    )
    grid = query_blocks.withColumn("query", F.xxhash64("vector")).unionByName(
        candidate_blocks, True
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, k, skip_own_id)

    rank_window = Window.partitionBy("query_id", "query").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        grid.repartition(n_tasks, "grid_row", "grid_column")
        .groupBy("grid_row", "grid_column")
        .applyInArrow(search, "query_id long, query long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_across_blocks(
    rows: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash each row to a block on one grid axis and replicate it along the other axis."""
    assigned_df = rows.withColumn(
        block_col, F.pmod(F.hash("vec_id", "vector"), n_blocks)
    )
    return assigned_df.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.inf
    while len(pivots) < min(n_pivots, len(sample)):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def _make_pivot_distance_udf(pivots: np.ndarray) -> Callable[[str], Column]:
    def compute_distances(lists: pa.Array) -> pa.Array:
        matrices = _to_padded_matrix(lists).astype(float), pivots
        n_dims = max(matrix.shape[1] for matrix in matrices)
        vectors, padded_pivots = (
            np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])])
            for matrix in matrices
        )
        distances = np.column_stack(
            [np.linalg.norm(vectors - pivot, axis=1) for pivot in padded_pivots]
        )
        offsets = np.arange(0, distances.size + 1, len(padded_pivots))
        return pa.ListArray.from_arrays(offsets, distances.astype(np.float32).ravel())

    return F.arrow_udf(compute_distances, "array<float>")


@shipped
def _search_cell(cell: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
    """Return the top ``k`` candidates for each query within one grid cell."""
    candidates_first = [("query", "ascending"), ("vec_id", "ascending")]
    cell = cell.sort_by(candidates_first, null_placement="at_start")
    n_candidates = cell["query"].null_count
    ids = cell["vec_id"].to_numpy()
    vectors = _to_padded_matrix(cell["vector"])
    sq_norms = np.square(vectors, dtype=float).sum(axis=1)
    # Fetching a candidate costs more than scoring it, so downcast to the smallest dtype that fits.
    vectors = vectors.astype(
        np.min_scalar_type(np.minimum(vectors, ~vectors).min(initial=-1))
    )
    exact_dtype = _select_exact_dtype(sq_norms.max())
    distances = _to_padded_matrix(cell["distances"])
    distances_by_pivot = np.ascontiguousarray(distances[:n_candidates].T)
    tolerance = 1e-6 * float(distances.max())
    half_sq_norms = sq_norms * (0.5 + 1e-9)

    results = [np.empty((4, 0), np.int64)]
    for row, query_hash in enumerate(
        cell["query"][n_candidates:].to_pylist(), n_candidates
    ):
        min_distances = _lower_bounds(distances_by_pivot, distances[row], tolerance)
        upper_bounds = (
            half_sq_norms[:n_candidates]
            + half_sq_norms[row]
            - 0.5 * min_distances * min_distances
        )
        is_excluded = (ids[:n_candidates] == ids[row]) & skip_own_id
        fetch_k = k + np.count_nonzero(is_excluded)
        score_fn = partial(_inner_products, vectors, vectors[row].astype(exact_dtype))
        top_rows, scores = top_k_by_upper_bound(upper_bounds, score_fn, fetch_k)
        selected = np.flatnonzero(~is_excluded[top_rows])[:k]
        results.append(
            np.broadcast_arrays(
                ids[row], query_hash, ids[top_rows[selected]], scores[selected]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "query", "vec_id", "score"])


def _select_exact_dtype(max_sq_norm: float) -> type:
    """Return the fastest dtype that computes every inner product without rounding."""
    if max_sq_norm < 2**24:
        return np.float32
    return np.float64 if max_sq_norm < 2**52 else object


def _lower_bounds(
    distances_by_pivot: np.ndarray, query_distances: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a lower bound on each candidate's distance to the query, less a rounding tolerance."""
    max_diff = np.full(distances_by_pivot.shape[1], tolerance, distances_by_pivot.dtype)
    diff = np.empty_like(max_diff)
    for candidate_distances, query_distance in zip(distances_by_pivot, query_distances):
        np.abs(np.subtract(candidate_distances, query_distance, out=diff), out=diff)
        np.maximum(max_diff, diff, out=max_diff)
    return max_diff.astype(float) - tolerance


def _inner_products(
    vectors: np.ndarray, query: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    products = vectors.take(rows, axis=0).astype(query.dtype) @ query
    if products.dtype == object:
        products = products.clip(_INT64_INFO.min, _INT64_INFO.max)
    return products.astype(np.int64)


def top_k_by_upper_bound(
    upper_bounds: np.ndarray, score_fn: Callable[[np.ndarray], np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` row indices and their scores, breaking ties by lower index.

    Upper bounds are rounded up into 256 bins so they sort in linear time. Rows are then scored in
    batches by descending bound, until the next bin's bound is below the k-th best score.
    """
    upper_bounds = np.maximum(upper_bounds, _INT64_INFO.min)
    max_bound = upper_bounds.max(initial=0)
    bin_width = (max_bound - upper_bounds.min(initial=max_bound - 1)) / 255 or 1
    bins = ((max_bound - upper_bounds) * (1 / bin_width)).astype(np.uint8)
    rows = bins.argsort(kind="stable")

    top_rows = rows[:0]
    top_scores = np.empty(0, np.int64)
    threshold = _INT64_INFO.min
    start, batch_size = 0, 4 * k
    while (
        start < len(rows)
        and max_bound - (bins[rows[start]] - 0.01) * bin_width >= threshold
    ):
        batch_rows = rows[start : start + batch_size]
        batch_rows = batch_rows[upper_bounds.take(batch_rows) >= threshold]
        hits = np.flatnonzero((batch_scores := score_fn(batch_rows)) >= threshold)
        top_rows = np.append(top_rows, batch_rows[hits])
        top_scores = np.append(top_scores, batch_scores[hits])
        order = np.lexsort((top_rows, ~top_scores))[:k]
        top_rows = top_rows[order]
        top_scores = top_scores[order]
        if len(top_rows) == k:
            threshold = top_scores[-1]
        start = start + batch_size
        batch_size = min(4 * batch_size, BATCH_ROWS)
    return top_rows, top_scores
