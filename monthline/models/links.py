"""Detection of strongly correlated series within a block of at most two tiles.

All pairwise correlations in a block are computed with matrix products. The output has one row per
linked series regardless of edge count, so a dense graph costs no more to shuffle than a sparse one.
"""

import numpy as np
import pyarrow as pa

from monthline.functions.workers import shipped

# A one-pass result is accepted if the variance exceeds this share of the sum of squares and the
# correlation is more than this far from the threshold. Other pairs are recomputed in two passes.
_NUMERICAL_TOLERANCE = 1e-6


@shipped
def link_block(block: pa.Table, min_months: int, threshold: float) -> pa.Table:
    """Return each linked series' link count and the smallest name in its block-local component.

    The block pairs the series of tile ``low`` with those of tile ``high``, which may be the same.
    """
    block = block.sort_by("indicador")
    changes = _change_matrix(block)
    tile, low, high = (block[name].to_numpy() for name in ("tile", "low", "high"))
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    pair_mask = (left[:, None] < right) | (low[0] != high[0])
    rows, columns = _adjacency_matrix(
        changes[left], changes[right], pair_mask, min_months, threshold
    ).nonzero()
    endpoints = left[rows], right[columns]

    n_links = np.bincount(np.concatenate(endpoints), minlength=len(block))
    linked = np.flatnonzero(n_links)
    names = block["indicador"]
    leaders = _component_labels(len(block), *endpoints)[linked]
    return pa.table(
        {
            "indicador": names.take(linked),
            "leader": names.take(leaders),
            "n_links": n_links[linked],
        }
    )


def _change_matrix(block: pa.Table) -> np.ndarray:
    """Build a matrix with a row per series and a column per observed month; NaN if missing."""
    months = block["months"].combine_chunks()
    values = block["values"].combine_chunks()
    unique_months, column_idx = np.unique(
        months.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.full((len(block), len(unique_months)), np.nan)
    matrix[months.value_parent_indices().to_numpy(), column_idx] = (
        values.flatten().to_numpy()
    )
    return matrix


def _adjacency_matrix(
    left: np.ndarray,
    right: np.ndarray,
    pair_mask: np.ndarray,
    min_months: int,
    threshold: float,
) -> np.ndarray:
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).T.astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    n = has_x @ has_y
    with np.errstate(all="ignore"):
        sum_x = x @ has_y
        sum_y = has_x @ y
        sum_sq_x = x**2 @ has_y
        sum_sq_y = has_x @ y**2
        sq_dev_x = sum_sq_x - sum_x**2 / n
        sq_dev_y = sum_sq_y - sum_y**2 / n
        correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(sq_dev_x * sq_dev_y)

    varies_x, varies_y = (
        np.nanmin(side, 1) < np.nanmax(side, 1) for side in (left, right)
    )
    eligible = pair_mask & (n >= min_months) & np.outer(varies_x, varies_y)
    is_stable = (sq_dev_x > _NUMERICAL_TOLERANCE * sum_sq_x) & (
        sq_dev_y > _NUMERICAL_TOLERANCE * sum_sq_y
    )
    needs_recompute = eligible & ~(
        is_stable & (np.abs(correlation - threshold) > _NUMERICAL_TOLERANCE)
    )
    for row in np.flatnonzero(needs_recompute.any(1)):
        correlation[row, needs_recompute[row]] = _correlations(
            left[row], right[needs_recompute[row]]
        )
    return eligible & (correlation >= threshold)


def _correlations(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute two-pass correlations over each pair's overlap; NaN if a side is constant there."""
    x = np.where(np.isnan(others), np.nan, series)
    y = np.where(np.isnan(series), np.nan, others)
    both_vary = (np.nanmin(x, 1) < np.nanmax(x, 1)) & (
        np.nanmin(y, 1) < np.nanmax(y, 1)
    )
    x = x - np.nanmean(x, 1, keepdims=True)
    y = y - np.nanmean(y, 1, keepdims=True)
    scale = np.sqrt(np.nansum(x * x, 1) * np.nansum(y * y, 1))
    return np.nansum(x * y, 1) / np.where(both_vary, scale, np.nan)


def _component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with its component's smallest node, given undirected edges (src, dst)."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        lower, higher = np.sort([labels[src], labels[dst]], axis=0)
        np.minimum.at(labels, higher, lower)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
