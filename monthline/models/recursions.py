"""Recursive time series algorithms that window functions cannot express.

Each function takes an Arrow batch of histories and vectorizes every step across the batch with
NumPy, so Python overhead does not grow with the number of series.
"""

import numpy as np
import pyarrow as pa

from monthline.functions.workers import shipped


def _flatten_histories(histories: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and the length of each history."""
    return histories.flatten().to_numpy(), histories.value_lengths().to_numpy()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.r_[0, lengths.cumsum()].astype(np.int32), values)


def _indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """For each step k, return the flat index of the k-th value of every history that has one."""
    offsets = lengths.cumsum() - lengths
    return [offsets[lengths > k] + k for k in range(lengths.max(initial=0))]


@shipped
def holt(histories: pa.ListArray, alpha: float, beta: float) -> pa.StructArray:
    """Apply double exponential smoothing, initializing level to the first value and slope to 0."""
    values, lengths = _flatten_histories(histories)
    level = values.copy()
    slope = np.zeros_like(values)
    for idx in _indices_by_step(lengths)[1:]:
        level[idx] = alpha * values[idx] + (1 - alpha) * (
            level[idx - 1] + slope[idx - 1]
        )
        slope[idx] = beta * (level[idx] - level[idx - 1]) + (1 - beta) * slope[idx - 1]
    arrays = [_to_list_array(level, lengths), _to_list_array(slope, lengths)]
    return pa.StructArray.from_arrays(arrays, ["level", "slope"])


@shipped
def hodrick_prescott(histories: pa.ListArray, smoothness: float) -> pa.ListArray:
    """Compute the trend ``y - D'z``, where ``(DD' + I / smoothness) z = Dy``.

    D is the second-difference operator. The system has the same five diagonals at any length, so
    all histories share one banded Cholesky factor. A linear series has ``Dy = 0`` and is
    reproduced exactly.
    """
    values, lengths = _flatten_histories(histories)
    steps = _indices_by_step(lengths)[2:]
    diag, subdiag1, subdiag2 = _cholesky_bands(len(steps) + 2, 6 + 1 / smoothness)

    # Each z is stored at the last index of its second difference. The two leading zeros of each
    # history act as padding between adjacent histories.
    z = np.zeros(len(values) + 2)
    for k, idx in enumerate(steps):
        second_diff = (values[idx] - values[idx - 1]) - (
            values[idx - 1] - values[idx - 2]
        )
        z[idx] = (
            second_diff - subdiag1[k] * z[idx - 1] - subdiag2[k] * z[idx - 2]
        ) / diag[k]
    for k, idx in reversed(list(enumerate(steps))):
        z[idx] = (
            z[idx] - subdiag1[k + 1] * z[idx + 1] - subdiag2[k + 2] * z[idx + 2]
        ) / diag[k]
    return _to_list_array(values - np.diff(z, 2), lengths)


def _cholesky_bands(
    size: int, diagonal: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the three Cholesky factor bands of the matrix with rows (1, -4, diagonal, -4, 1)."""
    diag, subdiag1, subdiag2 = np.zeros((3, size))
    for k in range(size):
        if k >= 2:
            subdiag2[k] = 1 / diag[k - 2]
        if k >= 1:
            subdiag1[k] = (-4 - subdiag2[k] * subdiag1[k - 1]) / diag[k - 1]
        diag[k] = np.sqrt(diagonal - subdiag1[k] ** 2 - subdiag2[k] ** 2)
    return diag, subdiag1, subdiag2


@shipped
def clipped_bounds(histories: pa.ListArray, deviations: float) -> pa.StructArray:
    """Compute bounds by iterative sigma clipping at ``deviations`` sample standard deviations.

    Each history must have at least two values.
    """
    values, lengths = _flatten_histories(histories)
    series_idx = np.repeat(np.arange(len(lengths)), lengths)
    n_rounds = np.zeros(len(lengths), np.int32)
    while True:
        n_kept = np.bincount(series_idx, minlength=len(lengths))
        # Shift by each series' first value so that the mean of a constant series is exact.
        shift = values[n_kept.cumsum() - n_kept]
        mean = shift + np.bincount(series_idx, values - shift[series_idx]) / n_kept
        margin = deviations * np.sqrt(
            np.bincount(series_idx, (values - mean[series_idx]) ** 2) / (n_kept - 1)
        )
        low, high = mean - margin, mean + margin
        is_outlier = (values < low[series_idx]) | (values > high[series_idx])
        if not is_outlier.any():
            names = [
                "limite_inferior",
                "limite_superior",
                "n_kept",
                "n_discarded",
                "n_rounds",
            ]
            return pa.StructArray.from_arrays(
                [low, high, n_kept, lengths - n_kept, n_rounds], names
            )
        n_rounds[np.unique(series_idx[is_outlier])] += 1
        values = values[~is_outlier]
        series_idx = series_idx[~is_outlier]
