"""Moving statistics over a fixed number of rows, in time that doesn't depend on that number.

Rows are cut into chunks as long as the frame. A frame then is the end of one
chunk and the beginning of the next, so its value is put together from two
running values: one from the chunk's start up to each row, one from each row to
the chunk's end. Nothing is ever subtracted, so a value only affects the frames
that hold it. Missing values are NaN.
"""

from __future__ import annotations

import numpy as np


def _chunks(x: np.ndarray, n: int, fill: float) -> np.ndarray:
    """The values as rows of ``n``, the last one filled up."""
    whole = np.full(-(-len(x) // n) * n, fill)
    whole[:len(x)] = x
    return whole.reshape(-1, n)


def _behind(running: np.ndarray, n: int, fill: float) -> np.ndarray:
    """For each row, the value of the row that its frame begins with; ``fill`` where the frame has no earlier chunk."""
    flat = running.ravel()
    out = np.full(len(flat), fill)
    out[n - 1:] = flat[:len(flat) - n + 1]
    out[n - 1::n] = fill  # such a frame is one whole chunk
    return out


def counts(x: np.ndarray, n: int) -> np.ndarray:
    """How many of the last ``n`` rows are filled."""
    total = np.concatenate((np.zeros(n, np.int64), np.cumsum(~np.isnan(x))))
    return total[n:] - total[:-n]


def minima(x: np.ndarray, n: int) -> np.ndarray:
    """Lowest filled value of the last ``n`` rows; infinite without any."""
    parts = _chunks(np.where(np.isnan(x), np.inf, x), n, np.inf)
    begun = np.minimum.accumulate(parts, axis=1).ravel()
    ended = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1]
    return np.minimum(begun, _behind(ended, n, np.inf))[:len(x)]


def minima_ahead(x: np.ndarray, n: int) -> np.ndarray:
    """Lowest filled value of each row and the ``n`` - 1 rows after it; infinite without any."""
    return minima(x[::-1], n)[::-1]


def _moments(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running mean and sum of squared deviations of every chunk."""
    size = np.arange(1, parts.shape[1] + 1)
    mean = np.cumsum(parts, axis=1) / size
    before = np.concatenate((np.zeros((len(parts), 1)), mean[:, :-1]), axis=1)
    step = (parts - before) * (parts - mean)
    step[:, 0] = 0
    return mean, np.cumsum(step, axis=1)


def means_and_deviations(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample standard deviation of the last ``n`` rows, right where all of them are filled."""
    parts = _chunks(np.nan_to_num(x), n, 0.0)
    mean, spread = _moments(parts)
    end_mean, end_spread = (part[:, ::-1] for part in _moments(parts[:, ::-1]))
    size = np.tile(np.arange(1, n + 1), len(parts))
    rest = n - size
    gap = np.where(rest > 0, _behind(end_mean, n, 0.0) - mean.ravel(), 0.0)
    both = spread.ravel() + _behind(end_spread, n, 0.0) + gap * gap * size * rest / n
    return (mean.ravel() + gap * rest / n)[:len(x)], np.sqrt(both / max(n - 1, 1))[:len(x)]


def lagged(x: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` rows before; missing for the first rows."""
    out = np.full(len(x), np.nan)
    out[n:] = x[:max(0, len(x) - n)]
    return out
