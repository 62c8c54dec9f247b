"""ARIMA(1,1,1) models of short series by exact maximum likelihood.

The differences w of a series follow w[t] = phi w[t-1] + e[t] + theta e[t-1] with
independent normal e and no constant, stationary from the first value on. A Kalman
filter predicts each difference from all earlier ones; the errors and their
variances give the exact joint density. It works on arrays of parameters, so a
search tries many pairs in one pass over the series.
"""

from __future__ import annotations

import numpy as np

LIMIT = 0.99     # phi and theta lie within [-LIMIT, LIMIT]
GRID = 57        # points per parameter of the first search
PEAKS = 8        # best peaks of the grid that are searched further
FINEST = 1e-5    # last step of the search
GAIN = 1e-6      # log-likelihood that a step must gain


def kalman_filter(w: np.ndarray, phi, theta) -> tuple[np.ndarray, ...]:
    """Log-likelihood at the best variance, that variance, and the prediction of the
    difference after the last, for all parameter pairs at once."""
    spread = 1 + (phi + theta) ** 2 / (1 - phi ** 2)  # error variances in units of sigma2
    predicted = np.zeros_like(spread)
    squares, logs = np.zeros_like(spread), np.zeros_like(spread)
    for value in w:
        error = value - predicted
        squares += error ** 2 / spread
        logs += np.log(spread)
        predicted = phi * value + theta / spread * error
        spread = 1 + theta ** 2 - theta ** 2 / spread
    sigma2 = squares / len(w)
    return -0.5 * (len(w) * (np.log(2 * np.pi * sigma2) + 1) + logs), sigma2, predicted


def fit(w: np.ndarray) -> tuple[float, float, float, float] | None:
    """phi, theta, sigma2 and log-likelihood of the most likely model, or None if all
    differences are 0.

    The likelihood can have several peaks. All peaks of a grid, denser towards the
    limits, are climbed by a pattern search whose steps halve once no neighbour is
    better.
    """
    if not np.any(w):
        return None

    def parameter(place):
        return LIMIT * np.sin(np.pi / 2 * place)

    def height(a, b):
        return kalman_filter(w, parameter(a), parameter(b))[0]

    axis = np.linspace(-1, 1, GRID)
    found = height(*np.meshgrid(axis, axis, indexing="ij"))
    around = np.pad(found, 1, constant_values=-np.inf)
    peak = np.all([found >= around[1 + i:1 + i + GRID, 1 + j:1 + j + GRID]
                   for i in (-1, 0, 1) for j in (-1, 0, 1)], axis=0)
    a, b = np.nonzero(peak)
    best = np.argsort(-found[a, b])[:PEAKS]
    a, b = axis[a[best]], axis[b[best]]
    steps = np.array([(i, j) for i in (0, -1, -0.5, 0.5, 1) for j in (0, -1, -0.5, 0.5, 1)])
    step = np.full(len(a), axis[1] - axis[0])
    while step.max() > FINEST:
        near = [np.clip(place[:, None] + step[:, None] * steps[:, i], -1, 1)
                for i, place in enumerate((a, b))]
        heights = height(*near)
        heights[:, 0] += GAIN
        choice = np.argmax(heights, axis=1)
        a, b = (places[np.arange(len(a)), choice] for places in near)
        step = np.where(choice == 0, step / 2, step)
    heights = height(a, b)
    top = int(np.argmax(heights))
    phi, theta = parameter(a[top]), parameter(b[top])
    likelihood, sigma2, _ = kalman_filter(w, phi, theta)
    return float(phi), float(theta), float(sigma2), float(likelihood)


def forecast(y: np.ndarray, days: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Mean and standard deviation of the next ``days`` values, or None if the series
    is too short or constant."""
    w = np.diff(np.asarray(y, dtype=float))
    model = fit(w) if len(w) > 1 else None
    if model is None:
        return None
    phi, theta, sigma2, _ = model
    ahead = np.arange(days)
    mean = y[-1] + np.cumsum(kalman_filter(w, phi, theta)[2] * phi ** ahead)
    weights = np.where(ahead == 0, 1, (phi + theta) * phi ** np.maximum(ahead - 1, 0))
    return mean, np.sqrt(sigma2 * np.cumsum(np.cumsum(weights) ** 2))
