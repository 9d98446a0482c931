"""Least-squares fit of one wave with a trend, run inside a task on one segment's daily prices.

For a fixed frequency the curve is linear in its other parameters, so only the frequency is searched.
"""

from __future__ import annotations

import numpy as np

YEARLY_FREQUENCY = 2 * np.pi / 365
# Periods from two years down to half a year.
LOWEST_FREQUENCY = YEARLY_FREQUENCY / 2
HIGHEST_FREQUENCY = YEARLY_FREQUENCY * 2
# Neighbouring trial frequencies drift apart by at most this many radians over the whole series.
GRID_PHASE_STEP = 0.2
# A series with fewer points than this can have very narrow dips, and gets a finer grid in proportion.
SMOOTH_POINTS = 100
# Each zoom narrows a dip fourfold.
REFINEMENT_STEPS = 4
MAX_MATRIX_CELLS = 1_000_000
# Normal equations are trusted where their determinant is at least this share of its greatest possible value.
CONDITIONING_THRESHOLD = 1e-3


def _squared_errors(
    frequencies: np.ndarray, days: np.ndarray, prices: np.ndarray
) -> np.ndarray:
    """The least squared error at each frequency, by projecting out level, trend, sine and cosine in turn.

    Normal equations would lose half the digits on short series, where the four are nearly collinear.
    """

    def without(vectors: np.ndarray, unit: np.ndarray) -> np.ndarray:
        return vectors - (vectors * unit).sum(axis=-1, keepdims=True) * unit

    def normalised(vectors: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=-1, keepdims=True)
        return vectors / np.where(length > 4e-8 * np.sqrt(len(days)), length, np.inf)

    def detrended(vectors: np.ndarray) -> np.ndarray:
        return without(vectors - vectors.mean(axis=-1, keepdims=True), normalised(days))

    errors = []
    for batch in np.array_split(
        frequencies.ravel(), 1 + frequencies.size * len(days) // MAX_MATRIX_CELLS
    ):
        angles = np.outer(batch, days)
        sine = normalised(detrended(np.sin(angles)))
        cosine = normalised(without(detrended(np.cos(angles)), sine))
        errors.append(
            np.square(without(without(detrended(prices), sine), cosine)).sum(axis=1)
        )
    return np.concatenate(errors).reshape(frequencies.shape)


def _grid_squared_errors(
    grid: np.ndarray, step: float, days: np.ndarray, prices: np.ndarray
) -> np.ndarray:
    """:func:`_squared_errors` on an even grid, which one mistyped year can make a thousand times longer.

    Each frequency is a coarse one plus a fine one, so the sums of all normal equations are matrix products of two
    small tables of waves. The few ill-posed frequencies are left to the projection.
    """
    level_and_trend = np.linalg.qr(np.column_stack([np.ones(len(days)), days]))[0]
    left_over = prices - level_and_trend @ (prices @ level_and_trend)
    weights = np.vstack([level_and_trend.T, left_over])
    side = int(np.sqrt(len(grid)))
    sums = 0
    for part in np.array_split(
        np.arange(len(days)), 1 + side * len(days) // MAX_MATRIX_CELLS
    ):
        coarse, fine = (
            np.exp(1j * np.outer(steps, days[part]))
            for steps in (grid[::side], step * np.arange(side))
        )
        sums += np.stack(
            [
                *((coarse * weight) @ fine.T for weight in weights[:, part]),
                coarse**2 @ fine.T**2,
            ]
        )
    on_level, on_trend, on_prices, doubled = sums.reshape(4, -1)[:, : len(grid)]

    # Sums of the squared size and of the square of the detrended wave ``cosine + i * sine``.
    size = len(days) - abs(on_level) ** 2 - abs(on_trend) ** 2
    square = doubled - on_level**2 - on_trend**2
    determinant = size**2 - abs(square) ** 2
    least = CONDITIONING_THRESHOLD * len(days) ** 2
    explained = (
        2
        * (size * abs(on_prices) ** 2 - (square.conj() * on_prices**2).real)
        / determinant.clip(least)
    )
    errors = left_over @ left_over - explained
    errors[determinant < least] = _squared_errors(
        grid[determinant < least], days, prices
    )
    return errors


def _find_best_frequency(
    days: np.ndarray, prices: np.ndarray, lowest: float, highest: float
) -> float:
    """Scan the allowed band, zoom in on every dip that could win, and finish each with the vertex of a parabola.

    Zooming on until errors tie would let rounding noise pick the winner; the vertex moves smoothly with
    the data, so reruns agree.
    """
    drift = GRID_PHASE_STEP * min(1, len(days) / SMOOTH_POINTS)
    points = 32 + int((highest - lowest) * np.ptp(days) / drift)
    grid, step = np.linspace(lowest, highest, points, retstep=True)
    errors = np.pad(
        _grid_squared_errors(grid, step, days, prices), 1, constant_values=np.inf
    )
    below = errors[:-2]
    at = errors[1:-1]
    above = errors[2:]
    # Between grid points, a convex dip falls no further than it rises to its higher neighbour.
    dips = grid[
        (at < below) & (at <= above) & (2 * at - np.maximum(below, above) <= at.min())
    ]
    for _ in range(REFINEMENT_STEPS):
        step /= 4
        nearby = np.clip(dips[:, None] + step * np.arange(-3, 4), lowest, highest)
        dips = nearby[
            np.arange(len(dips)), _squared_errors(nearby, days, prices).argmin(axis=1)
        ]
    below, at, above = _squared_errors(
        dips + step * np.arange(-1, 2)[:, None], days, prices
    )
    bend = below - 2 * at + above
    shift = np.clip((below - above) / (2 * np.where(bend > 0, bend, np.inf)), -1, 1)
    vertices = np.clip(dips + step * shift, lowest, highest)
    return float(vertices[_squared_errors(vertices, days, prices).argmin()])


def fit_sinusoid(
    days: np.ndarray,
    prices: np.ndarray,
    lowest: float = LOWEST_FREQUENCY,
    highest: float = HIGHEST_FREQUENCY,
) -> dict[str, float | None]:
    """Parameters and R² of the best ``amplitude * sin(frequency * day + phase) + level + slope * day`` in a band."""
    scale, mean = np.ptp(prices), prices.mean()
    if scale <= 1e-12 * abs(mean):
        return {
            "amplitude": 0.0,
            "frequency": YEARLY_FREQUENCY,
            "phase": 0.0,
            "level": mean,
            "slope": 0.0,
            "r_squared": None,
        }
    middle = days.mean()
    centred = days - middle
    deviations = (prices - mean) / scale
    frequency = _find_best_frequency(centred, deviations, lowest, highest)
    angles, span = frequency * centred, np.ptp(days)
    design = np.column_stack(
        [np.sin(angles), np.cos(angles), np.ones(len(days)), centred / span]
    )
    solution = np.linalg.lstsq(design, deviations, rcond=1e-8)[0]
    sine, cosine, level, rise = solution * scale
    phase = np.arctan2(cosine, sine) - frequency * middle
    return {
        "amplitude": np.hypot(sine, cosine),
        "frequency": frequency,
        "phase": np.arctan2(np.sin(phase), np.cos(phase)),
        "level": mean + level - rise / span * middle,
        "slope": rise / span,
        "r_squared": 1
        - np.square(deviations - design @ solution).sum() / np.square(deviations).sum(),
    }
