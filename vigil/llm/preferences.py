"""A Bradley-Terry model fitted on all pairs of a better and a worse row.

A row's share in the fit depends on the rows of the other side only through
their worths.  So each side is summed up by narrow steps of worth, and the work
grows with the number of rows instead of the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.labelled import sigmoid

#: Steps of worth and the size of each; the outer ones hold all worths beyond.
STEPS = 1024
STEP = 1 / 32
#: Equal parts that a range of worths is cut into to find the one at a rank.
CELLS = 1 << 14

#: What some rows, given by features and kinds, add to a sum of fixed length.
Part = Callable[[np.ndarray, np.ndarray], np.ndarray]
#: The sum of a part over all rows.
AddUp = Callable[[Part], np.ndarray]


def add_up_rows(rows: DataFrame, width: int) -> AddUp:
    """Sums over a table of ``width`` ``features`` and a ``kind`` for each row: within each task, then by place in the sum."""

    def add_up(part: Part) -> np.ndarray:
        nothing = part(np.zeros((0, width)), np.zeros(0, int))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = nothing
            for batch in batches:
                if len(batch):
                    found = batch.column(0).flatten().to_numpy().reshape(len(batch), width)
                    total = total + part(found, batch.column(1).to_numpy())
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], names=["place", "value"])

        sums = rows.select("features", "kind").mapInArrow(add, "place long, value double")
        found = sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(len(nothing))
        total[found["place"].to_numpy()] = found["value"].to_numpy()
        return total

    return add_up


def _steps(worth: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(worth / STEP) + STEPS // 2, 0, STEPS - 1).astype(int)


def fit_preferences(
    add_up: AddUp,
    scale: Callable[[np.ndarray], np.ndarray],
    better: dict[int, float],
    worse: dict[int, float],
    width: int,
    penalty: float = 1e-3,
) -> np.ndarray:
    """Weights that minimise the mean logistic loss over all pairs, by Newton's method.

    ``better`` and ``worse`` give the weight of a row of each kind; the weights
    of all rows of a side add up to one.
    """
    sides = (better, worse)

    def weigh(kinds: np.ndarray, side: dict[int, float]) -> np.ndarray:
        return sum((weight * (kinds == kind) for kind, weight in side.items()), np.zeros(len(kinds)))

    weights = np.zeros(width)
    for _ in range(30):

        def by_step(rows: np.ndarray, kinds: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = scale(rows)
            steps = _steps(x @ weights)
            shares = [weigh(kinds, side) for side in sides]
            return np.concatenate([np.bincount(steps, share * column, STEPS) for share in shares for column in (np.ones(len(x)), *x.T)])

        sums = add_up(by_step).reshape(2, width + 1, STEPS)
        (n, x), (m, y) = ((side[0, held], side[1:, held].T) for side in sums for held in [side[0] > 0])
        wrong = sigmoid((y @ weights / m)[None, :] - (x @ weights / n)[:, None])
        slope = (wrong.T @ n) @ y - (wrong @ m) @ x + penalty * weights
        bend = wrong * (1 - wrong)
        bends = np.zeros((2, STEPS))
        bends[0, sums[0, 0] > 0], bends[1, sums[1, 0] > 0] = bend @ m, bend.T @ n

        def squares(rows: np.ndarray, kinds: np.ndarray, weights: np.ndarray = weights, bends: np.ndarray = bends) -> np.ndarray:
            x = scale(rows)
            steps = _steps(x @ weights)
            share = sum(weigh(kinds, side) * bends[n, steps] for n, side in enumerate(sides))
            return ((x * share[:, None]).T @ x).ravel()

        both = x.T @ bend @ y
        curve = add_up(squares).reshape(width, width) - both - both.T + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3:  # the steps of worth leave less than this undecided
            break
    return weights


def worth_at(add_up: AddUp, worth: Callable[[np.ndarray], np.ndarray], kinds: tuple[int, ...], rank: int) -> float:
    """The worth that ``rank`` rows of these kinds come before, to a millionth; worths beyond 64 count as 64."""
    low, size = -64.0, 128.0
    for _ in range(2):

        def count(rows: np.ndarray, given: np.ndarray, low: float = low, size: float = size) -> np.ndarray:
            cells = np.floor((worth(rows[np.isin(given, kinds)]) - low) / size * CELLS)
            return np.bincount(np.clip(cells + 1, 0, CELLS + 1).astype(int), minlength=CELLS + 2).astype(float)

        cell = int(np.searchsorted(np.cumsum(add_up(count)), rank, side="right"))
        low, size = low + (min(max(cell, 1), CELLS) - 1) * size / CELLS, size / CELLS
    return low + size / 2
