"""A support vector machine with the radial-basis kernel exp(-gamma * |x - y|^2), for tables of any
size.

The kernel is spanned by landmarks, points chosen from the data (Nystroem's method): each row
becomes its kernel values with them, turned so that dot products equal the kernel between
landmarks. The machine's own problem, half the squared length of the weights plus C times the
sum of all hinge losses, is then solved by Newton steps. Each takes two passes, which sum up a
matrix as wide as there are landmarks. The corner of the hinge is rounded off, less and less.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.totals import total
from sparkmill.workspace import cut_lineage

_STEPS = 0.5 ** np.arange(8)


@dataclass
class KernelMachine:
    """Scores rows by their kernel values with the landmarks; above 0 is the positive class."""

    features: list[str]
    gamma: float
    landmarks: np.ndarray
    turn: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def mapped(self, rows: np.ndarray) -> np.ndarray:
        apart = ((rows[:, None, :] - self.landmarks[None]) ** 2).sum(2)
        return np.exp(-self.gamma * apart) @ self.turn

    def score(self) -> Column:
        """The score as a column over the raw features."""
        def run(*columns: pd.Series) -> pd.Series:
            rows = np.column_stack([c.to_numpy(np.float64) for c in columns])
            parts = [self.mapped(rows[i:i + 4096]) @ self.weights + self.bias for i in range(0, len(rows), 4096)]
            return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

        run.__annotations__ = {"columns": pd.Series, "return": pd.Series}
        return F.pandas_udf(run, "double")(*[F.col(f).cast("double") for f in self.features])


def _rounded(short: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hinge loss of how far rows fall short of the margin, its slope and its bend."""
    near = np.abs(short) < width
    loss = np.where(near, (short + width) ** 2 / (4 * width), np.maximum(short, 0))
    return loss, np.where(near, (short + width) / (2 * width), short > 0), near / (2 * width)


def fit_kernel_machine(df: DataFrame, label: str, features: list[str], gamma: float, c: float = 1.0, landmarks: int = 100,
                       widths: tuple[float, ...] = (4.0, 1.0, 0.3, 0.1, 0.03), steps: int = 4) -> KernelMachine:
    """Fit rows whose ``label`` is 1.0 against all others, with penalty ``c``. Equal rows are counted
    once, with their number. ``landmarks`` distinct points are chosen by a hash."""
    sign = F.when(F.col(label) == 1.0, 1.0).otherwise(-1.0).alias("sign")
    points = cut_lineage(df.select(*[F.col(f).cast("double").alias(f) for f in features], sign).dropna()
                         .groupBy(*features, "sign").agg(F.count("*").cast("double").alias("n")))
    chosen = points.select(*features).distinct().orderBy(F.xxhash64(*features), *features).limit(landmarks).collect()
    marks = np.array([tuple(r) for r in chosen], np.float64).reshape(len(chosen), len(features))
    inner = np.exp(-gamma * ((marks[:, None] - marks[None]) ** 2).sum(2))
    sizes, axes = np.linalg.eigh(inner)
    kept = sizes > 1e-9 * max(sizes.max(initial=0), 1e-300)
    turn = axes[:, kept] / np.sqrt(sizes[kept])
    model = KernelMachine(list(features), gamma, marks, turn, np.zeros(turn.shape[1]))
    if not len(marks):
        return model
    size, d = turn.shape[1] + 1, len(features)
    at = np.zeros(size)  # the weights, then the bias, which has no penalty
    penalised = np.append(np.ones(size - 1), 0.0)
    split = lambda rows: (np.column_stack([model.mapped(rows[:, :d]), np.ones(len(rows))]), rows[:, d], rows[:, d + 1])
    chunks = lambda rows: (rows[i:i + 4096] for i in range(0, len(rows), 4096))

    for width in widths:
        for _ in range(steps):
            def bends(rows: np.ndarray, at=at, width=width) -> np.ndarray:
                out = np.zeros(size * (size + 1))
                for x, y, n in map(split, chunks(rows)):
                    _, slope, bend = _rounded(1 - y * (x @ at), width)
                    out[:size] -= x.T @ (n * y * slope)
                    out[size:] += (x.T @ (x * (n * bend)[:, None])).ravel()
                return out

            sums = c * total(points, bends, size * (size + 1))
            slope = sums[:size] + penalised * at
            bend = sums[size:].reshape(size, size) + np.diag(penalised)
            step = -np.linalg.lstsq(bend, slope, rcond=1e-13)[0]

            def losses(rows: np.ndarray, at=at, step=step, width=width) -> np.ndarray:
                return sum(np.array([(n * _rounded(1 - y * (x @ (at + s * step)), width)[0]).sum() for s in (0.0, *_STEPS)])
                           for x, y, n in map(split, chunks(rows)))

            tried = [at + s * step for s in (0.0, *_STEPS)]
            worth = c * total(points, losses, len(tried)) + [0.5 * (t[:-1] ** 2).sum() for t in tried]
            best = int(np.argmin(worth))
            gained = worth[0] - worth[best]
            at = tried[best]
            if gained <= 1e-6 * abs(worth[0]):
                break
    model.weights, model.bias = at[:-1], float(at[-1])
    return model
