"""Mistake-driven linear classifier.

Features are centred and scaled first, which makes it learn much faster; the final rule is
mapped back to the original units, so the margin is an affine function of the raw features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.workspace import cut_lineage


def margin(weights: list[float], bias: float, features: list[str]) -> Column:
    """w . x + b over the raw feature columns."""
    return sum((F.col(f).cast("double") * F.lit(w) for f, w in zip(features, weights)), F.lit(bias))


def fit_mixed_perceptron(df: DataFrame, label: str, features: list[str], passes: int = 10) -> tuple[list[float], float]:
    """Weights and bias in original units from true perceptron updates, one row after the other.

    In each pass every partition starts from the shared weights and corrects them at each of its
    mistakes; the results are averaged by the number of mistakes (McDonald, Hall and Mann, 2010).
    Data that a line can part is learnt without error after enough passes, however it is spread.
    The weights with the fewest mistakes over a whole pass of all rows are kept.
    """
    d = len(features)
    stats = df.agg(*[f(F.col(c).cast("double")) for c in features for f in (F.avg, F.stddev_pop)]).first()
    middle, spread = np.array([x or 0.0 for x in stats[::2]]), np.array([x or 1.0 for x in stats[1::2]])
    rows = cut_lineage(df.select(*[F.col(c).cast("double") for c in features], F.when(F.col(label) == 1.0, 1.0).otherwise(-1.0).alias("sign")).dropna())
    shared, best = np.zeros(d + 1), (np.inf, np.zeros(d + 1))
    for _ in range(passes + 1):
        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, before, mistakes = shared.tolist(), 0, 0
            for batch in batches:
                table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) if len(batch) else np.zeros((0, d + 1))
                x = np.column_stack([(table[:, :d] - middle) / spread, np.ones(len(table))])
                before += int((table[:, d] * (x @ shared) <= 0).sum())
                for row, sign in zip(x.tolist(), table[:, d].tolist()):
                    if sign * sum(a * b for a, b in zip(own, row)) <= 0:
                        own = [a + sign * b for a, b in zip(own, row)]
                        mistakes += 1
            weighted = [float(mistakes), float(before), *(mistakes * w for w in own)]
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in weighted], names=[f"s{i}" for i in range(d + 3)])

        found = rows.mapInArrow(learn, ", ".join(f"s{i} double" for i in range(d + 3))).agg(*[F.sum(f"s{i}") for i in range(d + 3)]).first()
        mistakes, before, *mixed = [x or 0.0 for x in found]
        if before < best[0]:
            best = before, shared
        if not mistakes:
            break
        shared = np.array(mixed) / mistakes
    weights = best[1][:d] / spread
    return weights.tolist(), float(best[1][d] - weights @ middle)
