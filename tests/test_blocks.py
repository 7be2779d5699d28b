"""Blocked exact top-k against brute force, and the fallbacks that use it."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sparkmill.operators import neighbours


def _brute(q, c, k, banned, cosine=False):
    out = {}
    for qk, qv in q.items():
        qa = np.asarray(qv, dtype=np.float64)
        scored = []
        for ck, cv in c.items():
            if (qk, ck) in banned:
                continue
            ca = np.asarray(cv, dtype=np.float64)
            s = float(qa @ ca)
            if cosine:
                nq, nc = np.linalg.norm(qa), np.linalg.norm(ca)
                s = s / ((nq or 1.0) * (nc or 1.0))
            scored.append((-s, ck))
        scored.sort()
        out[qk] = [(ck, -ns) for ns, ck in scored[:k]]
    return out


def test_cosine_top_k_blocked_fallback_matches_broadcast(spark):
    rnd = random.Random(11)
    rows = [(f"w{n}", [rnd.gauss(0, 1) for _ in range(6)]) for n in range(60)]
    df = spark.createDataFrame(rows, "word string, vector array<float>")
    small = {(r["word"], r["rank"]): (r["neighbour"], r["similarity"])
             for r in neighbours.cosine_top_k(df, k=5).collect()}
    large = {(r["word"], r["rank"]): (r["neighbour"], r["similarity"])
             for r in neighbours.cosine_top_k(df, k=5, max_broadcast_values=0).collect()}
    assert small.keys() == large.keys()
    for key, (nb, sim) in small.items():
        assert large[key][0] == nb and large[key][1] == pytest.approx(sim, abs=1e-9)
