"""The vector index against an exact search. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from sparkmill.operators import vector_index
from sparkmill.operators.neighbours import cosine_top_k
from sparkmill.operators.vector_index import VectorIndex, build_index

SCHEMA = "word string, vector array<float>"


def test_search_finds_neighbours_in_few_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_index, "PART_ROWS", 60)  # a crowded list is searched in parts
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(150, 24))
    owner = np.where(rng.random(4000) < 0.1, 0, rng.integers(0, 150, 4000))
    points = middles[owner] + rng.normal(0, 0.35, (4000, 24))
    table = spark.createDataFrame([(f"w{i}", p.tolist()) for i, p in enumerate(points)], SCHEMA)
    build_index(table, str(tmp_path / "index"), "word", "vector")
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    assert index.compared_share() < 0.1
    found = index.search(index.vectors).collect()
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    exact = {(r["word"], r["neighbour"]) for r in cosine_top_k(table).collect()}
    assert len(found) == 5 * 4000 and len({(r["id"], r["rank"]) for r in found}) == len(found)
    assert np.mean([(r["id"], r["neighbour"]) in exact for r in found]) >= 0.9
    for r in found[::97]:
        assert r["similarity"] == pytest.approx(unit[int(r["id"][1:])] @ unit[int(r["neighbour"][1:])], abs=1e-6)


@pytest.mark.parametrize("rows", [[], [("a", [1.0, 0.0])], [("a", [1.0, 0.0]), ("b", [0.0, 0.0]), ("c", [1.0, 0.1]), ("d", None)]])
def test_few_vectors(spark, tmp_path, rows):
    index = build_index(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "index"), "word", "vector")
    found = {r["id"]: r["neighbour"] for r in index.search(index.vectors, k=1).collect()}
    assert found.get("a") == ("c" if len(rows) > 1 else None)
