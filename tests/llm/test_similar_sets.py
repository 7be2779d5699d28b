"""The n-gram join against a plain comparison of all pairs. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from sparkmill.llm import similar_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n", "one", "ONE", "one two", "one two three four five", "One two three\tfour five", "é è ê ë", "É è ê ë",
       "a " * 5000, "A " * 40, "a b " * 30]


def plain(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def near_copies(rng: random.Random) -> dict[int, str | None]:
    """Texts with a few to many words edited, with a passage that all share, and exact copies."""
    passage = " ".join(f"p{i}" for i in range(60))
    texts: list[str | None] = list(ODD)
    for group in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 160))]
        for copy in range(rng.choice([1, 2, 4, 40 if group < 3 else 6])):
            edited = [f"new{rng.randrange(10 ** 6)}" if rng.random() < 0.004 * (copy % 12) else w for w in words]
            texts += [" ".join(edited + [passage] * (group % 2))] * rng.choice([1, 1, 3])
    ids = rng.sample(range(5000), len(texts))
    return dict(zip(ids, texts))


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_brute_force(spark, monkeypatch, small):
    if small:  # groups are cut into parts
        monkeypatch.setattr(similar_sets, "_CUT", 300)
    texts = near_copies(random.Random(4 + small))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_documents(docs).collect()}
    want = plain(texts)
    assert got == want
    assert len({c for _, c in want.values()}) < len(texts) / 2


def test_empty_repeated_and_clashing_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", None), (3, None, "x")],
                                 "doc_id long, text string, component_id string")
    got = sorted(tuple(r) for r in similar_sets.similar_documents(docs).collect())
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert similar_sets.similar_documents(docs.limit(0)).count() == 0
