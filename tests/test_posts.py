"""Post sentiment against a direct re-implementation, and retweet chains with cycles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import links, sentiment
from sparkmill.plans import posts as p


def _score_by_hand(text, lex):
    if text is None:
        return None, None, 0
    ws = [w for w in re.split(r"[^\w]+|_", text.lower()) if w]
    ps, ss = [], []
    for i, w in enumerate(ws):
        if w not in lex["opinion"]:
            continue
        pol, sub = lex["opinion"][w]
        prev1 = ws[i - 1] if i >= 1 else None
        prev2 = ws[i - 2] if i >= 2 else None
        if prev1 in lex["boost"]:
            pol *= lex["boost"][prev1]
            sub *= lex["boost"][prev1]
            if prev1 not in lex["negate"] and prev2 in lex["negate"]:
                pol *= lex["negate"][prev2]
        if prev1 in lex["negate"]:
            pol *= lex["negate"][prev1]
        ps.append(pol)
        ss.append(sub)
    if not ps:
        return 0.0, 0.0, 0
    return max(-1, min(1, sum(ps) / len(ps))), max(0, min(1, sum(ss) / len(ss))), len(ps)


def test_sentiment_matches_direct_computation(spark, sf001):
    from sparkmill.sources.tables import read_opinion_lexicon, read_posts

    lex = sentiment.load_lexicon(read_opinion_lexicon(spark, sf001))
    got = {r["post_id"]: r for r in p.post_sentiment(spark, sf001).collect()}
    texts = {r["post_id"]: r["text"] for r in read_posts(spark, sf001).select("post_id", "text").collect()}
    assert set(got) == set(texts)
    for pid, text in texts.items():
        pol, sub, n = _score_by_hand(text, lex)
        r = got[pid]
        assert r["matches"] == n
        if pol is None:
            assert r["polarity"] is None
        else:
            assert r["polarity"] == pytest.approx(pol, abs=1e-9)
            assert r["subjectivity"] == pytest.approx(sub, abs=1e-9)


def test_sentiment_small_sentences(spark):
    # made-up lexicon and sentences for the test
    lexicon = spark.createDataFrame(
        [("good", 1, 0.7, 0.6, None), ("bad", 1, -0.7, 0.66, None), ("very", 1, 0.0, 0.0, 1.3),
         ("not", 1, 0.0, 0.0, -0.5)], "word string, sense int, polarity double, subjectivity double, intensity double")
    texts = spark.createDataFrame([(1, "Good!"), (2, "not good"), (3, "very good"), (4, "not very good"),
                                   (5, ""), (6, None), (7, "GOOD  bad")], "id long, text string")
    out = {r["id"]: r for r in sentiment.score_texts(texts, lexicon).collect()}
    joined = sentiment.score_texts(texts, lexicon, max_inline_words=0)
    assert {r["id"]: r for r in joined.collect()} == out
    assert out[1]["polarity"] == pytest.approx(0.7)
    assert out[2]["polarity"] == pytest.approx(-0.35)
    assert out[3]["polarity"] == pytest.approx(0.91) and out[3]["subjectivity"] == pytest.approx(0.78)
    assert out[4]["polarity"] == pytest.approx(-0.455)
    assert (out[5]["polarity"], out[5]["matches"]) == (0.0, 0)
    assert (out[6]["polarity"], out[6]["matches"]) == (None, 0)
    assert out[7]["polarity"] == pytest.approx(0.0) and out[7]["matches"] == 2


def test_joined_lexicon_gives_the_same_scores(spark, odd):
    from sparkmill.sources.tables import read_opinion_lexicon, read_posts

    posts, lexicon = read_posts(spark, odd).select("post_id", "text"), read_opinion_lexicon(spark, odd)
    inlined, joined = (sorted(map(str, sentiment.score_texts(posts, lexicon, max_inline_words=n).collect()))
                       for n in (100_000, 0))
    assert inlined == joined


def test_hashtag_and_author_profiles(spark, odd):
    """Both profiles recomputed in plain Python from the scored posts."""
    from collections import defaultdict

    rows = p.scored_posts(spark, odd).withColumn("day", F.to_date("posted_at")).collect()
    tags, authors = defaultdict(list), defaultdict(list)
    for r in rows:
        authors[r["author"]].append(r)
        for tag in {t.lower() if t is not None else None for t in r["hashtags"] or []}:
            tags[tag, r["day"]].append(r)

    def mean(values):
        return pytest.approx(sum(values) / len(values)) if values else None

    got = {(r["tag"], r["day"]): (r["posts"], r["scored_posts"], r["avg_polarity"])
           for r in p.hashtag_daily_sentiment(spark, odd).collect()}
    assert got == {k: (len(v), sum(r["text"] is not None for r in v),
                       mean([r["polarity"] for r in v if r["text"] is not None])) for k, v in tags.items()}
    got = {r["author"]: tuple(r)[1:] for r in p.author_sentiment(spark, odd).collect()}
    assert set(got) == set(authors)
    for author, posts in authors.items():
        texts = [r for r in posts if r["text"] is not None]
        assert got[author] == (len(posts), sum(r["retweet_of"] is not None for r in posts),
                               mean([r["polarity"] for r in texts]), mean([r["subjectivity"] for r in texts]),
                               mean([float(r["polarity"] < 0) for r in texts]))


def _brute_roots(edges):
    nxt = dict(edges)
    out = {}
    for start in nxt:
        seen, path, cur = set(), [], start
        while True:
            if cur not in nxt:
                out[start] = cur
                break
            if nxt[cur] is None:
                out[start] = cur
                break
            if cur in seen:
                cyc = path[path.index(cur):]
                out[start] = min(cyc)
                break
            seen.add(cur)
            path.append(cur)
            cur = nxt[cur]
    return out


def test_chains_with_cycles_and_missing_targets(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 3), (10, 11), (11, 12), (12, 10), (13, 12), (14, 13),
             (20, 99), (21, 20), (30, 30), (31, 30), (40, None)] + [(100 + i, 101 + i) for i in range(40)] + [(140, None)]
    df = spark.createDataFrame(edges, "node long, target long")
    got = {r["node"]: r["root"] for r in links.resolve_chains(df).collect()}
    assert got == _brute_roots(edges)


def test_random_chains_with_a_hot_root(spark):
    # made-up links: a third of the nodes repeat node 0 directly, the rest form random chains,
    # cycles and links to missing nodes
    import random

    rnd = random.Random(12)
    n = 900
    edges = [(0, None)] + [(i, 0) for i in range(1, n // 3)]
    for i in range(n // 3, n):
        roll = rnd.random()
        target = None if roll < 0.1 else (5000 + i if roll < 0.15 else rnd.randrange(1, n))
        edges.append((i, target))
    df = spark.createDataFrame(edges, "node long, target long")
    got = {r["node"]: r["root"] for r in links.resolve_chains(df).collect()}
    assert got == _brute_roots(edges)


def test_canonical_on_table(spark, odd):
    from sparkmill.sources.tables import read_posts

    rows = read_posts(spark, odd).select("post_id", "retweet_of").distinct().collect()
    edges = {r["post_id"]: r["retweet_of"] for r in rows}
    want = _brute_roots(list(edges.items()))
    got = {r["post_id"]: r for r in p.post_canonical(spark, odd).collect()}
    assert {k: v["canonical_id"] for k, v in got.items()} == want


def test_hashtag_top_error_bound(spark, sf001):
    from sparkmill.sources.tables import read_posts

    posts = read_posts(spark, sf001).dropDuplicates(["post_id"])
    exact = {r["tag"]: r["n"] for r in posts.select(F.explode(F.array_distinct(
        F.transform("hashtags", lambda t: F.lower(t)))).alias("tag")).groupBy("tag").agg(F.count("*").alias("n")).collect()}
    bound = 0.001 * posts.count()
    top = p.hashtag_top_approx(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert abs(r["approx_posts"] - exact[r["tag"]]) <= bound
    kth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    must = {t for t, n in exact.items() if n > kth + 2 * bound}
    assert must <= {r["tag"] for r in top}
