"""Near copies, benchmark leaks, URL lists and web archives against brute force. All texts,
pages and list entries are made up for these tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkmill.llm import leaks, simhash, url_lists, warc
from sparkmill.llm.components import connected_components
from sparkmill.workspace import run_dir


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 200)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    links = spark.createDataFrame(random.Random(3).sample(chain + star, len(chain + star)), "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 1 for i in range(2, 201)} | {1000 + i: 1000 for i in range(1, 300)}


def test_near_links_join_what_brute_force_joins(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 40)  # so that large leaves are cut into parts
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 1 << 63, 300, np.uint64)
    flips = lambda n, k: np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (n, k), np.uint64), 1)
    points = np.unique(np.concatenate([seeds, seeds ^ flips(300, 4), seeds ^ flips(300, 6), seeds[0] ^ flips(600, 5)]))
    brute = simhash.Links(len(points))
    brute.add(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 4))
    table = spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "simhash long")
    found = simhash.Links(len(points))
    place = {int(p): i for i, p in enumerate(points.view(np.int64))}
    pairs = np.array([(place[r["a"]], place[r["b"]]) for r in simhash.near_links(table).collect()])
    found.add(pairs[:, 0], pairs[:, 1])
    assert (found.root == brute.root).all()


def test_tree_search_in_one_shard():
    rng = np.random.default_rng(6)
    points = np.unique(np.concatenate([rng.integers(0, 1 << 63, 2000, np.uint64), np.uint64(77) ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))]))
    tree, brute = simhash.Links(len(points)), simhash.Links(len(points))
    simhash.link_near(points, 4, tree)
    brute.add(*np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 4))
    assert (tree.root == brute.root).all()


def test_edited_items_are_found_and_distances_are_exact(spark):
    rng = random.Random(7)
    items = [" ".join(f"t{rng.randrange(4000)}" for _ in range(rng.randrange(12, 50))) for _ in range(80)]
    rows = []
    for i in range(600):
        words = items[i % 80].split()
        for _ in range(int(0.15 * len(words) * (i % 3) / 2)):
            place = rng.randrange(len(words))
            words[place:place + rng.randrange(2)] = [f"new{i}"]
        around = [f"u{rng.randrange(10 ** 6)}" for _ in range(80)]
        rows.append((i, " ".join(around[:i % 80] + words + around[i % 80:]).upper()))
    rows += [(1000 + i, " ".join(f"u{rng.randrange(10 ** 6)}" for _ in range(100))) for i in range(100)]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(None, None), (900, "too short")], "item_id long, text string")
    found = leaks.with_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    leaked = {r["doc_id"]: {x["item_id"]: x["edits"] for x in r["leaks"]} for r in found}
    assert sum(i % 80 in leaked[i] for i in range(600)) >= 0.95 * 600
    assert all(leaked[i] == {i % 80: 0} for i in range(0, 600, 3))
    assert not any(leaked[1000 + i] for i in range(100))


def test_edit_distance_inside_a_text():
    pattern = np.array([[1, 2, 3, 4]] * 4)
    texts = np.array([[9, 1, 2, 3, 4, 9], [1, 2, 9, 3, 4, 9], [1, 3, 4, 9, 9, 9], [9, 9, 9, 9, 9, 9]])
    assert leaks.edit_distances(pattern, texts).tolist() == [0, 1, 1, 4]


def test_short_and_unspaced_items_are_found(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Photosynthesis"), (3, "水在标准大气压下的沸点是多少度？"),
                                       (4, "ใครเป็นคนเขียน"), (5, "?!")], "item_id long, text string")
    texts = ["Ask: who wrote HAMLET, then?", "who wrote it, Hamlet", "photosynthesis", "问题：水在标准大气压下，沸点是多少度？答案是一百度。",
             "ถามว่าใครเป็นคนเขียนหนังสือ", "水是生命之源", None]
    found = leaks.with_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    leaked = {r["doc_id"]: [(x["item_id"], x["edits"], x["word"]) for x in r["leaks"]] for r in found}
    assert leaked[0] == [(1, 0, 1)] and leaked[2] == [(2, 0, 0)]
    assert [x[:2] for x in leaked[3]] == [(3, 1)] and [x[:2] for x in leaked[4]] == [(4, 0)]
    assert not leaked[1] and not leaked[5] and not leaked[6]


def test_captures_meet_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("a", "Bad.example", "add", day(10)), ("a", "bad.example", "remove", day(100)), ("a", "bad.example", "add", day(200)),
               ("b", "ok.example/page", "add", day(50)), ("b", "x.example", "add", day(5)), ("b", "x.example", "remove", day(5)),
               ("b", None, "add", day(1)), ("b", "y.example", "add", None)]
    captures = [(1, "http://www.bad.example/x?q", 9), (2, "http://www.bad.example/x?q", 10), (3, "https://BAD.example:80", 99),
                (4, "https://u:p@bad.example/", 100), (5, "http://bad.example", 500), (6, "http://notbad.example/", 20),
                (7, "https://ok.example/page?z=1", 60), (8, "https://ok.example/page2", 60), (9, "http://x.example/", 9),
                (10, None, 20), (11, "no address", 20), (12, "http://bad.example", None)]
    rows = spark.createDataFrame([(i, u, None if n is None else day(n)) for i, u, n in captures],
                                 "page_id long, url string, fetched_at timestamp")
    table = spark.createDataFrame(entries, "list string, rule string, action string, dated timestamp")
    got = {r["page_id"]: r["blocked"] for r in url_lists.screen(rows, table).collect()}
    assert got == {i: i in {2, 3, 5, 7} for i in range(1, 13)}
    assert url_lists.screen(rows.limit(0), table).count() == 0
    assert url_lists.screen(rows, table.limit(0)).where("blocked").count() == 0


def test_screening_equals_brute_force(spark):
    rng = np.random.default_rng(8)
    start = dt.datetime(2020, 1, 1)
    date = lambda: start + dt.timedelta(days=int(rng.integers(0, 900)))
    entries = sorted({(f"r{rng.integers(6)}.example", date()): ("add", "remove")[rng.integers(2)] for _ in range(60)}.items())
    captures = [(i, f"r{rng.integers(8)}.example", date()) for i in range(300)] + [(300, "r1.example", dt.datetime(9998, 1, 1))]
    table = spark.createDataFrame([("a", rule, action, at) for (rule, at), action in entries] * 2,  # every entry twice
                                  "list string, rule string, action string, dated timestamp")
    rows = spark.createDataFrame([(i, f"http://www.{host}/", at, "x") for i, host, at in captures],
                                 "page_id long, url string, fetched_at timestamp, rule string")
    want = {}
    for i, host, at in captures:
        before = [action for (rule, dated), action in entries if rule == host and dated <= at]
        want[i] = bool(before) and before[-1] == "add"
    assert {r["page_id"]: r["blocked"] for r in url_lists.screen(rows, table).collect()} == want


def test_pages_survive_the_archive(spark):
    pages = [(i, f"http://h.example/{i}", f"<p>{i}</p>" * 300) for i in range(40)]
    pages += [(100 + i, "http://h.example/same", "<b>é</b>" * 200) for i in range(30)] + [(200, None, None), (201, "u", ""), (202, "u", "")]
    folder = run_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r["page_id"]: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        raw, row = (html or "").encode(), got[page]
        revisit = 100 <= page < 129
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 129) if revisit else ("response", None))
        assert row["html"] == (None if revisit else html or "")
    archive = spark.read.format("binaryFile").load(folder).where(F.col("length") > 100).first()["content"]
    with pytest.raises(ValueError):
        list(warc.read_frames(bytes(archive[:-20])))
    with pytest.raises(ValueError):
        warc.parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
