"""Token counts, encodings, measures, perplexity and scores against plain versions of them,
and every operator on odd tables. All texts are made up for these tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmill.llm import bpe, host_rules, leaks, perplexity, ppm, simhash, token_counts, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string"
ODD_TEXTS = [
    None, "", " \n\t ", "a", "one two three four five six", "one two three four five six", "x" * 20_000,
    "it's WE'LL don't 12345 ½ ٣", "a  b   c　d \n\n e\r\n", "ΟΔΥΣΣΕΥΣ İstanbul é é", "漢字かな 한국어 😀👩‍👩‍👧",
    "aaaa aaaaaaa " * 40, "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>", "same line\nsame line\n\n\n same line", "\x00\x01 b",
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_counts_equal_the_library(odd_docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in token_counts.with_token_counts(odd_docs, vocabulary("word_bpe_49k.json"), limit=5).collect():
        text = row["text"] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_tokens"], row["n_bytes"], row["over_limit"]) == (n, len(text.encode()), n > 5), text[:40]


def test_encoding_equals_the_library_and_decodes_back(odd_docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    encoder = bpe.Encoder(bpe.read_vocabulary(vocabulary("byte_bpe_50k.json")))
    for row in bpe.encode(odd_docs, vocabulary("byte_bpe_50k.json")).collect():
        text = row["text"] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids, text[:40]
        ids = np.array(row["ids"], np.int64)
        assert encoder.decode(ids, np.array([0, len(ids)])) == [text.encode()]


def test_long_regular_words_are_not_mistaken_for_each_other(spark):
    word, swap = "a", str.maketrans("ab", "ba")
    while len(word) < 1024:  # Thue-Morse words, which simple hashes confuse with their mirror
        word += word.translate(swap)
    mirror = word.translate(swap)
    texts = [word, mirror, f"{word} {mirror}", f"{mirror} {word}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for name, operator in (("word_bpe_49k.json", token_counts.with_token_counts), ("byte_bpe_50k.json", bpe.with_round_trip)):
        library = Tokenizer.from_file(vocabulary(name))
        for row in operator(docs, vocabulary(name)).collect():
            ids = library.encode(row["text"], add_special_tokens=False).ids
            assert row["n_tokens"] == len(ids)
            if "ids_sha256" in row:
                assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
                assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_measures_equal_a_plain_count(odd_docs):
    for row in host_rules.with_measures(odd_docs).collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        again = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want


def test_a_bad_host_takes_its_good_texts_along(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", None, "bad") for i in range(100)]
    rows += [(1000 + i, good, None, f"good{i % 20}") for i in range(400)] + [(2000, good, None, None)]
    judged = host_rules.with_verdicts(host_rules.with_measures(spark.createDataFrame(rows, SCHEMA)), "source")
    kept = {r["source"]: r["kept"] for r in judged.where(~F.col("base_failed")).collect()}
    assert kept.pop("bad") is False and all(kept.values()) and len(kept) == 21


def test_hosts_answer_for_symbols_and_repeated_lines(spark):
    words = [f"w{i}" for i in range(60)]
    lines = "\n".join([" ".join(words), *["again"] * 5])
    texts = {"symbols": " # ".join(words), "lines": lines, "good": " ".join(words)}
    rows = [(i, text, None, host) for host, text in texts.items() for i in range(100)]
    judged = host_rules.with_verdicts(host_rules.with_measures(spark.createDataFrame(rows, SCHEMA)), "source")
    assert not judged.where("kept AND n_symbols + n_dup_lines > 0").count()
    assert judged.where("kept").count() == 100


def test_partial_matching_probabilities_and_base_score(spark):
    texts = ["the cat sat on the mat", "the cat ran", "a dog sat on a log", "THE  dog\nran", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    train = docs.where("doc_id < 3")
    model = ppm.train(train)
    for context in (b"", b"the ca", b"zzz", b"on a"):  # every byte after it, with the end: at most one in all
        total = 0.0
        for byte in range(1, 256):
            data = np.frombuffer(context + bytes([byte]), np.uint8)
            total += 10 ** model.score(data, np.array([0, len(data)]))[-1]
        assert 0.5 < total <= 1 + 1e-9
    counts = collections.Counter(w for t in texts[:3] for w in [*t.split(), None])
    n, v = sum(counts.values()), len(counts)
    for row in ppm.score(docs, train, nodes=4).collect():  # few nodes: most words go through the join
        tokens = [*WORD.findall((texts[row["doc_id"]] or "").lower()), None]
        want = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in tokens)
        assert row["base_score"] == pytest.approx(want)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)


def test_partial_matching_leaves_out_no_rare_context(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 7)) for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 30))) for i in range(60)], "doc_id long, text string")
    train = docs.where("doc_id < 50")
    model, texts = ppm.train(train), dict(docs.collect())
    for nodes in (4, 300, 1 << 21):  # how many are broadcast doesn't change a score
        for row in ppm.score(docs, train, nodes=nodes).collect():
            data = np.frombuffer(texts[row["doc_id"]].encode(), np.uint8)
            want = model.score(*ppm.plain(data, np.array([0, len(data)]))).sum()
            assert row["score"] == pytest.approx(want)


def test_perplexity_tells_noise_from_trusted_text(spark):
    rng = np.random.default_rng(1)
    words = ["river", "stone", "over", "under", "green", "water", "light", "house"]
    rows = [(i, " ".join(rng.choice(words, 40)), "en", None) for i in range(200)]
    rows += [(1000 + i, "".join(map(chr, rng.integers(33, 126, 200))), "en", None) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    judged = perplexity.with_verdict(docs, docs.where("doc_id < 150").select("doc_id"))
    assert not judged.where((F.col("doc_id") >= 1000) & F.col("kept")).count()
    assert judged.where("doc_id < 200 and kept").count() >= 195
    model = perplexity.train(docs.where("doc_id < 150"))
    total = sum(10 ** model.score(np.frombuffer(b"wat" + bytes([b]), np.uint8), np.array([0, 4]))[-1] for b in range(256))
    assert total == pytest.approx(1, abs=1e-6)


def test_odd_trusted_texts_do_not_set_the_limit(spark):
    rng = np.random.default_rng(4)
    words = ["river", "stone", "over", "under", "green", "water", "light", "house"]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(words, 40)), "en", None) for i in range(400)], SCHEMA)
    judged = perplexity.with_verdict(docs, docs.select("doc_id"))
    assert 3 <= judged.where("not kept").count() <= 5  # the one in a hundred that is most perplexing


def _plain_perplexity(trained: list[str], text: str, length: int) -> float:
    """Interpolated modified Kneser-Ney over bytes, one n-gram at a time."""
    padded = lambda t: bytes(length - 1) + t.encode() + b"\0"
    grams = lambda t: [padded(t)[i:i + length] for i in range(len(padded(t)) - length + 1)]
    levels = [collections.Counter(g for t in trained for g in grams(t))]
    for _ in range(length - 1):
        levels.append(collections.Counter(g[1:] for g in levels[-1]))
    followers, discounts = collections.defaultdict(list), {}
    for level in levels:
        often = collections.Counter(level.values())
        n1, n2, n3, n4 = (often[i] for i in (1, 2, 3, 4))
        off = [0.5, 0.75, 0.9]
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            off = [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        for gram, n in level.items():
            discounts[gram] = off[min(n, 3) - 1]
            followers[gram[:-1]].append(gram)

    def chance(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        level, others = levels[length - len(gram)], followers[gram[:-1]]
        if not others:
            return chance(gram[1:])
        left = sum(discounts[g] for g in others) * chance(gram[1:])
        return (level[gram] - discounts.get(gram, 0.0) + left) / sum(level[g] for g in others)

    return math.exp(-sum(math.log(chance(g)) for g in grams(text)) / len(grams(text)))


def test_perplexity_equals_plain_kneser_ney_with_four_bytes_of_context(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(60)]
    texts = [" ".join(rng.choice(words, 12)) for _ in range(30)] + ["", "zebra \u00e9", "abc", "abc"]
    docs = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], SCHEMA)
    want = [_plain_perplexity(texts[:25], t, 5) for t in texts]
    for nodes in (4, 300, 1 << 21):  # how many n-grams are broadcast changes no perplexity
        judged = perplexity.with_verdict(docs, docs.where("doc_id < 25").select("doc_id"), nodes=nodes).collect()
        assert len(judged) == len(texts)
        for row in judged:
            assert row["perplexity"] == pytest.approx(want[row["doc_id"]])


@pytest.mark.parametrize("toxic", [lambda a, b: a and b, lambda a, b: a != b], ids=["both", "one of two"])
def test_toxicity_learns_a_pair_that_neither_word_tells(spark, toxic):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(1200):
        a, b = (rng.random(2) < 0.5).tolist()
        text = " ".join([*(f"w{x}" for x in rng.integers(0, 300, 20)), *["Nasty,"] * a, *["people."] * b])
        rows.append((i, text, None, None))
        labels.append((i, int(toxic(a, b))))
    docs, marks = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, marks.where("doc_id < 900"))).join(marks, "doc_id")
    assert scored.where("doc_id >= 900 AND predicted = toxic").count() >= 0.98 * 300


def _operators():
    return {
        "tokens": lambda d: token_counts.with_token_counts(d, vocabulary("word_bpe_49k.json")),
        "encoding": lambda d: bpe.with_round_trip(d, vocabulary("byte_bpe_50k.json")),
        "measures": lambda d: host_rules.with_verdicts(host_rules.with_measures(d), "source"),
        "perplexity": lambda d: perplexity.with_verdict(d, d.select("doc_id")),
        "toxicity": lambda d: toxicity.with_toxicity(d, toxicity.fit(d, d.select("doc_id", F.lit(1).alias("toxic")))),
        "leaks": lambda d: leaks.with_leaks(d, d.select(F.col("doc_id").alias("item_id"), "text")),
        "near copies": lambda d: simhash.near_duplicates(d),
        "partial matching": lambda d: ppm.score(d, d),
    }


@pytest.mark.parametrize("name", _operators())
def test_odd_empty_and_clashing_tables(odd_docs, name):
    operator = _operators()[name]
    assert operator(odd_docs).count() == len(ODD_TEXTS)
    assert operator(odd_docs.limit(0)).count() == 0
    clashing = odd_docs.select("*", *[F.lit("mine").alias(c) for c in (
        "score", "predicted", "n_tokens", "ids", "kept", "leaks", "simhash", "perplexity", "n_words", "host_rate", "word")])
    result = operator(clashing)
    assert len(set(result.columns)) == len(result.columns) and result.count() == len(ODD_TEXTS)
