"""Lexicon sentiment of texts, as one array expression per row.

A text is lower-cased and cut into words (maximal runs of Unicode letters and
digits). Each occurrence of an opinion word contributes its polarity and
subjectivity (averaged over the word's senses); a directly preceding
intensifier multiplies both by its intensity, and a preceding negation -
directly, or just before such an intensifier - multiplies the polarity by the
negation's (negative) intensity. A text scores the mean over occurrences,
clamped to [-1, 1] and [0, 1]; no occurrence scores (0, 0), null text null.

A lexicon of up to ``MAX_INLINE_WORDS`` words is read once and inlined as map
literals, so scoring needs no join and no shuffle. With a larger one the words
of each distinct text are joined with the lexicon, which gives the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.columns import words

#: Planning time grows with the square of the literals in a plan: 2,000 words take 16 seconds.
MAX_INLINE_WORDS = 200


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One row per kind and word ``w``: the mean polarity ``p`` and subjectivity ``s`` of an
    'opinion' word (intensity null), the mean intensity ``i`` of an intensifier ('boost',
    above 0) or a negation ('negate', below 0)."""
    kind = (F.when(F.col("intensity").isNull(), "opinion").when(F.col("intensity") > 0, "boost")
            .when(F.col("intensity") < 0, "negate"))
    return (lexicon.select(F.lower(F.trim("word")).alias("w"), kind.alias("kind"), "polarity", "subjectivity",
                           "intensity")
                   .where(F.col("kind").isNotNull() & F.col("w").isNotNull())
                   .groupBy("kind", "w")
                   .agg(F.avg("polarity").alias("p"), F.avg("subjectivity").alias("s"), F.avg("intensity").alias("i")))


def load_lexicon(lexicon: DataFrame) -> dict[str, dict[str, float]]:
    """The entries of a lexicon small enough to inline, by kind and word."""
    rows = lexicon_entries(lexicon).collect()
    return {
        "opinion": {r["w"]: (float(r["p"]), float(r["s"])) for r in rows if r["kind"] == "opinion"},
        "boost": {r["w"]: float(r["i"]) for r in rows if r["kind"] == "boost"},
        "negate": {r["w"]: float(r["i"]) for r in rows if r["kind"] == "negate"},
    }


def _map(entries: dict, value) -> Column:
    if not entries:
        return F.create_map().cast("map<string,double>") if value is None else \
            F.create_map().cast("map<string,struct<p:double,s:double>>")
    kv = []
    for k, v in sorted(entries.items()):
        kv.append(F.lit(k))
        kv.append(value(v))
    return F.create_map(*kv)


def _inlined_hits(df: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    """``df`` with ``_hits``, the (p, s) of every opinion word of the text in order.

    The words array is computed once into its own column; later projections
    read that column instead of splitting the text again for every token.
    """
    lex = load_lexicon(lexicon)
    opinion = _map(lex["opinion"], lambda v: F.struct(F.lit(v[0]).alias("p"), F.lit(v[1]).alias("s")))
    boost = _map(lex["boost"], lambda v: F.lit(v)) if lex["boost"] else None
    negate = _map(lex["negate"], lambda v: F.lit(v)) if lex["negate"] else None
    ws = F.col("_ws")

    def lookup(m, key):
        return F.lit(None).cast("double") if m is None else F.element_at(m, key)

    def occurrence(w, i):
        prev1 = F.when(i >= 1, F.element_at(ws, i))
        prev2 = F.when(i >= 2, F.element_at(ws, i - 1))
        op = F.element_at(opinion, w)
        b1 = F.when(prev1.isNotNull(), lookup(boost, prev1))
        n1 = F.when(prev1.isNotNull(), lookup(negate, prev1))
        n2 = F.when(prev2.isNotNull() & b1.isNotNull(), lookup(negate, prev2))
        factor = F.coalesce(b1, F.lit(1.0))
        neg = F.coalesce(n1, n2, F.lit(1.0))
        return F.when(op.isNotNull(), F.struct((op.getField("p") * factor * neg).alias("p"),
                                               (op.getField("s") * factor).alias("s")))

    staged = df.withColumn("_ws", words(F.col(text_col)))
    if lex["opinion"]:
        hits = F.filter(F.transform(ws, occurrence), lambda x: x.isNotNull())
    else:
        hits = F.array().cast("array<struct<p:double,s:double>>")
    return staged.withColumn("_hits", hits)


def _joined_hits(df: DataFrame, lexicon: DataFrame, text_col: str) -> DataFrame:
    """The same as ``_inlined_hits`` for a lexicon of any size.

    Texts stand for themselves by their SHA-256, so a text that many rows repeat is scored
    once. A frequent word is hot on one side of a join only, where Spark splits it.
    """
    entries = lexicon_entries(lexicon)

    def of_kind(kind: str, word: str, **values: str) -> DataFrame:
        return entries.where(F.col("kind") == kind).select(
            F.col("w").alias(word), *[F.col(source).alias(name) for name, source in values.items()])

    keyed = df.withColumn("_text", F.unhex(F.sha2(F.col(text_col), 256)))
    texts = keyed.where(F.col("_text").isNotNull()).dropDuplicates(["_text"]).withColumn("_ws", words(F.col(text_col)))
    before = [F.when(F.col("at") >= back, F.element_at("_ws", F.greatest(F.col("at") - back + 1, F.lit(1)))) for back in (1, 2)]
    tokens = texts.select("_text", "_ws", F.posexplode("_ws").alias("at", "w")) \
        .select("_text", "at", "w", before[0].alias("w1"), before[1].alias("w2"))
    found = (tokens.join(of_kind("opinion", "w", p="p", s="s"), "w")
                   .join(of_kind("boost", "w1", boost_i="i"), "w1", "left")
                   .join(of_kind("negate", "w1", negate1_i="i"), "w1", "left")
                   .join(of_kind("negate", "w2", negate2_i="i"), "w2", "left"))
    factor = F.coalesce("boost_i", F.lit(1.0))
    negation = F.coalesce("negate1_i", F.when(F.col("boost_i").isNotNull(), F.col("negate2_i")), F.lit(1.0))
    hits = found.groupBy("_text").agg(F.sort_array(F.collect_list(F.struct(
        "at", (F.col("p") * factor * negation).alias("p"), (F.col("s") * factor).alias("s")))).alias("_hits"))
    return keyed.join(hits, "_text", "left").withColumn("_hits", F.coalesce("_hits", F.array()))


def score_texts(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                max_inline_words: int = MAX_INLINE_WORDS) -> DataFrame:
    """Append polarity, subjectivity and matches to every row of ``df``."""
    small = lexicon.select("word").distinct().count() <= max_inline_words
    staged = (_inlined_hits if small else _joined_hits)(df, lexicon, text_col)
    n = F.size("_hits")
    total_p = F.aggregate("_hits", F.lit(0.0), lambda acc, x: acc + x.getField("p"))
    total_s = F.aggregate("_hits", F.lit(0.0), lambda acc, x: acc + x.getField("s"))
    is_null = F.col(text_col).isNull()
    pol = F.when(is_null, F.lit(None).cast("double")).when(n > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total_p / n))) \
        .otherwise(F.lit(0.0))
    sub = F.when(is_null, F.lit(None).cast("double")).when(n > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), total_s / n))) \
        .otherwise(F.lit(0.0))
    matches = F.when(is_null, F.lit(0)).otherwise(n).cast("int")
    return staged.select(*df.columns, pol.alias("polarity"), sub.alias("subjectivity"), matches.alias("matches"))
