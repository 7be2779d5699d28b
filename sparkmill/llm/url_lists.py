"""Screens captured URLs against block lists as they stood when each page was fetched.

A list is a history of dated entries: a rule is added, removed, perhaps added again. The
entries become intervals in which a rule was valid, and an as-of join finds, for every
capture, the rules that covered it at its time. Everything is a DataFrame operation.

A rule is a domain, which covers the hosts under it too, or a host with a path, which covers
that page with any query string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.text import broadcast_if_small

#: The most rows of rules and months that are broadcast; they hold strings of about 50 bytes.
LISTED_MONTHS = 500_000


def rule_keys(url: Column) -> Column:
    """Every rule that would cover a URL: its host, each domain above it, and its host with
    its path. Null for what is no absolute URL."""
    address = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    host = F.rtrim(F.lower(address), F.lit("."))
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(/[^?#\s]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = F.when(F.length(path) > 1, F.array(F.concat(host, path))).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(domains, page)))


def validity(entries: DataFrame) -> DataFrame:
    """``list, rule, valid_from, valid_to`` from ``list, rule, action, dated``: a rule is valid
    from an entry whose action is ``add`` until the next entry for it; ``valid_to`` is null if
    none follows. Of several entries at one time a removal counts. Entries without a rule or
    date are left out."""
    dated = (entries.where("rule IS NOT NULL AND dated IS NOT NULL")
             .groupBy("list", F.rtrim(F.lower("rule"), F.lit(".")).alias("rule"), F.col("dated").alias("valid_from"))
             .agg(F.min(F.coalesce(F.col("action") == "add", F.lit(False))).alias("added")))
    after = F.lead("valid_from").over(Window.partitionBy("list", "rule").orderBy("valid_from"))
    return dated.withColumn("valid_to", after).where("added").drop("added")


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def screen(captures: DataFrame, entries: DataFrame, key: str = "page_id", url: str = "url",
           fetched_at: str = "fetched_at") -> DataFrame:
    """``key, blocked, matches`` for every capture, whose ``key`` must be unique: ``matches``
    are the lists and rules that covered its URL when it was fetched, sorted. A capture
    without a readable URL or a time matches nothing.

    Intervals are dealt out by rule and each month that has captures, so a host with very many captures is spread
    over the months of its captures, and one with a long history is compared month by month.
    """
    rows = captures.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(fetched_at).alias("_at"))
    # at most 120,000 months fit a timestamp; one text literal keeps the plan small
    months = [r[0] for r in rows.where("_at IS NOT NULL").select(_month(F.col("_at"))).distinct().collect()]
    seen = F.split(F.lit(",".join(map(str, sorted(months)))), ",").cast("array<int>") if months else F.array().cast("array<int>")
    begun, over = _month(F.col("valid_from")), _month(F.col("valid_to"))
    spans = broadcast_if_small(
        validity(entries).withColumn("_month", F.explode(F.filter(
            seen, lambda month: (month >= begun) & (over.isNull() | (month <= over))))), LISTED_MONTHS)
    asked = rows.where("_at IS NOT NULL").select("_key", "_at", _month(F.col("_at")).alias("_month"),
                                                 F.explode(rule_keys(F.col("_url"))).alias("rule"))
    found = (asked.join(spans, ["rule", "_month"])
             .where((F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
             .groupBy("_key").agg(F.sort_array(F.collect_set(F.struct("list", "rule"))).alias("matches")))
    none = F.array().cast("array<struct<list: string, rule: string>>")
    return (rows.select("_key").join(found, "_key", "left")
            .select(F.col("_key").alias(key), F.col("matches").isNotNull().alias("blocked"),
                    F.coalesce("matches", none).alias("matches")))
