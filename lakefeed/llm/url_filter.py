"""Allow or block page urls by rules, and by the company a host keeps where no rule speaks.

Trust starts at hosts whose urls the rules allow and flows along links. Distrust starts at hosts whose
urls the rules block and flows against links: who links to a bad host is suspect. Both are
personalised PageRanks over the host graph. A host is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakefeed.sources.tables import shared_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_NAME = r"(?<![a-z0-9.@-])(?:[a-z0-9-]+\.)+[a-z]{2,}(?![a-z0-9-])"


def with_host(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` and ``path`` of its ``url``; both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(url, parts, 2)))


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``(verdict, host/path)`` that fits ``host`` and ``path``, as a struct, or null."""
    known = F.array(*[F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                               F.lit(rule.partition("/")[0]).alias("host"), F.lit("/" + rule.partition("/")[2]).alias("path"))
                      for verdict, rule in rules])
    return F.array_max(F.filter(known, lambda r: F.endswith(F.concat(F.lit("."), "host"), F.concat(F.lit("."), r["host"]))
                                & F.startswith(F.col("path"), r["path"])))


def host_links(pages: DataFrame) -> DataFrame:
    """``(host, to, n)``: how many pages of a host name another host that has pages, in links or text."""
    pages = with_host(pages).where("host <> ''")
    named = F.array_distinct(F.regexp_extract_all(F.lower("html"), F.lit(HOST_NAME), F.lit(0)))
    links = pages.select("host", F.explode(named).alias("to")).where("host <> to").groupBy("host", "to").agg(F.count("*").alias("n"))
    return links.join(pages.select(F.col("host").alias("to")).distinct(), "to").select("host", "to", "n")


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = 12, damping: float = 0.85) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds (host, allowed, blocked)`` over ``links (host, to, n)``.

    Each round is cut by a checkpoint in the shared folder."""
    flows = (links.select(F.lit("trust").alias("kind"), "host", "to", "n")
             .union(links.select(F.lit("distrust"), "to", "host", "n")))
    flows = (flows.join(flows.groupBy("kind", "host").agg(F.sum("n").alias("total")), ["kind", "host"])
             .select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")).checkpoint())
    total = seeds.agg(F.sum("allowed"), F.sum("blocked")).first()
    start = (seeds.select(F.lit("trust").alias("kind"), "host", (F.col("allowed") / (total[0] or 1)).alias("seed"))
             .union(seeds.select(F.lit("distrust"), "host", F.col("blocked") / (total[1] or 1)))).checkpoint()
    ranks = start.withColumn("rank", F.col("seed"))
    for _ in range(rounds):
        gained = (ranks.join(flows, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
                  .agg(F.sum(F.col("rank") * F.col("share")).alias("gained")))
        ranks = start.join(gained, ["kind", "host"], "left").select(
            "kind", "host", "seed",
            ((1 - damping) * F.col("seed") + damping * F.coalesce("gained", F.lit(0.0))).alias("rank")).checkpoint()
    return ranks.groupBy("host").agg(*[F.sum(F.when(F.col("kind") == k, F.col("rank")).otherwise(0.0)).alias(k)
                                       for k in ("trust", "distrust")])


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 1.0) -> DataFrame:
    """Per row of ``pages (page_id, url, ...)``: ``(page_id, host, path, rule, verdict, trust, distrust)``.

    ``links (host, to, n)`` are those of ``host_links``, or of any crawl.
    ``rules`` is a short hand-kept list of ``(allow or block, host/path)``. A rule fits its host and all
    subdomains if the url's path starts with the rule's, and the longest wins. Where none fits, ``rule``
    is null and the url is blocked if its host's distrust exceeds ``threshold`` times its trust. Hosts
    that no flow reaches, and pages without a host, are allowed. Repeated rows stay as they are."""
    shared_folder(pages.sparkSession)
    judged = with_host(pages.select("page_id", "url")).withColumn("match", matching_rule(rules))
    seeds = judged.where("host <> ''").groupBy("host").agg(*[F.count_if(F.col("match.verdict") == v).alias(n)
                                        for v, n in (("allow", "allowed"), ("block", "blocked"))])
    ranks = propagate(seeds, links)
    return judged.join(ranks, "host", "left").select(
        F.col("page_id").cast("long").alias("page_id"), "host", "path", "match.rule",
        F.coalesce("match.verdict", F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow"))
        .alias("verdict"), "trust", "distrust")
