"""Judging urls by host rules, and other hosts by how they link to allowed and blocked ones."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlake.llm.storage import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and its verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", damping: float = 0.85, threshold: float = 0.25) -> DataFrame:
    """The verdict on every page's url.

    The longest fitting rule decides.  Where none fits, the host decides: it is blocked
    if its distrust exceeds its trust by more than ``threshold``.  Trust is a PageRank that
    starts at hosts that rules allow, or in the share of their pages that rules allow, and
    follows links; distrust starts at hosts that rules block and follows links backwards, to
    those who link there, each by the share of its own links: how many others link to a blocked
    host does not matter.  A host that neither reaches is allowed.

    Returns one row per page: the id, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict``, ``trust`` and ``distrust``.  A null url, or one without ``://``, has an empty
    host and path.  Repeated rows are judged alike; a null page has no links.  ``damping`` is
    at least 0 and below 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    parts = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    links = stored(host_links(parts))
    seen = judged.groupBy("host").agg(F.avg(F.when(F.col("match.verdict") == "allow", 1.0).otherwise(0.0)).alias("allowed"))
    # Blocked hosts are mostly known only from links to them.
    by_name = matching_rule(F.col("host"), F.lit("/"), [rule for rule in rules if rule.path == "/"])["verdict"]
    hosts = stored(seen.join(links.select(F.col("target").alias("host")).distinct(), "host", "full").select(
        "host", F.when(by_name == "allow", 1.0).otherwise(F.coalesce("allowed", F.lit(0.0))).alias("allowed"),
        F.when(by_name == "block", 1.0).otherwise(0.0).alias("blocked")))
    total = links.groupBy("source").agg(F.sum("n_links").alias("all_links"))
    shares = stored(links.join(total, "source")
                    .select("source", "target", (damping * F.col("n_links") / F.col("all_links")).alias("share")))
    trust = propagate(hosts.select("host", F.col("allowed").alias("seed")), shares, F.sum)
    backwards = shares.select(F.col("target").alias("source"), F.col("source").alias("target"), "share")
    distrust = propagate(hosts.select("host", F.col("blocked").alias("seed")), backwards, F.max)
    scores = (hosts.select("host").join(trust.withColumnRenamed("score", "trust"), "host", "left")
              .join(distrust.withColumnRenamed("score", "distrust"), "host", "left").na.fill(0.0))
    by_host = F.when(F.col("distrust") - F.col("trust") > threshold, "block").otherwise("allow")
    return (judged.drop("html").join(scores, "host")
            .select(F.col("id").alias(id_col), "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", by_host).alias("verdict"), "trust", "distrust"))


def host_links(parts: DataFrame) -> DataFrame:
    """Links between different hosts with their number, from ``host`` and ``html``."""
    linked = parts.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    target = url_host(F.concat(F.lit("x:"), F.regexp_replace("link", "^[^/]*", "")))
    return (linked.select("source", target.alias("target")).where("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("n_links")))


def propagate(seeds: DataFrame, shares: DataFrame, size: Callable[[str], Column], tolerance: float = 1e-4) -> DataFrame:
    """``host`` and ``score`` of all hosts that the seeds reach.

    A host's score is its ``seed`` plus the ``share`` of the score of each ``source`` whose
    ``target`` it is.  Stops once the ``size`` of what a round moves, which is the sum or the
    maximum, is at most ``tolerance`` of that of the seeds.
    """
    seeds = seeds.where("seed > 0")
    scores = moving = stored(seeds.select("host", F.col("seed").alias("score")))
    start = scores.agg(size("score")).first()[0] or 0.0
    # Shares of one source add up to the damping at most, and so the sum of what moves shrinks
    # by it in each round; if those of one target do, the maximum shrinks.  So this ends.
    while True:
        moving = stored(moving.join(shares, moving["host"] == shares["source"])
                        .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("score")))
        left = moving.agg(size("score")).first()[0] or 0.0
        if left <= tolerance * start:
            return scores
        scores = stored(scores.union(moving).groupBy("host").agg(F.sum("score").alias("score")))
