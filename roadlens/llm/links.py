"""Judging web hosts: curated rules first, then trust and distrust spread over the link graph.

Rules name hosts and paths. Where none fits, the verdict comes from the graph of links between
hosts. Trust starts at hosts with allowed pages and follows links (who is linked from trusted
hosts is trusted); distrust starts at hosts with blocked pages and follows links backwards (who
links to blocked hosts is distrusted). Both are personalised PageRank, a few rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.store import stored

ROUNDS = 10  # that go on after the last new host was reached
DAMPING = 0.85
LEAST_TRUST = 1 / 3  # share of trust in trust and distrust that a host needs: half its distrust

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased;
    empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL. A rule is ``host/path``: it fits
    that host and its subdomains where the path starts alike. For a curated list of rules; each
    is a condition of the query."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links): absolute links in ``html`` from one host to another, counted."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(https?://[^"'\s>]+)"""), 1))
    return (pages.select(url_host(F.col("url")).alias("source"), targets.alias("url"))
            .select("source", url_host(F.col("url")).alias("target"))
            .filter("source <> '' AND target <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("links")))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, score) of every host that links lead to from a seed, however far. The rounds end
    when ROUNDS of them in a row have reached no new host. ``links(kind, source, target, links)`` and
    ``seeds(kind, host, weight)`` may hold several kinds, which spread side by side. Each kind's
    seed weights are scaled to a sum of one; what reaches a host without links ends there."""
    kinds = seeds.groupBy("kind").agg(F.sum("weight").alias("_all"))
    start = stored(seeds.join(kinds, "kind").select("kind", "host", (F.col("weight") / F.col("_all")).alias("start")), "seeds")
    totals = links.groupBy("kind", "source").agg(F.sum("links").alias("_all"))
    shares = stored(links.join(totals, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("_all")).alias("share")), "link-shares")
    scores = start.withColumnRenamed("start", "score")
    reached, quiet = scores.count(), 0
    while quiet < ROUNDS:
        passed = (scores.join(shares, ["kind", "host"])
                  .select("kind", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")))
        fresh = start.select("kind", "host", ((1 - DAMPING) * F.col("start")).alias("score"))
        scores = stored(passed.unionAll(fresh).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
        before, reached = reached, scores.count()
        quiet = 0 if reached > before else quiet + 1
    return scores


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages(url, html)`` without ``html``, with host, path, rule and verdict.

    verdict is the longest fitting rule's (``allow`` or ``block``). Elsewhere a host is blocked if
    its trust makes up less than LEAST_TRUST of its trust and distrust; a host that neither
    reaches, and a URL without a host, is allowed. Also added: trust, that share. Columns of these
    names are replaced.
    """
    added = ("html", "host", "path", "rule", "verdict", "trust")
    names = [c for c in pages.columns if c not in added]
    judged = (pages.select(*names, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    seeds = (judged.filter("_rule IS NOT NULL AND host <> ''").groupBy(F.col("_rule.verdict").alias("kind"), "host")
             .agg(F.count("*").alias("weight")))
    links = stored(host_links(pages), "host-links")
    both = links.select(F.lit("allow").alias("kind"), "source", "target", "links").unionAll(
        links.select(F.lit("block"), F.col("target"), F.col("source"), "links"))
    trust = spread(both, seeds).groupBy("host").agg(
        (F.sum(F.when(F.col("kind") == "allow", F.col("score")).otherwise(0.0)) / F.sum("score")).alias("trust"))
    by_graph = F.when(F.col("trust") < LEAST_TRUST, "block").otherwise("allow")
    return judged.join(trust, "host", "left").select(
        *names, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_graph).alias("verdict"),
        "trust")
