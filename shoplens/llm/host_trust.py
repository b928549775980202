"""Judging web pages by rules and, where none fits, by the company their host keeps.

Trust spreads from hosts with allowed pages along links: a host that good hosts
link to is likely good. Distrust spreads from hosts with blocked pages against
the links: a host that links to bad ones is likely bad. Both are personalised
PageRanks over a graph of hosts. A host is blocked if its distrust outweighs its
trust and those of its pages that no rule fits, which are presumed good.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import written

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
STEPS = 12
PASSED_ON = 0.85  # share of a host's rank that goes to its neighbours
UNITS = 1_000_000  # rank of one page; whole units make sums exact
MOST_DISTRUST = 0.5  # share of distrust beyond which a host is blocked


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host and the beginning of a path, such as ``example.com/en/``.
    It fits the host and its subdomains. The list is part of the query's plan, so it
    should hold hundreds of rules at most.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        here = (host == domain) | host.endswith(f".{domain}")
        fits = F.when(here & path.startswith(f"/{start}"), rule).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between the hosts of ``pages`` (host, html): ``a`` links to ``b``.

    Links are counted once per page. A host and the domain right above it belong
    to one site; they count as linked both ways, once, if both have pages.
    """
    linked = pages.select(F.col("host").alias("a"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)), _lower))).alias("b"))
    hosts = pages.select("host").distinct()
    above = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("b"))
    site = above.join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b")
    edges = reduce(DataFrame.union, (linked, site, site.select("b", "a"))).filter("a <> b AND a <> ''")
    return edges.groupBy("a", "b").agg(F.count("*").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame, steps: int = STEPS) -> DataFrame:
    """Personalised PageRank of several kinds at once: ``kind``, ``host``, ``mass``.

    ``edges`` (kind, a, b, n) pass rank from a to b in proportion to n; ``seeds``
    (kind, host, n) bring a million units for each of n in every step. What hosts
    without edges would pass on is lost.
    """
    total = edges.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    shares = written(edges.join(total, ["kind", "a"]).select(
        "kind", F.col("a").alias("host"), "b", (PASSED_ON * F.col("n") / F.col("total")).alias("share")),
        "host-links")
    start = written(seeds.select("kind", "host", (UNITS * F.col("n")).alias("mass")), "host-seeds")
    rank = start
    for _ in range(steps):
        passed = rank.join(shares, ["kind", "host"]).select(
            "kind", F.col("b").alias("host"), F.floor(F.col("mass") * F.col("share")).alias("mass"))
        rank = written(passed.union(start).groupBy("kind", "host").agg(F.sum("mass").alias("mass")),
                       "host-ranks")
    return rank


def judge_pages(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html", steps: int = STEPS,
                most_distrust: float = MOST_DISTRUST) -> DataFrame:
    """Id, ``host``, ``path``, ``rule``, ``verdict`` and ``distrust`` of every page.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits a page
    decides. Other pages are blocked if the ``distrust`` of their host exceeds
    ``most_distrust``: the rank of distrust as a share of all rank, where a page
    without a rule counts as one trusted page.

    The host is what follows the first ``://``, with A-Z in lower case; without
    one, or if the address is NULL, host and path are empty. NULL pages have no
    links; repeated rows count each; an empty table gives an empty result.
    """
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    placed = pages.select(F.col(id_col), _lower(F.regexp_extract(url, ADDRESS, 1)).alias("host"),
                          F.regexp_extract(url, ADDRESS, 2).alias("path"),
                          F.col(html_col).cast("string").alias("html"))
    placed = placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule)) if rules else F.lit(None)
    ruled = (verdicts[F.col("rule")] if rules else verdicts).cast("string").alias("kind")
    links = written(host_links(placed.select("host", "html")), "host-edges")
    edges = links.select(F.lit("allow").alias("kind"), "a", "b", "n").union(
        links.select(F.lit("block"), "b", "a", "n"))
    counts = written(placed.select(ruled, "host").filter("host <> ''").groupBy("kind", "host").agg(
        F.count("*").alias("n")), "host-pages")
    ranks = spread(edges, counts.filter("kind IS NOT NULL"), steps).union(
        counts.filter("kind IS NULL").select("kind", "host", UNITS * F.col("n")))
    bad = F.sum(F.when(F.col("kind") == "block", F.col("mass")).otherwise(0))
    hosts = ranks.groupBy("host").agg((bad / F.sum("mass")).alias("distrust"))
    distrust = F.coalesce("distrust", F.lit(0.0))
    known = placed.select(id_col, "host", "path", "rule", ruled).join(hosts, "host", "left")
    return known.select(id_col, "host", "path", "rule", F.coalesce(
        "kind", F.when(distrust > most_distrust, "block").otherwise("allow")).alias("verdict"),
        distrust.alias("distrust"))
