"""Judge web pages by address rules, and hosts without a rule by the link graph.

Hosts with allowed pages are trusted seeds, hosts with blocked pages are
distrusted ones.  Trust follows links (a trusted host vouches for what it links
to); distrust runs against them (whoever links to a blocked host is suspect).
Both are personalised PageRank over the edges between hosts.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.llm.scratch import saved

LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    rest = F.substr(url, F.locate("://", url) + 3)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return F.when(F.contains(url, F.lit("://")), host).otherwise("")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    rest = F.substr(url, F.locate("://", url) + 3)
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)).otherwise("")


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Per host with rules: ``host, fits``, the rules for it or a domain above it."""
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    known = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "path", "verdict").alias("fit"))
    return (hosts.where(F.col("host") != "").select("host", F.explode(above).alias("domain"))
            .join(known, "domain").groupBy("host").agg(F.collect_list("fit").alias("fits")))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``host, target, links``."""
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), 1))
    linked = pages.select(host_of(F.col("url")).alias("host"), target.alias("link"))
    absolute = F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    return (linked.select("host", host_of(absolute).alias("target"))
            .where((F.col("host") != "") & (F.col("target") != "") & (F.col("host") != F.col("target")))
            .groupBy("host", "target").agg(F.count(F.lit(1)).alias("links")))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, steps: int | None = None,
              least_mass: float = 1e-6) -> DataFrame:
    """Trust and distrust of every host that a seed reaches: ``host, trust, distrust``.

    ``seeds`` has ``host, trust, distrust``.  Each kind is spread over the seeds
    in proportion, then moves on along the links (distrust against them), damped
    at each step; what a host gathers in all steps is its score.  Walks end at
    hosts without links, which leaves the proportions of PageRank as they are.
    It goes on until a step reaches no new host and moves less than
    ``least_mass`` (each kind starts with 1), or for ``steps`` steps if given.
    """
    ways = links.select(F.lit("trust").alias("kind"), "host", "target", "links").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("host").alias("target"), "links"))
    leaving = ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    flows = saved(ways.join(leaving, ["kind", "host"]).select(
        "kind", "host", "target", (damping * F.col("links") / F.col("all_links")).alias("flow")), "host_flows")
    total = seeds.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    moving = reduce(DataFrame.unionByName, [
        seeds.where(F.col(kind) > 0).select(F.lit(kind).alias("kind"), "host",
                                            (F.col(kind) / (total[kind] or 1)).alias("mass"))
        for kind in ("trust", "distrust")])
    gathered = saved(moving, "host_gathered")
    reached = gathered.count()
    for step in count(1):
        if steps is not None and step > steps:
            break
        moving = saved(moving.join(flows, ["kind", "host"]).groupBy("kind", F.col("target").alias("host"))
                       .agg(F.sum(F.col("mass") * F.col("flow")).alias("mass")), "host_trust")
        mass = moving.agg(F.sum("mass")).first()[0]
        if mass is None:
            break
        gathered = saved(gathered.unionByName(moving).groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "host_gathered")
        before, reached = reached, gathered.count()
        if reached == before and mass < least_mass:
            break
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return gathered.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))


def judge_pages(pages: DataFrame, rules: DataFrame, tolerance: float = 1.0,
                damping: float = 0.85, steps: int | None = None) -> DataFrame:
    """Allow or block each page: ``page_id, host, path, rule, verdict, trust, distrust``.

    ``rules`` has ``host, path, verdict``.  A rule fits its host and all hosts
    below it where the page's path starts with the rule's; the longest wins.
    Without a rule the host decides: it is blocked when its distrust exceeds
    ``tolerance`` times its trust, so hosts that no seed reaches are allowed.
    Both are shares of all that was spread, since walks end at hosts without
    links and so one kind may get farther than the other.
    A url that is null or has no ``://`` has no host and is allowed.
    """
    places = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    fits = saved(fitting_rules(places.select("host").distinct(), rules), "host_rules")
    best = F.array_max(F.filter("fits", lambda fit: F.startswith(F.col("path"), fit["path"])))
    ruled = saved(places.join(fits, "host", "left").withColumn("best", best)
                  .select("page_id", "host", "path", "best.rule", "best.verdict"), "ruled_pages")
    is_a = lambda verdict: F.sum((F.col("verdict") == verdict).cast("double"))
    seeds = saved(ruled.where("verdict is not null").groupBy("host").agg(
        is_a("allow").alias("trust"), is_a("block").alias("distrust")), "host_seeds")
    scores = saved(propagate(seeds, saved(host_links(pages), "host_links"), damping, steps), "host_scores")
    total = scores.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    trust, distrust = (F.coalesce(F.col(kind) / (total[kind] or 1.0), F.lit(0.0)) for kind in ("trust", "distrust"))
    by_host = F.when(distrust > tolerance * trust, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
