"""URL filtering by rules and, where none fits, by trust that flows along links between hosts.

Hosts with allowed pages are trusted seeds and hosts with blocked pages distrusted ones. Trust follows
links (who a trusted host links to is likely fine), distrust goes against them (who links to a blocked
host is suspect); both are personalised PageRank. A host whose distrust outweighs its trust is blocked.
Only the host graph is iterated, after pages and links are summed per host."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygraph.session import checkpoint_root

DAMPING = 0.85
# The summed change of all ranks between two checkpoints, of 1 in all, at which they count as settled.
TOLERANCE = 1e-6
ROUNDS_PER_CHECKPOINT = 4
# The graph is much smaller than the pages and is dealt to as many tasks as its links need.
LINKS_PER_TASK = 500_000


class Rule(NamedTuple):
    """A host with its subdomains and a path prefix, such as ``example.org/news/``."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, start = self.prefix.partition("/")
        return ((host == own) | host.endswith("." + own)) & path.startswith(slash + start)


def url_host(url: Column) -> Column:
    """The lower-cased host between ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    ordered = sorted(rules, key=lambda r: (len(r.prefix), r.prefix))
    return reduce(lambda rest, r: F.when(
        r.fits(host, path), F.struct(F.lit(r.prefix).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(rest), ordered, none)


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` over different hosts: links that name a host in ``pages(host, html)``, and a link
    each way between a host and the domain above it, as one owner runs both."""
    linked = F.explode(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"""(?i)href\s*=\s*["']?((?:\w+:)?//[^"'\s>]+)"""), 1))
    links = pages.where(F.contains("html", F.lit("//"))).select(F.col("host").alias("source"), linked.alias("url")) \
        .select("source", url_host(F.regexp_replace("url", "^//", "http://")).alias("target"))
    summed = links.where("source != target AND source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))
    hosts = pages.select("host").union(summed.select("target")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    owned = hosts.select("host", above.alias("above")).where("above != ''")
    ways = F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("above").alias("target")),
                             F.struct(F.col("above").alias("source"), F.col("host").alias("target"))))
    return summed.union(owned.select(ways.alias("way")).select("way.*", F.lit(1).cast("bigint"))) \
        .groupBy("source", "target").agg(F.sum("links").alias("links"))


def host_scores(links: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` from ``links(source, target, links)`` and ``seeds(host, allowed, blocked)``
    with counts of pages. Steps are repeated until they reach no new host and change all ranks together by
    less than ``tolerance``. Hosts that neither kind of walk reaches are left out."""
    checkpoint_root(links.sparkSession)
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    edges = forward.union(backward)
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    edges = edges.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all")).alias("share")).checkpoint()
    tasks = 1 + edges.count() // LINKS_PER_TASK
    edges = edges.coalesce(tasks)
    counts = F.explode(F.array(F.struct(F.lit("trust").alias("kind"), F.col("allowed").alias("pages")),
                               F.struct(F.lit("distrust").alias("kind"), F.col("blocked").alias("pages"))))
    counted = seeds.select("host", counts.alias("seed")).select("host", "seed.*").where("pages > 0")
    totals = counted.groupBy("kind").agg(F.sum("pages").alias("all"))
    start = counted.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("rank")).coalesce(tasks).checkpoint()
    restart = start.select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    ranks, settled = start, False
    while not settled:
        before = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT):
            moved = edges.join(ranks, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("share") * F.col("rank") * DAMPING).alias("rank"))
            ranks = moved.union(restart).coalesce(tasks).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.coalesce(tasks).checkpoint()
        change = ranks.select("kind", "host", "rank", F.lit(1).alias("hosts")).union(before.select("kind", "host", -F.col("rank"), F.lit(-1))) \
            .coalesce(tasks).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("hosts").alias("hosts"))
        moving, reached = change.agg(F.coalesce(F.sum(F.abs("rank")), F.lit(0.0)), F.coalesce(F.sum("hosts"), F.lit(0))).first()
        settled = reached == 0 and moving < tolerance
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def url_verdicts(pages: DataFrame, rules: list[Rule], threshold: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url, html)``.

    The longest fitting rule decides. Else a page is blocked if its host's distrust exceeds ``threshold``
    times its trust, and allowed otherwise, also where nothing is known of the host. A null url, or one
    without ``://``, has an empty host and path. Repeated rows are judged alike; other columns are not read."""
    own, path = url_host(F.col("url")), url_path(F.col("url"))
    split = pages.select("page_id", own.alias("host"), path.alias("path"), "html")
    judged = split.withColumn("by_rule", _longest_rule(rules, F.col("host"), F.col("path")))
    of = lambda verdict: F.count(F.when(F.col("by_rule.verdict") == verdict, 1))
    seeds = judged.groupBy("host").agg(of("allow").alias("allowed"), of("block").alias("blocked"))
    scores = host_scores(host_links(split.select("host", "html")), seeds)
    blocked = scores.where(F.col("distrust") > threshold * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    hosts = blocked.select("host", "by_links")
    joined = judged.select("page_id", "host", "path", "by_rule", F.pmod(F.xxhash64("page_id", "path"), F.lit(16)).alias("_part")) \
        .join(hosts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(15)))), ["host", "_part"], "left")
    return joined.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                         F.coalesce("by_rule.verdict", "by_links", F.lit("allow")).alias("verdict"))
