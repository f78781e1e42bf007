"""Allow or block pages by host rules, and hosts without a rule by the company they keep.

Rules name a host, with its subdomains, and the beginning of a path; the longest that fits
decides. Pages that no rule fits get their host's verdict: trust flows from allowed
pages' hosts along links, distrust flows from blocked ones against them (who links to bad
sites is suspect), each by a personalised PageRank over the graph of hosts. A host is
blocked if distrust outweighs trust there.

Hosts are linked by the addresses in their pages, and with all domains above them: whoever
runs example.org answers for blog.example.org and for old.blog.example.org. Domains like co.uk,
under which anyone can register, link nobody.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsort.session import cut_lineage

ROUNDS = 10
DAMPING = 0.85
#: A host is blocked from this share of distrust in all its trust and distrust on.
BLOCK_SHARE = 0.5
#: One host may hold a large share of all pages, so each host's pages get their verdict in so many parts.
PARTS = 16

#: Registries' own domains: one of these names below a country's.
_SHARED = r"^(ac|co|com|edu|go|gob|gouv|gov|govt|info|ltd|me|mil|ne|net|nom|or|org|plc|sch|web)\.[a-z]{2}$"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and path prefix, written like ``example.org/news/``."""

    prefix: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """After the first ://, up to /, ?, # or the end, A-Z in lower case; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``weight``: how often pages of host a refer to host b."""
    linked = F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda h: F.translate(h, _UPPER, _LOWER))
    written = pages.select(F.col("host").alias("a"), F.explode(linked).alias("b")).where("a != '' AND b != '' AND a != b")
    links = written.groupBy("a", "b").agg(F.count("*").cast("double").alias("weight"))
    # Up to the last domain of two names.
    names = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(names), F.lit(2))), lambda i: F.array_join(F.slice(names, i, F.size(names)), ".")
    )
    domains = F.filter(above, lambda domain: domain.rlike(r"^[^.]+\..") & ~domain.rlike(_SHARED))
    up = pages.select("host").distinct().select("host", F.explode(domains).alias("parent"))
    both = up.select(F.col("host").alias("a"), F.col("parent").alias("b")).unionByName(
        up.select(F.col("parent").alias("a"), F.col("host").alias("b"))
    )
    return links.unionByName(both.withColumn("weight", F.lit(1.0)))


def page_rank(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``kind``, ``host`` and ``rank`` for each kind of seed, walks restarting at its seeds.

    ``links`` has (kind, a, b, weight), ``seeds`` (kind, host, share), shares of a kind adding up to 1.
    Hosts that walks don't reach have no row; walks end at hosts without links.
    """
    out = links.groupBy("kind", "a").agg(F.sum("weight").alias("all"))
    steps = cut_lineage(links.join(out, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (F.col("weight") / F.col("all")).alias("part")))
    start = cut_lineage(seeds.select("kind", "host", "share"))
    restarted = start.select("kind", "host", (F.col("share") * (1 - damping)).alias("rank"))
    ranks = start.withColumnRenamed("share", "rank")
    for i in range(rounds):
        moved = ranks.join(steps, ["kind", "host"]).select("kind", F.col("b").alias("host"), (F.col("rank") * F.col("part") * damping).alias("rank"))
        ranks = moved.unionByName(restarted).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % 3 == 2:
            ranks = cut_lineage(ranks)
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule], block_share: float = BLOCK_SHARE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the prefix that decided, or null) and ``verdict``.

    Null urls and urls without :// have neither host nor path; such pages, and hosts that neither
    trust nor distrust reaches, are allowed. Repeated pages count, and are judged, each.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.prefix), r.prefix))
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    host, path = F.col("host"), F.col("path")
    rule = F.coalesce(*[F.when(r.fits(host, path), F.lit(r.prefix)) for r in ordered], F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r.prefix, F.lit(r.verdict)) for r in ordered], F.lit(None).cast("string"))
    ruled = located.withColumn("rule", rule).withColumn("by_rule", by_rule)

    judged = ruled.where("by_rule IS NOT NULL AND host != ''").groupBy("by_rule", "host").count()
    whole = judged.groupBy("by_rule").agg(F.sum("count").alias("all"))
    seeds = judged.join(whole, "by_rule").select(F.col("by_rule").alias("kind"), "host", (F.col("count") / F.col("all")).alias("share"))
    links = cut_lineage(host_links(located))
    directed = links.withColumn("kind", F.lit("allow")).unionByName(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight", F.lit("block").alias("kind"))
    )
    ranks = page_rank(directed, seeds).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "block", F.col("rank")).otherwise(0.0)).alias("distrust"), F.sum("rank").alias("both")
    )
    blocked = ranks.where(F.col("distrust") >= block_share * F.col("both")).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), F.lit("block").alias("by_host")
    )
    parted = ruled.drop("html").withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int"))
    return parted.join(blocked, ["host", "part"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", "by_host", F.lit("allow")).alias("verdict")
    )
