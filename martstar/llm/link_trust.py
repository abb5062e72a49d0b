"""Judging pages by URL rules and, where none fits, by trust that flows along links between hosts.

Hosts whose pages a rule allows are trusted seeds, those with blocked pages are
distrusted ones. Trust flows from a host to those it links to, distrust flows back
to those that link to a bad host; both are personalised PageRanks over the host
graph, in pages' worth of evidence. A host is blocked when its distrust outweighs its trust.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.llm.frames import lower_ascii, stored
from martstar.session import shared_folder

DAMPING, TURNS = 0.85, 12
#: Turns after which the ranks are written to shared storage.
STORED_TURNS = 4
#: A host is blocked when its distrust is more than this many times its trust.
TOLERATED = 2.0


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substr(url, start + 3, F.length(url))).otherwise("")
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule, ``host/path``, that fits the host or a parent domain and starts the path; else null."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def host_links(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """(source, target, links): absolute links between hosts, and one link either way between a host and its parent domain."""
    target = r"(?i)href\s*=\s*[\"']?(?:https?:)?//([^/?#\"'\s>]+)"
    linked = pages.select(F.col(host_col).alias("source"), F.explode(
        F.regexp_extract_all(F.col(html_col), F.lit(target), F.lit(1))).alias("target")).withColumn("target", lower_ascii(F.col("target")))
    linked = linked.groupBy("source", "target").agg(F.count("*").alias("links"))
    hosts = pages.select(F.col(host_col).alias("source")).union(linked.select("target")).distinct()
    parent = F.regexp_extract("source", r"^[^.]+\.([^.]+\..+)$", 1)  # www.site.net has the parent site.net, that has none
    family, parents = hosts.withColumn("target", parent).filter("target != ''"), None
    while not family.isEmpty():  # as often as a host name has labels
        family = stored(family.distinct(), "parents")
        parents = family if parents is None else parents.union(family)
        family = family.select(F.col("target").alias("source")).withColumn("target", parent).filter("target != ''")
    if parents is not None:
        both = parents.union(parents.select("target", "source")).distinct().withColumn("links", F.lit(1).cast("long"))
        linked = linked.union(both)
    return linked.filter("source != target and source != '' and target != ''").groupBy("source", "target").agg(
        F.sum("links").alias("links"))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, rank) for seeds (kind, host, weight); ``allow`` runs along the links, ``block`` against them."""
    shared_folder(links.sparkSession)
    flow = links.select(F.lit("allow").alias("kind"), "source", "target", "links").union(
        links.select(F.lit("block"), "target", "source", "links"))
    out = flow.groupBy("kind", "source").agg(F.sum("links").alias("all_links"))
    flow = stored(flow.join(out, ["kind", "source"]).select(
        "kind", F.col("source").alias("host"), "target", (F.col("links") / F.col("all_links")).alias("share")), "flow")
    start = stored(seeds.withColumnRenamed("weight", "rank"), "seeds")
    ranks = start
    for turn in range(1, TURNS + 1):
        moved = ranks.join(flow, ["kind", "host"]).select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = moved.union(start.withColumn("rank", (1 - DAMPING) * F.col("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if turn % STORED_TURNS == 0:
            ranks = ranks.checkpoint()
    return ranks


def judge(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url",
          html_col: str = "html") -> DataFrame:
    """Every page's id, ``host``, ``path``, the ``rule`` that fits (else null) and its ``verdict``, allow or block.

    The longest fitting rule decides, else the host's trust. Hosts that neither trust
    nor distrust reaches, pages without a host among them, are allowed. Null HTML has
    no links; repeated rows count as often as they occur; an empty table gives no rows.
    """
    host, path = split_url(F.col(url_col))
    parsed = pages.select(F.col(id_col), host.alias("host"), path.alias("path"), F.col(html_col).alias("_html"))
    parsed = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    decided = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    parsed = parsed.withColumn("kind", F.when(F.col("rule").isNotNull(), decided))
    judged = stored(parsed.drop("_html"), "judged")
    seeds = judged.filter("kind is not null").groupBy("kind", "host").agg(F.count("*").cast("double").alias("weight"))
    ranks = propagate(host_links(parsed, "host", "_html"), seeds)
    rank = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    blocked = ranks.groupBy("host").agg(rank("allow").alias("trust"), rank("block").alias("distrust")).filter(
        F.col("distrust") > TOLERATED * F.col("trust")).select("host", F.lit("block").alias("_host_verdict"))
    return judged.join(blocked, "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce("kind", "_host_verdict", F.lit("allow")).alias("verdict"))
