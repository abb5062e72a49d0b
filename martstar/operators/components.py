"""Connected components of a graph given as links between integer ids.

Two steps alternate. First every node points its larger neighbours at the
smallest node it knows, then it points itself and its smaller neighbours there.
Components shrink to stars around their smallest node in a number of rounds
that grows with the logarithm of the graph, also for long chains. Each step is
a minimum per node (combined before the shuffle) and a join that adaptive
execution can split, so a node with very many links is no special case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.session import shared_folder, shuffles_released


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    inner = links.join(lowest, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return inner.union(lowest.select("a", F.col("low").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that a link joins to another one; component is its smallest node.

    Links may repeat, run either way or join a node to itself; a link with a NULL end joins nothing.
    """
    shared_folder(links.sparkSession)
    with shuffles_released(links.sparkSession):
        links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct().checkpoint()
        while not links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            links = _small_star(_large_star(links)).checkpoint()
    centres = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def components_by_value(edges: DataFrame, node: str, value: str, label: str) -> DataFrame:
    """(node, label) for nodes that link through shared values; label is the component's smallest node.

    A node that has only NULL values is its own component.
    """
    pairs = edges.select(node, value).distinct()
    lowest = pairs.filter(F.col(value).isNotNull()).groupBy(value).agg(F.min(node).alias("_low"))
    links = pairs.join(lowest, value).select(F.col(node).alias("a"), F.col("_low").alias("b"))
    found = connected_components(links).withColumnsRenamed({"node": node, "component": label})
    return pairs.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce(label, node).alias(label))
