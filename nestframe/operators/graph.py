"""Connected components of a graph, by alternating star contraction.

Links are kept as (node, smaller node) rows.  Each round first points every
node's larger neighbours at its smallest neighbour, then every node's smaller
neighbours at the smallest of them.  Both steps keep the components and
shorten every path, so a chain of any length shrinks in a logarithmic number
of rounds, and the loop runs until a round changes nothing.  No pairs of a
group are formed: a step is a grouped minimum with map-side combining, joined
back to the links.  Links are cut from their lineage each round in the
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestframe.session import cut_lineage


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("__hi", "__lo"))).first())


def link_components(links: DataFrame, left: str, right: str, node: str = "node", label: str = "component") -> DataFrame:
    """(node, label) for every node with a link to another node; label is the smallest node it can reach.

    Links are undirected.  Links with a null end and links of a node to
    itself say nothing and are ignored.
    """
    a, b = F.col(left), F.col(right)
    stars = cut_lineage(links.where(a != b).select(F.greatest(a, b).alias("__hi"), F.least(a, b).alias("__lo")).distinct())
    before, now = None, _fingerprint(stars)
    while now != before:
        both = stars.select(F.col("__hi").alias("__u"), F.col("__lo").alias("__v")).union(stars.select("__lo", "__hi"))
        least = both.groupBy("__u").agg(F.min("__v").alias("__m")).select("__u", F.least("__u", "__m").alias("__m"))
        large = both.where(F.col("__v") > F.col("__u")).join(least, "__u").select(F.col("__v").alias("__hi"), F.col("__m").alias("__lo")).distinct()
        least = large.groupBy("__hi").agg(F.min("__lo").alias("__m"))
        small = large.join(least, "__hi").select(F.col("__lo").alias("__hi"), F.col("__m").alias("__lo"))
        stars = cut_lineage(small.where(F.col("__hi") != F.col("__lo")).union(least).distinct())
        before, now = now, _fingerprint(stars)
    roots = stars.select(F.col("__lo").alias(node)).distinct()
    return stars.select(F.col("__hi").alias(node), F.col("__lo").alias(label)).union(roots.select(node, F.col(node).alias(label)))


def connected_components(members: DataFrame, node: str, hub: str | list[str], label: str = "component") -> DataFrame:
    """(node, label) where label is the smallest node of its connected component.

    ``members`` holds (node, hub...) rows; two nodes are connected when they
    share a hub, directly or through a chain.  Nodes in no shared hub are
    components of their own.
    """
    hubs = [hub] if isinstance(hub, str) else list(hub)
    m = cut_lineage(members.select(node, *hubs).where(F.col(node).isNotNull()).distinct())
    first = m.groupBy(*hubs).agg(F.min(node).alias("__first"))
    links = m.join(first, hubs).select(node, "__first")
    found = link_components(links, node, "__first", "__node", "__label")
    nodes = m.select(node).distinct()
    return nodes.join(found, F.col(node) == F.col("__node"), "left").select(node, F.coalesce("__label", node).alias(label))
