"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``): ``node``, ``component``.

    Every turn hangs each node's larger neighbours, then its smaller ones, on the smallest of
    them, until only stars are left.  That takes about log(n) turns and never gathers a
    component in one place.  Nodes without links are not returned.
    """
    edges = stored(_pairs(links.selectExpr("greatest(a, b) node", "least(a, b) parent")))
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.selectExpr("parent", "node"))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        hung = both.join(least, "node").where("parent > node").selectExpr("parent node", "least(node, least) parent")
        hung = _pairs(hung)
        least = hung.groupBy("node").agg(F.min("parent").alias("least"))
        edges = stored(_pairs(hung.join(least, "node").selectExpr("parent node", "least parent").union(least)))
    return edges.selectExpr("node", "parent component").union(edges.selectExpr("parent", "parent").distinct())


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.where("node <> parent").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())
