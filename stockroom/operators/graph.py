"""Connected components of large link tables, in few rounds.

Links are a plain table of pairs; nodes sharing a token (an email, a phone)
become links first, one per node and token, so a token shared by very many
nodes never produces all pairs. Each round then re-points every node to the
smallest neighbour it knows (first seen from the smaller end of each link,
then from the larger end), which shortens every chain to about its square
root of hops or better; a chain of a thousand nodes takes around ten rounds.
The rounds are aggregations with map-side minimums and equi-joins, and their
results go to the shared checkpoint folder, which cuts the lineage and
survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import ensure_checkpoint_dir


def link_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """Component of every node that occurs in a link between two different nodes.

    ``links`` holds node ids of one orderable type in the columns ``first``
    and ``second``; rows with a null end or equal ends add nothing. Returns
    (``node``, ``component``) with the smallest node id as the component.
    """
    ensure_checkpoint_dir(links.sparkSession)
    high, low = F.greatest(first, second), F.least(first, second)
    edges = (
        links.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
        .select(high.alias("high"), low.alias("low"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(edges)
    while True:
        edges = _from_high_end(_from_low_end(edges)).distinct().checkpoint()
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and order-free hash of the links: equal when a round changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _from_low_end(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = edges.select(F.col("low").alias("node"), F.col("low").alias("seen")).union(
        edges.select(F.col("high").alias("node"), F.col("low").alias("seen"))
    )
    smallest = both.groupBy("node").agg(F.min("seen").alias("root"))
    return edges.join(smallest, edges["low"] == smallest["node"]).select("high", F.col("root").alias("low"))


def _from_high_end(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours all move to the smallest of them."""
    edges = edges.distinct()
    smallest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(smallest, "high").where(F.col("low") != F.col("root"))
    return smallest.select("high", F.col("root").alias("low")).union(
        moved.select(F.col("low").alias("high"), F.col("root").alias("low"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, token: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``token``,
    and nodes with a token in common belong together. Returns (``node``,
    ``label``); a node without links is its own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.select(node, token).distinct().checkpoint()
    centres = edges.groupBy(token).agg(F.min(node).alias("_centre"))
    links = edges.join(centres, token).select(node, "_centre")
    found = link_components(links, node, "_centre")
    return nodes.join(found, nodes[node] == found["node"], "left").select(
        nodes[node], F.coalesce(F.col("component"), nodes[node]).alias("label")
    )
