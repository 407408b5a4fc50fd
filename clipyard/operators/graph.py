"""Connected components of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.session import checkpointed

c = F.col


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type; each row joins two nodes.
    Returns ``node, label`` for all nodes that a link to another node names. A
    node without such a link is its own component and is left out; NULL nodes
    and links of a node to itself are ignored.

    Works by alternating star contractions: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it sees. The number
    of steps grows with the logarithm of a component's diameter, so long chains
    need few. Neighbourhoods are only ever reduced by ``min``, which combines
    before the shuffle, and joined back one row per node, which adaptive
    execution splits when one node holds a large share of the links. Every step
    is checkpointed to the shared checkpoint folder.
    """
    left, right = links.columns
    links = links.select(c(left).alias("a"), c(right).alias("b")).where(c("a") != c("b"))
    stars = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("label")).distinct())
    state = _state(stars)
    while True:
        stars = checkpointed(_small_star(_large_star(stars)))
        state, before = _state(stars), state
        if state == before:
            return stars


def _state(stars: DataFrame) -> tuple:
    """Number and hash sum of the rows: equal before and after a step that changed nothing."""
    code = F.xxhash64("node", "label").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(code)).first())


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select(c("label").alias("node"), c("node").alias("label")))
    least = both.groupBy("node").agg(F.min("label").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where(c("label") > c("node"))
            .select(c("label").alias("node"), c("least").alias("label")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("label").alias("least"))
    moved = stars.join(least, "node").where(c("label") != c("least"))
    return moved.select(c("label").alias("node"), c("least").alias("label")).union(least).distinct()
