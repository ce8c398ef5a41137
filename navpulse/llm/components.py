"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navpulse.llm.storage import Workspace


def _turned(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """For each row, one link ``u``, ``v`` per pair of columns."""
    return links.select(F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends])))


def _hang(links: DataFrame) -> DataFrame:
    """Each link with the smallest of ``u`` and all its neighbours, as ``least``."""
    return links.join(links.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "u")


def connected_components(links: DataFrame, space: Workspace, name: str = "components") -> DataFrame:
    """Label every linked node with the smallest node id reachable from it.

    ``links`` has bigint columns ``a`` and ``b``; direction and repetition do
    not matter. Returns ``node`` and ``component`` for all nodes of a link
    between two different nodes. Each round hangs every node's larger neighbours
    on its smallest neighbour, then does the same for the smaller neighbours,
    until only stars are left; the number of rounds grows with the logarithm of
    the longest chain. No node's links have to fit in one task: minima are
    combined before the shuffle, and joins on a well-linked node can be split.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = space.keep(edges, f"{name}-0")
    step, before = 0, None
    while True:
        n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if (n, total) == before or not n:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = (n, total)
        hung = _hang(_turned(edges, ("u", "v"), ("v", "u"))).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _turned(_hang(hung), ("v", "least"), ("u", "least")).where("u <> v").distinct()
        after = space.keep(small, f"{name}-{step + 1}")
        space.drop(f"{name}-{step}")
        edges, step = after, step + 1
