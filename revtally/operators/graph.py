"""Connected components by alternating star contractions.

Edges point from a node to a smaller one.  Two steps alternate until the
edges stop changing:

* large star: every larger neighbour of a node is linked to the smallest node
  of its neighbourhood;
* small star: a node and its smaller neighbours are linked to the smallest of
  them.

Each step keeps the components and shortens paths, so that a chain of ``n``
nodes needs a number of passes that grows with ``log n``; at the end every node
points at the smallest node of its component.  Minima are folded by partial
aggregation before the shuffle, and the joins are ordinary equi-joins that
adaptive execution splits when one node has very many neighbours.  Edges are
checkpointed in each pass to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.session import shared_dir


def _with_minimum(neighbours: DataFrame) -> DataFrame:
    """``(u, v, m)``: each neighbour pair with the smallest of ``u`` and all its neighbours."""
    least = neighbours.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("_v"))
    # Stored minima make the join shuffle both sides, so that a hub can be split.
    return neighbours.join(least.checkpoint(), F.col("u") == F.col("_u")).select(
        "u", "v", F.least("u", "_v").alias("m")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = _with_minimum(both).where(F.col("v") > F.col("u"))
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    ends = _with_minimum(edges).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return ends.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)``: every linked node with the smallest node it can reach.

    ``links`` holds undirected links between ``a`` and ``b``.  Repeated links,
    links with a null end and links of a node to itself change nothing; a node
    that has no other link is not returned.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct().checkpoint()
    )
    before, now = None, _state(edges)
    while now != before:
        edges = _small_star(_large_star(edges).checkpoint()).checkpoint()
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def connected_components(edges: DataFrame, node: str = "asin", via: str = "reviewerID") -> DataFrame:
    """``(node, component, size)``: nodes that share a ``via`` value, directly or through others.

    ``component`` is the smallest node of the component and ``size`` its number
    of nodes.  A null ``via`` links nothing.  Each node is linked to the
    smallest node of every ``via`` value it has.
    """
    pairs = edges.where(F.col(node).isNotNull()).select(node, via).distinct()
    firsts = pairs.where(F.col(via).isNotNull()).groupBy(F.col(via).alias("_via")).agg(F.min(node).alias("_first"))
    links = pairs.join(firsts, F.col(via) == F.col("_via")).select(node, "_first")
    reached = smallest_reachable(links, node, "_first")
    labels = pairs.select(node).distinct().join(reached, F.col(node) == F.col("node"), "left").select(
        F.col(node), F.coalesce("component", node).alias("component")
    )
    sizes = labels.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, F.col("component") == F.col("_c")).select(node, "component", "size")
