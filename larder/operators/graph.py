"""Graph algorithms over the co-purchase graph, as iterated DataFrame joins.

Edges are DataFrames (src, dst[, weight]); every iteration is a join of the
edges with the current node values followed by a map-side-combined
aggregate, so a hub product with edges to most of the catalogue is combined
per task before its shuffle. Each iteration's result is checkpointed to the
session's shared checkpoint folder, which cuts the lineage (a lost executor
recomputes one iteration, not all of them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

# Damped ranks shrink their distance to the fixed point by the damping factor
# each iteration, so this many always suffice for any sensible tolerance.
PAGERANK_ITERATIONS = 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id reachable from the node.

    Alternates two contractions until the edges stop changing: every node
    hands its larger neighbours to the smallest node it knows, then every node
    links itself and its smaller neighbours to the smallest of them. The rounds
    grow with the logarithm of the longest path, not with its length, and a
    component of any size ends as a star around its smallest node. Self-loops
    and repeated edges are allowed; NULL ends are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    start = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = _downward(start.where("src <> dst")).checkpoint()
    before = None
    while True:
        links = _link_smaller(_hand_over_larger(links)).checkpoint()
        state = tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(src, dst))")).first())
        if state == before:
            break
        before = state
    ends = start.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    stars = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return ends.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger end to its smaller one."""
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _hand_over_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    # The minima are checkpointed so that the join below has a bare shuffle on
    # either side, which adaptive execution can split at a hub node.
    smallest = links.groupBy("src").agg(F.min("dst").alias("low")).checkpoint()
    larger = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return larger.join(smallest, "src", "left").select(
        F.col("dst").alias("src"), F.coalesce("low", "src").alias("dst")
    ).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("low")).checkpoint()
    moved = links.join(smallest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src <> dst")
    return smallest.select("src", F.col("low").alias("dst")).unionByName(moved).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10, max_iterations: int = PAGERANK_ITERATIONS) -> DataFrame:
    """(node, score): weighted PageRank over directed edges (src, dst, weight).

    r(B) = (1 - damping) / V + damping * sum over edges A->B of r(A) * w / W(A),
    iterated until the scores move less than ``tolerance`` in total; raises
    if they still move more after ``max_iterations``.
    Nodes without outgoing edges would leak score; the co-purchase graph
    is symmetric, so every node has some.
    """
    checkpoint_dir(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    nodes = share.select(F.col("src").alias("node")).unionByName(share.select(F.col("dst").alias("node"))).distinct()
    count = nodes.count()
    ranks = nodes.withColumn("score", F.lit(1.0 / count)).checkpoint()
    base = (1.0 - damping) / count
    for _ in range(max_iterations):
        contrib = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("score") * F.col("p")).alias("c")
        )
        updated = nodes.join(contrib, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("score")
        ).checkpoint()
        moved = updated.join(ranks.withColumnRenamed("score", "old"), "node").agg(
            F.sum(F.abs(F.col("score") - F.col("old")))
        ).first()[0]
        ranks = updated
        if moved is None or moved < tolerance:
            return ranks
    raise RuntimeError(f"PageRank still moved by {moved} after {max_iterations} iterations")
