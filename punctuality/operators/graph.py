"""Iterative graph algorithms as Spark joins: shortest hop counts and weighted PageRank.

Both keep the edge list and the per-node state as DataFrames and advance one
step per join; each step reads the previous state exactly once, so the plan
grows linearly between lineage cuts. The driver only decides when to stop,
from one scalar per check. Lineage is cut with reliable checkpoints in the
session's shared checkpoint folder, so a lost executor recomputes at most a
few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.operators.joins import BROADCAST_ROW_LIMIT, has_at_most

# PageRank steps between lineage cuts (and convergence checks).
CHECKPOINT_EVERY = 10


def bfs_hops(edges: DataFrame, source: str, max_hops: int | None = None) -> DataFrame:
    """Least number of edges from ``source`` to every reachable node.

    ``edges`` has ``src, dst``. Returns ``node, hops`` with the source at 0.
    The state holds every reached node with its hop count; a step joins the
    nodes reached last to their links and keeps, per node, the least hop
    count (a grouped ``min``), which needs the state only once. It stops when
    a step reaches no new node.
    """
    spark = edges.sparkSession
    links = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    links = links.checkpoint()
    state = spark.createDataFrame([(source, 0)], "node string, hops int")
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        frontier_links = links.withColumn("_next", F.lit(hops))
        expanded = (
            state.join(frontier_links, (state["node"] == frontier_links["src"]) & (state["hops"] == F.lit(hops - 1)), "left")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node").alias("node"), F.col("hops").alias("hops")),
                        F.struct(F.col("dst").alias("node"), F.col("_next").alias("hops")),
                    )
                ).alias("e")
            )
            .select("e.node", "e.hops")
            .where(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.min("hops").alias("hops"))
        ).checkpoint()
        grew = not expanded.where(F.col("hops") == F.lit(hops)).isEmpty()
        state = expanded
        if not grew:
            break
    return state


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 400,
) -> DataFrame:
    """PageRank over weighted directed edges ``src, dst, weight``.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b)/W(a) + sum over sink nodes c of r(c)/N),
    where W(a) is a's total outgoing weight and sinks have none. Scores sum to
    1. Iterates until the largest change of a score is below ``tolerance``.
    Returns ``node, score``.

    What sinks give back is the same for every node, so it only scales the
    scores: the steps leave it out, and the result is divided by its sum. Each
    step joins the scores to the out-links once and explodes every joined row
    into its contribution to the link's target and a zero row that keeps the
    node itself.
    """
    links = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w"))
    out_weight = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    share = links.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    # The link shares are joined in every step; once proven small they are
    # broadcast, so a step shuffles only its aggregate.
    if has_at_most(share, BROADCAST_ROW_LIMIT):
        share = F.broadcast(share)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("score"), F.lit(None).cast("double").alias("previous"))
    for i in range(1, max_iterations + 1):
        joined = ranks.join(share, ranks["node"] == share["src"], "left")
        parts = F.array(
            F.struct(F.col("node").alias("k"), F.lit(0.0).alias("v"), F.col("score").alias("prev")),
            F.struct(F.col("dst").alias("k"), (F.col("score") * F.col("p")).alias("v"), F.lit(None).cast("double").alias("prev")),
        )
        ranks = (
            joined.select(F.explode(parts).alias("e"))
            .where(F.col("e.k").isNotNull())
            .groupBy(F.col("e.k").alias("node"))
            .agg((F.lit(1.0 / n) + F.lit(damping) * F.sum("e.v")).alias("score"), F.max("e.prev").alias("previous"))
        )
        if i % CHECKPOINT_EVERY == 0 or i == max_iterations:
            ranks = ranks.checkpoint()
            change = ranks.agg(F.max(F.abs(F.col("score") - F.col("previous")))).first()[0]
            if change is not None and change < tolerance:
                break
    total = ranks.agg(F.sum("score")).first()[0]
    return ranks.select("node", (F.col("score") / F.lit(total)).alias("score"))
