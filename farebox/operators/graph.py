"""PageRank over a weighted directed graph, as an iterative DataFrame job.

Each iteration joins the rank of every source node to its normalised out-edges,
sums the contributions per target node and spreads the rank of nodes without
out-edges evenly. Edge weights are aggregated from trips, so the edge table is
bounded by (node count)^2 whatever the trip volume; ranks are one row per node and
are broadcast (after a size check) into the edge join. Lineage is cut with a
reliable checkpoint every few iterations (few: the optimizer's work grows quickly
with the number of chained iterations), and convergence (sum of absolute changes) is
tested at each checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import is_small, maybe_broadcast


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "w",
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             check_every: int = 3) -> DataFrame:
    """Ranks ``(node, rank)`` of the graph ``edges(src, dst, w)``; ranks sum to 1.

    r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / out(u) + sum_{u dangling} r(u) / N),
    starting from 1 / N, until the sum of absolute changes falls below ``tol``.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
             .distinct().checkpoint(eager=True))
    n = nodes.count()
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
            .checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    node_flags = (nodes.join(has_out, "node", "left")
                  .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
                  .checkpoint(eager=True))
    small = is_small(nodes)
    ranks = node_flags.select("node", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        r = maybe_broadcast(ranks.select(F.col("node").alias("src"), "rank"), small)
        contrib = (norm.join(r, "src").groupBy("dst")
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        # Rank held by nodes without out-edges, spread evenly; the window spans the
        # node table (one row per node), never the trips.
        dm = F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))).over(Window.partitionBy()),
                        F.lit(0.0))
        with_dm = ranks.join(node_flags, "node").select("node", dm.alias("dm"))
        new = (with_dm.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
               .select("node", (F.lit(base) + F.lit(damping)
                                * (F.coalesce("c", F.lit(0.0)) + F.col("dm") / n)).alias("rank")))
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint(eager=True)
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            ranks = new
            if delta < tol:
                break
        else:
            ranks = new
    return ranks
