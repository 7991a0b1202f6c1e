"""Zone importance in the trip-flow graph (every trip an edge pickup -> dropoff)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import pagerank


def zone_flow_pagerank(fact: DataFrame) -> DataFrame:
    """PageRank of zones, with pickup and dropoff counts per zone.

    The trips are read once: their edges, at most one per zone pair, are checkpointed.
    """
    edges = (fact.groupBy(F.col("pickup_locationid").alias("src"),
                          F.col("dropoff_locationid").alias("dst"))
             .agg(F.count(F.lit(1)).alias("w"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .checkpoint(eager=True))
    ranks = pagerank(edges)
    pickups = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("pickups"))
    dropoffs = edges.groupBy(F.col("dst").alias("node")).agg(F.sum("w").alias("dropoffs"))
    return (ranks.join(pickups, "node", "left").join(dropoffs, "node", "left")
            .select(F.col("node").cast("bigint").alias("locationid"), "rank",
                    F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
                    F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs")))
