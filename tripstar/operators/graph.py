"""The zone-to-zone trip graph: stationary flow rank and hop distances.

Trips are reduced to weighted edges first (one row per zone pair, partial
aggregation on the map side), so every iteration works on a table bounded by
zones squared whatever the number of trips. Iterations are plain joins and
aggregations; the rank table is checkpointed every few rounds to keep the
plan short and recoverable.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.session import checkpoint_dir


def trip_edges(trips: DataFrame, src: str = "pu_location_id", dst: str = "do_location_id") -> DataFrame:
    """Directed edges u -> v (u != v) weighted by trips."""
    return (trips.where(F.col(src) != F.col(dst))
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def trip_nodes(trips: DataFrame, src: str = "pu_location_id", dst: str = "do_location_id") -> DataFrame:
    """Zones that start or end at least one trip."""
    return (trips.select(F.inline(F.array(F.struct(F.col(src).alias("node")), F.struct(F.col(dst).alias("node")))))
            .where(F.col("node").isNotNull()).distinct())


def flow_rank(trips: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 500) -> DataFrame:
    """PageRank of zones over the trip graph, dangling mass spread evenly.

    rank(v) = (1 - d) / N + d * (sum_u rank(u) w(u, v) / W(u) + sum_sinks rank(s) / N).
    Iterates until no rank changes by more than ``tol`` of itself and raises an
    error if that takes over ``max_iter`` rounds. Zone-pair counts are computed
    once; each round is checkpointed, which keeps its plan the same size, and
    yields the largest change and the next dangling mass in one aggregate.
    """
    spark = trips.sparkSession
    checkpoint_dir(spark)
    pairs = (trips.groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("w")).checkpoint())
    edges = pairs.where(F.col("src") != F.col("dst"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    rank = (trip_nodes(pairs, "src", "dst").join(out_w, F.col("node") == F.col("src"), "left")
            .select("node", F.col("src").isNull().alias("sink")).checkpoint())
    n = rank.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, rank double")
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    dangling = rank.where("sink").count() / n
    rank = rank.withColumn("rank", F.lit(1.0 / n))
    for _ in range(max_iter):
        flow = (links.join(rank.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        inflow = F.coalesce("inflow", F.lit(0.0)) + dangling / n
        rank = rank.join(flow, "node", "left").select(
            "node", "sink", F.col("rank").alias("old"), ((1.0 - damping) / n + damping * inflow).alias("rank")).checkpoint()
        change, dangling = rank.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
                                    F.coalesce(F.sum(F.when(F.col("sink"), F.col("rank"))), F.lit(0.0))).first()
        if change < tol:
            return rank.select(F.col("node").cast("int").alias("location_id"), "rank")
    raise RuntimeError(f"zone ranks still change by {change:.1e} after {max_iter} rounds")


def hop_distance(trips: DataFrame, start: int) -> DataFrame:
    """Fewest trip legs from ``start`` to every zone reachable over driven routes.

    Breadth-first search: each round joins the newest frontier to the edges and
    keeps zones not reached before. Rounds stop when the frontier is empty.
    """
    spark = trips.sparkSession
    checkpoint_dir(spark)
    edges = trip_edges(trips).select("src", "dst").distinct().checkpoint()
    reached = spark.createDataFrame([(int(start), 0)], "node bigint, hops int")
    frontier = reached
    for hop in count(1):
        nxt = (frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node"))
               .distinct().join(reached, "node", "left_anti")
               .select("node", F.lit(hop).alias("hops")).checkpoint())
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached.select(F.col("node").cast("int").alias("location_id"), "hops")
