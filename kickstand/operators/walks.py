"""Random walk distribution over a weighted graph, using one join and aggregation per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.session import checkpoint_rows
from kickstand.sources.files import scratch_copy

STEPS_PER_CHECKPOINT = 5

# A high-degree node's outgoing edges are salted into buckets of about this size, each with its
# own join key.
EDGES_PER_BUCKET = 100_000


def random_walk(
    nodes: DataFrame,
    edges: DataFrame,
    steps: int,
    links_per_lane: int = EDGES_PER_BUCKET,
) -> DataFrame:
    """Return each ``node`` with its ``start_share`` and its ``final_share`` after exactly ``steps``.

    ``edges`` has origin, target and positive weight columns. Initial shares are proportional to
    each node's total outgoing weight. A node with no outgoing edges is an absorbing state.
    """
    edges = checkpoint_rows(edges.toDF("origin", "target", "weight"))
    out_weights = edges.groupBy("origin").agg(
        F.sum("weight").alias("leaving"),
        F.ceil(F.count("*") / links_per_lane).alias("lanes"),
    )
    start_share = F.col("leaving") / edges.agg(F.sum("weight")).scalar()
    nodes = checkpoint_rows(
        nodes.toDF("origin")
        .join(out_weights.withColumn("start_share", start_share), "origin", "left")
        .fillna({"lanes": 1, "start_share": 0.0})
    )
    bucket_expr = "pmod(hash(target), lanes) AS lane"
    transitions = (
        nodes.join(edges, "origin")
        .selectExpr("origin", bucket_expr, "target", "weight / leaving AS p")
        .union(
            nodes.where("leaving IS NULL").selectExpr("origin", "0L", "origin", "1D")
        )
        .join(nodes.selectExpr("origin AS target", "lanes AS target_lanes"), "target")
    )

    shares = nodes.selectExpr("origin", "lanes", "start_share AS share")
    with scratch_copy(nodes.sparkSession, transitions) as stored_transitions:
        for step in range(1, steps + 1):
            shares = (
                shares.selectExpr(
                    "origin", "share", "explode(sequence(0L, lanes - 1)) AS lane"
                )
                .join(stored_transitions, ["origin", "lane"])
                .groupBy("target", "target_lanes")
                .agg(F.expr("sum(share * p)"))
                .toDF("origin", "lanes", "share")
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                shares = checkpoint_rows(shares)
    return nodes.join(shares, "origin", "left").selectExpr(
        "origin AS node", "start_share", "coalesce(share, 0D) AS final_share"
    )
