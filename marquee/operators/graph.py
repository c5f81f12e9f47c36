"""Iterative graph algorithms on DataFrames: connected components and weighted PageRank.

Vertices and edges are DataFrames; every iteration is a join plus an aggregation, and the state is
checkpointed to the session's checkpoint folder each round, which cuts the lineage and lets a lost
executor recompute only the last round. The Spark driver only reads one number per round (how much
changed) to decide when to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_directions(edges: DataFrame) -> DataFrame:
    forward = edges.select(F.col("src"), F.col("dst"))
    return forward.unionByName(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` (undirected). Each round every vertex takes
    the smallest label among itself and its neighbours; rounds stop when no label changes.
    """
    links = _both_directions(edges).checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        offered = links.join(labels, links["src"] == labels["id"]).groupBy(F.col("dst").alias("id")).agg(
            F.min("label").alias("_offer")
        )
        updated = labels.join(offered, "id", "left").select(
            "id",
            F.least(F.col("label"), F.coalesce(F.col("_offer"), F.col("label"))).alias("label"),
            (F.coalesce(F.col("_offer"), F.col("label")) < F.col("label")).alias("_changed"),
        ).checkpoint()
        changed = updated.where("_changed").count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 10_000, check_every: int = 5) -> DataFrame:
    """Weighted PageRank with teleport and dangling-mass redistribution; ranks sum to 1.

    ``vertices`` has ``id``; ``edges`` has ``src, dst, weight`` (directed). A vertex without
    out-edges spreads its rank evenly over all vertices. Rounds stop when the total absolute
    change of the ranks falls below ``tol``; the change is measured every ``check_every`` rounds
    (further rounds only move the ranks closer to the fixed point). Raises if ``max_rounds`` are not
    enough.
    """
    nodes = vertices.select("id").distinct().checkpoint()
    n = nodes.count()
    out_weight = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("_out"))
    links = edges.join(out_weight, edges["src"] == out_weight["id"]).select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("_share")
    ).checkpoint()
    dangling_nodes = nodes.join(out_weight, "id", "left_anti").checkpoint()
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    for round_no in range(max_rounds):
        dangling = dangling_nodes.join(ranks, "id").select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        incoming = links.join(ranks, links["src"] == ranks["id"]).groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("_share")).alias("_in")
        )
        new_rank = F.lit((1.0 - damping) / n) + F.lit(damping) * (
            F.coalesce(F.col("_in"), F.lit(0.0)) + dangling / F.lit(float(n))
        )
        updated = ranks.join(incoming, "id", "left").select(
            "id", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("_delta")
        ).checkpoint()
        ranks = updated.drop("_delta")
        if round_no % check_every == check_every - 1 and updated.agg(F.sum("_delta")).first()[0] < tol:
            return ranks
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")
