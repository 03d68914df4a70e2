"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return materialize(ordered.filter("node != other").distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = edges.select("*", F.explode(F.array("node", "other")).alias("leader"))
    candidates = endpoints.select(
        F.explode(F.array("node", "other")).alias("node"), "leader"
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.toDF(column, "replacement"), column, "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`node`, `other`) to its component's `leader`, ignoring self-loops.

    Each iteration contracts every node into a local leader. This shrinks any graph, including a long chain,
    by a constant fraction on average. Partial aggregation handles skew from high-degree nodes, and every
    iteration is materialized.
    """
    leader_maps, edges = [], _normalize_edges(edges)
    while not edges.isEmpty():
        leader_maps.append(materialize(_select_leaders(edges, seed=len(leader_maps))))
        edges = _normalize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "node", leader_maps[-1]),
                "other",
                leader_maps[-1],
            )
        )
    leaders = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
    for leader_map in reversed(leader_maps):
        leaders = _replace_with_leaders(leader_map, "leader", leaders)
    return leaders
