"""Connected components for graphs of any diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges every node
into its minimum-hash neighbour, until no edges remain. It needs only joins and aggregations, the
edge count never grows, and the number of iterations is logarithmic in the size of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.groups import with_group_values
from salesflow.sources.folders import Materializer, materialize, scratch


def group_by_links(df: DataFrame, node_col: str, *link_cols: str) -> DataFrame:
    """Return the ``connected_components`` of nodes linked by equal values in ``link_cols``.

    Each node is connected to the smallest node in its group, so the edge count is linear in group size.
    """
    edges = with_group_values(
        df.select(node_col, *link_cols), link_cols, node_col, least=F.min(node_col)
    )
    return connected_components(edges.select("least", node_col).toDF("a", "b"))


def connected_components(
    edges: DataFrame, materialize_result: Materializer = materialize
) -> DataFrame:
    """Return each ``node`` and its ``component`` for the edges ``(a, b)``, ignoring self-loops.

    A component's id is the id of one of its nodes.
    """
    with scratch(edges.sparkSession) as materialize_temp:
        edges = materialize_temp(_simplify_edges(edges))
        leader_mappings = []
        while not edges.isEmpty():
            leaders = materialize_temp(
                _select_leaders(edges, seed=len(leader_mappings))
            )
            leader_mappings.append(leaders)
            for endpoint in ("a", "b"):
                joined = edges.join(
                    leaders.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
            edges = materialize_temp(_simplify_edges(edges))

        labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
            "node", "component"
        )
        for leaders in reversed(leader_mappings):
            labels = leaders.join(
                labels.toDF("leader", "component"), "leader", "left"
            ).select("node", F.coalesce("component", "leader").alias("component"))
        return materialize_result(labels)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the undirected edges."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the minimum-hash node among itself and its neighbours."""
    ranked_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return (
        edges.withColumn("best", F.least(*ranked_endpoints))
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )
