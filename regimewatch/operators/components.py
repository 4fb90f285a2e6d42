"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and a chain of n nodes converges in about log n steps rather than n.
"""

from pyspark.sql import DataFrame

from regimewatch.functions.columns import alias_columns
from regimewatch.operators.skew import lookup_join
from regimewatch.sources.storage import materialize


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes have no row of their own."""
    # Invariant: every edge is directed from the larger node to the smaller peer.
    edges = _materialize_edges(
        edges.selectExpr(
            f"greatest({source}, {target}) AS node",
            f"least({source}, {target}) AS peer",
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("peer", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_peers = materialize(
        edges.groupBy("node").agg(*alias_columns(least="min(peer)"))
    ).withColumnRenamed("node", "peer")
    return _materialize_edges(
        lookup_join(edges, min_peers, ["peer"], "left").selectExpr(
            "node", "coalesce(least, peer) AS peer"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_peers = materialize(
        edges.groupBy("node").agg(*alias_columns(least="min(peer)"))
    )
    joined = lookup_join(edges, min_peers, ["node"])
    return _materialize_edges(
        joined.selectExpr("if(peer = least, node, peer) AS node", "least AS peer")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, peer, false) AS (node, leads_down)"
    )
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(is_unsettled="bool_or(leads_down) AND count(*) > 1")
    )
    return nodes.where("is_unsettled").isEmpty()


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.where("node <> peer").distinct())
