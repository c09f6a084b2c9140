"""Id chains and connected components, in a logarithmic number of checkpointed iterations."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetgen.session import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``(node, successor)`` edges, at most one per node, to the end of each chain.

    Returns ``node``, ``chain_end`` and ``n_steps``; the last two are null where the chain enters a
    cycle. Pointer jumping doubles the distance covered per iteration. If an iteration resolves no
    new node, the rest lead into cycles, since any longer acyclic chain would have resolved one.
    """
    non_terminal_nodes = edges.selectExpr("node AS successor", "true AS goes_on")
    chains = materialize(
        edges.join(non_terminal_nodes, "successor", "left").selectExpr(
            "node", "successor AS reached", "1L AS n_steps", "goes_on IS NULL AS ended"
        )
    )
    prev_n_unresolved = None
    while (n_unresolved := chains.filter("NOT ended").count()) not in (
        0,
        prev_n_unresolved,
    ):
        unresolved = chains.filter("NOT ended").alias("here")
        next_hops = chains.alias("ahead")
        extended = unresolved.join(
            next_hops, expr("here.reached = ahead.node")
        ).selectExpr(
            "here.node",
            "ahead.reached",
            "here.n_steps + ahead.n_steps AS n_steps",
            "ahead.ended",
        )
        chains = materialize(
            chains.filter("ended").unionByName(extended).hint("rebalance", "node")
        )
        prev_n_unresolved = n_unresolved
    return chains.selectExpr(
        "node",
        "IF(ended, reached, NULL) AS chain_end",
        "IF(ended, n_steps, NULL) AS n_steps",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the ``(low, high)`` edges (low < high) with its component's smallest node.

    Returns ``node`` and ``component``. This is the alternating star contraction of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). Neighbours are aggregated with ``min``
    and never collected into lists, so a high-degree node costs no more than its edges.
    ``edges`` is scanned several times, so pass a DataFrame that is cheap to read.
    """
    stars = edges.select("low", "high")
    while not _is_star_forest(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.selectExpr(
        "explode(array(low, high)) AS node", "low AS component"
    ).distinct()


def label_local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a small symmetric adjacency matrix with its component's smallest index."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(expr(f"high AS {node_col}")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_get_min_neighbours(edges, "low"), "low", "left")
    return joined.selectExpr("coalesce(least, low) AS low", "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_get_min_neighbours(edges, "high"), "high")
    return (
        joined.selectExpr("least", "IF(low = least, high, low)")
        .toDF("low", "high")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    nodes = endpoints.groupBy("node").agg(
        expr("max(is_high) = 1 AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
