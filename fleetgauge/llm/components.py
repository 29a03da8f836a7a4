"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.staging import Store, broadcast_if_small


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` of the edge list (``a``, ``b``) to a representative node, ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours. Nodes are
    reordered by a new hash each time, so even a long chain shrinks by a constant factor. Map-side
    aggregation handles high-degree nodes, and nothing is collected to the driver.
    """
    mappings = []
    edges = store(edges.filter("a != b"))
    while not edges.isEmpty():
        mapping = store(_find_min_neighbours(edges, step=len(mappings)))
        mappings.append(mapping)
        lookup = broadcast_if_small(mapping)
        for endpoint in ("a", "b"):
            edges = edges.join(lookup.toDF(endpoint, f"new_{endpoint}"), endpoint)
        contracted = edges.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = store(contracted.filter("a != b").distinct())

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            broadcast_if_small(components.toDF("target", "final")), "target", "left"
        )
        components = store(
            joined.select("node", F.coalesce("final", "target").alias("component"))
        )
    return components


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node: str) -> str:
        # Edges often form stars around their smallest node. Step 0 orders by the unhashed id to
        # collapse these in a single iteration.
        return f"named_struct('draw', {f'xxhash64({node}, {step})' if step else node}, 'node', {node})"

    min_key_expr = f"least({sort_key('a')}, {sort_key('b')}) AS first"
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", min_key_expr)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("target"))
