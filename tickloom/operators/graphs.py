"""Graph algorithms implemented with joins and aggregations, without collecting any node's adjacency list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.aliases import alias_columns
from tickloom.operators.joins import lookup_side, prepare_lookup_with_metrics
from tickloom.sources.scratch import Materializer, materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, materializer: Materializer = lookup_side
) -> DataFrame:
    """Label each ``node`` that has an edge with the representative node of its connected ``component``.

    ``edges`` lists every edge in both directions, as ``node`` and ``neighbour``. Each iteration contracts every
    node into the neighbour with the lowest random hash, which shrinks any graph, long chains included, by
    a constant factor in expectation (Boegeholz, Brand and Todor, "In-database connected component
    analysis", ICDE 2020). ``materializer`` stores each iteration's node-to-component mapping for later joins.
    """
    mappings = []
    for iteration in count():
        hashed_endpoints = ", ".join(
            f"struct(xxhash64({iteration}, {col}) AS hash, {col} AS id)"
            for col in ("node", "neighbour")
        )
        mapping = materializer(
            edges.groupBy("node").agg(
                *alias_columns(component=f"min(least({hashed_endpoints})).id")
            )
        )
        mappings.append(mapping)
        edges, metrics = materialize_with_metrics(
            edges.join(mapping, "node")
            .join(mapping.toDF("neighbour", "other"), "neighbour")
            .filter("component != other")
            .selectExpr("component AS node", "other AS neighbour")
            .distinct(),
            edges=F.count("*"),
        )
        if not metrics["edges"]:
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "nvl(final, component) component"
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the ``in_degree`` and PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``edges`` has ``source``, ``target`` and a positive ``weight``. Rank not propagated along an edge,
    including that of dangling nodes, is redistributed uniformly, so scores always sum to 1. As long as the
    scores are small enough to broadcast, the edges are not reshuffled.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(*alias_columns(outflow="sum(weight)"))
    normalized_edges = edges.join(out_weights, "source").selectExpr(
        "source", "target", "weight / outflow AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in the result of each iteration.
    self_loops = nodes.selectExpr("node AS source", "node AS target", "0D AS share")
    transitions, graph_metrics = materialize_with_metrics(
        normalized_edges.unionByName(self_loops).hint("rebalance", "target"),
        nodes=F.expr("greatest(count_if(share = 0), 1)"),
    )

    inflows = nodes.selectExpr("node", "0L AS in_degree", "0D AS inflow")
    base_score = 1 / graph_metrics["nodes"]
    for _ in range(iterations):
        inflows, iteration_metrics = prepare_lookup_with_metrics(
            transitions.join(
                inflows.selectExpr(
                    "node AS source", f"inflow + {base_score!r}D AS score"
                ),
                "source",
            )
            .groupBy(F.expr("target AS node"))
            .agg(
                *alias_columns(
                    in_degree="count(*) - 1", inflow=f"{damping}D * sum(share * score)"
                )
            ),
            inflow=F.expr("coalesce(sum(inflow), 0)"),
        )
        base_score = (1 - iteration_metrics["inflow"]) / graph_metrics["nodes"]
    return inflows.selectExpr("node", "in_degree", f"inflow + {base_score!r}D AS score")
