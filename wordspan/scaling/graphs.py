"""Iterative graph algorithms over a DataFrame of ``source, target`` edges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wordspan.scaling.joins import Lookup, hide_partitioning
from wordspan.scaling.workspace import materialize, release, stage

_NEIGHBOURHOOD_HOPS = 4
_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node linked to another; a component's id is one of its nodes.

    Each iteration contracts every node into the lowest-hash node in its neighbourhood. Reseeding the hash per
    iteration shrinks any graph, including long chains, by a constant factor, so the iteration count is
    logarithmic in the size of the largest component (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020).
    """
    contractions: list[DataFrame] = []
    edges = stage(_symmetrize_edges(edges))
    while not edges.isEmpty():
        mapping = stage(_find_min_hash_neighbour(edges, seed=len(contractions)))
        contractions.append(mapping)
        previous_edges = edges
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = stage(_symmetrize_edges(edges))
        release(previous_edges)

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for mapping in reversed(contractions):
        components = mapping.join(
            components.toDF("component", "later"), "component", "left"
        ).selectExpr("node", "coalesce(later, component) AS component")
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "stack(2, source, target, target, source) AS (source, target)"
    return edges.filter("source != target").selectExpr(both_directions).distinct()


def _find_min_hash_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, component``, mapping each node to the lowest-hash node within ``_NEIGHBOURHOOD_HOPS`` hops."""
    adjacency = edges.selectExpr(
        "source AS node", "explode(array(source, target)) AS receiver"
    )
    min_hash_label = expr(f"min_by(component, xxhash64({seed}, component))")
    messages = adjacency.withColumnRenamed("node", "component")
    for _ in range(_NEIGHBOURHOOD_HOPS):
        labels = (
            messages.groupBy("receiver").agg(min_hash_label).toDF("node", "component")
        )
        messages = adjacency.join(
            hide_partitioning(labels, "node").hint("merge"), "node"
        )
    return labels


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over distinct edges, returning ``node, in_links, out_links, score``.

    Dangling nodes redistribute their score uniformly, which scales all scores by the same factor. So every node
    starts with a mass of 1 that propagates along the edges as a decaying residual, and a score is the node's
    accumulated mass divided by the total. The residual only has rows for the nodes it still reaches, so it
    quickly becomes sparse. The maximum residual bounds the relative error of every score, and iteration stops
    once it is within ``tolerance``.
    """
    edges = materialize(edges)
    degrees = materialize(
        edges.selectExpr(
            "stack(2, source, 0, 1, target, 1, 0) AS (node, inward, outward)"
        )
        .groupBy("node")
        .agg(expr("sum(inward) AS in_links"), expr("sum(outward) AS out_links"))
    )
    transitions = Lookup.of(
        edges.join(degrees, expr("source = node")).selectExpr(
            "node", "target", f"{damping}D / out_links AS share"
        )
    )

    residual = degrees.selectExpr("node", "1D AS mass")
    residual_checkpoints = [residual]
    active_transitions = transitions
    while (residual.agg(F.max("mass")).first()[0] or 0.0) > tolerance:
        for _ in range(_STEPS_PER_CHECKPOINT):
            residual = _sum_mass_by_node(_propagate_mass(residual, active_transitions))
        residual = materialize(residual)
        residual_checkpoints.append(residual)
        if not active_transitions.is_small:
            active_transitions = Lookup.of(
                active_transitions.rows.join(residual, "node", "left_semi")
            )

    # Propagating the sum of the checkpointed residuals recovers the mass of all steps between checkpoints.
    masses = checkpoint_sum = materialize(
        _sum_mass_by_node(reduce(DataFrame.union, residual_checkpoints))
    )
    for _ in range(_STEPS_PER_CHECKPOINT - 1):
        masses = _sum_mass_by_node(
            checkpoint_sum.union(_propagate_mass(masses, transitions))
        )
    scores = materialize(
        nodes.join(degrees.join(masses, "node"), "node", "left").fillna(
            {"in_links": 0, "out_links": 0, "mass": 1.0}
        )
    )
    total_mass = scores.agg(F.sum("mass")).first()[0] or 1.0
    return scores.selectExpr(
        "node", "in_links", "out_links", f"mass / {total_mass}D AS score"
    )


def _propagate_mass(masses: DataFrame, transitions: Lookup) -> DataFrame:
    return transitions.join(masses, "node").selectExpr(
        "target AS node", "mass * share AS mass"
    )


def _sum_mass_by_node(masses: DataFrame) -> DataFrame:
    """Sum the mass per node. Partial aggregation before the shuffle avoids skew on nodes with a high in-degree."""
    return masses.groupBy("node").agg(expr("sum(mass) AS mass"))
