"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Each step is a per-node minimum followed by a join, so high-degree nodes are partially aggregated before the shuffle and
split up in the skew join. No step collects a node's neighbours or a component's members.
"""

import numpy as np
from pyspark.sql import DataFrame

from varloom.frames import aggregate_by
from varloom.llm.scratch import repartition_for_write, checkpoint_with_metrics
from varloom.operators.joins import skew_join
from varloom.storage import Location


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Replace a task's edges, given as a 2 x N array, with an edge from each node to its smallest reachable node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, roots[endpoints[0]] != roots[endpoints[1]]]).size:
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate_by(edges, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = skew_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(edges, aggregate_by(edges, ["high"], least="min(low)"), ["high"])
    updated = joined.selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low > least AS moved",
    )
    return aggregate_by(updated, ["high", "low"], moved="bool_or(moved)")


def connected_components(edges: DataFrame, checkpoint_dir: Location) -> DataFrame:
    """Return ``node, root`` from ``high, low`` edges. ``root`` is the component's smallest node and has no row itself.

    The number of iterations is logarithmic in the component size. Each one is checkpointed to ``checkpoint_dir``.
    """
    edges, metrics = checkpoint_with_metrics(
        edges, checkpoint_dir, n="count(*)", moved="count(*)"
    )
    while metrics["moved"]:
        next_edges = _small_star(_large_star(edges.select("high", "low")))
        edges, metrics = checkpoint_with_metrics(
            repartition_for_write(next_edges, metrics["n"]),
            checkpoint_dir,
            n="count(*)",
            moved="count_if(moved)",
        )
    return edges.selectExpr("high AS node", "low AS root")
