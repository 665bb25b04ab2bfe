"""Connected components by iterative graph contraction.

Each iteration merges every node into a leader: the node with the smallest hash among those it is connected to within
any one task. On average this removes a constant fraction of the nodes regardless of graph shape, so even a long chain
needs only logarithmically many iterations, each on a smaller graph (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). No step collects all of a node's neighbours or a component's members in a single task.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsift.operators.skew import lookup_join
from cardsift.sources.scratch import materialize

# Maximum number of Arrow edge batches a task processes at once, which bounds its memory use.
MAX_BUFFERED_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``leader`` for both endpoints of every edge ``(a, b)``. Connected nodes share a leader."""
    leader_mappings = []
    while True:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders.drop("on_border"))
        if leaders.filter("on_border").isEmpty():
            break
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    components = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = components.selectExpr(
            "node AS leader", "leader AS final_leader"
        )
        resolved = lookup_join(mapping, final_leaders, ["leader"], "node")
        components = materialize(
            resolved.selectExpr("node", "coalesce(final_leader, leader) AS leader")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's ``leader``. ``on_border`` marks conflicting proposals; if none, contraction has converged."""
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    proposals = ranked.mapInArrow(_propose_leaders, "node bigint, leader bigint")
    return proposals.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"),
        expr("min(leader) != max(leader) AS on_border"),
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_leader_a = lookup_join(
        edges, leaders.selectExpr("node AS a", "leader AS leader_a"), ["a"], "b"
    )
    with_both_leaders = lookup_join(
        with_leader_a,
        leaders.selectExpr("node AS b", "leader AS leader_b"),
        ["b"],
        "a",
        traffic=edges,
    )
    cross_edges = with_both_leaders.filter("leader_a != leader_b")
    return cross_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()


def _propose_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered_batches := list(islice(batches, MAX_BUFFERED_BATCHES)):
        a, b, rank_a, rank_b = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        _, first_indices, node_indices = np.unique(
            np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = _find_component_roots(
            len(nodes), node_indices[: len(a)], node_indices[len(a) :]
        )
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})


def _find_component_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0 to ``count - 1`` and edges ``a[i]``-``b[i]``."""
    roots = np.arange(count)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
