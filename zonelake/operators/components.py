"""Find connected components by iterative randomized contraction.

Each iteration gives every node a pseudorandom hash. Each task uses its local edges to find the
lowest-hash node reachable from each node, and the node is merged into the lowest-hash candidate
across all tasks. Each iteration removes a constant fraction of the nodes, so even one long chain
needs only a logarithmic number of progressively cheaper iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.blocks import map_blocks
from zonelake.operators.lookup import Lookup
from zonelake.workspace import checkpoint, materialize_with_metric, save

COMPONENT = "component"

BLOCK_EDGES = 250_000


def connected_components(
    df: DataFrame,
    node_col: str,
    link_cols: Sequence[str],
    *,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Return each distinct node in the bigint column ``node_col`` with its ``component`` id.

    Two nodes are connected if they have rows with equal ``link_cols``; nulls never match. Nodes
    that share a link key are connected to the smallest of them rather than pairwise, so the edge
    count never exceeds the row count.
    """
    df = checkpoint(df.select(F.col(node_col).alias("node"), *link_cols).distinct())
    linked_df = df.dropna(subset=list(link_cols))
    hubs_df = linked_df.groupBy(*link_cols).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    hubs_df = hubs_df.where("other <> last").drop("last")
    leader_lookup = find_component_leaders(
        Lookup(hubs_df, link_cols).join(linked_df, "inner"), block_edges=block_edges
    )
    labels_df = df.selectExpr("node", "node AS leader").distinct()
    return _propagate_labels(labels_df, leader_lookup).toDF(node_col, COMPONENT)


def find_component_leaders(
    edges_df: DataFrame, *, block_edges: int = BLOCK_EDGES
) -> Lookup:
    """Map each endpoint of the edges (``node``, ``other``) to the ``leader`` of its component.

    The leader is a representative node of the component. Self-loops are ignored.
    """
    edges_df, n_edges = _save_edges(edges_df)
    if not n_edges:
        return Lookup(edges_df.toDF("node", "leader"), ["node"])

    merges = []
    while n_edges:
        coalesced_df = edges_df.coalesce(math.ceil(n_edges / block_edges))
        merges.append(
            Lookup(
                _elect_leaders(coalesced_df, block_edges, seed=len(merges)), ["node"]
            )
        )
        if n_edges <= block_edges:
            # All edges fit in a single block, so none would remain after contraction.
            break
        edges_df, n_edges = _save_edges(_contract_edges(edges_df, merges[-1]))

    # Resolve merges in reverse, smallest first, so each join is no larger than its own iteration.
    resolved = merges.pop()
    while merges:
        resolved = Lookup(_propagate_labels(merges.pop().table, resolved), ["node"])
    return resolved


def _save_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return materialize_with_metric(
        save, edges_df.where("node <> other").select(*endpoints).distinct(), row_count()
    )


def _elect_leaders(edges_df: DataFrame, block_edges: int, seed: int) -> DataFrame:
    """Pick each node's lowest-hash candidate as its leader. Distinct 64-bit ids never collide."""
    hash_cols = {
        f"{endpoint}_lot": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "other")
    }
    schema = "node bigint, offer bigint, lot bigint"
    candidates_df = map_blocks(
        edges_df.withColumns(hash_cols), _find_local_leaders, schema, block_edges
    )
    return candidates_df.groupBy("node").agg(F.min_by("offer", "lot").alias("leader"))


def _find_local_leaders(edges: pa.Table) -> pa.Table:
    """Find the lowest-hash node reachable from each node within one block of edges."""
    nodes = np.concatenate([edges["node"], edges["other"]])
    hashes = np.concatenate([edges["node_lot"], edges["other_lot"]])
    hashes, first_indices, ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    endpoints = ranks.reshape(2, -1)
    parents = np.arange(len(hashes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "offer": nodes[parents], "lot": hashes[parents]})


def _contract_edges(edges_df: DataFrame, leader_lookup: Lookup) -> DataFrame:
    """Replace both endpoints with their leaders by relabelling one and swapping them, twice."""
    for _ in range(2):
        edges_df = (
            leader_lookup.join(edges_df).select("other", "leader").toDF("node", "other")
        )
    return edges_df


def _propagate_labels(labels_df: DataFrame, leader_lookup: Lookup) -> DataFrame:
    """Replace each node's leader with the leader it was later merged into, if any."""
    joined_df = leader_lookup.join(labels_df.toDF("member", "node"))
    return joined_df.select("member", F.coalesce("leader", "node")).toDF(
        "node", "leader"
    )
