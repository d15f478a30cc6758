"""Cluster similar members within groups of any size without enumerating all pairs.

Each task processes a bounded block of one group, compares only members that are not yet connected,
and returns a spanning forest. Larger groups are hash-partitioned into blocks twice with independent
seeds, which connects most of a group of duplicates in linear time. Only the *minority* members,
those left outside the group's largest cluster, are then compared with all other members block by
block, so no link is missed. This would take quadratic time in a group made up mostly of minority
members, so such groups are split first.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.batches import mark_run_starts, slice_batches
from zonelake.operators.components import find_component_leaders
from zonelake.operators.key_filter import BloomFilter
from zonelake.operators.lookup import Lookup
from zonelake.workspace import materialize_with_metric, save

# Takes payloads and a mask of block starts; returns a similarity predicate over row index pairs.
Matcher = Callable[
    [pa.Array, np.ndarray], Callable[[np.ndarray, np.ndarray], np.ndarray]
]
# Takes a DataFrame of ``node`` ids; assigns groups so that similar nodes share a ``group``.
Splitter = Callable[[DataFrame], DataFrame]

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20
# Each member is replicated once per minority block. Above this limit, splitting is cheaper.
MAX_MINORITY_BLOCKS = 8


def cluster_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_rows: int = BLOCK_ROWS,
    splitter: Splitter | None = None,
) -> Lookup:
    """Return the cluster ``leader`` of each ``node`` that matches another in one of its groups.

    Transitively connected nodes share a leader.
    ``members`` has ``group``, ``node`` and the payload's ``n_bytes``, with few groups per node.
    ``payloads`` has ``node`` and ``payload``; nodes that share no group are dropped from it before
    the shuffle. ``splitter`` regroups the members of groups with too many minority blocks.
    """
    block_fraction = F.greatest(
        F.lit(1 / block_rows), F.least(F.col("n_bytes") / BLOCK_BYTES, F.lit(1.0))
    )
    n_blocks = F.ceil(F.sum(block_fraction)).alias("n_blocks")
    group_sizes = members.groupBy("group").agg(row_count().alias("size"), n_blocks)
    groups = Lookup(group_sizes.where("size > 1").drop("size"), ["group"])
    memberships = F.collect_set(
        F.struct("group", "n_blocks", block_fraction.alias("share"))
    ).alias("seats")
    nodes = (
        groups.join(members, "inner", identity=["group", "node"])
        .groupBy("node")
        .agg(memberships)
    )
    nodes, max_blocks = materialize_with_metric(
        save, nodes, F.max(F.array_max("seats.n_blocks"))
    )
    candidate_payloads, _ = BloomFilter(nodes.select("node")).split(payloads, ["node"])
    node_payloads = save(candidate_payloads.join(nodes, "node"))

    hashed_block_ids = F.array(
        *(F.xxhash64("group", F.lit(seed), _assign_block(seed)) for seed in range(2))
    )
    block_ids = F.when(F.col("n_blocks") > 1, hashed_block_ids).otherwise(
        F.array("group")
    )
    rows = node_payloads.select(F.col("node").alias("leader"), "*", F.inline("seats"))
    leaders = find_component_leaders(_build_spanning_forests(rows, block_ids, matcher))
    if max_blocks in (None, 1):
        return leaders

    oversized_members = _get_oversized_group_members(node_payloads, leaders)
    multi_cluster_groups, max_minority_blocks = materialize_with_metric(
        save, _get_multi_cluster_groups(oversized_members), F.max("n_stray_blocks")
    )
    if max_minority_blocks is None:
        return leaders
    edges = leaders.table
    if splitter and max_minority_blocks > MAX_MINORITY_BLOCKS:
        needs_split = F.col("n_stray_blocks") > MAX_MINORITY_BLOCKS
        subgroups = _split_groups(
            _get_group_members(
                multi_cluster_groups.where(needs_split), oversized_members
            ),
            splitter,
        )
        saved_payloads = node_payloads.select("node", "payload")
        edges = edges.union(
            cluster_within_groups(subgroups, saved_payloads, matcher, block_rows).table
        )
        multi_cluster_groups = multi_cluster_groups.where(~needs_split)
    return find_component_leaders(
        _find_minority_edges(
            _get_group_members(multi_cluster_groups, oversized_members), matcher
        ).union(edges)
    )


def with_cluster_leaders(df: DataFrame, leaders: Lookup) -> DataFrame:
    """Add a ``leader`` column, defaulting to the row's own ``node`` if it has no matches."""
    return leaders.join(df, identity=["node"]).withColumn(
        "leader", F.coalesce("leader", "node")
    )


def _get_oversized_group_members(
    node_payloads: DataFrame, leaders: Lookup
) -> DataFrame:
    """Return the members of groups that span multiple blocks, with their current leaders."""
    members = node_payloads.withColumn(
        "seats", F.filter("seats", lambda membership: membership.n_blocks > 1)
    )
    members = with_cluster_leaders(members.where(F.size("seats") > 0), leaders)
    return save(members).select("node", "leader", "payload", F.inline("seats"))


def _get_multi_cluster_groups(members: DataFrame) -> DataFrame:
    """Return each multi-cluster group with its ``largest`` cluster and minority block count."""
    clusters = members.groupBy("group", "leader").agg(F.sum("share").alias("share"))
    groups = clusters.groupBy("group").agg(
        row_count().alias("n_classes"),
        F.max_by("leader", "share").alias("largest"),
        F.ceil(F.sum("share") - F.max("share")).alias("n_stray_blocks"),
    )
    return groups.where("n_classes > 1")


def _get_group_members(groups: DataFrame, members: DataFrame) -> DataFrame:
    return Lookup(groups, ["group"]).join(members, "inner", identity=["group", "node"])


def _split_groups(members: DataFrame, splitter: Splitter) -> DataFrame:
    payload_sizes = save(
        members.select("node", F.octet_length("payload").alias("n_bytes")).distinct()
    )
    return save(splitter(payload_sizes.select("node")).join(payload_sizes, "node"))


def _find_minority_edges(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Find edges by comparing each minority block with every member block of the same group."""

    def block_pair_ids(
        count_col: str, make_pair: Callable[[Column], tuple[Column, Column]]
    ) -> Column:
        other_blocks = F.sequence(F.lit(0), F.col(count_col) - 1)
        return F.transform(
            other_blocks, lambda block: F.xxhash64("group", *make_pair(block))
        )

    member_pairs = block_pair_ids(
        "n_stray_blocks", lambda minority_block: (minority_block, _assign_block(0))
    )
    minority_pairs = block_pair_ids(
        "n_blocks", lambda block: (_assign_block(1, "n_stray_blocks"), block)
    )
    is_minority = F.col("leader") != F.col("largest")
    block_ids = F.when(
        is_minority, F.array_union(member_pairs, minority_pairs)
    ).otherwise(member_pairs)
    return _build_spanning_forests(members, block_ids, matcher)


def _assign_block(seed: int, count_col: str = "n_blocks") -> Column:
    return F.pmod(F.xxhash64("node", "group", F.lit(seed)), count_col)


def _build_spanning_forests(
    df: DataFrame, block_ids: Column, matcher: Matcher
) -> DataFrame:
    """Shuffle each row to its ``block_ids`` and return the edges linking leaders in each block."""
    return (
        df.select(F.explode(block_ids).alias("block"), "leader", "payload")
        .repartition("block")
        .sortWithinPartitions("block", "leader")
        .mapInArrow(partial(_link_blocks, matcher=matcher), "node bigint, other bigint")
    )


def _link_blocks(
    batches: Iterator[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    for table in _iter_complete_blocks(batches):
        block_ids = table["block"].to_numpy()
        leaders = table["leader"].to_numpy()
        cluster_starts = mark_run_starts(block_ids, leaders)
        is_similar = matcher(
            table["payload"].combine_chunks(), mark_run_starts(block_ids)
        )
        labels = _connect(block_ids, cluster_starts, is_similar)
        is_merged = cluster_starts & (labels != np.arange(len(labels)))
        yield pa.record_batch(
            {"node": leaders[is_merged], "other": leaders[labels[is_merged]]}
        )


def _iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of bounded size without splitting a block."""
    pending = []
    for batch in slice_batches(batches, "payload"):
        table = pa.Table.from_batches([*pending, batch])
        last_block_start = np.flatnonzero(mark_run_starts(table["block"].to_numpy()))[
            -1
        ]
        if last_block_start:
            yield table[:last_block_start]
        pending = table[last_block_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _connect(
    block_ids: np.ndarray, cluster_starts: np.ndarray, is_similar: Callable
) -> np.ndarray:
    """Label each row with the index of its cluster's representative row within its block.

    Vectorized across blocks: each iteration takes a block's first active row as the pivot, compares
    it with the active rows of other clusters, and deactivates it. A block is finished once all its
    active rows belong to one cluster.
    """
    labels = _get_run_start_indices(cluster_starts)
    active_rows = np.arange(len(block_ids))
    while len(active_rows):
        is_pivot = mark_run_starts(block_ids[active_rows])
        pivots = active_rows[_get_run_start_indices(is_pivot)]
        candidates = np.flatnonzero(labels[pivots] != labels[active_rows])
        matches = candidates[is_similar(pivots[candidates], active_rows[candidates])]
        label_map = np.arange(len(labels))
        label_map[labels[active_rows[matches]]] = labels[pivots[matches]]
        labels = label_map[labels]
        is_multi_cluster = np.zeros(len(labels), bool)
        is_multi_cluster[pivots[labels[pivots] != labels[active_rows]]] = True
        active_rows = active_rows[is_multi_cluster[pivots] & ~is_pivot]
    return labels


def _get_run_start_indices(is_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_start)[is_start.cumsum() - 1]
