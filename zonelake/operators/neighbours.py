"""Approximate nearest neighbours of sets by Jaccard similarity.

Sets are sorted lexicographically by MinHash signature, which tends to place similar sets close
together. Comparing sets only within contiguous blocks, under several hash permutations, keeps the
cost linear in the number of sets. The number of permutations needed depends on the data, so each
pass is evaluated against exact results for a sample of probe sets. The search continues, increasing
the block size if necessary, until it reaches the target quality. All randomness comes from hashes,
so results are deterministic.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.blocks import map_blocks, map_groups
from zonelake.operators.ordered import add_row_index
from zonelake.workspace import materialize_with_metric, save

SHUFFLES_PER_PASS = 2
SIGNATURE_HASHES = 8
BLOCK_SETS = 512
MAX_BLOCK_SETS = 2048
ITEM_BATCH_SIZE = 4096
NUM_PROBES = 256
TARGET_QUALITY = 0.85
# Number of standard errors by which the measured quality must exceed the target.
CONFIDENCE_Z_SCORE = 2.0
# Double the block size when a pass's relative gain in total similarity is at most this value.
MIN_GAIN = 0.02
# At the maximum block size, a relative gain of at most this value means the search has stalled.
STALLED_GAIN = 0.0001

_NEIGHBOURS_SCHEMA = "owner bigint, peer bigint, similarity double"


class SearchStalledError(RuntimeError):
    """Raised when the search plateaus below the target quality at the maximum block size."""


def find_nearest_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    k: int,
    *,
    quality: float = TARGET_QUALITY,
    n_probes: int = NUM_PROBES,
    block_sets: int = BLOCK_SETS,
    max_block_sets: int = MAX_BLOCK_SETS,
) -> DataFrame:
    """Return up to ``k`` neighbours per owner, with ``peer``, exact ``similarity`` and ``position``.

    ``owner_col`` must be a bigint column. Each owner's set holds one 64-bit hash per distinct item,
    regardless of its row count.

    The search stops when a lower confidence bound, estimated from ``n_probes`` sets, shows that
    total similarity is at least ``quality`` times the exact optimum. Raises
    :class:`SearchStalledError` if that target cannot be reached.
    """
    grouped_df = (
        df.groupBy(owner_col)
        .agg(F.collect_set(F.xxhash64(item_col)))
        .toDF("owner", "items")
    )
    sets, n_sets = materialize_with_metric(save, grouped_df, row_count())
    probes = sets.orderBy(F.xxhash64("owner")).limit(n_probes).toArrow()
    exact_df = _keep_top_k(
        map_blocks(
            sets,
            _find_nearest_in_block,
            _NEIGHBOURS_SCHEMA,
            block_sets,
            k=k,
            seekers=probes,
        ),
        k,
    )
    exact_sums = _sum_probe_similarities(probes, exact_df)

    best_df = None
    score = 0
    score_expr = F.zeroifnull(F.sum(F.floor(F.col("similarity") * 1e6)))
    for first_seed in count(step=SHUFFLES_PER_PASS):
        blocks = _assign_blocks(sets, n_sets, first_seed, block_sets)
        candidates_df = map_groups(
            blocks, "stretch", _find_nearest_in_block, _NEIGHBOURS_SCHEMA, k=k
        )
        if best_df is not None:
            candidates_df = candidates_df.unionByName(best_df.drop("position"))
        previous_score = score
        # Rows per owner are bounded, however often it appears as a peer, so there is no skew.
        ranked_df = _keep_top_k(candidates_df.repartition("owner").distinct(), k)
        best_df, score = materialize_with_metric(save, ranked_df, score_expr)
        if (
            _quality_lower_bound(
                _sum_probe_similarities(probes, best_df), exact_sums, n_sets
            )
            >= quality
        ):
            return best_df.withColumnRenamed("owner", owner_col)
        if (
            block_sets >= max_block_sets
            and score - previous_score <= STALLED_GAIN * score
        ):
            raise SearchStalledError(
                f"stretches of {block_sets} sets do not reach {quality:.0%}"
            )
        if score - previous_score <= MIN_GAIN * score:
            block_sets = min(2 * block_sets, max_block_sets)


def _assign_blocks(
    sets: DataFrame, n_sets: int, first_seed: int, block_sets: int
) -> DataFrame:
    """Replicate each set per hash permutation, sort by signature and assign blocks by row index.

    Using the row index allows even identical sets to be split across blocks.
    """
    seeds = F.sequence(F.lit(first_seed), F.lit(first_seed + SHUFFLES_PER_PASS - 1))
    hashes = F.sort_array(F.transform("items", lambda item: F.hash("shuffle", item)))
    entries = sets.withColumn("shuffle", F.explode(seeds)).withColumns(
        {
            "signature": F.slice(hashes, 1, SIGNATURE_HASHES),
            "lot": F.xxhash64("shuffle", "owner"),
        }
    )
    n_entries = max(SHUFFLES_PER_PASS * n_sets, 1)
    block_id = F.floor(F.col("place") / n_entries * max(n_entries // block_sets, 1))
    indexed_df = add_row_index(save(entries), ["signature", "lot"], "place")
    return indexed_df.select(block_id.alias("stretch"), "owner", "items")


def _sum_probe_similarities(probes: pa.Table, neighbours_df: DataFrame) -> np.ndarray:
    """Return the sum of neighbour similarities for each probe."""
    by_owner = {owner: [] for owner in probes["owner"].to_pylist()}
    for row in neighbours_df.where(F.col("owner").isin(list(by_owner))).collect():
        by_owner[row.owner].append(row.similarity)
    return np.array([math.fsum(similarities) for similarities in by_owner.values()])


def _quality_lower_bound(
    approx_sums: np.ndarray, exact_sums: np.ndarray, n_sets: int
) -> float:
    """Return a lower confidence bound on the approximate-to-exact similarity ratio of all sets."""
    if not exact_sums.any():
        return 1.0
    ratio = approx_sums.sum() / exact_sums.sum()
    variance = ((approx_sums - ratio * exact_sums) ** 2).sum() * (
        1 - len(approx_sums) / n_sets
    )
    return ratio - CONFIDENCE_Z_SCORE * math.sqrt(variance) / exact_sums.sum()


def _keep_top_k(df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("owner").orderBy(F.desc("similarity"), "peer")
    return df.withColumn("position", F.row_number().over(window)).where(
        F.col("position") <= k
    )


def _find_nearest_in_block(
    block: pa.Table, k: int, seekers: pa.Table | None = None
) -> pa.Table:
    """Return up to ``k`` nearest neighbours in ``block`` per query set, excluding self-matches.

    ``seekers`` holds the query sets and defaults to the block's own sets.
    """
    peers, first_indices = np.unique(block["owner"], return_index=True)
    sets = block["items"].take(first_indices).combine_chunks()
    items, item_counts = np.unique(sets.flatten(), return_counts=True)
    if seekers is None:
        owners = peers
        similarity = _jaccard_matrix(sets, sets, items[item_counts > 1])
    else:
        owners = seekers["owner"].to_numpy()
        query_sets = seekers["items"].combine_chunks()
        similarity = _jaccard_matrix(
            query_sets, sets, np.intersect1d(items, query_sets.flatten())
        )
    similarity[owners[:, None] == peers] = 0

    k = min(k, len(peers))
    top_k_indices = np.argpartition(similarity, -k)[:, -k:]
    neighbours = {
        "owner": owners.repeat(k),
        "peer": peers[top_k_indices].ravel(),
        "similarity": np.take_along_axis(similarity, top_k_indices, axis=1).ravel(),
    }
    return pa.table(neighbours).filter(neighbours["similarity"] > 0)


def _jaccard_matrix(
    left: pa.ListArray, right: pa.ListArray, common_items: np.ndarray
) -> np.ndarray:
    """Compute pairwise Jaccard similarities using batched matrix multiplication.

    Only ``common_items`` count towards the intersections.
    """
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common_items), ITEM_BATCH_SIZE):
        items = pa.array(common_items[start : start + ITEM_BATCH_SIZE])
        overlap += _incidence_matrix(left, items) @ _incidence_matrix(right, items).T
    return overlap / (
        np.add.outer(left.value_lengths(), right.value_lengths()) - overlap
    )


def _incidence_matrix(sets: pa.ListArray, items: pa.Array) -> np.ndarray:
    col_indices = pc.index_in(sets.flatten(), items)
    row_indices = sets.value_parent_indices().filter(col_indices.is_valid())
    matrix = np.zeros((len(sets), len(items)), np.float32)
    matrix[row_indices.to_numpy(), col_indices.drop_null().to_numpy()] = 1
    return matrix
