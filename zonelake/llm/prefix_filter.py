"""Prefix filtering to split a large set of candidate texts into groups of possible matches.

Pages that share a long template collide in the same LSH bands without being near duplicates, but
their rare shingles distinguish them. With shingles sorted from rare to common, the overlap of two
texts is bounded by the weight of each text's suffix from their first shared shingle. That shingle
must therefore be among the rarest for the pair to match, which excludes template shingles unless
the template is nearly the entire text (Xiao et al., "Efficient similarity joins for near duplicate
detection"). The bound is exact, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.bag_minhash import build_shingle_multisets
from zonelake.llm.batches import slice_batches
from zonelake.operators.components import find_component_leaders
from zonelake.operators.key_filter import BloomFilter
from zonelake.operators.lookup import Lookup
from zonelake.workspace import save

# Prevents floating-point rounding from dropping a pair exactly at the threshold.
_EPSILON = 1e-9

_SHINGLES_SCHEMA = "node bigint, size bigint, shingle bigint, weight bigint"
_SHINGLE_KEY = ["node", "shingle"]


def linkable_groups(
    nodes: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that may reach ``threshold`` with another in ``nodes``.

    ``texts`` contains ``node`` and its text as ``payload``. Similar texts always share a group, and
    each text belongs to at most one. The cost is linear in the number of shingles, regardless of
    their frequency.
    """
    candidate_texts, _ = BloomFilter(nodes).split(texts, ["node"])
    extract_shingles = partial(_extract_shingles, shingle_words=shingle_words)
    shingles = save(
        candidate_texts.join(nodes, "node").mapInArrow(
            extract_shingles, _SHINGLES_SCHEMA
        )
    )

    threshold -= _EPSILON
    prefix_shingles = save(
        _with_suffix_weights(shingles).where(
            F.col("reach") >= threshold * F.col("size")
        )
    )
    shingle_stats = prefix_shingles.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.min("node").alias("other")
    )
    min_overlap = threshold / (1 + threshold) * (F.col("size") + F.col("smallest"))
    edges = (
        Lookup(shingle_stats, ["shingle"])
        .join(prefix_shingles, "inner", _SHINGLE_KEY)
        .where((F.col("reach") >= min_overlap) & (F.col("node") != F.col("other")))
        .select("node", "other")
        .distinct()
    )
    return find_component_leaders(edges).table.withColumnRenamed("leader", "group")


def _with_suffix_weights(shingles: DataFrame) -> DataFrame:
    """Return the shingles that occur in multiple texts, with their suffix weight as ``reach``.

    The suffix weight is a shingle's own weight plus that of the more frequent shingles in its text.
    """
    counts = shingles.groupBy("shingle").agg(row_count().alias("n_texts"))
    shared = Lookup(counts.where("n_texts > 1"), ["shingle"]).join(
        shingles, "inner", _SHINGLE_KEY
    )
    suffix_window = Window.partitionBy("node").orderBy(F.desc("n_texts"), "shingle")
    return shared.select(
        *_SHINGLE_KEY, "size", F.sum("weight").over(suffix_window).alias("reach")
    )


def _extract_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload"):
        multisets = build_shingle_multisets(batch["payload"], shingle_words)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(multisets.offsets))
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "size": multisets.total_weights()[row_indices],
                "shingle": multisets.elements.view(np.int64),
                "weight": multisets.weights,
            }
        )
