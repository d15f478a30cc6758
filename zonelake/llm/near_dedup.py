"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

1. Compute a BagMinHash signature per document and keep one byte per slot as its *sketch*.
2. Form *candidate groups* from sketches that share an LSH band and match in enough slots.
3. Cluster the texts in each candidate group by their exact multiset overlap.

Every match is therefore verified exactly. Identical texts are deduplicated first, and only texts
with candidate matches are shuffled. A band bucket or candidate group filled with dissimilar texts
that share a template is split by their rarest shingles before comparison.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.bag_minhash import (
    MultisetIntersections,
    build_shingle_multisets,
    compute_signatures,
)
from zonelake.llm.batches import to_binary_array, map_texts, sanitized_text
from zonelake.llm.clustering import (
    BLOCK_ROWS,
    Splitter,
    cluster_within_groups,
    with_cluster_leaders,
)
from zonelake.llm.corpus import doc_id, null_to_empty
from zonelake.llm.prefix_filter import linkable_groups
from zonelake.operators.key_filter import BloomFilter
from zonelake.operators.lookup import Lookup
from zonelake.workspace import save

# Maximum probability that a pair exactly at the threshold fails the sketch agreement check.
SKETCH_MISS_RATE = 1e-6

_TEXT_KEY = ["text_hash", "n_bytes"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for candidate generation.

    A pair with similarity s shares no band with probability (1 - s^band_slots)^bands. With the
    defaults, that is about 3e-6 at the threshold and below 1e-12 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise ValueError(
                "the threshold lies in (0, 1], and all sizes are at least 1"
            )

    @property
    def n_slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def min_agreement(self) -> int:
        """Required number of matching slots, missing at most ``SKETCH_MISS_RATE`` of true pairs."""
        n, p = self.n_slots, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= SKETCH_MISS_RATE for cdf in accumulate(pmf))


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    A cluster is a connected component of similar documents. Its smallest id is the ``class_id``,
    and that document is kept. Texts are compared in full, ignoring case and whitespace differences.
    A text shorter than one shingle matches only texts with the same words, so all null, empty and
    blank texts form one cluster. Each row is clustered by its own text. Duplicate rows each count
    towards the cluster size and get the same ``kept`` value, and a null id is kept only if its
    cluster has no non-null id. Other columns are ignored. Empty input returns no rows.
    """
    return _assign_clusters(documents, similarity, block_rows).drop("node")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns regardless of name."""
    duplicates = save(
        _assign_clusters(documents, similarity, block_rows)
        .where("NOT kept")
        .select("node")
    )
    candidates, unmatched = BloomFilter(duplicates).split(documents, [_node_id()])
    return unmatched.union(
        candidates.join(duplicates, _node_id() == duplicates["node"], "anti")
    )


def _node_id() -> Column:
    return F.xxhash64(doc_id(), null_to_empty("text"))


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, block_rows: int
) -> DataFrame:
    sketches = _sketch_documents(documents, similarity)
    aggregates = (
        F.min("node").alias("node"),
        F.min("doc_id").alias("doc_id"),
        row_count().alias("n"),
    )
    unique_texts = save(sketches.groupBy(*_TEXT_KEY, "payload").agg(*aggregates))

    payloads = documents.select(_node_id(), sanitized_text()).toDF("node", "payload")

    def split_groups(nodes: DataFrame) -> DataFrame:
        return linkable_groups(
            nodes, payloads, similarity.shingle_words, similarity.threshold
        )

    candidate_groups = _find_candidate_groups(
        unique_texts, similarity, block_rows, split_groups
    )
    matcher = partial(_match_texts, similarity=similarity)
    leaders = cluster_within_groups(
        candidate_groups, payloads, matcher, block_rows, split_groups
    )

    unique_texts = save(with_cluster_leaders(unique_texts.drop("payload"), leaders))
    clusters = unique_texts.groupBy("leader").agg(
        F.min("doc_id").alias("class_id"), F.sum("n").alias("class_size")
    )
    duplicate_texts = Lookup(clusters.where("class_size > 1"), ["leader"]).join(
        unique_texts, "inner", ["node"]
    )
    cluster_by_text = Lookup(
        duplicate_texts.select(*_TEXT_KEY, "class_id", "class_size"), _TEXT_KEY
    )
    cluster_id = F.coalesce("class_id", "doc_id")
    return cluster_by_text.join(sketches.drop("payload"), identity=["node"]).select(
        "node",
        "doc_id",
        cluster_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        cluster_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _sketch_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    text = null_to_empty("text")
    keys = {
        "node": _node_id(),
        "text_hash": F.xxhash64(text),
        "n_bytes": F.octet_length(text),
    }
    schema = "doc_id bigint, node bigint, text_hash bigint, n_bytes int, payload binary"
    key_columns = (key.alias(name) for name, key in keys.items())
    return save(
        map_texts(
            documents, _sketch_batches, schema, *key_columns, similarity=similarity
        )
    )


def _find_candidate_groups(
    texts: DataFrame, similarity: SimilarityConfig, block_rows: int, splitter: Splitter
) -> DataFrame:
    """Assign a ``group`` to each ``node`` that has at least one candidate match."""
    band_width = similarity.band_slots
    band_starts = range(1, similarity.n_slots + 1, band_width)
    band_hashes = [
        F.xxhash64(F.lit(start), F.substring("payload", start, band_width))
        for start in band_starts
    ]
    buckets = texts.select(
        F.explode(F.array(band_hashes)).alias("group"),
        "node",
        F.lit(similarity.n_slots).alias("n_bytes"),
    )
    matcher = partial(_match_sketches, min_agreement=similarity.min_agreement)
    sketches = texts.select("node", "payload")
    leaders = cluster_within_groups(buckets, sketches, matcher, block_rows, splitter)
    candidates = leaders.join(texts.select("node", "n_bytes"), "inner", ["node"])
    return save(candidates.withColumnRenamed("leader", "group"))


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        multisets = build_shingle_multisets(batch["text"], similarity.shingle_words)
        sketches = (
            compute_signatures(multisets, similarity.n_slots)
            .astype(np.uint8)
            .reshape(-1)
        )
        payloads = to_binary_array(
            sketches, np.arange(len(batch) + 1) * similarity.n_slots
        )
        yield batch.drop_columns("text").append_column("payload", payloads)


def _match_sketches(
    payloads: pa.Array, _block_starts: np.ndarray, min_agreement: int
) -> Callable:
    sketches = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8).reshape(
        len(payloads), -1
    )
    return (
        lambda left, right: (sketches[left] == sketches[right]).sum(axis=1)
        >= min_agreement
    )


def _match_texts(
    payloads: pa.Array, block_starts: np.ndarray, similarity: SimilarityConfig
) -> Callable:
    multisets = build_shingle_multisets(payloads, similarity.shingle_words)
    sizes = multisets.total_weights()
    intersections = MultisetIntersections(multisets, block_starts)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = intersections.between(left, right)
        return overlap / (sizes[left] + sizes[right] - overlap) >= similarity.threshold

    return is_similar
