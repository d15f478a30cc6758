"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by prefix hash, and only those that collide on both are hashed in
full. The cheap keys are used only to rule out duplicates; texts reported as duplicates always have
the same full-text SHA-256 digest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.corpus import doc_id, null_to_empty, pack_row
from zonelake.operators.key_filter import BloomFilter
from zonelake.operators.lookup import Lookup
from zonelake.workspace import save

PREFIX_CHARS = 256


def find_exact_duplicates(
    documents: DataFrame, *, carry: Sequence[str] = (), prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``carry`` for each input row.

    Texts of any length are compared without normalization, with null treated as empty. The largest
    id in each duplicate group is kept; a null id is kept only if the group has no other. Repeated
    rows each count towards the group size and get the same result. Other columns are ignored unless
    listed in ``carry``. Empty input produces empty output.
    """
    rows = documents.select(
        doc_id(),
        null_to_empty("text").alias("text"),
        F.struct("doc_id", *carry).alias("carried"),
    )
    flagged = _build_candidate_filter(rows, prefix_chars).mark(
        rows, _prefix_fingerprint(prefix_chars), "contested"
    )
    digest = F.when(F.col("contested"), _digest()).alias("digest")
    digests = save(flagged.select("doc_id", "carried", digest))

    candidates = digests.where(F.isnotnull("digest"))
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), row_count().alias("group_size")
    )
    singleton_columns = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
    }
    labelled = Lookup(groups, ["digest"]).join(candidates, "inner", identity=["doc_id"])
    return labelled.unionByName(
        digests.where(F.isnull("digest")).withColumns(singleton_columns)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(
    documents: DataFrame, *, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all columns regardless of their names.

    The retained row is the one :func:`find_exact_duplicates` marks as kept. Ties on text and id are
    broken by the other columns, and identical rows collapse to one. Unique texts are not shuffled.
    """
    candidates, unique = _build_candidate_filter(documents, prefix_chars).split(
        documents, _prefix_fingerprint(prefix_chars)
    )
    rows = candidates.select(pack_row(), doc_id(), _digest().alias("digest"))
    sort_key = F.struct("doc_id", F.xxhash64(F.col("row").cast("string")))
    deduplicated = rows.groupBy("digest").agg(F.max_by("row", sort_key).alias("row"))
    return unique.union(deduplicated.select("row.*"))


def _build_candidate_filter(documents: DataFrame, prefix_chars: int) -> BloomFilter:
    """Build a Bloom filter of the (length, prefix hash) fingerprints that occur more than once."""
    fingerprints = save(
        documents.select(*_prefix_fingerprint(prefix_chars)).toDF("length", "start")
    )
    same_length, _ = _build_duplicate_key_filter(fingerprints, ["length"]).split(
        fingerprints, ["length"]
    )
    return _build_duplicate_key_filter(same_length, ["length", "start"])


def _build_duplicate_key_filter(df: DataFrame, key_cols: Sequence[str]) -> BloomFilter:
    return BloomFilter(
        df.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    )


def _prefix_fingerprint(prefix_chars: int) -> list[Column]:
    text = null_to_empty("text")
    return [F.octet_length(text), F.xxhash64(F.substring(text, 1, prefix_chars))]


def _digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))
