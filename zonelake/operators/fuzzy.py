"""Exact Levenshtein distance joins that use blocking to avoid a cross join.

Strings are compared only within a bucket, with a limit on candidate pairs per bucket. Initial
buckets are based on length. Oversized buckets are split using the pigeonhole principle: if a string
is divided into ``max_distance + 1`` segments, at least one is unchanged by the edits and stays near
its original position (Li, Deng, Wang and Feng, "Pass-Join"). If many strings also share that
segment, such as a common first name at one hospital, the remaining characters are segmented again.
No matches are lost.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.hot_keys import get_shuffle_parallelism
from zonelake.operators.lookup import Lookup
from zonelake.workspace import checkpoint, save

MAX_BUCKET_PAIRS = 16_384


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    text_col: str,
    max_distance: int,
    *,
    block: Sequence[str] = (),
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Join rows with equal ``block`` columns and ``text_col`` within ``max_distance`` edits.

    Each input is scanned twice and must have no nulls in ``text_col`` or ``block``. Returns the
    matched rows as structs ``left`` and ``right``, with their ``distance``. Strings are
    deduplicated for the search.
    """
    key = _match_key(text_col, block)
    key_counts = _count_distinct_keys(
        left.select(key, F.lit(True)).union(right.select(key, F.lit(False)))
    )
    pairs = _find_similar_texts(
        _entries(key_counts, max_distance), max_distance, max_bucket_pairs
    )
    return _expand_to_row_pairs(
        pairs, left, right, key_counts, key, block, max_bucket_pairs
    )


def fuzzy_self_join(
    df: DataFrame,
    id_col: str,
    text_col: str,
    max_distance: int,
    *,
    block: Sequence[str] = (),
    max_bucket_pairs: int = MAX_BUCKET_PAIRS,
) -> DataFrame:
    """Join ``df`` to itself as in :func:`fuzzy_join`, returning each unordered pair once.

    ``id_col`` must uniquely identify rows. The search runs in one direction only, from the longer
    string to the shorter.
    """
    key = _match_key(text_col, block)
    key_counts = _count_distinct_keys(df.select(key, F.explode(F.lit([True, False]))))
    left_text, right_text = (F.col(f"{side}_key.text") for side in ("left", "right"))
    is_forward = (F.length(left_text) > F.length(right_text)) | (left_text > right_text)
    entries = _entries(key_counts, max_distance).where("gap >= 0")
    fuzzy_matches = _find_similar_texts(
        entries, max_distance, max_bucket_pairs, only=is_forward
    )
    exact_matches = key_counts.where("is_left AND n_rows > 1").select(
        "key", "key", F.lit(0)
    )
    pairs = _expand_to_row_pairs(
        fuzzy_matches.union(exact_matches),
        df,
        df,
        key_counts,
        key,
        block,
        max_bucket_pairs,
    )
    return pairs.where(
        (F.col("distance") > 0) | (F.col("left")[id_col] < F.col("right")[id_col])
    )


def _match_key(text_col: str, block: Sequence[str]) -> Column:
    return F.struct(
        F.xxhash64(F.lit(0), *block).alias("block"), F.col(text_col).alias("text")
    )


def _count_distinct_keys(df: DataFrame) -> DataFrame:
    """Return the row count for each distinct key on each side of the join."""
    counts = (
        df.toDF("key", "is_left")
        .groupBy("key", "is_left")
        .agg(row_count().alias("n_rows"))
    )
    return checkpoint(
        counts.repartition(get_shuffle_parallelism(df.sparkSession), "key")
    )


def _expand_to_row_pairs(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    key: Column,
    block: Sequence[str],
    max_tile_pairs: int,
) -> DataFrame:
    """Join matched key pairs back to their source rows.

    Rows with a hot key are salted into tiles to distribute pair generation across tasks.
    """
    n_partitions = get_shuffle_parallelism(pairs.sparkSession)
    n_tiles = F.least(
        F.ceil(F.max("n_rows") / math.sqrt(max_tile_pairs)), F.lit(4 * n_partitions)
    )
    hot_keys = Lookup(
        key_counts.groupBy("key").agg(n_tiles.alias("n_tiles")).where("n_tiles > 1"),
        ["key"],
    )
    for side, df in (("left", left), ("right", right)):
        keyed_df = df.select(key, F.struct(*df.columns)).toDF("key", side)
        pairs = pairs.withColumnRenamed(f"{side}_key", "key")
        join_keys = ["key"]
        if not hot_keys.is_empty:
            n_salts = F.coalesce("n_tiles", F.lit(1))
            join_keys = ["key", "tile"]
            keyed_df = hot_keys.join(keyed_df).withColumn(
                "tile", F.pmod(F.xxhash64(side), n_salts)
            )
            pairs = hot_keys.join(pairs).withColumn(
                "tile", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
            # Few rows produce many pairs, so fix the partition count to stop AQE coalescing.
            keyed_df = keyed_df.hint("merge")
            pairs = pairs.repartition(n_partitions, *join_keys)
        pairs = pairs.join(keyed_df, join_keys).drop(*join_keys, "n_tiles")
    for name in block:
        # The search matched blocking columns by hash, so compare values to rule out collisions.
        pairs = pairs.where(F.col("left")[name] == F.col("right")[name])
    return pairs.select("left", "right", "distance")


def _find_similar_texts(
    entries: DataFrame,
    max_distance: int,
    max_bucket_pairs: int,
    only: Column | None = None,
) -> DataFrame:
    """Return distinct (``left_key``, ``right_key``, ``distance``) rows within ``max_distance``."""
    finalized_dfs = []
    while True:
        oversized = Lookup(
            _find_oversized_buckets(entries, max_distance, max_bucket_pairs), ["bucket"]
        )
        if oversized.is_empty:
            break
        finalized_dfs.append(oversized.join(entries, "anti"))
        entries = save(
            _bucket_by_segment(oversized.join(entries, "semi"), max_distance).distinct()
        )

    buckets = reduce(DataFrame.unionByName, finalized_dfs, entries)
    left = buckets.where("is_left").selectExpr("bucket", "key AS left_key")
    right = buckets.where("NOT is_left").selectExpr("bucket", "key AS right_key")
    distance = F.levenshtein("left_key.text", "right_key.text", max_distance)
    return (
        left.join(right.hint("merge"), "bucket")
        .where(F.lit(True) if only is None else only)
        .select("left_key", "right_key", distance.alias("distance"))
        .where("distance >= 0")
        .distinct()
    )


def _entries(df: DataFrame, max_distance: int) -> DataFrame:
    """Bucket strings by length, with one entry per string and allowed ``gap``.

    ``gap`` is the string's length minus the length of a candidate right-side string.
    """
    length = F.length("key.text")
    max_gap = F.when(F.col("is_left"), max_distance).otherwise(0)
    return df.withColumn(
        "gap", F.explode(F.sequence(-max_gap, F.least(max_gap, length)))
    ).select(
        F.xxhash64("key.block", length - F.col("gap")).alias("bucket"),
        "is_left",
        "gap",
        F.col("key.text").alias("rest"),
        "key",
    )


def _bucket_by_segment(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split buckets by removing each segment from ``rest`` and hashing it into the bucket key.

    Segment boundaries come from the right-side string. A left-side string emits an entry for every
    feasible shift, assuming at most ``segment`` edits occur before the segment and the rest after.
    """
    rest = F.col("rest")
    gap = F.col("gap")
    segment = F.col("segment")
    segment_shifts = [
        F.struct(F.lit(index).alias("segment"), F.lit(shift).alias("shift"))
        for index in range(max_distance + 1)
        for shift in range(-index, index + 1)
    ]

    def segment_offset(index: Column) -> Column:
        return F.floor((F.length(rest) - gap) * index / (max_distance + 1)).cast("int")

    start, end = F.col("start"), F.col("end")
    return (
        entries.select("*", F.inline(F.array(*segment_shifts)))
        .where("is_left OR shift = 0")
        .where(F.abs(gap - F.col("shift")) <= max_distance - segment)
        .withColumns(
            {
                "start": segment_offset(segment) + F.col("shift"),
                "end": segment_offset(segment + 1) + F.col("shift"),
            }
        )
        .where((start >= 0) & (end <= F.length(rest)))
        .select(
            F.xxhash64("bucket", segment, F.substr(rest, start + 1, end - start)).alias(
                "bucket"
            ),
            "is_left",
            "gap",
            F.concat(F.left(rest, start), F.substr(rest, end + 1)).alias("rest"),
            "key",
        )
    )


def _find_oversized_buckets(
    entries: DataFrame, max_distance: int, max_pairs: int
) -> DataFrame:
    """Return buckets that exceed ``max_pairs`` and whose ``rest`` is long enough to split again."""
    n_left = F.count_if("is_left").cast("double")
    return (
        entries.where(F.length("rest") - F.col("gap") > max_distance)
        .groupBy("bucket")
        .agg((n_left * F.count_if(~F.col("is_left"))).alias("n_pairs"))
        .where(F.col("n_pairs") > max_pairs)
        .select("bucket")
    )
