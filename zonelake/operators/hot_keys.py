"""Skew detection: find hot keys, which have too many rows for a single task.

Key frequencies are estimated from a small sample unless exact counts are available. This affects
only how work is distributed: operators return the same rows whichever keys are classified as hot.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.workspace import checkpoint, materialize_with_metric

HITS = "_hits"

SAMPLES_PER_TASK = 16
MAX_SAMPLES = 100_000
# A key is hot once it has about a quarter of the average number of rows per task.
MIN_HITS = SAMPLES_PER_TASK // 4

_N_ROWS = "_n_rows"
_KEY_SET = "_key_set"


class HotKeys(NamedTuple):
    """One row per hot key. Built from at most ``MAX_SAMPLES`` rows, so it is safe to broadcast."""

    table: DataFrame
    most_hits: int


class KeyCounts:
    """Row counts and additional ``aggregates`` for several grouping sets.

    All grouping sets are computed in a single scan on first access.
    """

    def __init__(
        self, df: DataFrame, key_sets: Sequence[Sequence[str]], *aggregates: Column
    ):
        self._columns = list(dict.fromkeys(name for keys in key_sets for name in keys))
        self._counts = df.groupingSets(key_sets, *self._columns).agg(
            F.grouping_id().alias(_KEY_SET), row_count().alias(_N_ROWS), *aggregates
        )

    def by(self, keys: Sequence[str]) -> DataFrame:
        """Return one row per value of ``keys``, including null. ``keys`` must be a grouping set."""
        # grouping_id sets a bit for each excluded column; the last column is the lowest bit.
        bits = (
            1 << i for i, name in enumerate(reversed(self._columns)) if name not in keys
        )
        return self._stored.where(F.col(_KEY_SET) == sum(bits))

    @cached_property
    def _stored(self) -> DataFrame:
        return checkpoint(self._counts)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    *aggregates: Column,
    counts: KeyCounts | None = None,
) -> HotKeys | None:
    """Return hot keys with the count and ``aggregates`` of their sampled rows, or None if none.

    Rows are sampled by hashing the ``identity`` columns, which should uniquely identify them. The
    result is checkpointed so that all consumers, including retried tasks, see the same keys.

    If ``counts`` is provided for the keys, ``df`` is not scanned and ``aggregates`` are ignored.
    """
    sample_size = min(
        SAMPLES_PER_TASK * get_shuffle_parallelism(df.sparkSession), MAX_SAMPLES // 2
    )
    if counts is None:
        stride = df.count() // sample_size + 1
        is_sampled = F.pmod(F.xxhash64(*identity, F.lit("sample")), F.lit(stride)) == 0
        sample_df = df.where(is_sampled).limit(MAX_SAMPLES)
        hits = sample_df.groupBy(*keys).agg(row_count().alias(HITS), *aggregates)
    else:
        counts_df = counts.by(keys)
        stride = (
            counts_df.agg(F.zeroifnull(F.sum(_N_ROWS))).first()[0] // sample_size + 1
        )
        hits = counts_df.select(*keys, F.ceil(F.col(_N_ROWS) / stride).alias(HITS))
    table, max_hits = materialize_with_metric(
        checkpoint, hits.where(F.col(HITS) >= MIN_HITS), F.max(HITS)
    )
    return HotKeys(table, max_hits) if max_hits else None
