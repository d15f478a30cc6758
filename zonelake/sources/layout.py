"""Repartitioning helpers that control output file layout.

Rows stay in key order where possible, so each file covers a narrow id range and later reads can
skip files using their min/max statistics.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.tables import DATE_COLUMNS

TARGET_FILES = 20
# Files tolerated per Spark partition, beyond each day's target, before a shuffle is worthwhile.
FILES_PER_PARTITION = 2
# Maximum rows for one task to sort. Range boundaries are sampled, so target a somewhat lower size.
MAX_SORTED_ROWS = 1_000_000
RANGE_FILL_FACTOR = 0.75

_POSITION = "_place"


def get_num_partitions(df: DataFrame) -> int:
    """Return the number of Spark partitions. This executes any shuffles in the plan."""
    return df.rdd.getNumPartitions()


def repartition_to_file_count(
    files: int, df: DataFrame, key: Sequence[str], regroup: bool
) -> DataFrame:
    """Repartition to one partition per file. Some may still be empty, such as after a filter."""
    if not regroup and get_num_partitions(df) >= files:
        return df.coalesce(files)
    return df.repartitionByRange(files, *key) if key else df.repartition(files)


def repartition_evenly(
    files: int, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Range-partition stored rows evenly, using row position to break ties between duplicates."""
    indexed_df = stored_df.withColumn(_POSITION, F.monotonically_increasing_id())
    return indexed_df.repartitionByRange(files, *key, _POSITION).drop(_POSITION)


def repartition_for_sort(
    df: DataFrame, sort_columns: Sequence[str]
) -> DataFrame | None:
    """Range-partition so each task can sort in memory, or return None if all partitions fit.

    Scans are split by compressed size, a poor proxy for row count, so rows are counted per
    partition. Ties in ``sort_columns`` are broken by a hash that is stable across task retries.
    """
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (max_partition_rows or 0) <= MAX_SORTED_ROWS:
        return None
    n_partitions = math.ceil(n_rows / (RANGE_FILL_FACTOR * MAX_SORTED_ROWS))
    return df.repartitionByRange(n_partitions, *sort_columns, F.xxhash64(*df.columns))


def is_scattered_by_day(df: DataFrame) -> bool:
    """Return whether a date-partitioned write without a shuffle would create many small files."""
    n_partitions = get_num_partitions(df)
    if n_partitions <= TARGET_FILES:
        return False
    files_df = df.select(F.spark_partition_id(), *DATE_COLUMNS).distinct()
    excess_df = (
        files_df.groupBy(*DATE_COLUMNS)
        .count()
        .agg(F.sum(F.col("count") - TARGET_FILES))
    )
    return (excess_df.first()[0] or 0) > FILES_PER_PARTITION * n_partitions
