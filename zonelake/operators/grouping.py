"""Aggregation of wide rows by high-cardinality keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.operators.hot_keys import find_hot_keys, get_shuffle_parallelism
from zonelake.operators.lookup import join_null_safe

ROWS_PER_TASK = 250_000


def aggregate_many_groups(
    df: DataFrame, keys: Sequence[str], identity: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``df.groupBy(*keys).agg(*aggregates)`` with up to about ``ROWS_PER_TASK`` groups per task.

    With nearly unique keys, map-side aggregation would hold a task's entire input in memory and
    barely reduce the shuffle, so it is used only for hot keys. Other rows are first repartitioned
    by key into as many partitions as needed.

    ``identity`` lists columns that uniquely identify rows. ``df`` is counted and sampled first, so
    materialize it beforehand if it is expensive to compute.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    n_rows = df.count()
    if n_rows <= ROWS_PER_TASK:
        return aggregate(df)
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), get_shuffle_parallelism(df.sparkSession)
    )
    hot_keys = find_hot_keys(df, keys, identity)
    if hot_keys is None:
        return aggregate(df.repartition(n_partitions, *keys))
    hot_df, non_hot_df = (
        join_null_safe(df, F.broadcast(hot_keys.table), keys, how)
        for how in ("semi", "anti")
    )
    return aggregate(non_hot_df.repartition(n_partitions, *keys)).union(
        aggregate(hot_df)
    )
