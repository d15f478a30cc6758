"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, including null keys.

    Uses an aggregation instead of a window, so each task reduces its input to one row per key
    before the shuffle. With a single ordering column and no string values, it also avoids a sort.
    """
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    aggregates = [
        F.max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates).select(df.columns)
