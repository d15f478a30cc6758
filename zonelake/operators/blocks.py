"""Apply NumPy functions inside Spark tasks, on a bounded number of rows at a time."""

import inspect
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from zonelake.operators.hot_keys import get_shuffle_parallelism


def map_blocks(
    df: DataFrame, func: Callable[..., pa.Table], schema: str, block_rows: int, **kwargs
) -> DataFrame:
    """Apply ``func(block, **kwargs)`` to consecutive blocks of each partition.

    Each block has ``block_rows`` rows. The last block of a partition also includes the remainder,
    so it can be up to twice as large. This bounds memory per task regardless of partition size.
    """
    _register_pickle_by_value(func)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            while len(table) >= 2 * block_rows:
                yield from func(table[:block_rows], **kwargs).to_batches()
                table = table[block_rows:]
            buffered = table.to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered), **kwargs).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[..., pa.Table], schema: str, **kwargs
) -> DataFrame:
    """Apply ``func(group, **kwargs)`` to each group. Groups must be bounded in size."""
    _register_pickle_by_value(func)
    partitioned_df = df.repartition(get_shuffle_parallelism(df.sparkSession), key)
    return partitioned_df.groupBy(key).applyInArrow(
        lambda group: func(group, **kwargs), schema
    )


def _register_pickle_by_value(func: Callable) -> None:
    """Pickle the function's module by value, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))
