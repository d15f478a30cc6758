"""Handling texts inside tasks as Arrow arrays, a bounded number of bytes at a time."""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.llm.corpus import doc_id, null_to_empty

SLICE_BYTES = 1 << 20

# The package's code travels with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def sanitized_text() -> Column:
    """The ``text`` as Arrow needs it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def map_texts(
    documents: DataFrame,
    task: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    *more: Column,
    slice_bytes: int = SLICE_BYTES,
    **arguments,
) -> DataFrame:
    """The rows of ``task(slices, **arguments)``, given ``doc_id``, ``more`` and ``text``."""
    run = partial(task, **arguments)
    texts = documents.select(doc_id(), *more, sanitized_text())
    return texts.mapInArrow(
        lambda batches: run(slice_batches(batches, n_bytes=slice_bytes)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``n_bytes`` of ``column`` plus one whole value."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        cuts = [*np.flatnonzero(mark_run_starts(starts // n_bytes)), len(batch)]
        for first, end in zip(cuts, cuts[1:]):
            yield batch.slice(first, end - first)
            # Workers outlive their tasks, and Arrow would hold on to its largest need so far.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and wherever a column differs from the row before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between consecutive offsets, one row each."""
    bounds = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def splitmix64(values: np.ndarray, stream: int | np.ndarray = 0) -> np.ndarray:
    """Number ``stream`` of the SplitMix64 generator seeded with each unsigned 64-bit value."""
    state = values + np.multiply(np.uint64(stream + 1), np.uint64(0x9E3779B97F4A7C15))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(factor)
    return state ^ (state >> np.uint64(31))
