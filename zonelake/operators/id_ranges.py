"""Range predicates that limit a table scan to the ranges containing a set of ids."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 16

IdBounds = tuple[int | None, int | None]


def id_bounds(ids: str | Column) -> Column:
    """Aggregate ids into a (min, max) struct. Both fields are null if there are no ids."""
    return F.struct(F.min(ids), F.max(ids))


class IdRanges:
    """A small set of ranges covering the bigint column ``name`` of ``ids``, skipping large gaps.

    If ``until`` is set, each row represents the inclusive range from ``name`` to that column.
    ``ids`` is scanned twice, or once if ``span`` was precomputed with :func:`id_bounds`.
    """

    def __init__(
        self,
        ids: DataFrame,
        name: str,
        until: str | None = None,
        *,
        span: IdBounds | None = None
    ):
        bounds = F.min(name), F.max(until or name)
        min_id, max_id = span or ids.agg(*bounds).first()
        self.ranges: list[tuple[int, int]] = []
        if min_id is None:
            return
        shift_bits = ((max_id - min_id) // MAX_RANGES).bit_length()
        bucket_bounds = (
            ids.dropna(subset=name).groupBy(F.shiftright(name, shift_bits)).agg(*bounds)
        )
        for _, start, end in sorted(bucket_bounds.collect()):
            if self.ranges and start - self.ranges[-1][1] <= 2**shift_bits // 4:
                start, previous_end = self.ranges.pop()
                end = max(end, previous_end)
            self.ranges.append((start, end))

    def cover(self, name: str) -> Column:
        """Return a range predicate that allows index scans and Parquet row group pruning."""
        predicates = (F.col(name).between(start, end) for start, end in self.ranges)
        return reduce(operator.or_, predicates, F.lit(False))
