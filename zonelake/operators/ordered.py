"""Skew-tolerant window functions: previous value, next value and running sum.

A standard window processes each group in a single task. Here, hot groups are range-partitioned into
slices at sampled boundaries. Each slice is windowed independently, and one summary row per slice
propagates state to the other slices. If there are no hot groups, a standard window is used.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from zonelake.operators.hot_keys import HITS, find_hot_keys
from zonelake.operators.lookup import join_null_safe, cross_join_single_row

SLICE = "_slice"

_BOUNDARIES = "_cuts"
_IS_HOT = "_is_hot"


class Scan(NamedTuple):
    """A window function in a form that can be computed slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(value: Column) -> Scan:
    """Return a scan for the last non-null value in the preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows(window)
        ),
        summary=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """Return a scan for the next row's value (null for the last row). Values must be non-null."""
    return Scan(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summary=F.min_by,
        combine=F.coalesce,
    )


def sum_before(value: Column) -> Scan:
    """Return a scan for the running sum of the preceding rows (0 for the first row)."""
    return Scan(
        value,
        over=lambda column, window: F.zeroifnull(
            F.sum(column).over(_preceding_rows(window))
        ),
        summary=lambda column, _: F.sum(column),
        combine=lambda local_sum, offset: local_sum + F.zeroifnull(offset),
    )


class OrderedGroups:
    """Window partitions of ``df`` by ``keys``, sorted ascending by the ``order_by`` columns.

    With no keys, all rows form one group. An instance can be reused for any DataFrame with the same
    key and ordering columns, such as a filtered copy.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self._place = F.struct(*order_by)
        boundaries = F.sort_array(F.collect_set(self._place)).alias(_BOUNDARIES)
        self._hot = find_hot_keys(df, keys, [*keys, *order_by], boundaries)

    def slices(self, df: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return ``df``, with slice ids if needed, and a window over each slice of a group."""
        if self._hot is None:
            return df, Window.partitionBy(*self._keys).orderBy(*self._order)
        return self._sliced(df), Window.partitionBy(*self._keys, SLICE).orderBy(
            *self._order
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan over whole groups. Sort keys must be unique within a group."""
        return self._scanned(df, scans, summarized=df)

    def carry_forward(
        self, df: DataFrame, input_col: str, output_col: str
    ) -> DataFrame:
        """Add the :func:`previous_value` of a sparse column, reading its null rows only once."""
        non_null_df = df.where(F.isnotnull(input_col))
        if self._hot is not None:
            # Add a placeholder row per boundary so that slices with no values still get a summary.
            boundaries = self._hot.table.select(*self._keys, F.inline(_BOUNDARIES))
            non_null_df = non_null_df.unionByName(boundaries, allowMissingColumns=True)
        return self._scanned(
            df, {output_col: previous_value(F.col(input_col))}, summarized=non_null_df
        )

    def _scanned(
        self, df: DataFrame, scans: dict[str, Scan], summarized: DataFrame
    ) -> DataFrame:
        sliced_df, window = self.slices(df)
        if self._hot is None:
            return df.withColumns(
                {name: scan.over(scan.value, window) for name, scan in scans.items()}
            )
        results = [
            scan.combine(
                scan.over(scan.value, window), F.col(f"_carried_{name}")
            ).alias(name)
            for name, scan in scans.items()
        ]
        # Safe to broadcast: one row per slice of a hot group, so at most about one per sampled row.
        carry_df = F.broadcast(self._carried(self._sliced(summarized), scans))
        joined_df = join_null_safe(sliced_df, carry_df, [*self._keys, SLICE], "left")
        return joined_df.select(*df.columns, *results)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice id by binary search over its group's boundaries."""
        boundaries = self._hot.table.drop(HITS)
        if self._keys:
            df = join_null_safe(df, F.broadcast(boundaries), self._keys, "left")
        else:
            df = cross_join_single_row(df, boundaries)
        df = df.withColumns({SLICE: F.lit(0), _IS_HOT: F.col(_BOUNDARIES).isNotNull()})
        for bit in reversed(range(self._hot.most_hits.bit_length())):
            in_upper_half = (
                F.get(_BOUNDARIES, F.col(SLICE) + (2**bit - 1)) <= self._place
            )
            df = df.withColumn(
                SLICE, F.col(SLICE) + F.when(in_upper_half, 2**bit).otherwise(0)
            )
        return df.drop(_BOUNDARIES)

    def _carried(self, sliced_df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry-in values by running the scans over per-slice summaries."""
        window = Window.partitionBy(*self._keys).orderBy(SLICE)
        carry_exprs = [
            scan.over(scan.summary(scan.value, self._place), window).alias(
                f"_carried_{name}"
            )
            for name, scan in scans.items()
        ]
        return sliced_df.where(_IS_HOT).groupBy(*self._keys, SLICE).agg(*carry_exprs)


def add_row_index(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global zero-based row index ordered by ``order_by``. Materialize ``df`` beforehand."""
    return OrderedGroups(df, [], order_by).scan(
        df, **{output_col: sum_before(F.lit(1))}
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    event_id_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``versions`` must have one row per key and time. Both inputs are unioned into one timeline and
    versions are forward-filled, so an event never matches more than one version.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, time_col)]
    version_structs = versions.select(
        *keys, time_col, F.struct(*value_cols).alias("_version")
    )
    # Versions have a null event id and nulls sort first, so they precede events at the same time.
    timeline = events.unionByName(version_structs, allowMissingColumns=True)
    groups = OrderedGroups(timeline, keys, [time_col, event_id_col])
    filled_df = groups.carry_forward(timeline, "_version", "_in_force")
    return filled_df.where(F.col("_version").isNull()).select(
        *events.columns, "_in_force.*"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
