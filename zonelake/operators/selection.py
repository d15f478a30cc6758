"""Exact medians and other order statistics of groups too large to sort in one task.

The input is scanned twice. The first pass builds a per-group histogram to find the bucket (band)
containing the target rank. The second materializes that bucket's rows. Buckets that are still too
large are subdivided using only the materialized rows. Only aggregated counts are shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.lookup import Lookup, cross_join_single_row
from zonelake.workspace import materialize_with_metric, save

NUM_BANDS = 16_384
# The value range is unknown in the first pass, so bucket widths grow geometrically by this factor.
FIRST_BAND_GROWTH = 1.05


def quantile_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return a function computing ``ceil(n * numerator / denominator)`` in integer arithmetic."""
    return lambda n: F.call_function(
        "div", n * numerator + (denominator - 1), F.lit(denominator)
    )


@dataclass(frozen=True)
class OrderStatistic:
    """Computes each group's ``cutoff``: the ``value`` at 1-based ascending rank ``rank(n_rows)``.

    Rows are grouped by ``keys``, including null keys; empty ``keys`` means one global group. Values
    must be finite and non-null. ``identity`` lists the columns that identify a row (default: all).
    """

    keys: Sequence[str]
    value: str
    rank: Callable[[Column], Column]
    identity: Sequence[str] | None = None
    bands: int = NUM_BANDS
    first_band_growth: float = FIRST_BAND_GROWTH

    def of(self, df: DataFrame) -> DataFrame:
        """Return one row per group with its ``n_rows`` and ``cutoff``."""
        return self._search(df, also_keep=F.lit(False))[0]

    def filter(
        self, df: DataFrame, predicate: Callable[[Column, Column], Column]
    ) -> DataFrame:
        """Return rows satisfying ``predicate(value, cutoff)``, adding ``n_rows`` and ``cutoff``.

        ``predicate`` must be a comparison that is monotonic in the cutoff. This lets the second
        pass materialize every candidate row, avoiding a third scan.
        """
        value = F.col(self.value)
        may_qualify = predicate(value, F.col("_low")) | predicate(value, F.col("_high"))
        cutoffs, candidates = self._search(df, may_qualify)
        filtered = self._joined(candidates, cutoffs).where(
            predicate(value, F.col("cutoff"))
        )
        return filtered.select(*df.columns, "n_rows", "cutoff")

    def _search(self, df: DataFrame, also_keep: Column) -> tuple[DataFrame, DataFrame]:
        """Return the cutoffs and the candidate rows materialized by the second pass."""
        value = F.col(self.value)
        low = F.col("_low")
        high = F.col("_high")
        in_bucket = value.between(low, high)
        is_large = (F.col("_size") > self.bands) & (
            low.cast("double") < high.cast("double")
        )

        def materialize_candidates(
            rows: DataFrame, bucket: Column, condition: Column
        ) -> tuple[DataFrame, bool]:
            with_bounds = self._joined(
                rows.select(df.columns), self._band_at_rank(rows, bucket)
            )
            return materialize_with_metric(
                save, with_bounds.where(condition), F.bool_or(is_large)
            )

        magnitude = F.log(self.first_band_growth, 1 + F.abs(value.cast("double")))
        initial_df = df.withColumns(
            {"n_rows": F.lit(None).cast("long"), "_below": F.lit(0)}
        )
        candidates, has_large_bucket = materialize_candidates(
            initial_df, F.floor(F.signum(value) * magnitude), in_bucket | also_keep
        )
        rows = candidates.where(in_bucket)
        while has_large_bucket:
            rows, has_large_bucket = materialize_candidates(
                rows, F.width_bucket(value, low, high, self.bands), in_bucket
            )
        cutoffs = self._band_at_rank(rows, value).select(
            *self.keys, "n_rows", low.alias("cutoff")
        )
        return cutoffs, candidates.select(df.columns)

    def _band_at_rank(self, df: DataFrame, bucket: Column) -> DataFrame:
        """Return each group's target-rank bucket with its size, bounds and preceding row count."""
        group_window = Window.partitionBy(*self.keys)
        size, n_below = F.col("_size"), F.col("_below")
        return (
            df.groupBy(*self.keys, "n_rows", "_below", bucket.alias("_band"))
            .agg(
                row_count().alias("_size"),
                F.min(self.value).alias("_low"),
                F.max(self.value).alias("_high"),
            )
            .withColumn(
                "_below",
                n_below + F.sum(size).over(group_window.orderBy("_band")) - size,
            )
            .withColumn("n_rows", F.coalesce("n_rows", F.sum(size).over(group_window)))
            .where(self.rank(F.col("n_rows")).between(n_below + 1, n_below + size))
            .drop("_band")
        )

    def _joined(self, df: DataFrame, group_stats: DataFrame) -> DataFrame:
        if not self.keys:
            return cross_join_single_row(df, group_stats)
        return Lookup(group_stats, self.keys, null_safe=True).join(
            df, "inner", self.identity
        )
