"""Item pair co-occurrence counts, equivalent to multiplying a sparse matrix by its transpose.

Pair generation is quadratic in basket size. Three optimizations limit the cost while keeping the
counts exact:

* Items below the minimum support are pruned first.
* The largest baskets, too few to reach the minimum support on their own, are excluded from pair
  generation. A per-item bitmask records membership in them and completes the counts of pairs
  found in other baskets.
* Other large baskets are split into tiles and distributed across tasks. Each task pre-aggregates
  its tiles, so only partial pair counts are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.operators.hot_keys import get_shuffle_parallelism
from zonelake.operators.lookup import Lookup

TILE_ITEMS = 256
MASK_BITS = 63


def find_frequent_pairs(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    *,
    tile_items: int = TILE_ITEMS,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_support`` baskets.

    ``df`` must contain distinct, non-null (basket, item) rows and is scanned several times.
    ``n_both`` is the pair's basket count; ``n_a`` and ``n_b`` are the per-item basket counts.
    """
    if min_support < 1:
        raise ValueError(f"a pair needs at least one basket, not {min_support}")
    sizes = df.groupBy(basket_col).agg(
        F.ceil(row_count() / tile_items).alias("n_strips")
    )
    large_baskets = Lookup(sizes.where("n_strips > 1"), [basket_col])
    by_size = large_baskets.table.orderBy(F.desc("n_strips"), basket_col)
    largest_ids = [
        row[basket_col] for row in by_size.take(min(min_support - 1, MASK_BITS))
    ]

    frequent_items = Lookup(
        df.groupBy(item_col)
        .agg(
            row_count().alias("n"),
            F.bit_or(_basket_bit(basket_col, largest_ids)).alias("mask"),
        )
        .where(F.col("n") >= min_support)
        .withColumn("code", F.monotonically_increasing_id()),
        [item_col],
    )
    encoded_df = frequent_items.join(
        df.where(~F.col(basket_col).isin(largest_ids)), "inner"
    ).select(basket_col, "code")
    counts = _count_pairs(_build_tiles(large_baskets.join(encoded_df), basket_col))

    item_stats = frequent_items.table.select("code", F.struct(item_col, "n", "mask"))
    for side in ("x", "y"):
        counts = counts.join(item_stats.toDF(f"{side}_code", side), f"{side}_code")
    a, b = F.least("x", "y"), F.greatest("x", "y")
    n_both = F.col("n_tiled") + F.bit_count(F.col("x.mask").bitwiseAND(F.col("y.mask")))
    return (
        counts.where(n_both >= min_support)
        .select(a[item_col], b[item_col], n_both, a["n"], b["n"])
        .toDF("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def _basket_bit(basket_col: str, basket_ids: list) -> Column:
    """Return a unique bit for each basket in ``basket_ids``, and 0 for all other baskets."""
    bits = (
        F.when(F.col(basket_col) == basket, 1 << i)
        for i, basket in enumerate(basket_ids)
    )
    return F.coalesce(*bits, F.lit(0)).cast("long")


def _build_tiles(df: DataFrame, basket_col: str) -> DataFrame:
    """Hash each basket's items into strips and return one row per basket and pair of strips.

    ``xs`` and ``ys`` hold the item codes of the two strips. When a strip is paired with itself,
    ``is_diagonal`` is true and only ``xs`` is populated.
    """
    n_strips = F.coalesce("n_strips", F.lit(1))
    strip = F.pmod(F.xxhash64("code"), n_strips)
    partner_strip = F.col("partner")
    tiled_df = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_strips - 1))
    ).select(
        basket_col,
        "code",
        F.least(strip, partner_strip).alias("first"),
        F.greatest(strip, partner_strip).alias("second"),
        (strip <= partner_strip).alias("in_first"),
    )
    tile_keys = (basket_col, "first", "second")
    # Tiles are small but expensive to process, so fix the partition count to stop AQE coalescing.
    return (
        tiled_df.repartition(get_shuffle_parallelism(df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            (F.col("first") == F.col("second")).alias("is_diagonal"),
            F.collect_list(F.when(F.col("in_first"), F.col("code"))).alias("xs"),
            F.collect_list(F.when(~F.col("in_first"), F.col("code"))).alias("ys"),
        )
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    remaining_xs = F.slice("xs", F.col("position") + 2, F.size("xs"))
    partner_codes = F.when(F.col("is_diagonal"), remaining_xs).otherwise(F.col("ys"))
    return (
        tiles.select("*", F.posexplode("xs").alias("position", "one"))
        .select("one", F.explode(partner_codes).alias("other"))
        .groupBy(F.least("one", "other"), F.greatest("one", "other"))
        .count()
        .toDF("x_code", "y_code", "n_tiled")
    )
