"""Estimate the cost of a claim row from its product and volume.

The model is a log-log fixed-effects regression: a row's cost is its product's baseline cost,
adjusted for how far its claim count and days of supply deviate from the product's means. It is
fitted from per-product sufficient statistics, aggregated in one pass over the training rows. An
unseen product falls back to the baseline of its generic name, then to the global mean. A row
missing one volume measure is adjusted using only the other.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonelake.functions import folded
from zonelake.models.split import TRAIN, split
from zonelake.operators.lookup import Lookup
from zonelake.workspace import checkpoint

MEASURES = {"claims": "tot_clms", "days": "tot_day_suply", "cost": "tot_drug_cst"}
VOLUMES = ("claims", "days")
# L2 penalty that keeps the slopes near zero when the volumes have little variance.
RIDGE = 1.0
# The minimum and maximum cost that the source can represent.
COST_RANGE = (0.01, 1e16)

_MEASURE_PAIRS = list(combinations_with_replacement(MEASURES, 2))


def estimate_costs(raw_claims: DataFrame) -> DataFrame:
    """Return each row's id, actual cost, ``split`` and ``predicted_cost``.

    The prediction is null only if there are no training rows.
    """
    claims_df = raw_claims.select(
        "id",
        "tot_drug_cst",
        split(F.col("tot_drug_cst") > 0, "prscrbr_npi").alias("split"),
        F.coalesce(folded("brnd_name"), F.lit("")).alias("brand"),
        F.coalesce(folded("gnrc_name"), F.lit("")).alias("generic"),
        # The log of a non-positive value is null, so such values are treated as missing.
        *(
            F.log(F.col(source_col).cast("double")).alias(name)
            for name, source_col in MEASURES.items()
        ),
    )
    stats_df = checkpoint(_aggregate_product_stats(claims_df))
    global_stats = stats_df.agg(
        _mean_measures().alias("typical"),
        *(_within_product_scatter(a, b) for a, b in _MEASURE_PAIRS),
    ).first()

    claims_df = Lookup(
        _compute_product_baselines(stats_df, global_stats), ["brand", "generic"]
    ).join(claims_df, identity=["id"])
    volume_subsets = [VOLUMES, *((volume,) for volume in VOLUMES)]
    adjustment = F.coalesce(
        *(_volume_adjustment(global_stats, volumes) for volumes in volume_subsets),
        F.lit(0.0),
    )
    estimate = F.exp(F.col("typical.cost") + adjustment)
    min_cost, max_cost = map(F.lit, COST_RANGE)
    clipped = F.when(
        F.isnotnull("typical.cost"), F.greatest(min_cost, F.least(estimate, max_cost))
    )
    return claims_df.select(
        "id", "tot_drug_cst", "split", clipped.alias("predicted_cost")
    )


def _aggregate_product_stats(claims_df: DataFrame) -> DataFrame:
    """Sum each product's training costs, and its complete rows' measures and cross products."""
    is_training = F.col("split") == TRAIN
    is_complete = is_training & F.isnotnull("claims") & F.isnotnull("days")
    return claims_df.groupBy("brand", "generic").agg(
        F.count_if(is_training).alias("n_any"),
        F.sum(F.when(is_training, F.col("cost"))).alias("cost_any"),
        F.count_if(is_complete).alias("n"),
        *(F.sum(F.when(is_complete, F.col(name))).alias(name) for name in MEASURES),
        *(
            F.sum(F.when(is_complete, F.col(a) * F.col(b))).alias(f"{a}_{b}")
            for a, b in _MEASURE_PAIRS
        ),
    )


def _compute_product_baselines(stats_df: DataFrame, global_stats: Row) -> DataFrame:
    """Return each product's means as ``typical``, falling back to generic, then global means."""
    product_means_df = stats_df.groupBy("brand", "generic").agg(
        _mean_measures().alias("own")
    )
    generic_means_df = stats_df.groupBy("generic").agg(_mean_measures().alias("shared"))
    group_means = (
        F.when(F.isnotnull(f"{level}.cost"), F.col(level))
        for level in ("own", "shared")
    )
    global_means = (
        F.lit(global_stats.typical[name]).cast("double").alias(name)
        for name in MEASURES
    )
    baseline = F.coalesce(*group_means, F.struct(*global_means)).alias("typical")
    return product_means_df.join(generic_means_df, "generic").select(
        "brand", "generic", baseline
    )


def _mean_measures() -> Column:
    """Average the measures over a group of products; only cost is set if no row is complete."""
    means = {name: F.try_divide(F.sum(name), F.sum("n")) for name in MEASURES}
    means["cost"] = F.coalesce(
        means["cost"], F.try_divide(F.sum("cost_any"), F.sum("n_any"))
    )
    return F.struct(*(mean.alias(name) for name, mean in means.items()))


def _within_product_scatter(a: str, b: str) -> Column:
    """Sum the within-product scatter (centered cross products) of two measures over all products."""
    scatter = F.col(f"{a}_{b}") - F.try_divide(F.col(a) * F.col(b), F.col("n"))
    return F.zeroifnull(F.sum(scatter)).alias(f"{a}_{b}")


def _volume_adjustment(global_stats: Row, volumes: tuple[str, ...]) -> Column:
    """Return the ridge regression effect of ``volumes`` on log cost, or null if any is missing."""

    def get_scatter(a: str, b: str) -> float:
        return global_stats[f"{a}_{b}" if (a, b) in _MEASURE_PAIRS else f"{b}_{a}"]

    gram = RIDGE * np.eye(len(volumes)) + [
        [get_scatter(a, b) for b in volumes] for a in volumes
    ]
    slopes = np.linalg.solve(gram, [get_scatter(volume, "cost") for volume in volumes])
    return sum(
        float(slope) * (F.col(volume) - F.col("typical")[volume])
        for volume, slope in zip(volumes, slopes, strict=True)
    )
