"""Score how far each prescriber deviates from their specialty peers, to prioritize audits.

Four metrics are converted to robust z-scores using the peer group's median and interquartile range,
so that outliers cannot mask themselves by inflating the baseline or the spread:

* ``mix``: how rare the prescriber's drugs are among their peers, weighted by claims;
* ``volume``: the log of their claim count;
* ``cost``: the log ratio of their cost to the average cost of the same products;
* ``opioids``: the share of their claims that are for opioids.

A high score flags a record for review. It is not evidence of wrongdoing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.analytics.costs import compute_mean_prices
from zonelake.functions import folded_or_null, row_count, totals
from zonelake.models.specialty import get_known_specialties
from zonelake.operators.lookup import Lookup
from zonelake.plans.cleanse import (
    select_claim_columns,
    get_current_prescribers,
    build_drug_catalog,
)
from zonelake.tables import PRODUCT_KEY
from zonelake.workspace import checkpoint, save

MIN_PEERS = 10
OTHER_PEERS = "(other)"
# Minimum spread per metric, so tiny differences among near-identical peers don't inflate z-scores.
MIN_SPREAD = {"mix": 0.1, "volume": 0.25, "cost": 0.1, "opioids": 0.05}
# The interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349


def anomaly_scores(
    raw_claims: DataFrame, raw_prescriber: DataFrame, raw_drug: DataFrame
) -> DataFrame:
    """Return the peer group, totals, z-scores and ``anomaly_score`` of each prescriber with claims.

    The score is the L2 norm of the positive z-scores, since only unusually high values warrant an
    audit. ``main_reason`` names the metric with the largest one. Rows without a specialty are
    included.
    """
    metrics_df = checkpoint(
        _compute_prescriber_metrics(raw_claims, raw_prescriber, raw_drug)
    )
    quartiles_df = metrics_df.groupBy("peer_group").agg(
        *(
            F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"{name}_norm")
            for name in MIN_SPREAD
        )
    )
    scored_df = (
        Lookup(quartiles_df, ["peer_group"])
        .join(metrics_df, identity=["presc_id"])
        .select(
            *(name for name in metrics_df.columns if name not in MIN_SPREAD),
            *(_z_score(name).alias(f"{name}_z") for name in MIN_SPREAD),
        )
    )
    positive_z = {name: F.greatest(f"{name}_z", F.lit(0.0)) for name in MIN_SPREAD}
    top_metric = F.greatest(
        *(
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for name, z in positive_z.items()
        )
    )
    return scored_df.withColumns(
        {
            "anomaly_score": F.sqrt(sum(z * z for z in positive_z.values())),
            "main_reason": F.when(top_metric["z"] > 0, top_metric["name"]),
        }
    )


def _compute_prescriber_metrics(
    raw_claims: DataFrame, raw_prescriber: DataFrame, raw_drug: DataFrame
) -> DataFrame:
    valid_df = raw_claims.where(
        F.col("gnrc_name").isNotNull() & (F.col("tot_clms") > 0)
    )
    usage_df = save(
        _aggregate_drug_usage(valid_df, raw_drug).join(
            _assign_peer_groups(valid_df, raw_prescriber), "presc_id"
        )
    )
    popularity_df = usage_df.groupBy("peer_group", "drug").agg(
        row_count().alias("n_users")
    )
    # n_users includes the prescriber being scored, who is given a weight of 0.5.
    rarity = F.log(F.col("n_peers") / (F.col("n_users") - 0.5))
    total_claims = F.sum("total_claims")
    return (
        Lookup(popularity_df, ["peer_group", "drug"])
        .join(usage_df, identity=["presc_id", "drug"])
        .groupBy("presc_id", "presc_type", "peer_group", "n_peers")
        .agg(
            *totals("total_claims", "total_cost"),
            (F.sum(rarity * F.col("total_claims")) / total_claims).alias("mix"),
            F.log(total_claims).alias("volume"),
            F.log(F.sum("priced_cost") / F.sum("expected_cost")).alias("cost"),
            (F.sum("opioid_claims") / total_claims).alias("opioids"),
        )
    )


def _aggregate_drug_usage(raw_claims: DataFrame, raw_drug: DataFrame) -> DataFrame:
    """Aggregate totals, opioid claims, and actual and expected cost per prescriber and drug.

    Actual and expected cost cover only rows with a positive cost and a known price.
    """
    claims_df = select_claim_columns(raw_claims, "id")
    n_claims = F.col("total_claims")
    cost = F.col("total_drug_cost")
    opioids_df = (
        build_drug_catalog(raw_drug)
        .where("is_opioid")
        .select(*PRODUCT_KEY, "is_opioid")
    )
    products_df = compute_mean_prices(claims_df.where(cost > 0)).join(
        opioids_df, list(PRODUCT_KEY), "full"
    )
    is_priced = (cost > 0) & F.isnotnull("price")
    return (
        Lookup(products_df, PRODUCT_KEY)
        .join(claims_df, identity=["id"])
        .groupBy("presc_id", "drug")
        .agg(
            *totals("total_claims", "total_drug_cost"),
            F.sum(F.when(F.col("is_opioid"), n_claims).otherwise(0)).alias(
                "opioid_claims"
            ),
            F.sum(F.when(is_priced, cost.cast("double"))).alias("priced_cost"),
            F.sum(F.when(is_priced, n_claims * F.col("price"))).alias("expected_cost"),
        )
    )


def _assign_peer_groups(raw_claims: DataFrame, raw_prescriber: DataFrame) -> DataFrame:
    """Assign peer groups by the specialty on the claims, falling back to the prescriber table.

    Rare and unknown specialties are pooled into one group.
    """
    specialty_cols = map(folded_or_null, ("known_specialty", "prscrbr_type"))
    specialty = F.coalesce(*specialty_cols, F.lit(OTHER_PEERS))
    prescribers_df = checkpoint(
        get_known_specialties(raw_claims)
        .join(
            get_current_prescribers(raw_prescriber, "prscrbr_type"), "presc_id", "left"
        )
        .select("presc_id", "presc_type", specialty.alias("specialty"))
    )
    peer_group = F.when(row_count() >= MIN_PEERS, F.col("specialty")).otherwise(
        OTHER_PEERS
    )
    specialties_df = prescribers_df.groupBy("specialty").agg(
        row_count().alias("n"), peer_group.alias("peer_group")
    )
    group_sizes_df = specialties_df.groupBy("peer_group").agg(
        F.sum("n").alias("n_peers")
    )
    group_lookup = Lookup(
        specialties_df.drop("n").join(group_sizes_df, "peer_group"), ["specialty"]
    )
    return group_lookup.join(prescribers_df).drop("specialty")


def _z_score(metric: str) -> Column:
    q1, median, q3 = (F.col(f"{metric}_norm")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / IQR_PER_STDDEV, F.lit(MIN_SPREAD[metric]))
    return (F.col(metric) - median) / spread
